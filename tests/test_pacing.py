"""Rate limits delay only the affected chat or bot. Service responses are simulated."""

from __future__ import annotations

import math
import threading
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedflow.sinks import chat
from feedflow.sinks.pacing import (
    Chat,
    Clock,
    Limits,
    RateLimitError,
    VirtualClock,
    TokenBucket,
    send_rate_limited,
)
from tests.build import BLOCKED_ERROR


def run(
    sends: list[tuple], errors: dict, limits: Limits
) -> tuple[list[tuple], list[tuple]]:
    """Send (bot, chat, message) rows, injecting ``errors`` keyed by (chat, call number).

    Return (time, chat, message) for each call and (chat, message, delivered) for each result.
    """
    clock, calls, chats = VirtualClock(), [], {}
    buckets = defaultdict(lambda: TokenBucket(limits.calls_per_second))

    def fake_send(send: dict) -> str:
        calls.append((clock.now(), send["chat"], send["message"]))
        if error := errors.get((send["chat"], send["call_no"])):
            raise error
        return "ok"

    queued_sends = (
        (
            chats.setdefault(chat_id, Chat(buckets[bot_id])),
            dict(chat=chat_id, message=n, term=n // 10),
            1,
        )
        for bot_id, chat_id, n in sends
    )
    results = [
        (s["chat"], s["message"], ok)
        for s, ok, _ in send_rate_limited(queued_sends, fake_send, limits, clock)
    ]
    return calls, results


def test_rate_limit_delays_only_the_affected_chat():
    sends = [
        (bot_id, chat_id, n)
        for n in (0, 1)
        for bot_id, chat_id in [(1, "a"), (1, "b"), (2, "c")]
    ]
    calls, results = run(sends, {("a", 1): RateLimitError("429", 60)}, Limits())
    assert [call for call in calls if call[0]] == [(60, "a", 0), (60, "a", 1)]
    assert sorted(results) == sorted((chat_id, n, True) for _, chat_id, n in sends)


def test_empty_token_bucket_does_not_block_other_bots():
    sends = [(1, n, 0) for n in range(50)] + [(2, "other", 0)]
    calls, _ = run(sends, {}, Limits(calls_per_second=10))
    call_times = {chat_id: time for time, chat_id, _ in calls}
    assert call_times.pop("other") == 0
    assert sorted(call_times.values()) == pytest.approx(
        [max(n - 9, 0) / 10 for n in range(50)]
    )


def test_chat_delivery_continues_after_a_send_fails_permanently():
    errors = {("a", n): RateLimitError("429") for n in (1, 2, 3)}
    errors |= {
        ("b", 1): RateLimitError("429", math.inf),
        ("c", 1): ConnectionError(BLOCKED_ERROR),
    }
    sends = [(1, chat_id, n) for chat_id in "abc" for n in (0, 1, 10)]
    calls, results = run(sends, errors, Limits(attempts=3))
    assert [time for time, chat_id, _ in calls if chat_id == "a"] == [0, 2, 6, 14, 14]
    expected = [
        (chat_id, n, n > 0) for _, chat_id, n in sends if (chat_id, n) != ("c", 1)
    ]
    assert sorted(results) == expected


@given(
    st.lists(st.integers(0, 5), max_size=40),
    st.dictionaries(
        st.tuples(st.integers(0, 5), st.integers(1, 9)), st.integers(0, 30)
    ),
    st.integers(1, 50),
)
def test_ordering_and_rate_limits_hold_for_any_buffer_size(
    chat_ids, retry_delays, buffer_bytes
):
    sends = [(chat_id % 2, chat_id, n) for n, chat_id in enumerate(chat_ids)]
    errors = {
        key: RateLimitError("429", seconds) for key, seconds in retry_delays.items()
    }
    limits = Limits(
        calls_per_second=2,
        chat_pause_seconds=1,
        attempts=99,
        waiting_bytes=buffer_bytes,
    )
    calls, results = run(sends, errors, limits)
    results_by_chat = sorted(results, key=lambda row: row[0])
    assert results_by_chat == sorted((chat_id, n, True) for _, chat_id, n in sends)
    for chat_id in set(chat_ids):
        call_times = [
            time for time, call_chat_id, _ in calls if call_chat_id == chat_id
        ]
        for call_no, (time, later_time) in enumerate(
            zip(call_times, call_times[1:]), 1
        ):
            assert later_time - time >= max(1, retry_delays.get((chat_id, call_no), 0))
    for bot_id in (0, 1):
        call_times = [time for time, chat_id, _ in calls if chat_id % 2 == bot_id]
        assert all(
            later_time - time >= 1.5
            for time, later_time in zip(call_times, call_times[4:])
        )


def make_queue(chat_ids: str) -> list[tuple]:
    chats = {chat_id: Chat(TokenBucket(math.inf)) for chat_id in chat_ids}
    return [
        (chats[chat_id], dict(chat=chat_id, message=n, term=0), 1)
        for n, chat_id in enumerate(chat_ids)
    ]


def test_hanging_call_blocks_only_its_own_chat():
    release_event = threading.Event()

    def fake_send(send: dict) -> str:
        if send["chat"] == "a" and not release_event.wait(30):
            raise TimeoutError
        return "ok"

    limits = Limits(open_calls=2, chat_pause_seconds=0.01)
    results = send_rate_limited(iter(make_queue("aabcbc")), fake_send, limits, Clock())
    assert sorted(next(results)[0]["chat"] for _ in range(4)) == list("bbcc")
    release_event.set()
    assert [(send["message"], ok) for send, ok, _ in results] == [(0, True), (1, True)]


def test_concurrency_reaches_limit_with_at_most_one_call_per_chat():
    barrier = threading.Barrier(3, timeout=30)
    in_flight_chats = []
    snapshots = []

    def fake_send(send: dict) -> str:
        in_flight_chats.append(send["chat"])
        snapshots.append(list(in_flight_chats))
        if send["call_no"] == 1 and send["chat"] in "abc":
            barrier.wait()
        in_flight_chats.remove(send["chat"])
        return "ok"

    results = send_rate_limited(
        iter(make_queue("abcdef" * 20)), fake_send, Limits(open_calls=3), Clock()
    )
    assert [ok for _, ok, _ in results] == [True] * 120
    assert max(map(len, snapshots)) == 3
    assert all(len(set(chat_ids)) == len(chat_ids) for chat_ids in snapshots)


@given(
    st.lists(st.integers(0, 5), max_size=40),
    st.dictionaries(
        st.tuples(st.integers(0, 5), st.integers(1, 9)),
        st.sampled_from(
            [RateLimitError("429", 3), ConnectionError(BLOCKED_ERROR), TimeoutError()]
        ),
    ),
    st.integers(1, 50),
)
@settings(deadline=None)
def test_results_are_independent_of_concurrency(chat_ids, errors, buffer_bytes):
    def run_with_concurrency(concurrency: int) -> list[tuple]:
        limits = Limits(
            calls_per_second=2,
            attempts=2,
            waiting_bytes=buffer_bytes,
            open_calls=concurrency,
        )
        _, results = run(
            [(chat_id % 2, chat_id, n) for n, chat_id in enumerate(chat_ids)],
            errors,
            limits,
        )
        return sorted(results, key=lambda row: row[0])

    assert run_with_concurrency(4) == run_with_concurrency(1)


def test_large_bot_backlog_does_not_starve_small_bot(spark):
    call_counter = iter(range(41))
    outbox_df = spark.range(41).selectExpr(
        "IF(id < 40, 1L, 2L) AS bot_id",
        "'posts' AS topic",
        "0 AS partition_no",
        "0L AS record_offset",
        "id AS chat_id",
        "timestamp_seconds(0) AS record_time",
        "'inline' AS kind",
        "0L AS term",
    )
    content_exprs = (
        "'hi' AS html",
        "string(NULL) AS file_name",
        "binary(NULL) AS file_bytes",
    )
    messages_df = outbox_df.drop("chat_id").distinct().selectExpr("*", *content_exprs)
    limits = Limits(waiting_bytes=1, open_calls=2)
    sender = chat.make_per_row_sender(
        lambda _: str(next(call_counter)), 1, sends_per_lane=5, limits=limits
    )
    bot_by_call_no = {
        int(row.answer): row.bot_id for row in sender(outbox_df, messages_df).collect()
    }
    assert [bot_by_call_no[call_no] for call_no in range(41)] == [2] + [1] * 40


def test_bot_rate_limit_is_split_across_tasks():
    message = dict(bot_id=1, lanes=9, html="hi", chats=[{"chat_id": 5, "term": 0}])
    rows = iter([message | {"lane": 0}, message | {"lane": 1}])
    [(first, *_), (second, *_)] = chat._iter_sends(rows, chat.SERVICE_LIMITS, tasks=3)
    assert first.bucket is second.bucket and first.bucket.rate == 10


@pytest.mark.parametrize(
    ("status", "text", "seconds"),
    [
        (429, '{"ok":false,"parameters":{"retry_after":7}}', 7),
        (200, '{"ok":false,"error_code":429,"parameters":{"retry_after":0.5}}', 0.5),
        (429, '{"ok":false,"parameters":{"retry_after":"soon"}}', None),
        (429, '{"parameters":{"retry_after":true}}', None),
        (429, None, None),
    ],
)
def test_retry_after_is_parsed_from_response_when_valid(status, text, seconds):
    with pytest.raises(RateLimitError) as exc_info:
        chat.parse_response(status, text)
    assert exc_info.value.seconds == seconds
