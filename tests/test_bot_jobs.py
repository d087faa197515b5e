"""Tests for the subscriber store, relay job and chat senders."""

from __future__ import annotations

import json
import os
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
import requests
from pyspark.sql import DataFrameWriter

from feedflow.jobs import subscribers
from feedflow.jobs.relay import REPLY_TOPIC, MessageStager, dry_run_relay, relay
from feedflow.plans import delivery
from feedflow.plans.subscribers import subscriber_restore_effects
from feedflow.sinks import chat
from feedflow.sources.subscriber_files import read_subscriber_files
from feedflow.streaming.bot import Bot
from feedflow.streaming.consumer import Consumer
from tests import odd_tables
from tests.build import BLOCKED_ERROR, at, make_command, make_failure, frame, record
from tests.compare import assert_same_rows
from tests.crashes import crash_once, crashes_possible, run_with_crash_recovery
from tests.inbox import StreamInputs
from tests.runs import write_tables


def make_store(spark, tmp_path, *chat_ids: int):
    subscribers_df = frame(spark, "subscribers", [(1, chat_id) for chat_id in chat_ids])
    return subscribers.subscriber_store(spark, f"{tmp_path}/store", subscribers_df)


def members(store) -> list[int]:
    return sorted(row.chat_id for row in store.read().collect())


def make_logging_sender(log_path: Path, errors: dict[tuple[int, int], str]):
    """Return a ``send`` stub that logs each (chat, offset) and raises the configured errors."""

    def send(row: dict) -> str:
        if row["topic"] == REPLY_TOPIC:
            return f"replied: {row['html']}"
        attempt = (row["chat_id"], row["record_offset"])
        with open(log_path, "a") as log_file:
            log_file.write(json.dumps(attempt) + "\n")
        if attempt in errors:
            raise RuntimeError(errors[attempt])
        return "ok"

    return send


def attempts(log_path: Path, chat_id: int) -> list[int]:
    return [
        offset for chat, offset in map(json.loads, log_path.open()) if chat == chat_id
    ]


def test_register_and_prune_are_idempotent(spark, tmp_path):
    store = make_store(spark, tmp_path, 9, 10)
    acknowledgements = subscribers.acknowledgement_table(spark, f"{tmp_path}/replies")
    commands_df = frame(spark, "bot_commands", odd_tables.TABLES["bot_commands"])
    for _ in range(2):
        subscribers.register(store, commands_df, acknowledgements)
        assert members(store) == [9, 10, 20, 21, 23]
        acknowledged_ids = sorted(
            row.update_id for row in acknowledgements.read().collect()
        )
        assert acknowledged_ids == [1, 2, 3, 4, 5, 10]
    for _ in range(2):
        subscribers.prune(
            store, frame(spark, "send_failures", odd_tables.TABLES["send_failures"])
        )
        assert members(store) == [9, 23]


def test_subscriber_export_import_round_trip(spark, tmp_path, many_slices, monkeypatch):
    monkeypatch.setattr(subscribers, "_CHATS_PER_PART", 7)
    chats = [(1, n * n - 50) for n in range(100)] + [(2, -(2**63))]
    exports = subscribers.export_table(spark, f"{tmp_path}/exports")
    subscribers.export(frame(spark, "subscribers", chats), exports)
    with crashes_possible():
        empty_df = frame(spark, "subscribers", [])
        assert crash_once(
            f"{tmp_path}/exports", lambda: subscribers.export(empty_df, exports)
        )

    subscribers.write_files(exports, f"{tmp_path}/saved")
    for row in subscribers.read_exported_files(exports).collect():
        assert row.file_text == json.dumps(
            [c for bot, c in chats if bot == row.bot_id], indent=2
        )
        assert (
            tmp_path / f"saved/{row.bot_id}/subscribers.json"
        ).read_text() == row.file_text
    store = subscribers.subscriber_store(spark, f"{tmp_path}/store")
    subscribers.import_files(store, read_subscriber_files(spark, f"{tmp_path}/saved"))
    assert_same_rows(store.read().collect(), chats)


def test_import_uses_latest_file_and_preserves_other_bots(spark, tmp_path):
    store = make_store(spark, tmp_path, 5)
    subscribers.import_files(
        store, read_subscriber_files(spark, f"{tmp_path}/missing.json", 1)
    )
    for age, text in enumerate(['{"subscribers": [\n7, "8", 3.7,\n"x", 9]}', "[1]"]):
        (tmp_path / f"{age}.json").write_text(text)
        os.utime(tmp_path / f"{age}.json", (0, 1000 - age))
    subscribers.import_files(
        store, read_subscriber_files(spark, f"{tmp_path}/*.json", 2)
    )
    assert_same_rows(store.read().collect(), [(1, 5), (2, 3), (2, 7), (2, 8)])


def test_relay_sends_in_order_and_stops_only_for_removed_chats(spark, tmp_path):
    store = make_store(spark, tmp_path, 10, 11, 12)
    log_path = tmp_path / "log"
    sender = chat.make_per_row_sender(
        make_logging_sender(
            log_path, {(10, 3): BLOCKED_ERROR, (11, 2): "Chat Not Found"}
        )
    )
    first_batch = [
        record(3),
        record(1, minutes=9),
        record(2),
        record(2),
        record(4, b"\xff"),
    ]
    relay(frame(spark, "topic_records", first_batch), store, f"{tmp_path}/out", sender)
    results = relay(
        frame(spark, "topic_records", [*first_batch, record(20)]),
        store,
        f"{tmp_path}/out",
        sender,
    )

    assert attempts(log_path, 10) == [2, 3]
    assert attempts(log_path, 11) == attempts(log_path, 12) == [2, 3, 1, 20]
    failed_df = (
        results.read()
        .where("status != 'delivered'")
        .select("chat_id", "status", "answer")
    )
    assert_same_rows(
        failed_df.collect(),
        [(10, "removed", BLOCKED_ERROR), (11, "failed", "Chat Not Found")],
    )
    assert members(store) == [11, 12]
    [undecodable_row] = (
        MessageStager(spark, f"{tmp_path}/out").undecodable.read().collect()
    )
    assert (undecodable_row.status, undecodable_row.record_value) == (
        "invalid_utf8",
        b"\xff",
    )


def test_relay_resumes_after_crash(spark, tmp_path):
    store = make_store(spark, tmp_path, 10, 11)
    records_df = frame(spark, "topic_records", [record(1), record(2), record(3)])
    sender = chat.make_recorded_sender(
        frame(spark, "send_failures", [make_failure(10, 2)])
    )

    def run_relay():
        return relay(records_df, store, f"{tmp_path}/out", sender)

    with crashes_possible():
        assert run_with_crash_recovery(str(tmp_path), run_relay) == 4
    sends = run_relay().read().select("chat_id", "record_offset").collect()
    assert_same_rows(sends, [(10, 1), (10, 2), (11, 1), (11, 2), (11, 3)])
    assert members(store) == [11]


def test_bot_updates_results_for_late_data_without_duplicate_sends(spark, tmp_path):
    store = make_store(spark, tmp_path, 10)
    log_path = tmp_path / "log"
    bot = Bot(
        store,
        f"{tmp_path}/bot",
        chat.make_per_row_sender(
            make_logging_sender(log_path, {(10, 2): BLOCKED_ERROR})
        ),
    )
    inputs = StreamInputs(spark, tmp_path)

    def run_batch(records=(), commands=()):
        inputs.add("topic_records", records)
        inputs.add("bot_commands", commands)
        bot.start(
            inputs.stream("topic_records"), inputs.stream("bot_commands")
        ).awaitTermination()
        sends = bot.results().where("chat_id = 10").collect()
        return sorted(row.record_offset for row in sends), members(store)

    assert run_batch([record(1), record(3), record(5)], [make_command(1, 11, 3)]) == (
        [1, 3, 5],
        [10, 11],
    )
    assert run_batch([record(2), record(6)]) == ([1, 2], [11])
    assert run_batch(commands=[make_command(2, 10, 4)]) == ([1, 2, 5, 6], [10, 11])
    assert (attempts(log_path, 10), attempts(log_path, 11)) == (
        [1, 3, 5, 2, 6],
        [3, 5, 6],
    )
    replies = bot.replies.read().select("chat_id", "answer").collect()
    assert_same_rows(
        replies, [(chat_id, "replied: You are subscribed.") for chat_id in (10, 11)]
    )


def test_bot_api_posts_each_message_kind_and_redacts_token(monkeypatch):
    # Dummy token, not a real credential.
    monkeypatch.setenv("BOT_TOKEN_1", "not-a-real-token")
    send = chat.BotApi("https://chat.example/")
    inline = dict(bot_id=1, chat_id=5, kind="inline", html="<pre>a</pre>")
    document = dict(
        bot_id=1, chat_id=5, kind="document", file_name="event.txt", file_bytes=b"a"
    )
    with mock.patch.object(requests.Session, "post") as mock_post:
        mock_post.return_value = mock.Mock(
            ok=True, status_code=200, reason="OK", text='{"ok":true}'
        )
        assert send(inline) == send(document) == "200 OK"
        message_call, document_call = mock_post.call_args_list
        assert message_call.args == (
            "https://chat.example/botnot-a-real-token/sendMessage",
            {"chat_id": 5, "text": "<pre>a</pre>", "parse_mode": "HTML"},
        )
        assert document_call.kwargs["files"] == {"document": ("event.txt", b"a")}

        mock_post.return_value = mock.Mock(
            ok=False, status_code=400, text="chat not found"
        )
        with pytest.raises(ConnectionError, match="400 chat not found"):
            send(inline)
        mock_post.side_effect = requests.ConnectionError(
            "no route to /botnot-a-real-token/"
        )
        with pytest.raises(ConnectionError, match="^ConnectionError$"):
            send(inline)


def test_export_overwrites_existing_files(spark, tmp_path):
    exports = subscribers.export_table(spark, f"{tmp_path}/exports")
    for chats in ([(1, 5), (2, 6)], [(1, 7)]):
        subscribers.export(frame(spark, "subscribers", chats), exports)
        subscribers.write_files(exports, f"{tmp_path}/saved")
    contents_by_bot = {
        path.parent.name: path.read_text() for path in tmp_path.glob("saved/*/*")
    }
    assert contents_by_bot == {"1": "[\n  7\n]", "2": "[]"}


def test_import_handles_file_exceeding_parser_limits(spark, tmp_path):
    store = make_store(spark, tmp_path, 5)
    nested_json = "[" * 3000 + "]" * 3000
    text = f'{{"notes": {nested_json}, "subscribers": [7, " +08 ", -3.7, {"9" * 2000}, 4]}}'
    subscribers.import_files(
        store, frame(spark, "subscriber_files", [(1, 1, at(), text)])
    )
    assert members(store) == [-3, 7, 8]


def test_subscriber_file_without_bot_id_raises(spark, tmp_path):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved/subscribers.json").write_text("[1]")
    with pytest.raises(Exception, match="No bot id"):
        read_subscriber_files(spark, f"{tmp_path}/saved").collect()


def test_recovery_replays_events_since_snapshot_and_is_idempotent(spark, tmp_path):
    snapshot_path = tmp_path / "1/subscribers.json"
    snapshot_path.parent.mkdir()
    snapshot_path.write_text('{"subscribers": [10, 11, 12]}')
    os.utime(snapshot_path, (0, at(10).timestamp()))
    commands = [
        make_command(1, 20, 9),
        make_command(2, 21, 10),
        make_command(3, 22, 15),
        make_command(4, 12, 30),
    ]
    removed_at = {10: 9, 11: 10, 12: 20, 22: 15}
    failures = [
        make_failure(chat_id, 1, minutes=minute)
        for chat_id, minute in removed_at.items()
    ]
    log_dfs = frame(spark, "bot_commands", commands), frame(
        spark, "send_failures", failures
    )
    for expected in [(1, 3, 1, 1), (1, 3, 0, 0)]:
        assert_same_rows(
            subscribers.recover_files(str(tmp_path), *log_dfs).collect(), [expected]
        )
        assert snapshot_path.read_text() == "[\n  10,\n  12,\n  21\n]"


def test_relay_sends_all_records_after_dry_run(spark, tmp_path):
    store = make_store(spark, tmp_path, 10)
    log_path = tmp_path / "log"
    records_df = frame(spark, "topic_records", [record(1), record(2)])
    dry_run_rows = dry_run_relay(records_df, store, f"{tmp_path}/out").read().collect()
    assert [row.status for row in dry_run_rows] == ["rehearsed"] * 2
    relay(
        records_df,
        store,
        f"{tmp_path}/out",
        chat.make_per_row_sender(make_logging_sender(log_path, {})),
    )
    assert attempts(log_path, 10) == [1, 2]
    assert dry_run_relay(records_df, store, f"{tmp_path}/out").read().isEmpty()


def test_relay_retries_at_most_one_slice_after_crash(spark, tmp_path):
    store = make_store(spark, tmp_path, *range(30))
    log_path = tmp_path / "log"
    records_df = frame(spark, "topic_records", [record(1), record(2)])
    base_sender = chat.make_per_row_sender(
        make_logging_sender(log_path, {(3, 1): BLOCKED_ERROR}), sends_per_lane=8
    )
    calls = []

    def flaky_sender(outbox, messages):
        calls.append(outbox)
        if len(calls) == 3:
            raise OSError("made-up crash")
        return base_sender(outbox, messages)

    with pytest.raises(OSError, match="made-up"):
        relay(records_df, store, f"{tmp_path}/out", flaky_sender, sends_per_slice=20)
    results = relay(records_df, store, f"{tmp_path}/out", flaky_sender)
    assert (
        len(calls) == 4 and results.read().count() == 59 and len(members(store)) == 29
    )
    assert [attempts(log_path, n) for n in range(30)] == [
        [1] if n == 3 else [1, 2] for n in range(30)
    ]


def test_delivery_through_bot_api(spark, tmp_path, monkeypatch):
    # The API responses and the token are synthetic test data.
    responses = {
        10: [(200, '{"ok":true}')] * 2,
        11: [(429, '{"ok":false,"parameters":{"retry_after":0}}')] * 2
        + [(200, '{"ok":true}')] * 2,
        12: [(200, '{"ok":false,"description":"Forbidden: bot was \\u0062locked"}')],
    }

    class Session:
        def post(self, url, fields, **_):
            status, text = responses[fields["chat_id"]].pop(0)
            return SimpleNamespace(
                ok=status < 400, status_code=status, reason="OK", text=text
            )

    class MockedApi(chat.BotApi):
        def open_session(self):
            return Session()

        def __call__(self, row):
            os.environ["BOT_TOKEN_1"] = "not-a-real-token"
            return super().__call__(row)

    tables = {
        "topic_records": [record(1), record(2)],
        "subscribers": [(1, n) for n in responses],
    }
    monkeypatch.setattr(
        delivery, "chat", SimpleNamespace(**vars(chat) | {"BotApi": MockedApi})
    )
    spark.conf.set(delivery.CHAT_URL_SETTING, "https://chat.example")
    try:
        results_df = delivery.deliver_to_chat_service(
            spark, write_tables(tmp_path, tables)
        )
    finally:
        spark.conf.unset(delivery.CHAT_URL_SETTING)
    expected = [
        (chat_id, offset, "delivered") for chat_id in (10, 11) for offset in (1, 2)
    ]
    actual = results_df.select("chat_id", "record_offset", "status").collect()
    assert_same_rows(actual, [*expected, (12, 1, "removed")])


def test_restarted_consumer_resumes_without_offset_reset(spark, tmp_path):
    inputs = StreamInputs(spark, tmp_path)
    all_records = []
    for batch in (
        [record(1), record(3)],
        [record(2), record(5)],
        [record(4, None), record(5)],
    ):
        all_records += batch
        inputs.add("topic_records", batch)
        consumer = Consumer(spark, f"{tmp_path}/group")
        consumer.connect(frame(spark, "topic_records", all_records))
        consumer.start(inputs.stream("topic_records")).awaitTermination()
    report = consumer.report(frame(spark, "topic_records", all_records)).collect()
    assert_same_rows(report, [(1, "x-stream-data", 0, 3, 2, 5, 4, 5)])
    assert_same_rows(consumer.offsets.read().collect(), [(1, "x-stream-data", 0, 5)])


def test_batch_writes_only_changed_subscribers(spark, tmp_path):
    store = make_store(spark, tmp_path, *range(50))
    inputs = StreamInputs(spark, tmp_path)
    inputs.add("topic_records", [record(5)])
    inputs.add("bot_commands", [make_command(1, 99, 1)])
    sender = chat.make_recorded_sender(
        frame(spark, "send_failures", [make_failure(7, 5)])
    )
    bot = Bot(store, f"{tmp_path}/bot", sender)
    bot.start(
        inputs.stream("topic_records"), inputs.stream("bot_commands")
    ).awaitTermination()
    written_rows = store.read_commit(store.commits()[-1]).collect()
    assert sorted(row.chat_id for row in written_rows) == [7, 99]
    assert members(store) == [*range(7), *range(8, 50), 99]


def test_relay_writes_results_once_and_commits_only_removals_to_store(spark, tmp_path):
    store = make_store(spark, tmp_path, *range(20))
    records_df = frame(spark, "topic_records", [record(1), record(2)])
    sender = chat.make_recorded_sender(
        frame(spark, "send_failures", [make_failure(7, 1)])
    )
    spy_kwargs = dict(autospec=True, side_effect=DataFrameWriter.parquet)
    with mock.patch.object(DataFrameWriter, "parquet", **spy_kwargs) as parquet_spy:
        assert relay(records_df, store, f"{tmp_path}/out", sender).read().count() == 39
    written_tables = [
        Path(call.args[1]).parent.name for call in parquet_spy.call_args_list
    ]
    assert written_tables == ["undecodable", "messages", "results", "store"]
    assert [
        row.chat_id for row in store.read_commit(store.commits()[-1]).collect()
    ] == [7]


def test_restore_effects_match_hand_computed_results(spark, tmp_path):
    tables = {
        "subscribers": [(1, 10), (1, 11), (1, 12), (2, 20)],
        "subscriber_files": [(1, 1, at(), "[12]"), (2, 1, at(1), "[10, 11, 14]")],
        "bot_commands": [make_command(1, 13, 5)],
        "send_failures": [make_failure(11, 0, minutes=7)],
    }
    effects_df = subscriber_restore_effects(spark, write_tables(tmp_path, tables))
    expected = [(11, "revived", at(7)), (12, "lost", None), (13, "lost", at(5))]
    assert_same_rows(
        effects_df.drop("bot_id").collect(), [*expected, (14, "stranger", None)]
    )
