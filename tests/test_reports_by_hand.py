"""Check report rows, column order and types against hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date
from functools import partial

import pytest

from feedflow import schemas
from feedflow.analytics.posts import compute_author_pagerank
from feedflow.plans import named_queries
from tests.build import (
    BLOCKED_ERROR,
    at,
    make_command,
    make_event,
    make_failure,
    run_in_parallel,
    record,
    make_response,
)
from tests.compare import assert_same_rows
from tests.runs import write_tables

DAY, NEXT_DAY = at().date(), at(days=1).date()
PLAIN_PARTITION = (1, "x-stream-data", 0)


def make_snapshot(snapshot_id: int, minutes: int, **fields) -> dict:
    timestamps = dict(fetched_at=at(minutes), processed_time=at(minutes + 2))
    return dict(snapshot_id=snapshot_id, feed_id=1, **timestamps, **fields)


def post(line_id: int, post_id: str, reply_to: str | None = None) -> dict:
    data = {"id": post_id, "text": "made up", "reply_to": reply_to}
    line = json.dumps({"data": data})
    return dict(line_id=line_id, stream_id=1, received_at=at(line_id), raw_line=line)


TABLES = {
    "feed_responses": [
        make_response(1, {"page": 1}, 0, elapsed_ms=30),
        make_response(2, None, 1, http_status=None),
        make_response(3, {}, 2, http_status=429, elapsed_ms=70),
        make_response(3, {}, 2, http_status=429, elapsed_ms=70),
        make_response(4, {"page": 1}, 60),
        make_response(5, {"page": 2}, 61),
        make_response(6, '{"page"', 62),
    ],
    "calendar_snapshots": [
        make_snapshot(1, 0, body=[make_event(1), make_event(2, votes=1)]),
        make_snapshot(
            2,
            1,
            body=[
                make_event(2, votes=9),
                make_event(1, title="Delay"),
                make_event(None),
            ],
        ),
        make_snapshot(3, 2, body=[make_event(1), make_event(3)]),
        make_snapshot(4, 3, body=None),
    ],
    "news_snapshots": [
        make_snapshot(
            1,
            0,
            articles=[dict(id=1, symbols=["X"]), dict(id=2, symbols=["a", "C", "B"])],
        ),
        make_snapshot(
            2,
            1,
            articles=[dict(id=1, symbols=[" b", "A", "a"]), dict(id=3, symbols=["A"])],
        ),
        make_snapshot(
            3, 2, articles=[dict(id=4, symbols=["", None]), dict(symbols=["A", "B"])]
        ),
    ],
    "post_lines": [
        post(1, "c", "b"),
        post(2, "b", "a"),
        post(3, "a", "unknown"),
        post(4, "a", "c"),
        post(5, "loop", "loop"),
    ],
    "topic_records": [
        record(2),
        record(2),
        record(3, None),
        record(7),
        record(9, b"other"),
    ],
    "subscribers": [(1, 10), (1, 10), (1, 11)],
    "bot_commands": [
        make_command(1, 10, 1),
        make_command(2, 10, 24 * 60),
        make_command(3, 12, 5),
        make_command(4, 13, 6, "/start now"),
        make_command(5, 14, 7, "/START"),
    ],
    "send_failures": [
        make_failure(10, 2, BLOCKED_ERROR, minutes=5),
        make_failure(10, 2, BLOCKED_ERROR, minutes=5),
        make_failure(12, 2, BLOCKED_ERROR, minutes=5),
        make_failure(11, 2, "Chat Not Found"),
        make_failure(11, 7, None),
    ],
}

# Expected schema and rows for each report.
EXPECTED = {
    "feed_outages": (
        "first_response_id bigint, feed_id bigint, started_at timestamp, last_failed_at timestamp, "
        "failures bigint, rate_limited bigint, recovered_at timestamp",
        [(2, 1, at(1), at(2), 2, 1, at(60)), (6, 1, at(62), at(62), 1, 0, None)],
    ),
    "feed_health_hourly": (
        "feed_id bigint, hour_start timestamp, polls bigint, ok bigint, no_answer bigint, "
        "http_error bigint, not_json bigint, changed bigint, max_elapsed_ms int, "
        "is_defined boolean",
        [
            (1, at(0), 3, 1, 1, 1, 0, 1, 70, False),
            (1, at(60), 3, 2, 0, 0, 1, 1, None, False),
        ],
    ),
    "event_version_history": (
        "event_id bigint, version int, date_event string, title_en string, symbol string, "
        "valid_from timestamp, valid_to timestamp",
        [
            (1, 1, "2025-03-05", "Launch", "AAA", at(0), at(1)),
            (1, 2, "2025-03-05", "Delay", "AAA", at(1), at(2)),
            (1, 3, "2025-03-05", "Launch", "AAA", at(2), None),
            (2, 1, "2025-03-05", "Launch", "AAA", at(0), None),
            (3, 1, "2025-03-05", "Launch", "AAA", at(2), None),
        ],
    ),
    "feed_page_changes": (
        "snapshot_id bigint, feed_id bigint, previous_snapshot_id bigint, "
        "entered_ids array<bigint>, left_ids array<bigint>",
        [(1, 1, None, [1, 2], []), (3, 1, 2, [3], [2]), (4, 1, 3, [], [1, 3])],
    ),
    "coin_co_mentions": (
        "symbol_a string, symbol_b string, together bigint, articles_a bigint, articles_b bigint, "
        "lift double",
        [("A", "B", 2, 3, 2, 1.0), ("A", "C", 1, 3, 1, 1.0), ("B", "C", 1, 2, 1, 1.5)],
    ),
    "post_thread_roots": (
        "post_id string, root_id string, depth int, thread_posts bigint",
        [
            ("a", "a", 0, 3),
            ("b", "a", 1, 3),
            ("c", "a", 2, 3),
            ("loop", None, None, None),
        ],
    ),
    "topic_offset_gaps": (
        "bot_id bigint, topic string, partition_no int, first_missing bigint, last_missing bigint, "
        "missing bigint, time_before timestamp, time_after timestamp",
        [
            (*PLAIN_PARTITION, 4, 6, 3, at(3), at(7)),
            (*PLAIN_PARTITION, 8, 8, 1, at(7), at(9)),
        ],
    ),
    "topic_replay_report": (
        "bot_id bigint, topic string, messages bigint, distinct_values bigint, replays bigint, "
        "most_copies bigint, wasted_sends bigint",
        [(1, "x-stream-data", 3, 2, 1, 2, 2)],
    ),
    "delivery_failure_report": (
        "bot_id bigint, day date, cause string, failures bigint, chats bigint, messages bigint, "
        "permanent boolean",
        [
            (1, DAY, "blocked", 2, 2, 1, True),
            (1, DAY, "other", 1, 1, 1, False),
            (1, DAY, "unknown", 1, 1, 1, False),
        ],
    ),
    "subscriber_membership_periods": (
        "bot_id bigint, chat_id bigint, period_no int, joined_at timestamp, left_at timestamp",
        [
            (1, 10, 1, None, at(5)),
            (1, 10, 2, at(days=1), None),
            (1, 11, 1, None, None),
            (1, 13, 1, at(6), None),
        ],
    ),
    "subscriber_daily_growth": (
        "bot_id bigint, day date, joined bigint, lost bigint, members bigint",
        [(1, DAY, 1, 1, 2), (1, NEXT_DAY, 1, 0, 3)],
    ),
    "subscriber_retention_cohorts": (
        "cohort_day date, age_days int, cohort_size bigint, retained bigint, share double",
        [(DAY, 0, 2, 1, 0.5), (DAY, 1, 2, 1, 0.5)],
    ),
    "message_audience_size": (
        "bot_id bigint, topic string, partition_no int, record_offset bigint, audience bigint",
        [(*PLAIN_PARTITION, 2, 2), (*PLAIN_PARTITION, 7, 2), (*PLAIN_PARTITION, 9, 2)],
    ),
    "payload_schema_drift": (
        "api_name string, path string, json_type string, responses bigint, first_seen timestamp, "
        "last_seen timestamp",
        [
            ("calendar", "$", "object", 3, at(0), at(61)),
            ("calendar", "$.page", "number", 3, at(0), at(61)),
        ],
    ),
    "recover_subscriber_files": (
        "bot_id bigint, subscriber_count bigint, added bigint, dropped bigint, file_text string",
        [(1, 2, 2, 0, "[\n  10,\n  13\n]")],
    ),
    "stream_consumer_offsets": (
        "bot_id bigint, topic string, partition_no int, skipped bigint, consumed bigint, "
        "consumed_bytes bigint, first_offset bigint, last_offset bigint",
        [(*PLAIN_PARTITION, 4, 0, 0, None, None)],
    ),
}


def make_post_line(
    line_id: int, minutes: int, raw_line: str | None = None, **data
) -> dict:
    text = raw_line or json.dumps({"data": data})
    return dict(line_id=line_id, stream_id=1, received_at=at(minutes), raw_line=text)


def make_article(
    article_id: int, lang: str, symbols: list, sentiment: str | None, **time_offset
) -> dict:
    published_on = int(at(**time_offset).timestamp()) if time_offset else None
    fields = dict(
        lang=lang, title=f"Title {article_id}", symbols=symbols, sentiment=sentiment
    )
    return dict(id=article_id, published_on=published_on, **fields)


# Posts, events and articles about the same coins, with timestamps on the window boundaries.
THREE_COINS = [{"symbol": "aaa"}, {"symbol": "BBB"}, {"symbol": "AAA"}]
COIN_TABLES = {
    "post_lines": [
        make_post_line(1, 0, id="p1", text="$aaa $AAA and $bbb"),
        make_post_line(1, 0, id="p1", text="$aaa $AAA and $bbb"),
        make_post_line(2, 10, id="p2", text="$AAA!", created_at="2025-03-01T07:00:00Z"),
        make_post_line(3, 20, id="p2", text="$CCC"),
        make_post_line(4, 30, " \t"),
        make_post_line(5, 40, id=7, text="$AAA"),
        make_post_line(
            6, 60, id="p3", text="$AAA $1x", created_at="2025-03-01T09:00:00Z"
        ),
        make_post_line(7, 70, id="p4", text="$aaa"),
        make_post_line(8, 25 * 60, id="p5", text="$AAA"),
    ],
    "calendar_snapshots": [
        make_snapshot(
            1,
            0,
            body=[
                make_event(1, date="2025-03-09"),
                make_event(2, None, " bbb", "soon"),
            ],
        ),
        make_snapshot(
            2,
            1,
            body=[make_event(1, date="2025-03-01T11:00:00+01:00", coins=THREE_COINS)],
        ),
        make_snapshot(
            3,
            2,
            body=[
                make_event(3, "Past", "CCC", "2025-02-01"),
                make_event(4, date=None, coins=[]),
            ],
        ),
    ],
    "news_snapshots": [
        make_snapshot(
            1, 0, articles=[make_article(1, "es", ["BBB"], "negative", hours=-1)]
        ),
        make_snapshot(
            2, 1, articles=[make_article(1, "en", ["AAA", "aaa"], "positive", hours=-1)]
        ),
        make_snapshot(
            3, 2, articles=[make_article(2, "EN", [" aaa"], "negative", hours=1)]
        ),
        make_snapshot(4, 3, articles=[make_article(3, "es", ["BBB"], None, days=-7)]),
        make_snapshot(
            5, 4, articles=[make_article(4, "en", ["AAA"], "negative", days=6)]
        ),
        make_snapshot(6, 5, articles=[make_article(5, "en", ["AAA"], "neutral")]),
    ],
}
COINS_EXPECTED = {
    "coin_activity_daily": (
        "symbol string, day date, events bigint, articles bigint, posts bigint",
        [
            ("AAA", DAY, 1, 2, 4),
            ("AAA", NEXT_DAY, 0, 0, 1),
            ("AAA", date(2025, 3, 7), 0, 1, 0),
            ("BBB", DAY, 1, 0, 1),
            ("BBB", date(2025, 2, 22), 0, 1, 0),
            ("CCC", date(2025, 2, 1), 1, 0, 0),
        ],
    ),
    "trending_coins": (
        "hour_start timestamp, position int, symbol string, mentions bigint, "
        "prior_mentions bigint, score double",
        [(at(0), 1, "AAA", 2, 0, 2.0), (at(60), 1, "AAA", 2, 2, 48 / 26)],
    ),
    "event_buzz": (
        "event_id bigint, symbol string, event_time timestamp, posts_before bigint, "
        "posts_after bigint",
        [(1, "AAA", at(60), 2, 2), (3, "CCC", at(days=-28, hours=-9), 0, 0)],
    ),
    "post_latest_news": (
        "post_id string, symbol string, received_at timestamp, article_id bigint, sentiment string",
        [
            ("p1", "AAA", at(0), 1, "positive"),
            ("p1", "BBB", at(0), None, None),
            ("p2", "AAA", at(10), 1, "positive"),
            ("p3", "AAA", at(60), 2, "negative"),
            ("p4", "AAA", at(70), 2, "negative"),
            ("p5", "AAA", at(hours=25), 2, "negative"),
        ],
    ),
    "coin_sentiment_trend": (
        "symbol string, day date, articles bigint, positive bigint, neutral bigint, "
        "negative bigint, score_7d double",
        [
            ("AAA", DAY, 2, 1, 0, 1, 0.0),
            ("AAA", date(2025, 3, 7), 1, 0, 0, 1, -1 / 3),
            ("BBB", date(2025, 2, 22), 1, 0, 0, 0, None),
        ],
    ),
    "post_stream_health": (
        "stream_id bigint, hour_start timestamp, lines bigint, blank bigint, broken bigint, "
        "new_posts bigint, repeats bigint, late_posts bigint",
        [
            (1, at(0), 5, 1, 1, 2, 1, 1),
            (1, at(60), 2, 0, 0, 2, 0, 0),
            (1, at(hours=25), 1, 0, 0, 1, 0, 0),
        ],
    ),
    "upcoming_events_by_coin": (
        "symbol string, position int, event_id bigint, event_time timestamp, title_en string",
        [("AAA", 1, 1, at(60), "Launch"), ("BBB", 1, 1, at(60), "Launch")],
    ),
    "summary_quality_report": (
        "feed_id bigint, events bigint, no_date bigint, bad_date bigint, no_title bigint, "
        "no_symbol bigint, empty_summary bigint, several_coins bigint",
        [(1, 4, 1, 1, 1, 1, 2, 1)],
    ),
    "latest_news_by_language": (
        "lang string, position int, article_id bigint, published_on bigint, title string",
        [
            ("EN", 1, 4, int(at(days=6).timestamp()), "Title 4"),
            ("EN", 2, 2, int(at(hours=1).timestamp()), "Title 2"),
            ("EN", 3, 1, int(at(hours=-1).timestamp()), "Title 1"),
            ("ES", 1, 3, int(at(days=-7).timestamp()), "Title 3"),
        ],
    ),
}

FIRST_PAGE = {"page": 1, "body": [make_event(1, source="a")]}
RELINKED_PAGE = {"body": [make_event(1, source="b")], "page": 1}
FIRST_SNAPSHOT = make_snapshot(
    1, 0, body=[make_event(1, "Old"), None, make_event(2, coins=[None, *THREE_COINS])]
)
# Within the message length limit as raw text, but over it after HTML escaping.
AMPERSANDS = "&" * 800
EVENT_TIME = at(days=4, hours=-9)
EVENT_DATE = ("2025-03-05", EVENT_TIME)
REPEAT_TABLES = {
    "feed_responses": [
        make_response(1, FIRST_PAGE, 0, elapsed_ms=10),
        make_response(2, RELINKED_PAGE, 0.005, feed_id=2, elapsed_ms=20),
        make_response(2, RELINKED_PAGE, 0.005, feed_id=2, elapsed_ms=20),
        make_response(3, FIRST_PAGE, 0.01, http_status=500, elapsed_ms=30),
        make_response(
            4, {"page": 1, "body": [make_event(1, source="a"), make_event(2)]}, 1
        ),
        make_response(5, FIRST_PAGE, 60, elapsed_ms=40),
    ],
    "calendar_snapshots": [
        FIRST_SNAPSHOT,
        FIRST_SNAPSHOT,
        make_snapshot(
            2,
            1,
            body=[
                make_event(1, "New"),
                make_event(3, AMPERSANDS),
                make_event(4, date="soon"),
            ],
        ),
        make_snapshot(3, 2, body=[make_event(5, "Fork"), make_event(6, "Fork")]),
        make_snapshot(4, 30, body=[]) | {"processed_time": at(70)},
    ],
    "news_snapshots": [
        make_snapshot(
            1,
            0,
            articles=[
                dict(id=1, url="site/a?from=feed", title="Other words", publisher="P"),
                dict(id=2, url="site/a#top", title=" Big  news", publisher="P"),
                dict(id=3, url="site/c", title="big news", publisher="Q"),
                dict(id=4, url="site/A", title=""),
                dict(id=5, url="site/a", title=""),
            ],
        ),
        make_snapshot(
            2, 1, articles=[dict(id=5, url="?from=feed", title="", publisher="P")]
        ),
    ],
    "post_lines": [
        make_post_line(1, 0, id="a", text="#Btc #btc $btc", author_id="x"),
        make_post_line(2, 1, id="a", text="#resent $BTC", author_id="y"),
        make_post_line(3, 2, id="b", text="#BTC #1 #up_2 $1", author_id="x"),
        make_post_line(4, 6 * 24 * 60, id="c", text="$BTC", author_id="z"),
        make_post_line(5, 7 * 24 * 60, id="d", text="$Btc", author_id="z"),
    ],
}

REPEATS_EXPECTED = {
    "dedup_without_nested_source": (
        "endpoint string, hour_path string, first_response_id bigint, copies bigint, "
        "variants bigint",
        [
            ("events", "2025/03/01/09", 1, 2, 2),
            ("events", "2025/03/01/09", 4, 1, 1),
            ("events", "2025/03/01/10", 5, 1, 1),
        ],
    ),
    "object_key_collisions": (
        "object_key string, responses bigint, feeds bigint, surviving_response_id bigint, "
        "lost_payloads bigint",
        [
            (
                "raw_data/calendar/events/2025/03/01/09/data_20250301090000.json",
                2,
                2,
                2,
                1,
            )
        ],
    ),
    "approx_fetch_latency": (
        "api_name string, hour_start timestamp, responses bigint, p50_ms int, p95_ms int, "
        "p99_ms int",
        [("calendar", at(0), 3, 20, 30, 30), ("calendar", at(60), 1, 40, 40, 40)],
    ),
    "poll_yield_by_feed": (
        "feed_id bigint, polls bigint, fruitful_polls bigint, items bigint, fruitful_share double",
        [(1, 4, 2, 2, 0.5), (2, 1, 1, 1, 1.0)],
    ),
    "curation_lag_hourly": (
        "api_name string, hour_path string, snapshots bigint, shortest_wait_seconds double, "
        "longest_wait_seconds double, past_lookback bigint",
        [
            ("calendar", "2025/03/01/09", 4, 120.0, 2400.0, 1),
            ("news", "2025/03/01/09", 2, 120.0, 120.0, 0),
        ],
    ),
    "unnest_calendar_events": (
        "snapshot_id bigint, processed_time timestamp, position int, event_id bigint, "
        "date_event string, event_time timestamp, title_en string, symbol string",
        [
            (1, at(2), 0, 1, *EVENT_DATE, "Old", "AAA"),
            (1, at(2), 1, None, None, None, None, None),
            (1, at(2), 2, 2, *EVENT_DATE, "Launch", None),
            (2, at(3), 0, 1, *EVENT_DATE, "New", "AAA"),
            (2, at(3), 1, 3, *EVENT_DATE, AMPERSANDS, "AAA"),
            (2, at(3), 2, 4, "soon", None, "Launch", "AAA"),
            (3, at(4), 0, 5, *EVENT_DATE, "Fork", "AAA"),
            (3, at(4), 1, 6, *EVENT_DATE, "Fork", "AAA"),
        ],
    ),
    "daily_event_digest": (
        "event_day date, message_no int, line_count int, kind string, text string",
        [
            (EVENT_TIME.date(), 1, 1, "document", f"{AMPERSANDS} (AAA)"),
            (EVENT_TIME.date(), 2, 2, "inline", "Fork (AAA)\nNew (AAA)"),
        ],
    ),
    "link_syndicated_articles": (
        "article_id bigint, story_id bigint, story_articles bigint, story_publishers bigint",
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0), (5, 5, 1, 1)],
    ),
    "approx_top_hashtags": (
        "day date, tag string, uses bigint",
        [(DAY, "btc", 2), (DAY, "up_2", 1)],
    ),
    "approx_coin_reach": (
        "symbol string, day date, authors bigint, authors_7d bigint",
        [
            ("BTC", DAY, 2, 2),
            ("BTC", at(days=6).date(), 1, 3),
            ("BTC", at(days=7).date(), 1, 1),
        ],
    ),
}

CASES = [
    (TABLES, EXPECTED),
    (COIN_TABLES, COINS_EXPECTED),
    (REPEAT_TABLES, REPEATS_EXPECTED),
]
ALL_EXPECTED = EXPECTED | COINS_EXPECTED | REPEATS_EXPECTED


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    data_dirs = {}
    for tables, expected in CASES:
        data_dir = write_tables(tmp_path_factory.mktemp("by-hand"), tables)
        data_dirs |= dict.fromkeys(expected, data_dir)

    def run_report(name: str) -> tuple[str, list[tuple]]:
        report_df = named_queries()[name](spark, data_dirs[name])
        rows = [tuple(row.values()) for row in report_df.toArrow().to_pylist()]
        return ", ".join(" ".join(column) for column in report_df.dtypes), rows

    return run_in_parallel({name: partial(run_report, name) for name in ALL_EXPECTED})


@pytest.mark.parametrize("name", ALL_EXPECTED)
def test_report_matches_expected_schema_and_rows(results, name):
    (schema, rows), (expected_schema, expected_rows) = (
        results[name].result(),
        ALL_EXPECTED[name],
    )
    assert schema == expected_schema
    assert_same_rows(rows, expected_rows)


def test_author_pagerank_after_one_iteration(spark):
    # Synthetic replies: a to b (twice) and c, c to b, and b only to itself and an unknown post.
    post_specs = ["1b", "2c", "3a1", "4a1", "5a2", "6c1", "7b1", "8b0"]
    posts = (
        dict(zip(("id", "author_id", "reply_to"), spec), text="made up")
        for spec in post_specs
    )
    rows = [(n, 1, at(n), json.dumps({"data": data})) for n, data in enumerate(posts)]
    ranks_df = compute_author_pagerank(
        spark.createDataFrame(rows, schemas.TABLES["post_lines"]), 1
    )
    # Each author starts with rank 1/3. b is a dangling node, so its rank is split among all three.
    base_rank = 0.15 / 3 + 0.85 / 9
    assert sorted(map(tuple, ranks_df.collect())) == [
        ("a", 0, pytest.approx(base_rank)),
        ("b", 2, pytest.approx(base_rank + 0.85 * (1 / 6 + 1 / 3))),
        ("c", 1, pytest.approx(base_rank + 0.85 / 6)),
    ]
