"""Tests for date parsing, event summaries, URL encoding and chat message formatting."""

from __future__ import annotations

import html
from datetime import datetime, timedelta, timezone
from urllib.parse import quote_plus

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedflow.functions import chat, text, times
from feedflow.functions.http import form_encode
from feedflow.jobs.publish import build_event_messages
from feedflow.sources.topics import package_messages
from tests.build import at, evaluate, make_event, frame
from tests.test_strict_json import FEW_LARGE_EXAMPLES

TEXTS = st.lists(
    st.text(st.sampled_from("&<>\"' *~%7E+é🚀\n") | st.characters(codec="utf-8")),
    min_size=30,
)


def test_parses_only_valid_iso_dates(spark):
    midnight = datetime(2025, 3, 1, tzinfo=timezone.utc)
    cases = {
        "2025-03-01": midnight,
        "2025-03-01 00:00:01.5": midnight + timedelta(seconds=1.5),
        "2025-02-28T22:00:00-02:00": midnight,
        "2025-03-01T00:00:00.000000999Z": midnight,
    }
    invalid = [
        "2025-02-30",
        "2025",
        "2025-3-1",
        "10:30:00",
        " 2025-03-01",
        "2025-03-01\n",
        "now",
    ]
    invalid += [
        "2025-03-01T25:00:00Z",
        "2025-03-01T10:30",
        "2025-03-01T10:30:00 CET",
        "",
        None,
    ]
    actual = evaluate(spark, times.read_instant, [*cases, *invalid])
    assert actual == [*cases.values(), *[None] * len(invalid)]


def test_out_of_range_epoch_seconds_are_null(spark):
    assert evaluate(spark, times.epoch_instant, [2**62, -(2**62)], "bigint") == [
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("clock", "hour"),
    [
        ("2024-03-01T10:01:59", "2024/03/01/09"),
        ("2024-03-01T10:02:00", "2024/03/01/10"),
        ("2024-01-01T00:01:00", "2023/12/31/23"),
        ("2024-03-01T12:02:00+02:00", "2024/03/01/10"),
    ],
)
def test_lookback_selects_a_whole_utc_hour(clock, hour):
    assert (
        times.lookback_hour(datetime.fromisoformat(clock), timedelta(minutes=2)) == hour
    )


def test_builds_summaries_for_enveloped_and_flat_events(spark):
    day = "2024-03-01T00:00:00Z"
    cases = [
        (
            make_event(1, date=day),
            f'{{"timestamp":"{day}","summary":"2024-03-01 — Launch (AAA)"}}',
        ),
        (
            make_event(2, date=day, coins=[]),
            f'{{"timestamp":"{day}","summary":"2024-03-01"}}',
        ),
        (
            make_event(3, None, date=day),
            f'{{"timestamp":"{day}","summary":"2024-03-01"}}',
        ),
        (make_event(4, "Burn", date=None), '{"summary":"Burn (AAA)"}'),
        (
            make_event(5, 'é "v2"', date="soon"),
            '{"timestamp":"soon","summary":"é \\"v2\\" (AAA)"}',
        ),
        (
            make_event(6, "", date="2024-03-01T23:30:00-02:00"),
            '{"timestamp":"2024-03-01T23:30:00-02:00","summary":"2024-03-02 —  (AAA)"}',
        ),
        ({}, '{"summary":""}'),
    ]
    events = [case[0] for case in cases]
    expected = sorted({case[1] for case in cases})
    enveloped_df = frame(
        spark, "calendar_snapshots", [{"body": events}, {"body": []}, {}]
    )
    for df in (enveloped_df, frame(spark, "flat_events", events)):
        assert (
            sorted(row.value for row in build_event_messages(df).collect()) == expected
        )


def test_flat_events_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="title, coins"):
        build_event_messages(frame(spark, "date_event string", []))


def test_extracts_cashtags_and_hashtags(spark):
    sample = ["$btc's $BTC a$Eth2_x $5 $$sol $é #Go_2! #go_2 #1"]
    assert evaluate(spark, text.cashtags, sample) == [["BTC", "ETH2", "SOL"]]
    assert evaluate(spark, text.hashtags, sample) == [["go_2"]]


@FEW_LARGE_EXAMPLES
@given(texts=TEXTS)
def test_escaping_and_encoding_match_the_standard_library(spark, texts):
    actual = evaluate(
        spark, lambda value: F.array(chat.escape_html(value), form_encode(value)), texts
    )
    assert actual == [[html.escape(value), quote_plus(value)] for value in texts]


def test_inline_limit_counts_escaped_code_points(spark):
    inline = ["a" * 4000, "&" * 800, "😀" * 4000, ""]
    too_long = ["a" * 4001, "&" * 801, "'" * 667]
    texts_df = frame(spark, "text string", zip(inline + too_long))
    for row in package_messages(texts_df).collect():
        if row.text in inline:
            expected = ("inline", f"<pre>{html.escape(row.text)}</pre>", None, None)
        else:
            expected = ("document", None, "event.txt", row.text.encode())
        assert (row.kind, row.html, row.file_name, row.file_bytes) == expected


def test_object_key(spark):
    df = frame(
        spark,
        "api_name string, endpoint string, fetched_at timestamp",
        [("a", "b/c", at(5.1))],
    )
    [[key]] = df.select(times.object_key()).collect()
    assert key == "raw_data/a/b/c/2025/03/01/09/data_20250301090506.json"
