"""Valid JSON that exceeds Spark's parser limits is processed normally. All data is synthetic."""

from __future__ import annotations

import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from feedflow.functions.large_json import parse_with_schema
from feedflow.functions.strict_json import matches_schema, parse_strict
from feedflow.plans import named_queries
from feedflow.sources.envelopes import CALENDAR, parse_envelopes, with_document
from tests import odd_tables
from tests.build import at, make_event, frame, run_in_parallel, make_response
from tests.compare import collect_rows
from tests.runs import write_tables

LONG_NUMBER = "7" * 1001
DEEP_ARRAY = "[" * 1500 + "]" * 1500
# The maximum depth a variant supports, and a depth within the parser limit that overflows the stack.
NESTED_OBJECTS = ['{"a":' * depth + "1" + "}" * depth for depth in (498, 995)]
LONG_KEY = json.dumps({"k" * 50_001: 1})
EXTRA_VALUES = ["1", LONG_NUMBER, DEEP_ARRAY, *NESTED_OBJECTS, LONG_KEY]


def with_extra_field(document: dict, raw_value: str, field_name: str = "unused") -> str:
    return f'{{"{field_name}": {raw_value}, {json.dumps(document)[1:]}'


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    responses, lines = [], []
    for n, extra in enumerate(EXTRA_VALUES):
        page = with_extra_field(
            {"page": n, "body": [make_event(n, f"Title {n}")]}, extra
        )
        news = with_extra_field(
            {"source": "wire", "articles": [{"id": n}, {}, None]}, extra
        )
        responses += [
            make_response(n, page, n),
            make_response(10 + n, news, n, api_name="news"),
        ]
        responses.append(make_response(20 + n, f" {news}", 10 + n, api_name="news"))
        lines.append(
            (
                n,
                1,
                at(),
                with_extra_field({"data": {"id": str(n), "text": "é\n"}}, extra),
            )
        )
    invalid_payloads = [
        f'{{"page": {LONG_NUMBER}}}',
        DEEP_ARRAY,
        f'{{"a": {DEEP_ARRAY}',
        with_extra_field({"body": 1}, DEEP_ARRAY),
    ]
    responses += [
        make_response(30 + n, payload, 120 + n)
        for n, payload in enumerate(invalid_payloads)
    ]
    lines += [
        (8, 1, at(), lines[2][3][:-1]),
        (9, 1, at(), f'{{"data":{{"id":{LONG_NUMBER},"text":""}}}}'),
    ]
    tables = {"feed_responses": responses, "post_lines": lines}
    data_dir = write_tables(tmp_path_factory.mktemp("oversize"), tables)

    def collect_query(name: str) -> list[dict]:
        return collect_rows(named_queries()[name](spark, data_dir))

    query_names = [
        "curate_calendar_feed",
        "curate_news_feed",
        "quarantine_raw_payloads",
    ]
    query_names += [
        "publish_undeclared_calendars",
        "forward_posts_to_topic",
        "backfill_raw_archive",
    ]
    return run_in_parallel({name: partial(collect_query, name) for name in query_names})


def columns(results: dict, query_name: str, *column_names: str) -> list[tuple]:
    return sorted(
        tuple(row[name] for name in column_names)
        for row in results[query_name].result()
    )


def test_declared_feed_ignores_oversize_fields_outside_its_schema(results):
    curated_rows = columns(results, "curate_calendar_feed", "page", "body")
    assert [(page, body[0]["title"]["en"]) for page, body in curated_rows] == [
        (n, f"Title {n}") for n in range(len(EXTRA_VALUES))
    ]


def test_oversize_envelopes_are_deduplicated_and_stored(results):
    column_names = ("first_response_id", "copies", "source", "article_ids")
    expected = [(10 + n, 2, "wire", [n, None, None]) for n in range(len(EXTRA_VALUES))]
    assert columns(results, "curate_news_feed", *column_names) == expected
    archived_rows = columns(
        results, "backfill_raw_archive", "run_no", "api_name", "files"
    )
    assert archived_rows.count((1, "news", 2)) == len(EXTRA_VALUES)


def test_events_in_oversize_payloads_are_published(results):
    published_rows = columns(results, "publish_undeclared_calendars", "value")
    summaries = [json.loads(value)["summary"] for value, in published_rows]
    assert summaries == [
        f"2025-03-05 — Title {n} (AAA)" for n in range(len(EXTRA_VALUES))
    ]


def test_payloads_are_not_quarantined_for_size(results):
    assert columns(results, "quarantine_raw_payloads", "response_id", "reason") == [
        (30, "wrong_shape"),
        (31, "not_object"),
        (32, "invalid_json"),
        (33, "wrong_shape"),
    ]


def test_oversize_posts_are_forwarded(results):
    forwarded_rows = columns(results, "forward_posts_to_topic", "post_id", "value")
    assert forwarded_rows == [(str(n), "é\n") for n in range(len(EXTRA_VALUES))]


def test_document_key_equality_is_consistent_below_and_above_parser_limits(spark):
    def make_objects(*members: str) -> list[str]:
        return [f"{{{member}}}" for member in members]

    def make_duplicate_groups(pad: str) -> list[list[str]]:
        return [
            make_objects(
                f'"p":{pad},"a":2,"b":"é"', f'"b":"\\u00e9", "c":null,"a":2.0,"p":{pad}'
            ),
            make_objects(
                f'"p":{pad},"a":[1,2]', f'"a":0,"source":1,"p":{pad},"a":[1,2]'
            ),
            make_objects(f'"p":{pad},"a":1e2', f'"p":{pad},"a":10E+1'),
            *(
                make_objects(f'"p":{pad},"a":{a}')
                for a in ("[2,1]", "[]", "[null]", "1e999", "2e999")
            ),
        ]

    groups = [
        *make_duplicate_groups("1"),
        *make_duplicate_groups(DEEP_ARRAY),
        *make_duplicate_groups(LONG_NUMBER),
        make_objects(f'"p":{LONG_NUMBER}8,"a":[]'),
    ]
    dropped_members = [
        f'"source":{DEEP_ARRAY}',
        f'"p":{LONG_NUMBER}',
        f'"{"k" * 50_001}":null',
    ]
    groups[1] += make_objects(
        *(f'{member},"p":1,"a":[1,2]' for member in dropped_members)
    )
    rows = [
        (group_id, payload)
        for group_id, payloads in enumerate(groups)
        for payload in payloads
    ]
    parsed_df = with_document(
        frame(spark, "number int, payload string", rows), ["source"], F.lit(True)
    )
    document_json = F.coalesce(F.to_json("document"), "document_text")
    actual = parsed_df.select("number", F.hex("document_key"), document_json).collect()
    assert (
        len({row[:2] for row in actual})
        == len({row[1] for row in actual})
        == len(groups)
    )
    assert f'{{"a":[1,2],"p":{DEEP_ARRAY}}}' in {row[2] for row in actual}
    assert not any('"source"' in row[2] for row in actual)


def test_declared_string_field_can_exceed_parser_length_limit(spark):
    prefix, suffix = json.dumps({"body": [make_event(1, "TITLE")]}).split("TITLE")
    payload = F.concat(
        F.lit(prefix), F.repeat(F.col("letter"), 20_000_001), F.lit(suffix)
    )
    payload_df = (
        frame(spark, "letter string", [("x",)])
        .repartition(1)
        .select(payload.alias("payload"))
    )
    title = F.col("body")[0]["title"]["en"]
    assert (
        parse_envelopes(payload_df, CALENDAR).select(F.length(title)).first()[0]
        == 20_000_001
    )


def test_fallback_parser_matches_native_parser_on_normal_size_payloads(spark):
    responses_df = frame(spark, "feed_responses", odd_tables.TABLES["feed_responses"])
    objects_df = responses_df.where(F.col("payload").startswith("{"))
    parsed_df = objects_df.withColumn("document", parse_strict(F.col("payload")))
    is_schema_valid = F.when(
        F.col("document").isNotNull(), matches_schema("document", CALENDAR.schema)
    )
    native_cols = [
        is_schema_valid,
        F.when(is_schema_valid, F.col("document").cast(CALENDAR.schema)),
    ]
    fallback = parse_with_schema(F.col("payload").cast("binary"), CALENDAR.schema)
    rows = parsed_df.select(
        *native_cols, fallback["fits"], F.when(fallback["fits"], fallback["fields"])
    ).collect()
    assert [row[:2] for row in rows] == [row[2:] for row in rows]
    assert {row[0] for row in rows} == {True, False, None}
