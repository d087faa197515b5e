"""Tests for the output and idempotency of the polling, landing, curation and publishing jobs."""

from __future__ import annotations

import json
from datetime import timedelta
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
import requests
from pyspark import TaskContext
from pyspark.sql import functions as F

from feedflow.analytics import coins
from feedflow.jobs import catalog, compact, curate, publish
from feedflow.jobs.calendar_chain import run_calendar_pipeline, publish_undeclared
from feedflow.jobs.ingest import ingest, poll
from feedflow.plans.news import publish_story_summaries
from feedflow.sinks.topics import FolderTopic, KafkaTopic, open_topic
from feedflow.sources.archive import read_payload_objects, write_payload_objects
from feedflow.sources.envelopes import CALENDAR, Feed
from feedflow.sources.http import (
    TransportResponse,
    HttpTransport,
    fetch,
    build_standard_requests,
)
from feedflow.sources.lake import read_processed_events, summarize_lake
from feedflow.sources.landing import RAW, read_landing
from feedflow.sources.posts import read_post_files
from feedflow.storage.listing import list_files
from feedflow.streaming.feeds import publish_new_summaries
from tests import odd_tables
from tests.build import make_arrow_table, at, make_event, frame, make_response
from tests.compare import assert_same_rows, collect_rows
from tests.crashes import crash_once, crashes_possible, run_with_crash_recovery
from tests.inbox import StreamInputs
from tests.runs import write_tables


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return f"{tmp_path}/landing", f"{tmp_path}/processed"


def responses(spark, *rows):
    return frame(spark, "feed_responses", rows)


def load_edge_case_table(spark, name: str):
    return frame(spark, name, odd_tables.TABLES[name])


def test_poll_records_failures_and_lands_successful_responses(spark, tmp_path):
    def transport(request: dict) -> TransportResponse:
        if request["feed_id"] == 2:
            raise TimeoutError("no answer in time")
        return TransportResponse(200, json.dumps({"asked": request["request_url"]}))

    poll(load_edge_case_table(spark, "feed_requests"), transport, str(tmp_path))
    stored = {row.feed_id: row for row in read_landing(spark, str(tmp_path)).collect()}
    assert json.loads(stored[1].payload) == {
        "asked": "https://c.example/?a=1&q=a+b%2A~%C3%A9%26&="
    }
    assert (stored[2].zone, stored[2].error_text) == (
        "rejected",
        "TimeoutError: no answer in time",
    )
    assert stored[9].outcome == "landed"


def test_standard_requests_fetch_first_page(spark):
    urls = {"calendar": "https://c.example", "news": "https://n.example"}
    responses_df = fetch(
        build_standard_requests(spark, urls),
        lambda request: TransportResponse(200, "{}"),
    )
    assert {row.endpoint: row.request_url for row in responses_df.collect()} == {
        "events": "https://c.example?page=1&max=16",
        "articles/list": "https://n.example?lang=EN&limit=10",
    }


def test_http_transport_injects_secrets_and_redacts_them_from_errors(monkeypatch):
    # Dummy API key, not a real credential.
    monkeypatch.setenv("CALENDAR_KEY", "not-a-real-key")
    transport = HttpTransport({"calendar": {"x-api-key": "CALENDAR_KEY"}})
    headers = [
        {"name": "Accept", "value": "application/json"},
        None,
        {"name": "x", "value": None},
    ]
    request = {
        "api_name": "calendar",
        "request_url": "https://c.example",
        "headers": headers,
    }
    with mock.patch.object(requests, "get") as mock_get:
        mock_get.return_value = mock.Mock(status_code=200, content='"é"'.encode())
        assert transport(request) == TransportResponse(200, '"é"')
        sent_headers = mock_get.call_args.kwargs["headers"]
        assert sent_headers == {
            "Accept": "application/json",
            "x-api-key": "not-a-real-key",
        }
        mock_get.side_effect = requests.exceptions.InvalidHeader(
            "bad value: not-a-real-key"
        )
        with pytest.raises(ConnectionError, match="^InvalidHeader$"):
            transport(request)


def test_ingest_is_idempotent_and_stores_payloads_verbatim_as_json_lines(
    spark, tmp_path
):
    rows = odd_tables.TABLES["feed_responses"]
    ingest(responses(spark, *rows[:9]), str(tmp_path))
    for _ in range(2):
        ingest(responses(spark, *rows), str(tmp_path))
    columns = ["response_id", "api_name", "endpoint", "fetched_at", "payload"]
    assert_same_rows(
        collect_rows(read_landing(spark, str(tmp_path)).select(*columns)),
        [{name: row[name] for name in columns} for row in rows[1:]],
    )
    hour_dir = (
        tmp_path
        / "zone=raw/api_name=calendar/endpoint=events/year=2025/month=03/day=01/hour=09"
    )
    lines = [
        json.loads(line) for path in hour_dir.glob("*.json") for line in path.open()
    ]
    assert {line["response_id"] for line in lines} == {
        1,
        2,
        3,
        6,
        7,
        8,
        9,
        10,
        11,
        16,
        17,
    }


def test_staged_files_from_crashed_ingest_are_not_committed(spark, tmp_path):
    partition_path = (
        "zone=raw/api_name=calendar/endpoint=events/year=2025/month=03/day=01/hour=09"
    )
    staging_dir = (
        tmp_path / "_temporary/0/task_202503010900_0001_m_000000" / partition_path
    )
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-00000.json").write_text('{"response_id":1,"payload":"{}"}\n')
    ingest(responses(spark, make_response(1, {})), str(tmp_path))
    assert read_landing(spark, str(tmp_path)).count() == 1


def test_ingests_raw_payload_archive(spark, tmp_path):
    hour_dir = tmp_path / "my archive/raw_data/news/articles/list/2025/03/01/09"
    hour_dir.mkdir(parents=True)
    (hour_dir / "data_20250301090507.json").write_text('{\n"articles": []}')
    (hour_dir / "notes.txt").write_text("no payload")
    ingest(read_payload_objects(spark, f"{tmp_path}/my archive"), f"{tmp_path}/landing")
    [rejected] = read_landing(spark, f"{tmp_path}/landing", "rejected").collect()
    assert (rejected.outcome, rejected.payload) == ("not_json", "no payload")
    [row] = read_landing(spark, f"{tmp_path}/landing", RAW).collect()
    assert (
        row.object_key
        == "raw_data/news/articles/list/2025/03/01/09/data_20250301090507.json"
    )
    assert row.payload == '{\n"articles": []}'


def test_curation_rewrites_only_changed_partitions(spark, folders):
    landing, processed = folders
    assert curate.curate(spark, CALENDAR, landing, processed).read().isEmpty()
    page = {"body": [make_event(1)]}
    ingest(
        responses(
            spark,
            make_response(5, page),
            make_response(6, page, 60),
            make_response(7, []),
        ),
        landing,
    )
    initial_files = (
        curate.curate(spark, CALENDAR, landing, processed, clock=at(100))
        .read()
        .inputFiles()
    )
    assert set(
        curate.curate(spark, CALENDAR, landing, processed).read().inputFiles()
    ) == set(initial_files)

    ingest(
        responses(spark, make_response(2, {**page, "source": "another server"}, 1)),
        landing,
    )
    table = curate.curate(spark, CALENDAR, landing, processed, clock=at(200))
    stored = collect_rows(
        table.read().select("first_response_id", "copies", "processed_time")
    )
    assert_same_rows(
        [tuple(row.values()) for row in stored], [(2, 2, at(200)), (6, 1, at(100))]
    )
    quarantined_df = curate.quarantine_table(spark, processed, CALENDAR).read()
    assert [(row.reason, row.payload) for row in quarantined_df.collect()] == [
        ("not_object", "[]")
    ]


def test_scheduled_run_reads_only_lookback_partition(spark, folders, tmp_path):
    landing, processed = folders
    ingest(
        responses(
            spark, make_response(1, {"page": 1}), make_response(2, {"page": 2}, 60)
        ),
        landing,
    )
    written_df = curate.curate_lookback(
        spark, CALENDAR, landing, processed, at(61, seconds=59)
    )
    assert [row.page for row in written_df.collect()] == [1]
    assert [path.name for path in tmp_path.glob("processed/**/hour=*")] == ["hour=09"]
    [input_file] = read_landing(
        spark, landing, hour_paths=["2025/03/01/09"]
    ).inputFiles()
    assert "hour=09" in input_file
    assert curate.curate_lookback(
        spark, CALENDAR, landing, processed, at(days=9)
    ).isEmpty()


def test_corrupt_raw_line_is_quarantined(spark, folders, tmp_path):
    landing, processed = folders
    ingest(responses(spark, make_response(1, {"page": 1})), landing)
    # Simulate a truncated JSON line.
    next(tmp_path.glob("landing/**/hour=09")).joinpath("cut.json").write_text(
        '{"response_id":2,"pa'
    )
    assert [
        row.page for row in curate.curate(spark, CALENDAR, *folders).read().collect()
    ] == [1]
    [row] = curate.quarantine_table(spark, processed, CALENDAR).read().collect()
    assert (row.reason, row.payload) == ("invalid_json", '{"response_id":2,"pa')


def test_undeclared_feed_tolerates_schema_drift(spark, folders):
    landing, processed = folders
    payloads = [
        {"price": 1, "tags": []},
        {"price": "1.5", "tags": [{"a": None}], "VOID": {}},
    ]
    for hour, payload in enumerate(payloads):
        polls = [
            make_response(2 * hour + n, payload, 60 * hour, api_name="prices")
            for n in range(2)
        ]
        ingest(responses(spark, *polls), landing)
        table = curate.curate(spark, Feed("prices"), landing, processed)
    stored = (
        table.read()
        .orderBy("hour_path")
        .select("copies", F.to_json("document"))
        .collect()
    )
    assert [(copies, json.loads(text)) for copies, text in stored] == [
        (2, p) for p in payloads
    ]
    inferred_type = curate.with_inferred_types(table.read()).schema["document"].dataType
    expected = "struct<VOID:struct<>,price:variant,tags:array<struct<a:string>>>"
    assert inferred_type.simpleString() == expected


def test_quarantine_is_idempotent(spark, tmp_path):
    responses_df = load_edge_case_table(spark, "feed_responses")
    counts = [
        curate.quarantine_responses(responses_df, str(tmp_path)).read().count()
        for _ in range(2)
    ]
    assert counts == [11, 11]


def test_compaction_is_atomic_and_idempotent_and_preserves_summaries(spark, tmp_path):
    snapshots_df = load_edge_case_table(spark, "calendar_snapshots")
    table = compact.snapshot_table(spark, str(tmp_path))
    compact.append_snapshots(snapshots_df, table)
    with crashes_possible():
        assert crash_once(str(tmp_path), lambda: compact.compact_snapshots(table))
    assert table.read().count() == 8
    compact.compact_snapshots(table)
    compacted_rows = collect_rows(table.read())
    compact.compact_snapshots(table)
    assert_same_rows(collect_rows(table.read()), compacted_rows)
    assert sorted(row["stored_rows"] for row in compacted_rows) == [1, 1, 1, 1, 4]
    assert_same_rows(
        *(
            publish.build_event_messages(df).collect()
            for df in (table.read(), snapshots_df)
        )
    )


def test_reads_plain_parquet_lake_regardless_of_feed_order(spark, tmp_path):
    root = tmp_path / "a lake"
    for feed, name in ("a_news/articles/list", "news"), ("calendar/events", "calendar"):
        hour_dir = root / feed / "2025/03/01/09"
        hour_dir.mkdir(parents=True)
        rows = odd_tables.TABLES[f"{name}_snapshots"]
        pq.write_table(
            make_arrow_table(f"{name}_snapshots", rows), hour_dir / "part.parquet"
        )
    summary_df = summarize_lake(spark, str(root)).select(
        "api_name", "hour_path", "stored_rows", "items"
    )
    assert_same_rows(
        summary_df.collect(),
        [("a_news", "2025/03/01/09", 4, 16), ("calendar", "2025/03/01/09", 8, 45)],
    )
    messages_df = publish.build_event_messages(read_processed_events(spark, str(root)))
    assert_same_rows(
        messages_df.collect(),
        publish.build_event_messages(
            load_edge_case_table(spark, "calendar_snapshots")
        ).collect(),
    )


def test_publish_appends_keyless_records_with_unique_offsets(spark, tmp_path):
    topic = open_topic(spark, "processed-data", str(tmp_path))
    messages_df = frame(spark, "value string", zip("abcdefgh")).repartition(3)
    topic.publish(messages_df)
    topic.publish(messages_df.limit(0))
    topic.publish(messages_df)
    records = topic.read().collect()
    assert (
        len({(record.partition, record.offset) for record in records})
        == len(records)
        == 16
    )
    assert {(record.key, record.topic) for record in records} == {
        (None, "processed-data")
    }
    assert open_topic(spark, "t", str(tmp_path), "broker:9092") == KafkaTopic(
        "t", "broker:9092"
    )


def test_calendar_pipeline_recovers_from_crash_at_every_stage(spark, tmp_path):
    responses_df = load_edge_case_table(spark, "feed_responses")
    expected = collect_rows(
        run_calendar_pipeline(responses_df, f"{tmp_path}/calm").read()
    )
    crash_dir = f"{tmp_path}/rough"
    with crashes_possible():
        assert (
            run_with_crash_recovery(
                crash_dir, lambda: run_calendar_pipeline(responses_df, crash_dir)
            )
            == 6
        )
    assert_same_rows(
        collect_rows(run_calendar_pipeline(responses_df, crash_dir).read()), expected
    )
    assert FolderTopic(
        spark, "processed-data", f"{crash_dir}/topics"
    ).read().count() == len(expected)


def test_catalog_merge_is_idempotent(spark, tmp_path):
    events = catalog.event_catalog(spark, f"{tmp_path}/events")
    events.replace(
        catalog.get_latest_events(load_edge_case_table(spark, "calendar_snapshots"))
    )
    articles = catalog.article_catalog(spark, f"{tmp_path}/articles")
    articles.replace(
        catalog.get_latest_articles(load_edge_case_table(spark, "news_snapshots"))
    )
    for table, merge in (events, catalog.merge_events), (
        articles,
        catalog.merge_articles,
    ):
        assert not merge(table, load_edge_case_table(spark, "feed_responses")).isEmpty()
        merged = collect_rows(table.read())
        assert merge(table, load_edge_case_table(spark, "feed_responses")).isEmpty()
        assert_same_rows(collect_rows(table.read()), merged)
    article = {row["article_id"]: row for row in merged}[1]
    assert (article["title"], article["first_seen"]) == (
        "Edited",
        at() - timedelta(hours=1),
    )


def test_forward_posts_quarantines_malformed_lines_but_not_blank_lines(spark, tmp_path):
    topic = FolderTopic(spark, "x-stream-data", str(tmp_path))
    publish.forward_posts(
        load_edge_case_table(spark, "post_lines"), topic, f"{tmp_path}/aside"
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/aside")
    assert sorted(row.line_id for row in quarantined_df.collect()) == [
        10,
        11,
        14,
        15,
        16,
    ]


def test_fetch_uses_multiple_tasks_and_sends_each_request_once(spark):
    def transport(request: dict) -> TransportResponse:
        return TransportResponse(200, str(TaskContext.get().partitionId()))

    request_rows = [
        dict(feed_id=n, api_name="news", url="https://n.example") for n in range(40)
    ]
    response_rows = fetch(
        frame(spark, "feed_requests", request_rows).coalesce(1), transport
    ).collect()
    assert sorted(row.feed_id for row in response_rows) == list(range(40))
    assert len({row.payload for row in response_rows}) > 1


def test_each_scheduled_run_appends_and_returns_only_new_rows(spark, folders):
    landing, processed = folders
    ingest(responses(spark, make_response(1, {"page": 1})), landing)
    for run_time in (at(10), at(12)):
        written_df = curate.curate_lookback(
            spark, CALENDAR, landing, processed, run_time
        )
        assert [row["processed_time"] for row in collect_rows(written_df)] == [run_time]
    assert curate.processed_table(spark, processed, CALENDAR).read().count() == 2


def test_uncommitted_curation_output_is_not_published(spark, folders):
    landing, processed = folders

    def count_summaries() -> int:
        return publish.build_event_messages(
            read_processed_events(spark, processed)
        ).count()

    for run_number in (1, 2):
        page = {"body": [make_event(run_number, title=f"Title {run_number}")]}
        ingest(responses(spark, make_response(run_number, page)), landing)
        with crashes_possible():
            job = partial(curate.curate, spark, CALENDAR, landing, processed)
            assert crash_once(processed, job) == (run_number == 1)
        assert count_summaries() == (0 if run_number == 1 else 2)


def test_lake_summary_excludes_superseded_rows_after_compaction(spark, tmp_path):
    rows = [(n, 1, at(n), at(30), 1, [make_event(1)]) for n in range(3)]
    table = compact.snapshot_table(spark, f"{tmp_path}/calendar")
    compact.append_snapshots(frame(spark, "calendar_snapshots", rows), table)
    compact.compact_snapshots(table)
    assert [
        row.stored_rows for row in summarize_lake(spark, str(tmp_path)).collect()
    ] == [1]


def test_calendar_with_any_api_name_is_curated_and_published(spark, tmp_path):
    api_names = ["price feed", "a/b:c=d", "é[1]*", "news"]
    polls = [
        make_response(
            2 * n + server,
            {"body": [make_event(1, name), 7], "source": server},
            api_name=name,
        )
        for n, name in enumerate(api_names)
        for server in (0, 1)
    ]
    topic = FolderTopic(spark, "summaries", f"{tmp_path}/topics")
    publish_undeclared(responses(spark, *polls), str(tmp_path), topic)
    stored_df = curate.undeclared_table(spark, f"{tmp_path}/processed").read()
    assert sorted(row.api_name for row in stored_df.collect()) == sorted(
        [*api_names, "news"]
    )
    summaries = [json.loads(row.value)["summary"] for row in topic.texts().collect()]
    assert sorted(summaries) == sorted(
        ["", *(f"2025-03-05 — {name} (AAA)" for name in api_names)]
    )


def test_backfill_reads_only_requested_hours_and_quarantines_invalid_files(
    spark, tmp_path
):
    polls = [
        make_response(1, {"page": 1}),
        make_response(2, {"page": 2}, 60),
        make_response(3, [], 61),
    ]
    write_payload_objects(responses(spark, *polls), str(tmp_path))
    hour = "2025/03/01/10"
    processed = f"{tmp_path}/processed"
    listed_files = list_files(spark, str(tmp_path), hour).collect()
    assert len(listed_files) == 2 and all(hour in row.folder for row in listed_files)
    for first_hour, last_hour in [(hour, hour), ("2030/01/01/00", "2030/01/01/05")]:
        curate.backfill(spark, str(tmp_path), processed, first_hour, last_hour)
    [stored] = curate.undeclared_table(spark, processed).read().collect()
    assert stored.hour_path == hour
    [quarantined] = (
        curate.undeclared_quarantine_table(spark, processed).read().collect()
    )
    assert (quarantined.reason, quarantined.payload) == ("not_object", "[]")


def test_valid_json_exceeding_parser_limits_is_ingested_and_curated(spark, folders):
    landing, processed = folders
    payloads = [f'{{"page": {"7" * 1001}}}', f'{{"a": {"[" * 1500}{"]" * 1500}}}']
    truncated = make_response(9, payloads[1][:-2])
    ingest(
        responses(
            spark,
            truncated,
            *(make_response(n, text) for n, text in enumerate(payloads)),
        ),
        landing,
    )
    assert {row.payload for row in read_landing(spark, landing, RAW).collect()} == set(
        payloads
    )
    stored = curate.curate(spark, CALENDAR, landing, processed).read().collect()
    assert [row.first_response_id for row in stored] == [1]
    quarantined = curate.quarantine_table(spark, processed, CALENDAR).read().collect()
    assert [(row.first_response_id, row.reason) for row in quarantined] == [
        (0, "wrong_shape")
    ]


def test_duplicate_lines_in_capture_file_get_distinct_ids(spark, tmp_path):
    (tmp_path / "capture.txt").write_bytes(b"post\r\n\npost\nlast\n")
    lines = read_post_files(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.raw_line for row in lines] == ["post", "", "post", "last"]
    assert len({row.line_id for row in lines}) == 4


def test_story_summary_uses_earliest_article(spark, tmp_path):
    published_by_id = {1: 86_400, 2: 0, 0: None}
    articles = [
        dict(id=n, title="Same", published_on=ts) for n, ts in published_by_id.items()
    ]
    snapshot = dict(
        snapshot_id=1, fetched_at=at(), processed_time=at(), articles=articles
    )
    data_dir = write_tables(tmp_path, {"news_snapshots": [snapshot]})
    [row] = publish_story_summaries(spark, data_dir).collect()
    assert json.loads(row.value)["summary"] == "1970-01-01 — Same"


def test_streaming_publish_does_not_read_previous_batches(spark, tmp_path):
    inputs = StreamInputs(spark, tmp_path)
    topic = FolderTopic(spark, "summaries", f"{tmp_path}/topics")
    log = publish.PublishedLog(spark, f"{tmp_path}/log")
    for batch_id in range(3):
        page = {
            "body": [make_event(n, title=f"Title {n}") for n in range(batch_id + 1)]
        }
        inputs.add("feed_responses", [make_response(batch_id, page)])
        publish_new_summaries(
            inputs.stream("feed_responses"), log, topic
        ).awaitTermination()
        assert topic.read().count() == batch_id + 1
        # Corrupt the log files of earlier batches so that any attempt to read them fails.
        for path in tmp_path.glob("log/known/*/*.parquet"):
            path.write_bytes(b"damaged")


def test_deduplication_keeps_envelopes_that_differ_beyond_double_precision(
    spark, tmp_path
):
    long_decimal = "0." + "1" * 40
    values = [
        "1e999",
        "2e999",
        '"Infinity"',
        '"1e999"',
        f"{long_decimal}2",
        f"{long_decimal}3",
        "1e-999",
        "0e0",
    ]
    payloads = [f'{{"a":[true,-1.5,{value}],"b":"\\"1e999"}}' for value in values]
    equivalent_payload = '{"source": 7e999, "b": "\\"1e999", "a": [true, -1.5, 1e999]}'
    rows = [
        make_response(response_id, text)
        for response_id, text in enumerate([*payloads, equivalent_payload])
    ]
    ingest(frame(spark, "feed_responses", rows), f"{tmp_path}/landing")
    feed = Feed("calendar", ignored=("source",))
    stored_df = curate.curate(
        spark, feed, f"{tmp_path}/landing", f"{tmp_path}/processed"
    ).read()
    copies = dict(stored_df.select("first_response_id", "copies").collect())
    assert copies == {0: 2} | dict.fromkeys(range(1, len(values)), 1)


def test_sentiment_trend_includes_articles_on_any_representable_date(spark):
    epoch_seconds = [1_740_820_000_000, -(10**12), -1, 2**62, None]
    articles = [
        dict(id=n, symbols=["AAA"], published_on=ts)
        for n, ts in enumerate(epoch_seconds)
    ]
    snapshot = dict(
        snapshot_id=1, fetched_at=at(), processed_time=at(), articles=articles
    )
    trend_df = coins.compute_sentiment_trend(frame(spark, "news_snapshots", [snapshot]))
    days = [day for day, in trend_df.select(F.unix_date("day")).collect()]
    assert sorted(days) == sorted(ts // 86_400 for ts in epoch_seconds[:3])
