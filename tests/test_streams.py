"""Test that streams match batch results regardless of row order, batch boundaries and failures.

Each stream's input is shuffled and split into three overlapping batches, with a restart for each.
During the second batch, the stream crashes once before committing each table it writes. After the
third, the last checkpoint commit is deleted to force a replay. Tables compact their commits as
early as possible.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.times import hour_path
from feedflow.jobs import compact, curate, publish
from feedflow.jobs.ingest import ingest
from feedflow.jobs.subscribers import create_missing_files, read_files, subscriber_store
from feedflow.plans import sql
from feedflow.sinks.chat import make_recorded_sender
from feedflow.sinks.topics import FolderTopic, get_header
from feedflow.sources.envelopes import CALENDAR, NEWS
from feedflow.sources.http import TransportResponse
from feedflow.sources.landing import read_landing
from feedflow.sources.tables import read_table, read_tables
from feedflow.storage import files
from feedflow.storage.tables import Table
from feedflow.streaming import delivery, feeds, posts, publisher
from feedflow.streaming.bot import Bot
from feedflow.streaming.consumer import Consumer
from tests import odd_tables
from tests.brute_force import REFERENCE_MODELS
from tests.build import frame, run_in_parallel, make_response
from tests.compare import assert_same_rows, connect, run_query, collect_rows
from tests.crashes import crashes_possible, run_with_crash_recovery
from tests.inbox import StreamInputs


@dataclass
class StreamCase:
    tables: tuple[str, ...]
    start: Callable
    result: Callable[[], DataFrame]


def _build_cases(
    spark, data_dir: str, inputs: StreamInputs, output: str
) -> dict[str, StreamCase]:
    table = partial(read_table, spark, data_dir)
    topic = FolderTopic(spark, "processed-data", f"{output}/topics")
    posts_topic = FolderTopic(spark, "x-stream-data", f"{output}/topics")
    header_types = {"line_id": "bigint", "stream_id": "bigint", "post_id": "string"}
    header_cols = [
        get_header(name).cast(dtype).alias(name) for name, dtype in header_types.items()
    ]

    def curate_new_files(_):
        ingest(
            read_table(spark, str(inputs.root), "feed_responses"), f"{output}/landing"
        )
        return feeds.curate_continuously(spark, f"{output}/landing", output)

    def read_curated(feed, items_col: str) -> DataFrame:
        curated_df = curate.processed_table(spark, output, feed).read()
        derived_cols = {
            "api_name": F.lit(feed.api_name),
            "item_count": F.array_size(items_col),
        }
        return curated_df.withColumns(derived_cols).select(
            *derived_cols, "endpoint", "hour_path", "first_response_id"
        )

    def publish_new(responses):
        log = publish.PublishedLog(spark, output)
        log.remember(
            publish.build_event_messages(table("calendar_snapshots")), "history"
        )
        return feeds.publish_new_summaries(responses, log, topic)

    def aggregate_outbox() -> DataFrame:
        return (
            delivery.outbox_table(spark, output)
            .read()
            .groupBy("bot_id", "chat_id")
            .agg(
                F.count_if(F.col("kind") == "inline").alias("inline_messages"),
                F.count_if(F.col("kind") == "document").alias("documents"),
                F.max("record_time").alias("last_record_time"),
            )
        )

    def make_bot(with_failures: bool = True) -> Bot:
        store = subscriber_store(spark, f"{output}/store", table("subscribers"))
        return Bot(
            store,
            output,
            make_recorded_sender(table("send_failures").where(F.lit(with_failures))),
        )

    def consume(stream: DataFrame):
        records = table("topic_records")
        consumer = Consumer(spark, output)
        connected_at = records.agg(
            F.min("record_time") + F.expr("INTERVAL 24 HOURS")
        ).scalar()
        consumer.connect(records.where(F.col("record_time") < connected_at))
        return consumer.start(stream)

    @cache
    def update_lake(input_file_count: int) -> None:
        names = ("calendar_snapshots", "feed_responses", "other_responses")
        snapshots, responses, other_responses = read_tables(
            spark, str(inputs.root), *names
        )
        compact.append_snapshots(
            snapshots, compact.snapshot_table(spark, f"{output}/lake/stored")
        )
        raw = responses.unionByName(other_responses, True).withColumn(
            "hour_path", hour_path("fetched_at")
        )
        curate.curate_undeclared(raw.where("http_status < 400"), f"{output}/lake")

    def update_and_publish_lake(*_):
        update_lake(len(list(inputs.root.glob("*/*"))))
        return publisher.publish_lake(spark, f"{output}/lake", topic, output)

    def publish_and_relay(snapshots: DataFrame):
        publisher.publish_and_relay(snapshots, topic, make_bot(with_failures=False))
        return mock.Mock()

    def read_relayed() -> DataFrame:
        published = topic.read().selectExpr(
            "bot_id", "offset record_offset", "string(value) value"
        )
        content = F.coalesce("html", F.col("file_bytes").cast("string")).alias(
            "content"
        )
        join_keys = ["bot_id", "record_offset"]
        messages = (
            make_bot()
            .mailroom.messages.read()
            .select(*join_keys, content)
            .join(published, join_keys)
        )
        return (
            make_bot()
            .results()
            .select(*join_keys, "chat_id", "kind")
            .join(messages, join_keys)
        )

    def save_files(*streams: DataFrame):
        if not Path(output, "files").exists():
            create_missing_files(table("subscribers"), f"{output}/files")
        return delivery.save_subscriber_files(*streams, f"{output}/files", output)

    def read_saved_files() -> DataFrame:
        count = F.json_array_length("file_text").alias("subscriber_count")
        return read_files(spark, f"{output}/files").select("bot_id", count, "file_text")

    return {
        "stream_publish_lake": StreamCase(
            ("calendar_snapshots", "feed_responses", "other_responses"),
            update_and_publish_lake,
            topic.texts,
        ),
        "stream_publisher_to_bot": StreamCase(
            ("calendar_snapshots",), publish_and_relay, read_relayed
        ),
        "stream_save_subscriber_files": StreamCase(
            ("bot_commands", "send_failures"), save_files, read_saved_files
        ),
        "stream_consumer_offsets": StreamCase(
            ("topic_records",),
            consume,
            lambda: Consumer(spark, output).report(table("topic_records")),
        ),
        "stream_bot_with_signups": StreamCase(
            ("topic_records", "bot_commands"),
            lambda *s: make_bot().start(*s),
            lambda: make_bot().report(),
        ),
        "stream_curate_feeds": StreamCase(
            ("feed_responses",),
            curate_new_files,
            lambda: read_curated(CALENDAR, "body").union(
                read_curated(NEWS, "articles")
            ),
        ),
        "stream_poll_feeds": StreamCase(
            ("feed_responses",),
            partial(feeds.land_minute_snapshots, output=output),
            lambda: feeds.snapshot_index(spark, output).read().drop("fetched_at"),
        ),
        "stream_publish_new_summaries": StreamCase(
            ("feed_responses",), publish_new, topic.texts
        ),
        "stream_forward_posts": StreamCase(
            ("post_lines",),
            lambda lines: posts.forward_continuously(lines, posts_topic, output),
            lambda: posts_topic.read().select(
                *header_cols, "topic", F.col("value").cast("string")
            ),
        ),
        "stream_new_articles": StreamCase(
            ("feed_responses",),
            partial(feeds.track_new_articles, output=output),
            lambda: feeds.first_sightings_table(spark, output).read(),
        ),
        "stream_event_reschedules": StreamCase(
            ("calendar_snapshots",),
            partial(feeds.track_reschedules, output=output),
            lambda: feeds.get_rescheduled_events(spark, output),
        ),
        "stream_coin_mention_windows": StreamCase(
            ("post_lines",),
            partial(posts.count_mentions, output=output),
            lambda: posts.window_counts_table(spark, output).read(),
        ),
        "stream_author_sessions": StreamCase(
            ("post_lines",),
            partial(posts.track_sessions, output=output),
            lambda: posts.sessions_table(spark, output).read(),
        ),
        "stream_subscriber_state": StreamCase(
            ("bot_commands", "send_failures"),
            lambda *streams: delivery.track_membership(
                table("subscribers"), *streams, output
            ),
            lambda: delivery.membership_table(spark, output).read(),
        ),
        "stream_relay_outbox": StreamCase(
            ("topic_records",),
            lambda records: delivery.fill_outbox(records, table("subscribers"), output),
            aggregate_outbox,
        ),
        "stream_match_failures": StreamCase(
            ("send_failures", "topic_records"),
            partial(delivery.match_failures, output=output),
            lambda: delivery.matches_table(spark, output).read(),
        ),
    }


STREAM_NAMES = [
    name for name in (*REFERENCE_MODELS, *sql.names()) if name.startswith("stream_")
]


def _split_overlapping_batches(path: str) -> list:
    rows = pq.read_table(path)
    indices = random.Random(path[-20:]).sample(range(len(rows)), len(rows))
    stride = len(indices) // 3
    return [
        rows.take(indices[start : start + stride + stride // 5 + 3])
        for start in (0, stride, 2 * stride)
    ]


def _delete_last_checkpoint_commit(output: str) -> None:
    commits_dir = Path(output, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def _run_with_failures(
    spark, data_dir: str, folder: Path, name: str
) -> tuple[list[dict], str]:
    inputs = StreamInputs(spark, folder)
    output = f"{folder}/output"
    case = _build_cases(spark, data_dir, inputs, output)[name]
    batches = {
        table: _split_overlapping_batches(f"{data_dir}/{table}.parquet")
        for table in case.tables
    }

    def run() -> None:
        case.start(*map(inputs.stream, case.tables)).awaitTermination()

    for batch_index in range(3):
        for table in case.tables:
            inputs.add(table, batches[table][batch_index])
        if batch_index == 1:
            assert run_with_crash_recovery(output, run)
        else:
            run()
    _delete_last_checkpoint_commit(output)
    run()
    return collect_rows(case.result()), output


@pytest.fixture(scope="module")
def outcomes(spark, data_root, tmp_path_factory):
    data_dir = f"{data_root}/sf0.01"
    jobs = {
        n: partial(_run_with_failures, spark, data_dir, tmp_path_factory.mktemp(n), n)
        for n in STREAM_NAMES
    }
    with crashes_possible(), mock.patch.object(Table, "COMMITS_PER_MERGE", 2):
        return connect(data_dir), run_in_parallel(jobs)


@pytest.mark.parametrize("name", STREAM_NAMES)
def test_streaming_result_matches_batch_result(outcomes, name):
    database, futures = outcomes
    expected = (
        REFERENCE_MODELS[name](database)
        if name in REFERENCE_MODELS
        else run_query(database, sql.load_query_sql(name))
    )
    actual = futures[name].result()[0]
    # Offset assignment depends on batch boundaries, so compare summaries and offsets separately.
    assigns_offsets = name == "stream_publisher_to_bot"
    for ignored_cols in (
        [{"record_offset"}, {"value", "kind", "content"}]
        if assigns_offsets
        else [set()]
    ):
        mask = dict.fromkeys(ignored_cols)
        assert_same_rows(
            [row | mask for row in actual], [row | mask for row in expected]
        )


def test_late_lines_are_written_to_side_output_exactly_once(spark, outcomes):
    database, futures = outcomes
    late_df = posts.late_lines_table(
        spark, futures["stream_coin_mention_windows"].result()[1]
    ).read()
    assert_same_rows(
        collect_rows(late_df), run_query(database, sql.relation("late_lines"))
    )


def test_minute_snapshots_are_landed_exactly_once(spark, outcomes):
    index_rows, output = outcomes[1]["stream_poll_feeds"].result()
    landed_ids = [
        row.response_id for row in read_landing(spark, f"{output}/landing").collect()
    ]
    assert len(landed_ids) == len(set(landed_ids))
    assert set(landed_ids) >= {row["response_id"] for row in index_rows}


def test_curating_new_file_leaves_other_hour_partitions_unchanged(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    processed = f"{tmp_path}/processed"

    def land_and_curate(*rows) -> dict:
        ingest(frame(spark, "feed_responses", rows), landing)
        feeds.curate_continuously(
            spark, landing, processed, [CALENDAR]
        ).awaitTermination()
        curated_df = curate.processed_table(spark, processed, CALENDAR).read()
        return {row.page: row for row in curated_df.collect()}

    assert land_and_curate() == {}
    before = land_and_curate(
        make_response(5, {"page": 1}), make_response(6, {"page": 2}, 60)
    )
    after = land_and_curate(make_response(4, {"page": 1}, 1))
    assert after[2] == before[2]
    assert (after[1].first_response_id, after[1].copies) == (4, 2)


def test_batch_does_not_list_or_read_raw_files_from_earlier_hours(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    processed = f"{tmp_path}/processed"

    def land_and_curate(*rows) -> tuple[int, int]:
        """Ingest and curate the rows, then return the counts of raw files listed and read."""
        listed_paths, original_glob = [], files.glob

        def recording_glob(session, pattern: str) -> list[str]:
            paths = original_glob(session, pattern)
            listed_paths.extend(path for path in paths if "/part-" in path)
            return paths

        with (
            mock.patch.object(files, "glob", recording_glob),
            mock.patch.object(
                feeds, "read_raw_files", wraps=feeds.read_raw_files
            ) as read_spy,
        ):
            ingest(frame(spark, "feed_responses", rows), landing)
            feeds.curate_continuously(
                spark, landing, processed, [CALENDAR]
            ).awaitTermination()
        return len(listed_paths), sum(
            len(call.args[2]) for call in read_spy.call_args_list
        )

    assert land_and_curate(
        *(make_response(n, {"page": n}, 60 * n) for n in range(12))
    ) == (12, 12)
    assert land_and_curate(make_response(20, {"page": 20}, 60 * 20)) == (1, 1)
    assert land_and_curate(make_response(21, {"page": 20}, 60 * 20 + 1)) == (2, 1)
    curated_df = curate.processed_table(spark, processed, CALENDAR).read()
    assert dict(curated_df.select("page", "copies").collect()) == dict.fromkeys(
        range(12), 1
    ) | {20: 2}


def test_files_without_arrival_notifications_are_backfilled(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    processed = f"{tmp_path}/processed"

    def land(page: int, minutes: int) -> None:
        special_char_endpoint = {"endpoint": "a/b [c]={d}*%"}
        row = make_response(page, {"page": page}, minutes) | special_char_endpoint
        ingest(frame(spark, "feed_responses", [row]), landing)

    def run_curation(rescan: bool = False) -> dict:
        query = feeds.curate_continuously(
            spark, landing, processed, [CALENDAR], rescan=rescan
        )
        query.awaitTermination()
        curated_df = curate.processed_table(spark, processed, CALENDAR).read()
        return {row.page: row.copies for row in curated_df.collect()}

    assert run_curation() == {}
    with mock.patch.object(files, "create_text"):
        land(1, 0)
        land(2, 299)
    land(3, 300)
    assert run_curation() == {2: 1, 3: 1}
    assert run_curation(rescan=True) == {1: 1, 2: 1, 3: 1}


def test_curation_stream_rejects_table_written_by_batch_job(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    processed = f"{tmp_path}/processed"
    ingest(frame(spark, "feed_responses", [make_response(1, {"page": 1})]), landing)
    curate.curate(spark, CALENDAR, landing, processed)
    with pytest.raises(StreamingQueryException, match="written by another job"):
        feeds.curate_continuously(spark, landing, processed).awaitTermination()


def test_continuous_polling_tolerates_feed_failures(spark, tmp_path):
    def transport(request: dict) -> TransportResponse:
        return (
            TransportResponse(200, "{}")
            if request["feed_id"] == 1
            else TransportResponse(1 // 0)
        )

    requests = frame(spark, "feed_requests", odd_tables.TABLES["feed_requests"])
    query = feeds.poll_continuously(requests, transport, str(tmp_path), "1 second")
    deadline = time.monotonic() + 180
    while (
        len(query.recentProgress) < 2 and query.isActive and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    query.stop()
    assert query.exception() is None
    assert read_landing(spark, str(tmp_path), "raw").where("feed_id = 1").count() >= 2
