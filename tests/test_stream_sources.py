"""Tests for topic, polling and file arrival sources, and per-batch cost as history grows."""

from __future__ import annotations

import json
import os
import queue
import time
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedflow.jobs import ingest, subscribers
from feedflow.sinks import chat
from feedflow.sinks.topics import FolderTopic
from feedflow.sources import appends, arrivals
from feedflow.sources.http import TransportResponse
from feedflow.sources.landing import read_landing
from feedflow.sources.topics import stream_folder
from feedflow.storage import files
from feedflow.streaming.bot import Bot
from feedflow.streaming.consumer import Consumer
from feedflow.streaming.feeds import poll_continuously
from feedflow.streaming.runner import for_each_batch
from tests.build import make_command, make_failure, frame, record, make_response
from tests.inbox import StreamInputs


def values(spark, texts: str):
    return frame(spark, "value string", zip(texts))


def collect_sorted(df, column: str) -> list:
    return sorted(row[column] for row in df.collect())


@pytest.fixture(scope="module")
def topics(spark, tmp_path_factory) -> list[FolderTopic]:
    folder = str(tmp_path_factory.mktemp("topics"))
    summaries, plain = (
        FolderTopic(spark, name, folder) for name in ("summaries", "plain")
    )
    summaries.publish(values(spark, "abcdefg").repartition(3))
    plain.publish(values(spark, "hij"))
    summaries.publish(values(spark, ""))
    with mock.patch.object(files, "create_marker"):
        summaries.publish(values(spark, "XYZ"))
    summaries.publish(values(spark, "klmno").repartition(2))
    return [summaries, plain, FolderTopic(spark, "unused", folder)]


@pytest.mark.parametrize("batch_rows", [1, 4, 100])
def test_bounded_batches_read_each_partition_in_order_across_restarts(
    topics, tmp_path, batch_rows
):
    schema = pa.schema(
        dict(topic="string", partition="int32", offset="int64", value="string")
    )
    roots = [f"file:{topic.table.root}" for topic in topics]

    def new_reader() -> appends.AppendsReader:
        return appends.AppendsReader(
            schema, roots, f"file:{tmp_path}/progress", batch_rows
        )

    def read_range(start: dict, end: dict) -> list[dict]:
        reader = new_reader()
        batches = [
            batch
            for part in reader.partitions(start, end)
            for batch in reader.read(part)
        ]
        return pa.Table.from_batches(batches, schema).to_pylist()

    records, start = [], new_reader().initialOffset()
    while (end := new_reader().latestOffset()) != start:
        batch = read_range(start, end)
        assert len(batch) <= batch_rows and batch == read_range(start, end)
        records, start = records + batch, end
    assert records == read_range(new_reader().initialOffset(), end)
    texts = [row["value"] for row in records]
    assert sorted(texts[:7]) + sorted(texts[7:10]) + sorted(texts[10:]) == [
        *"abcdefghijklmno"
    ]
    positions = [(row["topic"], row["partition"], row["offset"]) for row in records]
    assert sorted(positions, key=lambda position: position[:2]) == sorted(positions)


def test_consumer_group_starts_at_latest_offset_and_reads_all_later_records(
    spark, tmp_path
):
    topic = FolderTopic(spark, "x-stream-data", str(tmp_path))
    output = f"{tmp_path}/group"
    consumer = Consumer(spark, output)
    for texts in ("old", "abc"):
        topic.publish(values(spark, texts))
        options = dict(starting_offsets="latest", batch_records=2)
        query = consumer.start(stream_folder(spark, topic.folder, output, 7, **options))
    consumed = consumer.consumed.read().select(
        "bot_id", F.col("record_value").cast("string")
    )
    assert sorted(map(tuple, consumed.collect())) == [(7, text) for text in "abc"]
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 2


def test_running_stream_discovers_new_topic(spark, tmp_path):
    batches = queue.Queue()
    output = f"{tmp_path}/reader"
    records = stream_folder(spark, f"{tmp_path}/topics", output).select(
        "bot_id", "record_offset"
    )
    query = for_each_batch(
        records, lambda df, _: batches.put(df.collect()), output, "0.1 seconds"
    )
    topic = FolderTopic(spark, "processed-data", f"{tmp_path}/topics")
    try:
        assert batches.get(timeout=120) == []
        for bot_ids, offsets in ([5, 4, 5], [0, 0, 1]), ([6, 5], [2, 0]):
            topic.publish_in_order(
                frame(spark, "bot_id bigint, value string", zip(bot_ids, "abc"))
            )
            assert list(map(tuple, batches.get(timeout=120))) == list(
                zip(sorted(bot_ids), offsets)
            )
    finally:
        query.stop()


def test_bot_batch_does_not_scan_earlier_membership_changes(spark, tmp_path):
    inputs = StreamInputs(spark, tmp_path)
    output = f"{tmp_path}/bot"
    files_dir = tmp_path / "saved"
    (files_dir / "1").mkdir(parents=True)
    (files_dir / "1/subscribers.json").write_text(f'{{"subscribers": [{2**62 + 1}]}}')
    other_subscribers = frame(spark, "subscribers", [(2, n) for n in range(50)])
    store = subscribers.subscriber_store(spark, f"{tmp_path}/store", other_subscribers)
    failures = frame(
        spark, "send_failures", [make_failure(n, 5) for n in range(1, 300)]
    )
    bot = Bot(store, output, chat.make_recorded_sender(failures), str(files_dir))

    def run_batch(records: list, commands: list) -> tuple:
        """Run a batch and count its members, earlier changes scanned and remaining state rows."""
        inputs.add("topic_records", records)
        inputs.add("bot_commands", commands)
        counts, original_serve = [], bot._serve

        def spy(segment, members, label: str) -> None:
            scanned = bot.changes.read().where(F.col("record_time") >= segment.earliest)
            counts.extend([members.count(), scanned.count()])
            original_serve(segment, members, label)

        with mock.patch.object(bot, "_serve", spy):
            query = bot.start(
                inputs.stream("topic_records"), inputs.stream("bot_commands")
            )
        return *counts, query.lastProgress.stateOperators[0].numRowsTotal

    run_batch([record(5)], [make_command(n, n, 1) for n in range(300)])
    assert json.loads((files_dir / "1/subscribers.json").read_text()) == [0, 2**62 + 1]
    original_inode = (files_dir / "2/subscribers.json").stat().st_ino
    member_count, change_count, state_rows = run_batch(
        [record(20)], [make_command(300, 300, 10)]
    )
    assert (member_count, change_count) == (2, 0) and state_rows <= 3 + 4
    assert json.loads((files_dir / "1/subscribers.json").read_text()) == [
        0,
        300,
        2**62 + 1,
    ]
    assert (files_dir / "2/subscribers.json").stat().st_ino == original_inode

    # Corrupt the store on purpose so that any read of it fails.
    for path in tmp_path.glob("store/*/*.parquet"):
        path.write_bytes(b"damaged")
    bot.files = None
    assert run_batch([], [make_command(301, 0, 30)])[:2] == (1, 0)
    assert collect_sorted(bot.results().where("record_offset = 20"), "chat_id") == [
        0,
        300,
        2**62 + 1,
    ]


def test_subscriber_files_are_rewritten_only_when_membership_changes(spark, tmp_path):
    for bot_id, text in {1: "[7, 5]", 2: "[5]", 3: "[5"}.items():
        (tmp_path / str(bot_id)).mkdir()
        (tmp_path / f"{bot_id}/subscribers.json").write_text(text)
    rows = [
        (1, 5, True, True),
        (1, 6, False, False),
        (2, 5, False, False),
        (3, -4, True, True),
    ]
    rows += [(4, 5, False, True), (5, 5, False, False)]
    schema = "bot_id bigint, chat_id bigint, active boolean, signed_up boolean"
    subscribers.update_files(frame(spark, schema, rows), str(tmp_path))
    texts = {path.parent.name: path.read_text() for path in tmp_path.glob("*/*")}
    assert texts == {"1": "[7, 5]", "2": "[]", "3": "[\n  -4\n]", "4": "[]"}


def test_arrivals_listing_count_and_offset_size_stay_bounded(spark, tmp_path):
    reader = arrivals.ArrivalsReader(f"file:{tmp_path}/_arrivals")
    sizes = []
    rows = []
    with (
        mock.patch.object(arrivals, "_period", return_value=100) as mock_period,
        mock.patch.object(arrivals, "names_in", wraps=arrivals.names_in) as listing_spy,
    ):
        start = reader.initialOffset()
        for step in range(90):
            mock_period.return_value = 100 + step // 3
            arrivals.notify_arrivals(spark, str(tmp_path), [f"2001/01/01/{step}"])
            # Simulate downtime, after which the stream must process the backlog.
            if not 30 <= step < 50:
                listing_spy.reset_mock()
                end = reader.latestOffset()
                rows += [
                    row
                    for part in reader.partitions(start, end)
                    for row in reader.read(part)
                ]
                sizes.append((listing_spy.call_count, len(end["seen"])))
                start = end
    assert sorted(rows) == sorted((f"2001/01/01/{step}",) for step in range(90))
    # Each period is listed one final time when it closes.
    assert sizes[3:6] == sizes[-3:] == [(3, 4), (2, 5), (2, 6)]


def test_landing_reads_only_responses_written_with_same_label(spark, tmp_path):
    def land(label: str, *response_ids: int) -> None:
        responses = frame(
            spark, "feed_responses", [make_response(n, {}) for n in response_ids]
        )
        ingest.land(responses, F.lit(ingest.LANDED), str(tmp_path), label)

    land("earlier", 1)
    for path in tmp_path.glob("zone=raw/**/*.json"):
        os.utime(path, (0, time.time() - 60))
    hours_df = frame(spark, "hour_path string", [("2025/03/01/09",)])
    assert ingest._read_landed_responses(hours_df, str(tmp_path), "other") is None
    land("tick", 2)
    assert collect_sorted(
        ingest._read_landed_responses(hours_df, str(tmp_path), "tick"), "response_id"
    ) == [2]
    land("tick", 2, 3)
    assert collect_sorted(read_landing(spark, str(tmp_path)), "response_id") == [
        1,
        2,
        3,
    ]


def test_replayed_polling_batch_writes_no_duplicates(spark, tmp_path):
    rows = [(n, "news", "articles", "https://n.example") for n in range(5)]
    requests = frame(spark, "feed_requests", rows)
    commit = tmp_path / "_checkpoint/commits/0"
    response = TransportResponse(200, "{}")
    for _ in range(2):
        query = poll_continuously(
            requests, lambda _: response, str(tmp_path), "7000 days"
        )
        while not query.recentProgress and not query.awaitTermination(0.2):
            continue
        query.stop()
        assert query.recentProgress[0].numInputRows == 5
        # Delete the checkpoint commit so that the batch is replayed on restart.
        for path in (commit, commit.with_name(".0.crc")):
            path.unlink(missing_ok=True)
    assert collect_sorted(read_landing(spark, str(tmp_path)), "feed_id") == [*range(5)]
