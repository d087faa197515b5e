"""Tests for splitting capture files, listing archives and scanning the lake on executors."""

from __future__ import annotations

import gzip
import json
import re
from collections import Counter
from itertools import accumulate, groupby
from unittest import mock

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedflow.jobs import compact, publish
from feedflow.jobs.ingest import ingest
from feedflow.sinks.topics import FolderTopic
from feedflow.sources.archive import read_payload_objects
from feedflow.sources.lake import Lake, read_processed_events, summarize_lake
from feedflow.sources.line_files import read_lines_in_range
from feedflow.sources.posts import post_lines, read_post_files
from feedflow.storage import files
from feedflow.storage.listing import list_files
from feedflow.streaming.publisher import publish_lake, published_table
from tests.build import make_arrow_table, at, make_event, frame
from tests.crashes import crash_once, crashes_possible


def put(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def snapshot(title: str, hour: int = 0) -> tuple:
    return 1, 1, at(60 * hour), at(60 * hour), 1, [make_event(1, title)]


def collect_titles(messages_df) -> list[str]:
    return sorted(
        re.search(r"— (.*) \(", row.value)[1] for row in messages_df.collect()
    )


@settings(deadline=None)
@given(st.text("aé\r\n", max_size=30).map(str.encode), st.integers(1, 12))
def test_every_line_is_in_exactly_one_byte_range(
    tmp_path_factory, content, split_bytes
):
    path = tmp_path_factory.getbasetemp() / "lines"
    path.write_bytes(content)
    lines = content.removesuffix(b"\n").split(b"\n") if content else []
    offsets = accumulate((len(line) + 1 for line in lines), initial=0)
    splits = (
        read_lines_in_range(path.as_uri(), start, split_bytes)
        for start in range(0, len(content), split_bytes)
    )
    actual = [
        line for split in splits for block in split for line in zip(*block, strict=True)
    ]
    assert actual == [
        (offset, line.removesuffix(b"\r")) for offset, line in zip(offsets, lines)
    ]


def test_large_capture_is_split_across_tasks_with_stable_line_ids(spark, tmp_path):
    posts = [
        json.dumps({"data": {"id": str(n % 90), "text": "é" * n}}) for n in range(100)
    ]
    content = "﻿" + "\r\n".join(posts)
    put(tmp_path / "é 50%/capture.txt", content.encode())
    put(tmp_path / "é 50%/capture.txt.gz", gzip.compress(content.encode()))

    def read_lines(split_bytes: int) -> list:
        lines_df = read_post_files(spark, f"{tmp_path}/é 50%", split_bytes=split_bytes)
        return sorted(
            lines_df.select("line_id", "raw_line", F.spark_partition_id()).collect()
        )

    unsplit_rows = read_lines(1 << 30)
    split_rows = read_lines(333)
    assert [row[:2] for row in unsplit_rows] == [row[:2] for row in split_rows]
    assert [row.raw_line for row in split_rows] == posts * 2
    assert len({row[2] for row in split_rows}) > 2


def test_single_compressed_capture_is_parsed_by_multiple_tasks(spark, tmp_path):
    posts = [json.dumps({"data": {"id": str(n), "text": "é" * n}}) for n in range(100)]
    put(tmp_path / "capture.txt.gz", gzip.compress("\n".join(posts).encode()))
    lines_df = read_post_files(spark, str(tmp_path), split_bytes=333)
    parsed_rows = sorted(
        post_lines(lines_df)
        .select("line_id", "post_id", F.spark_partition_id())
        .collect()
    )
    assert [row.post_id for row in parsed_rows] == [str(n) for n in range(100)]
    assert max(Counter(row[2] for row in parsed_rows).values()) < 50


def test_ingest_clusters_repeated_polls_by_feed(spark, tmp_path, many_slices):
    polls = [
        (
            100 * minute + feed,
            feed,
            "calendar",
            "events",
            at(minute),
            5,
            200,
            f"[{feed}]",
            None,
        )
        for minute in range(50)
        for feed in range(40)
    ]
    ingest(frame(spark, "feed_responses", polls), str(tmp_path))
    lines_per_file = [
        path.read_text().splitlines() for path in tmp_path.glob("**/part-*.json")
    ]
    payloads_per_file = [
        [json.loads(line)["payload"] for line in lines] for lines in lines_per_file
    ]
    assert len(lines_per_file) == 7 and sum(map(len, lines_per_file)) == len(polls)
    # Each file boundary splits the polls of at most one feed.
    assert sum(len(list(groupby(payloads))) for payloads in payloads_per_file) <= 40 + 6


def test_reads_all_archive_endpoints_without_per_directory_driver_calls(
    spark, tmp_path
):
    endpoints = ["events", "events/2025", "1999/12", "v/1999/12/31/é [x]", "2025"]
    for endpoint in endpoints:
        for hour in ("2024/12/31/23", "2025/03/01/09", "2025/03/01/10"):
            file_name = f"data_{hour.replace('/', '')}0000.json"
            put(
                tmp_path / "raw_data/calendar" / endpoint / hour / file_name,
                hour.encode(),
            )
    put(tmp_path / "raw_data/calendar/README", b"in no hour")
    with mock.patch.object(files, "_locate", wraps=files._locate) as driver_calls:
        payloads_df = read_payload_objects(
            spark, str(tmp_path), "2025/01/01/00", "2025/03/01/09"
        )
    assert driver_calls.call_count <= 4
    rows = sorted(map(tuple, payloads_df.select("endpoint", "payload").collect()))
    assert rows == [(endpoint, "2025/03/01/09") for endpoint in sorted(endpoints)]


def test_multi_round_listing_returns_all_visible_files(spark, tmp_path):
    folders = [f"/{a}/{b}/{c}" for a in "abc" for b in "de" for c in "fg"] + ["", "/a"]
    for folder in [*folders, "/_hidden", "/a/.hidden"]:
        put(tmp_path / f".{folder}/file", b"")
    files_df = list_files(spark, str(tmp_path), listings_per_task=1)
    assert sorted(map(tuple, files_df.collect())) == [
        (folder, "file") for folder in sorted(folders)
    ]
    assert list_files(spark, f"{tmp_path}/missing").isEmpty()


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Build a lake containing one table and one plain Parquet directory tree.

    Files that readers must skip are corrupted, so any attempt to read them fails.
    """
    root = tmp_path_factory.mktemp("lake") / "a lake"
    table = compact.snapshot_table(spark, f"{root}/calendar")

    def append(*rows: tuple) -> None:
        compact.append_snapshots(frame(spark, "calendar_snapshots", rows), table)

    append(snapshot("First"), snapshot("First"), snapshot("Second", 1))
    with crashes_possible():
        assert crash_once(str(root), lambda: append(snapshot("Unfinished", 1)))
    compact.compact_snapshots(table, ["2025/03/01/09"])
    assert len(table.superseded()) == 2
    for folder in table.superseded():
        for path in root.glob(f"{folder.partition('a lake/')[2]}/*.parquet"):
            path.write_bytes(b"damaged")
    for hour, title in (0, "Plain"), (1, "Later"):
        put(path := root / f"other/v1/2025/03/01/{9 + hour:02}/part.parquet", b"")
        pq.write_table(
            make_arrow_table("calendar_snapshots", [snapshot(title, hour)]), path
        )
    return root


def test_scan_prunes_superseded_and_incomplete_commits(spark, lake):
    messages_df = publish.build_event_messages(read_processed_events(spark, str(lake)))
    assert (
        "dynamicpruning" in messages_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_titles(messages_df) == ["First", "Later", "Plain", "Second"]
    discovered_lake = Lake(spark, str(lake))
    assert [table.root for table in discovered_lake.tables] == [f"file:{lake}/calendar"]
    assert discovered_lake.plain_paths == [f"file:{lake}/other/v1"]


def test_hour_range_prunes_other_partitions(spark, lake):
    events_df = read_processed_events(
        spark, str(lake), "2025/03/01/10", "2025/03/02/00"
    )
    assert collect_titles(publish.build_event_messages(events_df)) == [
        "Later",
        "Second",
    ]
    assert not [path for path in events_df.inputFiles() if re.search("[/=]09/", path)]
    summary_rows = summarize_lake(spark, str(lake), last_hour="2025/03/01/09").collect()
    expected = [(name, "2025/03/01/09", 1) for name in ("calendar", "other")]
    assert sorted(row[:3] for row in summary_rows) == expected


def test_root_inside_feed_or_table_reads_only_that_subtree(spark, lake):
    folders = ["other/v1/2025/03/01/10", "calendar/year=2025/month=03/day=01/hour=10"]
    for folder, title in zip(folders, ["Later", "Second"]):
        events_df = read_processed_events(spark, f"{lake}/{folder}")
        assert collect_titles(publish.build_event_messages(events_df)) == [title]


def test_lake_stream_defers_publishing_until_write_is_committed(spark, tmp_path):
    root = f"{tmp_path}/lake"
    topic = FolderTopic(spark, "summaries", f"{tmp_path}/topics")
    table = compact.snapshot_table(spark, f"{root}/calendar")

    def write_uncommitted(*titles: str) -> str:
        snapshots_df = frame(spark, "calendar_snapshots", map(snapshot, titles))
        with mock.patch.object(files, "create_marker") as mock_create_marker:
            compact.append_snapshots(snapshots_df, table)
        return mock_create_marker.call_args.args[1]

    def run_publisher() -> list[str]:
        publish_lake(spark, root, topic, f"{tmp_path}/out").awaitTermination()
        # Corrupt the files already read so that any attempt to reread them fails.
        for path in tmp_path.glob("lake/**/*.parquet"):
            path.write_bytes(b"damaged")
        return collect_titles(topic.texts())

    write_uncommitted("Abandoned", "Retried")
    pending_marker = write_uncommitted("Slow")
    assert run_publisher() == []
    files.create_marker(spark, pending_marker)
    assert run_publisher() == ["Slow"]
    files.create_marker(spark, write_uncommitted("Retried", "Slow"))
    assert run_publisher() == ["Retried", "Slow"]
    assert published_table(spark, f"{tmp_path}/out").read().count() == 2
