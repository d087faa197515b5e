"""Tests for atomic table writes and scratch storage."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from feedflow.storage import scratch
from feedflow.storage.tables import HourlyTable, KeyedTable, Table
from tests.build import at, frame
from tests.crashes import crash_once, crashes_possible

SCHEMA = "key int, value string"
HOURLY_SCHEMA = "endpoint string, hour_path string, value int"
NINE, TEN = "2025/03/01/09", "2025/03/01/10"


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_reads_are_snapshot_isolated_and_ignore_uncommitted_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert content(table.read()) == []
    table.append(frame(spark, SCHEMA, [(1, "a")]))
    snapshot_df = table.read()
    with crashes_possible():
        assert crash_once(
            str(tmp_path), lambda: table.replace(frame(spark, SCHEMA, [(2, "b")]))
        )
    assert content(table.read()) == [(1, "a")]
    table.replace(frame(spark, SCHEMA, [(3, "c")]))
    table.append(frame(spark, SCHEMA, [(4, "d")]))
    assert content(table.read()) == [(3, "c"), (4, "d")]
    assert content(snapshot_df) == [(1, "a")]
    assert content(spark.read.parquet(*table.superseded())) == [(1, "a"), (2, "b")]


def get_input_folders(df) -> set[Path]:
    return {Path(file_path).parent for file_path in df.inputFiles()}


def test_small_commits_are_compacted_and_appends_stay_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.COMMITS_PER_MERGE = 3
    table.replace(frame(spark, SCHEMA, [(-1, "base")]))
    commits = [
        table.append(frame(spark, SCHEMA, [(n, "a")]), f"batch_{n}") for n in range(13)
    ]
    assert table.append(frame(spark, SCHEMA, [(99, "b")]), "batch_7") == commits[7]
    assert content(table.read()) == [(-1, "base"), *((n, "a") for n in range(13))]
    # One folder for the base commit, plus folders holding nine, three and one of the batches.
    assert len(get_input_folders(table.read())) == 4


def test_append_unseen_returns_only_new_rows(spark, tmp_path):
    schema = "key int, time timestamp"
    table = Table(spark, str(tmp_path), schema)
    for keys, new_keys in ([1, 2], [1, 2]), ([2, 3], [3]), ([], []), ([1], []):
        appended_df = table.append_unseen(
            frame(spark, schema, [(k, at(k)) for k in keys]), ["key"], "time"
        )
        assert sorted(row.key for row in appended_df.collect()) == new_keys


def test_keyed_table_keeps_latest_change_per_key_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.COMMITS_PER_MERGE = 2
    table.replace(frame(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c")]))
    table.upsert(
        frame(spark, SCHEMA, [(1, None)]), remove=frame(spark, "key int", [(2,), (3,)])
    )
    table.upsert(frame(spark, SCHEMA, [(3, "back")]))
    table.upsert(frame(spark, SCHEMA, [(4, "d")]))
    assert content(table.read()) == [(1, None), (3, "back"), (4, "d")]
    assert len(get_input_folders(table.read())) == 3


def test_hourly_table_overwrites_only_partitions_in_input(spark, tmp_path):
    table = HourlyTable(spark, str(tmp_path), HOURLY_SCHEMA, above=["endpoint"])
    unchanged_rows = [("", NINE, 0), ("007", NINE, 1), ("a/b {c}*", TEN, 2)]
    table.append(frame(spark, HOURLY_SCHEMA, [*unchanged_rows, ("a/b {c}*", NINE, 3)]))
    table.replace(frame(spark, HOURLY_SCHEMA, [("a/b {c}*", NINE, 4)]))
    table.append(frame(spark, HOURLY_SCHEMA, [("a/b {c}*", NINE, 5)]))
    with crashes_possible():
        assert crash_once(
            str(tmp_path),
            lambda: table.replace(frame(spark, HOURLY_SCHEMA, [("007", NINE, 6)])),
        )

    assert content(table.read()) == sorted(
        [*unchanged_rows, ("a/b {c}*", NINE, 4), ("a/b {c}*", NINE, 5)]
    )
    assert len(table.read().inputFiles()) == 5
    assert [content(spark.read.parquet(path)) for path in table.superseded()] == [
        [(3,)]
    ]
    assert content(table.read([TEN, "1999/01/01/00"])) == [unchanged_rows[2]]
    assert len(table.read([TEN]).inputFiles()) == 1
    assert content(table.read(["1999/01/01/00"])) == content(table.read([])) == []


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    def get_input_path(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_path = get_input_path(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        scoped_path = get_input_path(scratch.materialize(spark.range(1)))
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_path.exists() and not scoped_path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_spark, "anything")
