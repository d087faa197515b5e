"""A streaming source for rows appended to tables, such as folder-backed topics.

Spark's file source would expose uncommitted files, and can only split batches at file boundaries.
This source reads completed commits in order and tracks a (commit, file, row) offset per table, so
a batch can end after any row. The size of the offset is independent of the size of the table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedflow.session import prepare
from feedflow.storage import files
from feedflow.storage.shared_files import names_in, new_file, open_file
from feedflow.storage.tables import Commit, Table

ROWS_PER_BATCH = 50_000_000

_ROWS_PER_TASK = 1_000_000
_ARROW_BATCH_ROWS = 4096


def stream_appends(
    tables: Sequence[Table],
    progress_path: str,
    batch_rows: int | None = None,
    from_latest: bool = False,
) -> DataFrame:
    """Stream each appended row once, with its ``commit``. The tables must share a schema.

    The reader persists its offsets in ``progress_path``, a file that must not be shared. If it does
    not exist, reading starts at the earliest rows or, with ``from_latest``, after the latest.
    Tables need not exist yet. A commit must not be deleted before it has been read.
    """
    spark = prepare(tables[0].spark)
    spark.dataSource.register(_AppendsSource)
    settings = {
        "roots": [files.uri(spark, table.root) for table in tables],
        "progress": files.uri(spark, progress_path),
        "batch_rows": batch_rows or ROWS_PER_BATCH,
        "from_latest": from_latest,
    }
    reader = spark.readStream.format(_AppendsSource.name()).option(
        "settings", json.dumps(settings)
    )
    return reader.schema(
        StructType(list(tables[0].schema)).add("commit", "long")
    ).load()


class _AppendsSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "feedflow_appends"

    def streamReader(self, schema: StructType) -> AppendsReader:
        return AppendsReader(
            to_arrow_schema(schema), **json.loads(self.options["settings"])
        )


@dataclass(frozen=True)
class _FileRowRange:
    """A contiguous range of rows in one file."""

    table: int
    commit: int
    file_no: int
    uri: str
    start: int
    end: int


@dataclass
class AppendsReader(DataSourceStreamReader):
    schema: pa.Schema
    roots: list[str]
    progress: str
    batch_rows: int
    from_latest: bool = False
    known: dict | None = None
    """The ``first`` and last ``reached`` offsets. Spark provides neither after a restart."""

    def initialOffset(self) -> dict:
        return self._offsets()["first"]

    def latestOffset(self) -> dict:
        current_offset = self._offsets()["reached"]
        positions = list(current_offset["next"])
        remaining_capacity = self.batch_rows
        for row_range in self._unread(current_offset):
            if row_range.end - row_range.start > remaining_capacity:
                positions[row_range.table] = [
                    row_range.commit,
                    row_range.file_no,
                    row_range.start + remaining_capacity,
                ]
                break
            positions[row_range.table] = [row_range.commit, row_range.file_no + 1, 0]
            remaining_capacity -= row_range.end - row_range.start
        return {"next": positions}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self._keep(self._offsets() | {"reached": end})
        tasks, remaining_capacity = [[]], _ROWS_PER_TASK
        for row_range in self._unread(start, end):
            for chunk_start in range(row_range.start, row_range.end, _ROWS_PER_TASK):
                chunk = replace(
                    row_range,
                    start=chunk_start,
                    end=min(chunk_start + _ROWS_PER_TASK, row_range.end),
                )
                if remaining_capacity <= 0:
                    tasks = [*tasks, []]
                    remaining_capacity = _ROWS_PER_TASK
                tasks[-1].append(chunk)
                remaining_capacity -= chunk.end - chunk.start + _ARROW_BATCH_ROWS
        return list(map(InputPartition, tasks))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for row_range in partition.value:
            for batch in _read_rows(row_range):
                columns_by_name = dict(zip(batch.schema.names, batch.columns))
                columns_by_name["commit"] = pa.repeat(row_range.commit, len(batch))
                nulls = pa.nulls(len(batch))
                columns = [
                    columns_by_name.get(field.name, nulls).cast(field.type)
                    for field in self.schema
                ]
                yield pa.record_batch(columns, self.schema)

    def _offsets(self) -> dict:
        if self.known is None:
            try:
                with open_file(self.progress) as file:
                    self.known = json.load(file)
            except FileNotFoundError:
                skipped_commits = [
                    self._commits(root) if self.from_latest else []
                    for root in self.roots
                ]
                initial_offset = {
                    "next": [
                        [max(commits, default=0) + 1, 0, 0]
                        for commits in skipped_commits
                    ]
                }
                self._keep({"first": initial_offset, "reached": initial_offset})
        return self.known

    def _keep(self, offsets: dict) -> None:
        if offsets != self.known:
            with new_file(self.progress) as file:
                file.write(json.dumps(offsets).encode())
            self.known = offsets

    def _commits(self, root: str) -> list[int]:
        """Return the numbers of completed append commits. Merges only rewrite existing rows."""
        commits = map(Commit.named, names_in(f"{root}/_commits"))
        return [commit.number for commit in commits if commit.is_append]

    def _unread(self, start: dict, end: dict | None = None) -> Iterator[_FileRowRange]:
        """Yield the row range of each file between two offsets, in commit order."""
        pending_commits = [
            (commit, table_index)
            for table_index, root in enumerate(self.roots)
            for commit in self._commits(root)
            if commit >= start["next"][table_index][0]
            and not (end and commit > end["next"][table_index][0])
        ]
        for commit, table_index in sorted(pending_commits):
            folder = f"{self.roots[table_index]}/commit={commit}"
            *first_file, first_row = start["next"][table_index]
            *last_file, last_row = (
                end["next"][table_index] if end else [commit + 1, 0, 0]
            )
            if not (names := names_in(folder)) and commit > first_file[0]:
                raise FileNotFoundError(f"{folder} was deleted before it was read.")
            part_files = sorted(
                (file_name for file_name in names if file_name.startswith("part-")),
                key=_part_file_sort_key,
            )
            for file_no, name in enumerate(part_files):
                if first_file <= [commit, file_no] <= last_file:
                    with open_file(f"{folder}/{name}") as file:
                        row_count = pq.read_metadata(file).num_rows
                    range_start = first_row if [commit, file_no] == first_file else 0
                    range_end = (
                        last_row if [commit, file_no] == last_file else row_count
                    )
                    yield _FileRowRange(
                        table_index,
                        commit,
                        file_no,
                        f"{folder}/{name}",
                        range_start,
                        range_end,
                    )


def _part_file_sort_key(name: str) -> tuple[int, str]:
    return int(re.match(r"part-(\d+)", name)[1]), name


def _read_rows(row_range: _FileRowRange) -> Iterator[pa.RecordBatch]:
    """Read a row range, scanning only the Parquet row groups that overlap it."""
    with open_file(row_range.uri) as file:
        parquet, group_start = pq.ParquetFile(file, coerce_int96_timestamp_unit="us"), 0
        for group in range(parquet.num_row_groups):
            position = group_start
            group_start += parquet.metadata.row_group(group).num_rows
            if group_start <= row_range.start:
                continue
            for batch in parquet.iter_batches(
                _ARROW_BATCH_ROWS, [group], use_threads=False
            ):
                if position >= row_range.end:
                    return
                if position + len(batch) > row_range.start:
                    yield batch[
                        max(row_range.start - position, 0) : row_range.end - position
                    ]
                position += len(batch)
