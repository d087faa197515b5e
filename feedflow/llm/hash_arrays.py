"""Lookup tables stored as sorted arrays of 64-bit hashes, one file per hash range.

Workers memory-map the files, so all tasks on a machine share one copy in the page cache and a
table can exceed available memory. Each file has a header (row count, column count and each column's
width in bytes) followed by the columns, hashes first. All columns are unsigned and padded to a
multiple of eight bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from feedflow.llm.text import find_sorted_indices
from feedflow.storage.shared_files import new_file, open_file


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return each hash's shard. With k times fewer shards, each covers k consecutive ones."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).astype(np.int64)


def write_shard(
    folder: str, shard: int, sorted_hashes: np.ndarray, values: np.ndarray
) -> None:
    """Write hashes and their count columns, using the smallest dtype that fits each column."""
    columns = [sorted_hashes, *values]
    widths = [
        8,
        *(np.min_scalar_type(column.max(initial=0)).itemsize for column in values),
    ]
    _write(
        f"{folder}/{shard}",
        len(sorted_hashes),
        widths,
        lambda number: [columns[number]],
    )


def merge_shards(
    spark: SparkSession, source: str, target: str, files: int, per_file: int
) -> None:
    """Merge every ``per_file`` shards into one file, loading one column of one shard at a time."""

    def write_merged_file(number: int) -> None:
        shard_paths = [
            f"{source}/{number * per_file + offset}" for offset in range(per_file)
        ]

        def read_shards(reader: Callable) -> Iterator:
            for path in shard_paths:
                with open_file(path) as stored:
                    yield reader(stored)

        row_counts, widths = zip(*read_shards(_read_header))

        def read_column_chunks(column_index: int) -> Iterator[np.ndarray]:
            return read_shards(lambda stored: _read_column(stored, column_index))

        _write(
            f"{target}/{number}",
            sum(row_counts),
            np.max(widths, axis=0).tolist(),
            read_column_chunks,
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_index in batch["id"].to_pylist():
                write_merged_file(file_index)
            yield batch

    merged_df = spark.range(files, numPartitions=files).mapInArrow(
        merge_partition, "id bigint"
    )
    merged_df.write.format("noop").mode("append").save()


def _write(
    uri: str, rows: int, widths: Sequence[int], get_column_chunks: Callable
) -> None:
    with new_file(uri) as stream:
        stream.write(np.array([rows, len(widths), *widths], "<u8").tobytes())
        for column_index, width in enumerate(widths):
            for chunk in get_column_chunks(column_index):
                stream.write(chunk.astype(f"<u{width}").tobytes())
            stream.write(bytes(-rows * width % 8))


def _read_header(stored: pa.NativeFile) -> tuple[int, list[int]]:
    num_rows, num_columns = np.frombuffer(stored.read_at(16, 0), "<u8").tolist()
    return num_rows, np.frombuffer(stored.read_at(8 * num_columns, 16), "<u8").tolist()


def _read_column(stored: pa.NativeFile, number: int) -> np.ndarray:
    """Read one column from a file. The read is zero-copy if the file is memory-mapped."""
    num_rows, widths = _read_header(stored)
    offset = sum(num_rows * width + -num_rows * width % 8 for width in widths[:number])
    stored.seek(16 + 8 * len(widths) + offset)
    return np.frombuffer(
        stored.read_buffer(num_rows * widths[number]), f"<u{widths[number]}"
    )


class MappedTable:
    """A lookup table in a local or mounted folder. Each file is memory-mapped on first access."""

    def __init__(self, folder: str, shards: int):
        self._folder = folder
        self._shards = shards
        self._mapped = {}

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts for ``hashes``, one row per count column, with 0 for missing hashes."""
        # Sorting the hashes means each file is accessed in a single forward pass.
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        counts = np.zeros((len(self._columns(0)) - 1, len(unique_hashes)), np.int64)
        shard_ids = assign_shards(unique_hashes, self._shards)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(unique_hashes)]
        ):
            shard_hashes, *columns = self._columns(shard_ids[start])
            indices = find_sorted_indices(shard_hashes, unique_hashes[start:end])
            matches = np.flatnonzero(indices >= 0)
            counts[:, start + matches] = [
                values[indices[matches]] for values in columns
            ]
        return counts.take(inverse, axis=1)

    def _columns(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            with pa.memory_map(f"{self._folder}/{shard}") as mapped_file:
                num_columns = len(_read_header(mapped_file)[1])
                self._mapped[shard] = [
                    _read_column(mapped_file, i) for i in range(num_columns)
                ]
        return self._mapped[shard]
