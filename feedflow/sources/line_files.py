"""Read text lines with their source file and byte offset, independent of how files are split.

Spark's text reader also splits files, but does not expose a line's byte offset. Here Spark lists
the files and distributes byte ranges across tasks. Each line belongs to the range in which it
starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.session import prepare, shuffle_partitions
from feedflow.storage.shared_files import resolve_uri

SPLIT_BYTES = 128 << 20

_BLOCK_BYTES = 4 << 20
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|zst)\z"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_lines(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return (file, modified_at, byte_offset, line) for each line, with its LF or CRLF stripped.

    Compressed files are not splittable, so one task decompresses each. Their offsets refer to the
    decompressed content, and their lines are repartitioned by offset range for parallel parsing.
    """
    reader = prepare(spark).readStream if streaming else prepare(spark).read
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = reader.format("binaryFile").schema(schema).load(path)
    is_splittable = ~F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    max_start = F.when(
        is_splittable, F.greatest(F.col("length") - 1, F.lit(0))
    ).otherwise(0)
    ranges = files_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("modificationTime").alias("modified_at"),
        F.explode(F.sequence(F.lit(0), max_start, F.lit(split_bytes))).alias("start"),
        F.when(is_splittable, split_bytes).alias("size"),
    )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, modified_at, start, size in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            for offsets, lines in read_lines_in_range(
                file.as_py(), start.as_py(), size.as_py()
            ):
                file_metadata = [
                    pa.repeat(value, len(lines)) for value in (file, modified_at)
                ]
                columns = [*file_metadata, offsets, pa.array(lines, pa.binary())]
                yield pa.record_batch(
                    columns, ["file", "modified_at", "byte_offset", "line"]
                )

    num_partitions = shuffle_partitions(spark)
    schema = "file string, modified_at timestamp, byte_offset bigint, line binary"
    plain_df, decompressed_df = (
        ranges.where(predicate)
        .repartition(num_partitions)
        .mapInArrow(read_ranges, schema)
        for predicate in ("size IS NOT NULL", "size IS NULL")
    )
    repartitioned = decompressed_df.repartition(
        num_partitions, "file", F.floor(F.col("byte_offset") / split_bytes)
    )
    return plain_df.union(repartitioned).withColumn(
        "line", F.col("line").cast("string")
    )


def read_lines_in_range(
    uri: str, start: int, size: int | None
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield (offsets, lines) for lines starting in a byte range. Read to EOF if ``size`` is None."""
    file_system, path = resolve_uri(uri)
    # Start one byte early to detect whether a line begins exactly at the range boundary.
    position = max(start - 1, 0)
    end = start + size if size else np.inf
    with (file_system.open_input_file if size else file_system.open_input_stream)(
        path
    ) as stream:
        if position:
            stream.seek(position)
        for lines in _iter_line_batches(
            stream, min(size or _BLOCK_BYTES, _BLOCK_BYTES)
        ):
            offsets = position + np.cumsum([0, *(len(line) + 1 for line in lines)])
            if position == 0:
                lines[0] = lines[0].removeprefix(_BYTE_ORDER_MARK)
            in_range = slice(*np.searchsorted(offsets[:-1], [start, end]))
            yield offsets[in_range], [
                line.removesuffix(b"\r") for line in lines[in_range]
            ]
            if (position := offsets[-1]) >= end:
                return


def _iter_line_batches(
    stream: pa.NativeFile, block_bytes: int
) -> Iterator[list[bytes]]:
    partial_line = bytearray()
    while block := stream.read(block_bytes):
        complete_lines, newline, remainder = block.rpartition(b"\n")
        if newline:
            yield (bytes(partial_line) + complete_lines).split(b"\n")
            partial_line.clear()
        partial_line += remainder
    if partial_line:
        yield [bytes(partial_line)]
