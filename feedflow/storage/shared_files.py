"""Direct file I/O from tasks, on storage shared by all executors.

Uses PyArrow, which supports mounted file systems, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import posixpath
import re
import string
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.session import shuffle_partitions
from feedflow.storage import files

_MAX_CONCURRENT_FILES = 16


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), string.punctuation)
    )


def names_in(uri: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist.

    Dotfiles, such as temporary files and checksums, are excluded.
    """
    file_system, path = resolve_uri(uri)
    entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(
        entry.base_name for entry in entries if not entry.base_name.startswith(".")
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = resolve_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that is atomically published to ``uri`` if the block succeeds.

    A failed task leaves at most a hidden temporary file, and a retry overwrites earlier output.
    """
    file_system, path = resolve_uri(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def read_named_files(df: DataFrame, folder: str) -> DataFrame:
    """Add a ``text`` column with the contents of ``folder/name``, or null if the file is missing.

    No folders are listed, and file names are never collected to the driver.
    """
    spark = df.sparkSession
    root = files.uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_uri(root)

        def read_file(name: str) -> bytes | None:
            try:
                with file_system.open_input_stream(f"{base_path}/{name}") as stream:
                    return stream.read()
            except FileNotFoundError:
                return None

        with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
            for batch in batches:
                for start in range(0, len(batch), _MAX_CONCURRENT_FILES):
                    chunk = batch.slice(start, _MAX_CONCURRENT_FILES)
                    contents = pool.map(read_file, chunk["name"].to_pylist())
                    yield chunk.append_column("text", pa.array(contents, pa.binary()))

    schema = StructType(list(df.schema)).add("text", "binary")
    contents_df = df.repartition(shuffle_partitions(spark), "name").mapInArrow(
        read_partition, schema
    )
    return contents_df.withColumn("text", F.col("text").cast("string"))


def write_named_files(parts_df: DataFrame, folder: str) -> None:
    """Write (name, part_no, text) rows as one file per ``name``, a path relative to ``folder``.

    Existing files are replaced atomically. Parts are streamed rather than collected in memory.
    """
    spark = parts_df.sparkSession
    root = files.uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, file_rows in groupby(rows, itemgetter("name")):
            if ".." in name.split("/"):
                raise ValueError(f"{name} would lie outside {root}.")
            with new_file(f"{root}/{quote(name)}") as stream:
                for row in file_rows:
                    stream.write(row["data"] or b"")
        yield from ()

    sorted_df = parts_df.repartition(shuffle_partitions(spark), "name")
    sorted_df = sorted_df.sortWithinPartitions("name", "part_no")
    output_df = sorted_df.select("name", F.col("text").cast("binary").alias("data"))
    output_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
