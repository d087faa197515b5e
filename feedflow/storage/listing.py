"""Distributed file listing for hourly partitioned folders."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.session import prepare, shuffle_partitions
from feedflow.storage import files
from feedflow.storage.scratch import materialize_with_metrics
from feedflow.storage.shared_files import resolve_uri

FIRST_HOUR = "0000/00/00/00"
LAST_HOUR = "9999/99/99/99"

# Matches the last four path segments of an hourly partition, each a bare value or name=value.
_HOUR_FOLDER_PATTERN = re.compile(
    r"/(?:\w+=)?(\d{4})" + r"/(?:\w+=)?(\d\d)" * 3 + r"\Z"
)
_ENTRY_SCHEMA = pa.schema({"folder": pa.string(), "name": pa.string()})


def list_files(
    spark: SparkSession,
    root: str,
    first_hour: str = FIRST_HOUR,
    last_hour: str = LAST_HOUR,
    listings_per_task: int = 256,
) -> DataFrame:
    """List non-hidden files under ``root`` as (folder, name) rows, skipping out-of-range hours.

    ``folder`` is relative to ``root``, such as ``/news/2025/03/01/09``. Only the last four segments
    identify an hourly partition, so parent folder names may look like date parts. Partitions
    outside the range are never listed, and a missing root returns no rows.

    The executors traverse the tree breadth-first, and the driver collects only a count. Each task
    descends into subfolders until it has made ``listings_per_task`` calls, a limit that doubles
    each round. The remaining folders are then repartitioned for the next round.
    """
    root_uri = files.uri(prepare(spark), root).rstrip("/")
    pending_df = spark.range(1, numPartitions=1).select(F.lit("").alias("folder"))
    file_dfs = []
    while True:
        walk = partial(
            _walk, root_uri, first_hour, last_hour, listings_per_task << len(file_dfs)
        )
        entries_df, metrics = materialize_with_metrics(
            pending_df.mapInArrow(walk, "folder string, name string"),
            folders=F.count_if(F.col("name").isNull()),
        )
        file_dfs.append(entries_df.where("name IS NOT NULL"))
        if not metrics["folders"]:
            return reduce(DataFrame.union, file_dfs)
        num_partitions = min(metrics["folders"], shuffle_partitions(spark))
        pending_df = entries_df.where("name IS NULL").repartition(num_partitions)


def _walk(
    top: str,
    first_hour: str,
    last_hour: str,
    listings: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the files under the given folders, plus a null-name row for each unvisited folder."""
    file_system, base_path = resolve_uri(top)

    def should_visit(folder: str) -> bool:
        hour_match = _HOUR_FOLDER_PATTERN.search(folder)
        return (
            not hour_match or first_hour <= "/".join(hour_match.groups()) <= last_hour
        )

    for batch in batches:
        queue = deque(batch["folder"].to_pylist())
        for _ in range(max(listings, len(queue))):
            if not queue:
                break
            folder, file_names = queue.popleft(), []
            selector = fs.FileSelector(base_path + folder, allow_not_found=True)
            for entry in file_system.get_file_info(selector):
                if entry.base_name.startswith(("_", ".")):
                    continue
                if entry.is_file:
                    file_names.append(entry.base_name)
                elif should_visit(subfolder := f"{folder}/{entry.base_name}"):
                    queue.append(subfolder)
            if file_names:
                yield pa.record_batch(
                    [[folder] * len(file_names), file_names], _ENTRY_SCHEMA
                )
        yield pa.record_batch([list(queue), [None] * len(queue)], _ENTRY_SCHEMA)
