"""Compaction of the append-only calendar snapshot table, where each run re-appends an hour's data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.times import hour_path
from feedflow.schemas import TABLES
from feedflow.storage.tables import HourlyTable


def snapshot_table(spark: SparkSession, folder: str) -> HourlyTable:
    """Return the calendar snapshot table, partitioned by hour.

    ``stored_rows`` is the number of appended rows that each row represents.
    """
    schema = f"{TABLES['calendar_snapshots']}, stored_rows bigint, hour_path string"
    return HourlyTable(spark, folder, schema)


def append_snapshots(snapshots: DataFrame, table: HourlyTable) -> None:
    """Append snapshots to hourly partitions based on ``fetched_at``."""
    metadata_columns = {"stored_rows": F.lit(1), "hour_path": hour_path("fetched_at")}
    table.append(snapshots.withColumns(metadata_columns))


def compact_snapshots(
    table: HourlyTable, hour_paths: Sequence[str] | None = None
) -> None:
    """Deduplicate envelopes within all or selected hourly partitions, keeping the earliest row.

    The rewritten partitions become visible to readers atomically, once all of them are written.
    """
    earliest = F.min(F.struct("processed_time", "snapshot_id", "feed_id", "fetched_at"))
    deduplicated = (
        table.read(hour_paths)
        .groupBy("hour_path", "page", "body")
        .agg(earliest.alias("_row"), F.sum("stored_rows").alias("stored_rows"))
    )
    table.replace(
        deduplicated.select("hour_path", "page", "body", "stored_rows", "_row.*")
    )
