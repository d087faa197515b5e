"""Helpers for the hourly partition layout: ``year=yyyy/month=MM/day=dd/hour=HH``.

Each row's hour is held in an ``hour_path`` column formatted as ``yyyy/MM/dd/HH``. It is stored only
as partition values, so filtering on it enables partition pruning.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")
HOUR_PARTITION_DDL = ", ".join(f"{name} string" for name in HOUR_PARTITION_COLUMNS)


def create_hourly_writer(
    df: DataFrame,
    outer_columns: Sequence[str] = (),
    inner_columns: Sequence[str] = (),
    rebalance: bool = True,
    order: Sequence[str] = (),
) -> DataFrameWriter:
    """Create an append-mode writer partitioned by ``outer_columns``, hour, then ``inner_columns``.

    Rebalancing avoids small files while still splitting a skewed hour across many tasks. It is
    unnecessary if ``df`` is already range-partitioned by hour. Each file is sorted by ``order`` as
    part of the sort that a partitioned write already requires.
    """
    parts = F.split("hour_path", "/")
    hour_columns = {
        name: parts[index] for index, name in enumerate(HOUR_PARTITION_COLUMNS)
    }
    partition_columns = [*outer_columns, *HOUR_PARTITION_COLUMNS, *inner_columns]
    return (
        (df.hint("rebalance", *outer_columns, "hour_path") if rebalance else df)
        .withColumns(hour_columns)
        .drop("hour_path")
        .sortWithinPartitions(*partition_columns, *order)
        .write.mode("append")
        .partitionBy(*partition_columns)
        # Use a unique staging folder so that files left by a crashed job are never committed.
        .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31 - 1))
    )


def with_hour_path(df: DataFrame, outer_columns: Sequence[str] = ()) -> DataFrame:
    """Rebuild ``hour_path`` from the partition columns.

    Spark reads empty partition values as null, so nulls in ``outer_columns`` become empty strings.
    """
    restored_columns = {name: F.coalesce(name, F.lit("")) for name in outer_columns}
    return df.withColumns(
        {**restored_columns, "hour_path": F.concat_ws("/", *HOUR_PARTITION_COLUMNS)}
    ).drop(*HOUR_PARTITION_COLUMNS)


def extract_hour_path(path: Column) -> Column:
    """Extract ``hour_path`` from a path, or return null if it contains no hourly partition."""
    partition_path = F.regexp_substr(
        path, F.lit("".join(rf"/{name}=\d+" for name in HOUR_PARTITION_COLUMNS))
    )
    return F.substr(F.regexp_replace(partition_path, r"\w+=", ""), F.lit(2))


def build_hours_glob(hour_paths: Sequence[str] | None = None) -> str:
    """Build a glob that matches the given hourly partitions, or all of them by default."""
    if hour_paths is None:
        hour_paths = ["*/*/*/*"]
    partition_paths = (
        "/".join(
            f"{name}={value}"
            for name, value in zip(HOUR_PARTITION_COLUMNS, path.split("/"), strict=True)
        )
        for path in hour_paths
    )
    return "{" + ",".join(partition_paths) + "}"


def collect_distinct_hours(df: DataFrame) -> list[str]:
    """Collect the sorted distinct hours: at most 8,760 per year, regardless of row count."""
    return sorted(row.hour_path for row in df.select("hour_path").distinct().collect())
