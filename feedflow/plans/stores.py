"""Helpers that seed the initial stored state for named queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from feedflow.functions.times import hour_path
from feedflow.jobs.subscribers import subscriber_store
from feedflow.sources.http import STANDARD_QUERIES
from feedflow.sources.tables import read_table
from feedflow.storage.hours import create_hourly_writer
from feedflow.storage.scratch import new_scratch_path
from feedflow.storage.tables import KeyedTable


def create_subscriber_store(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Create a subscriber store seeded from the ``subscribers`` table in ``data_dir``."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return subscriber_store(spark, new_scratch_path(spark, "subscribers"), subscribers)


def create_lake(spark: SparkSession, data_dir: str) -> str:
    """Write both processed tables to a new lake partitioned by hour and return its root path."""
    lake_root = new_scratch_path(spark, "lake")
    for api_name, (endpoint, _) in STANDARD_QUERIES.items():
        snapshots = read_table(spark, data_dir, f"{api_name}_snapshots")
        snapshots_with_hour = snapshots.withColumn("hour_path", hour_path("fetched_at"))
        create_hourly_writer(snapshots_with_hour).parquet(
            f"{lake_root}/{api_name}/{endpoint}"
        )
    return lake_root
