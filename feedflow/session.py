"""The Spark session settings that the library depends on."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Required for correctness: dates and hours are UTC, and duplicate JSON keys keep the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and memory, so the cluster configuration takes precedence.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Idempotent."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    preferred = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        preferred["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in preferred.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    # Serialize the few functions that run in Python workers by value, so the package does not
    # need to be installed on the executors.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def get_session(app_name: str = "feedflow") -> SparkSession:
    """Get or create a session and apply the library's settings."""
    return prepare(SparkSession.builder.appName(app_name).getOrCreate())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
