"""Read responses from the landing folder.

Each response is stored as one JSON line, with its payload unmodified, under
``zone=<raw|rejected>/api_name=.../endpoint=.../year=.../month=.../day=.../hour=...``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.storage import files, hours

RAW, REJECTED = "raw", "rejected"
PARTITION_COLUMNS = ("zone", "api_name", "endpoint")
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_LINE_SCHEMA = (
    "response_id bigint, feed_id bigint, fetched_at timestamp, http_status int, outcome string, "
    "object_key string, payload string, error_text string, _corrupt_record string"
)
_ZONE_PARTITIONS_DDL = f"api_name string, endpoint string, {hours.HOUR_PARTITION_DDL}"


def _restore_responses(df: DataFrame) -> DataFrame:
    # Use a corrupt record as the payload, so curation quarantines it like any other invalid payload.
    corrupt_record = F.col("_corrupt_record")
    repaired_cols = {
        "response_id": F.coalesce("response_id", F.xxhash64(corrupt_record)),
        "payload": F.coalesce(corrupt_record, "payload"),
    }
    restored = df.withColumns(repaired_cols).drop("_corrupt_record")
    return hours.with_hour_path(restored, ["api_name", "endpoint"])


def read_landing(
    spark: SparkSession,
    landing: str,
    zone: str = "*",
    api_name: str = "*",
    hour_paths: Sequence[str] | None = None,
    written_after: datetime | None = None,
) -> DataFrame:
    """Read stored responses, listing only the selected partitions. Missing ones yield no rows."""
    schema = f"{_LINE_SCHEMA}, zone string, {_ZONE_PARTITIONS_DDL}"
    source_glob = f"{landing}/zone={zone}/api_name={api_name}"
    if hour_paths:
        source_glob += f"/endpoint=*/{hours.build_hours_glob(hour_paths)}"
    if hour_paths == [] or not files.glob(spark, source_glob):
        return _restore_responses(files.create_empty_df(spark, schema))
    reader = spark.read.schema(schema).option("basePath", landing)
    if written_after:
        reader = reader.option(
            "modifiedAfter", written_after.strftime("%Y-%m-%dT%H:%M:%S")
        )
    return _restore_responses(reader.json(source_glob, timestampFormat=TIME_FORMAT))


def list_raw_files(
    spark: SparkSession, landing: str, hour_paths: Sequence[str]
) -> DataFrame:
    """Return the ``name`` and ``hour_path`` of each raw file in a small set of hour partitions."""
    zone_prefix = f"zone={RAW}/"
    pattern = f"{landing}/{zone_prefix}api_name=*/endpoint=*/{hours.build_hours_glob(hour_paths)}/[^_.]*"
    names = [(path.rpartition(zone_prefix)[2],) for path in files.glob(spark, pattern)]
    files_df = files.create_local_df(spark, names, "name string")
    return files_df.withColumn("hour_path", hours.extract_hour_path(F.col("name")))


def read_raw_files(
    spark: SparkSession, landing: str, names: Sequence[str]
) -> DataFrame:
    """Read responses from raw zone files, using the names returned by :func:`list_raw_files`."""
    zone_path = f"{landing}/zone={RAW}"
    reader = spark.read.schema(f"{_LINE_SCHEMA}, {_ZONE_PARTITIONS_DDL}").option(
        "basePath", zone_path
    )
    paths = [f"{zone_path}/{files.escape_glob(name)}" for name in names]
    return _restore_responses(reader.json(paths, timestampFormat=TIME_FORMAT))
