"""Read and write archives with one raw payload per file.

Paths have the form ``raw_data/<api>/<endpoint>/yyyy/MM/dd/HH/data_yyyyMMddHHmmss.json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.http import is_usable
from feedflow.functions.times import object_key
from feedflow.operators.pick import last_by
from feedflow.storage.listing import FIRST_HOUR, LAST_HOUR, list_files
from feedflow.storage.shared_files import read_named_files, write_named_files

_OBJECT_PATH_PATTERN = (
    r"(?s)\A([^/]+)(?:/(.+))?/(\d{4}/\d\d/\d\d/\d\d)/(?:data_(\d{14})\.json|[^/]+)\z"
)


def write_payload_objects(responses: DataFrame, root: str) -> None:
    """Archive the usable responses under ``root``, keeping the latest for each file path."""
    objects = responses.where(is_usable()).select(
        object_key().alias("name"),
        "fetched_at",
        "response_id",
        F.col("payload").alias("text"),
    )
    deduplicated = last_by(objects, ["name"], ["fetched_at", "response_id"])
    write_named_files(deduplicated.withColumn("part_no", F.lit(0)), root)


def read_payload_objects(
    spark: SparkSession,
    root: str,
    first_hour: str = FIRST_HOUR,
    last_hour: str = LAST_HOUR,
) -> DataFrame:
    """Read the files from ``first_hour`` to ``last_hour`` (yyyy/MM/dd/HH) as responses.

    ``root`` is the parent folder of ``raw_data``. The API, endpoint and fetch time are parsed from
    each path and hashed into the response ID, so ingestion is idempotent. If a file name does not
    match the pattern, its fetch time defaults to the start of its hour. Missing hours produce no
    rows. Files are both listed and read on the executors.
    """
    raw_data_dir = f"{root.rstrip('/')}/raw_data"
    listing = list_files(spark, raw_data_dir, first_hour, last_hour)
    paths = listing.select(
        F.substr(F.concat_ws("/", "folder", "name"), F.lit(2)).alias("name")
    )
    api_name, endpoint, hour, file_timestamp = (
        F.regexp_extract("name", _OBJECT_PATH_PATTERN, n) for n in range(1, 5)
    )
    hour_start = F.try_to_timestamp(hour, F.lit("yyyy/MM/dd/HH"))
    fetched_at = F.coalesce(
        F.try_to_timestamp(file_timestamp, F.lit("yyyyMMddHHmmss")), hour_start
    )
    file_key = F.when(file_timestamp != "", file_timestamp).otherwise(F.col("name"))
    return read_named_files(paths.where(hour_start.isNotNull()), raw_data_dir).select(
        F.xxhash64(api_name, endpoint, file_key).alias("response_id"),
        F.xxhash64(api_name, endpoint).alias("feed_id"),
        api_name.alias("api_name"),
        endpoint.alias("endpoint"),
        fetched_at.alias("fetched_at"),
        F.lit(None).cast("int").alias("elapsed_ms"),
        F.lit(200).alias("http_status"),
        F.col("text").alias("payload"),
        F.lit(None).cast("string").alias("error_text"),
    )
