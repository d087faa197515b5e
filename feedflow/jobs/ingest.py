"""Ingest polled responses into the landing folder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.http import classify_response
from feedflow.functions.times import hour_path, lookback_hour, object_key
from feedflow.operators.columns import with_column_evaluated_once
from feedflow.sources.arrivals import notify_arrivals, has_stream_consumer
from feedflow.sources.http import Transport, fetch
from feedflow.sources.landing import (
    PARTITION_COLUMNS,
    RAW,
    REJECTED,
    TIME_FORMAT,
    read_landing,
)
from feedflow.storage import files, hours
from feedflow.storage.scratch import materialize

LANDED = "landed"

_RESPONSE_COLUMNS = (
    "response_id",
    "feed_id",
    "api_name",
    "endpoint",
    "fetched_at",
    "http_status",
    "payload",
    "error_text",
)
# Split large hourly partitions by feed rather than by time. This colocates duplicate polls in one
# file, so curation can deduplicate them before its first shuffle.
_LAYOUT_COLUMNS = ("api_name", "endpoint", "hour_path", "feed_id", "response_id")


def ingest(responses: DataFrame, landing: str) -> None:
    """Write valid JSON responses to the raw zone and the rest, with outcomes, to the rejected zone.

    Each response is written once. Those already in the landing folder are skipped, so a retry
    completes an interrupted run and adds nothing after a successful one.
    """
    land(responses, classify_response(LANDED), landing)


def land(responses: DataFrame, outcome: Column, landing: str, label: str = "") -> None:
    """Write each new response to the landing folder once, with its ``outcome``.

    By passing a ``label``, the caller guarantees that only an earlier attempt with that label could
    have written these responses. The first attempt then reads no existing data, and retries read
    only the files written since it started.
    """
    new_responses = _prepare_new_responses(responses, outcome, landing, label)
    writer = hours.create_hourly_writer(
        new_responses, PARTITION_COLUMNS, rebalance=False, order=["feed_id"]
    )
    writer.json(landing, timestampFormat=TIME_FORMAT)
    if has_stream_consumer(responses.sparkSession, landing):
        # Include the previous hour to cover notifications missed by an interrupted run.
        timestamps = responses.selectExpr(
            "explode(array(fetched_at, fetched_at - INTERVAL 1 HOUR)) at"
        )
        affected_hours = hours.collect_distinct_hours(
            timestamps.select(hour_path("at").alias("hour_path"))
        )
        notify_arrivals(responses.sparkSession, landing, affected_hours)


def _read_landed_responses(
    incoming: DataFrame, landing: str, label: str
) -> DataFrame | None:
    """Read the previously ingested responses that may overlap with ``incoming``."""
    spark = incoming.sparkSession
    marker_path = f"{landing}/_attempts/{label}"
    if not label:
        has_data = files.has_data(spark, landing)
        return (
            read_landing(
                spark, landing, hour_paths=hours.collect_distinct_hours(incoming)
            )
            if has_data
            else None
        )
    started_at = files.modified_at(spark, marker_path)
    if started_at is None:
        files.create_marker(spark, marker_path)
        return None
    # A retried poll may fall in a later hourly partition than the first attempt.
    first_attempt_hours = {
        lookback_hour(started_at, timedelta(hours=offset)) for offset in (0, 1)
    }
    hour_paths = sorted({*hours.collect_distinct_hours(incoming), *first_attempt_hours})
    cutoff = started_at - timedelta(seconds=1)
    return read_landing(spark, landing, hour_paths=hour_paths, written_after=cutoff)


def _prepare_new_responses(
    responses: DataFrame, outcome: Column, landing: str, label: str = ""
) -> DataFrame:
    validation_columns = ["is_json"] if "is_json" in responses.columns else []
    incoming = responses.select(
        *_RESPONSE_COLUMNS,
        *validation_columns,
        hour_path("fetched_at").alias("hour_path"),
    )
    if existing := _read_landed_responses(incoming, landing, label):
        incoming = incoming.join(
            existing.select("response_id"), "response_id", "left_anti"
        )
    # One shuffle colocates duplicates, limits files per partition and splits very large partitions.
    incoming = incoming.repartitionByRange(*_LAYOUT_COLUMNS).distinct()
    is_landed = F.col("outcome") == LANDED
    location_columns = {
        "zone": F.when(is_landed, RAW).otherwise(REJECTED),
        "object_key": F.when(is_landed, object_key()),
    }
    return (
        with_column_evaluated_once(incoming, "outcome", outcome)
        .withColumns(location_columns)
        .drop(*validation_columns)
    )


def poll(
    requests: DataFrame,
    transport: Transport,
    landing: str,
    num_tasks: int | None = None,
) -> DataFrame:
    """Poll each feed once, write the responses to the landing folder and return them."""
    responses = fetch(requests, transport, num_tasks).withColumn(
        "response_id", F.coalesce("response_id", F.xxhash64("feed_id", "fetched_at"))
    )
    # Live responses are not reproducible, so materialize them before any downstream use.
    responses = materialize(responses)
    land(responses, classify_response(LANDED, is_checked=True), landing)
    return responses
