"""Curate raw JSON into processed tables, deduplicating envelopes per endpoint and hour.

Feeds with a declared schema are stored in typed columns. Other feeds are stored in a single variant
column, which tolerates schema drift. Envelopes that exceed the variant depth or size limit fall
back to a separate text column.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.functions.http import has_success_status
from feedflow.functions.times import as_utc, hour_path, lookback_hour
from feedflow.operators.columns import drop_fields
from feedflow.sources import archive
from feedflow.sources.envelopes import (
    DECLARED_FEEDS,
    NEWS,
    Feed,
    with_document,
    with_feed_fields,
    with_rejection_reason,
)
from feedflow.sources.landing import RAW, read_landing
from feedflow.storage import files, hours
from feedflow.storage.listing import FIRST_HOUR, LAST_HOUR
from feedflow.storage.scratch import materialize_with_metrics
from feedflow.storage.tables import Commit, HourlyTable, Table

LOOKBACK = timedelta(minutes=2)

_PARTITION_COLUMNS = ["endpoint", "hour_path"]
_LINEAGE_SCHEMA = "endpoint string, hour_path string, first_response_id bigint"
_DOCUMENT_SCHEMA = "document_key binary, document variant, document_text string"
_DOCUMENT_COLUMNS = ("document", "document_text")
_FIRST_RESPONSE_COLUMNS = ("first_response_id", "first_fetched_at")

# Map inferred type names to their DDL equivalents. The pattern matches field names with their
# backticks or colon so that they are never replaced.
_DDL_TYPES = {"OBJECT": "STRUCT", "VOID": "STRING"}
_INFERRED_TYPE = re.compile(r"`[^`]*`|\w+:?")


def _get_content_schema(spark: SparkSession, feed: Feed) -> StructType:
    if feed.shape is None:
        return StructType.fromDDL(_DOCUMENT_SCHEMA)
    return drop_fields(files.create_empty_df(spark, feed.shape), feed.ignored).schema


def processed_table(spark: SparkSession, processed: str, feed: Feed) -> HourlyTable:
    """Return the table of a feed's envelopes, each with its first response ID and response count."""
    lineage_schema = StructType.fromDDL(f"{_LINEAGE_SCHEMA}, copies bigint")
    schema = StructType([*lineage_schema, *_get_content_schema(spark, feed)]).add(
        "processed_time", "timestamp"
    )
    return HourlyTable(
        spark, f"{processed}/{feed.api_name}", schema, above=["endpoint"]
    )


def quarantine_table(spark: SparkSession, processed: str, feed: Feed) -> Table:
    """Return the table of a feed's unparseable payloads and their rejection reasons."""
    folder = f"{processed}/_set_aside/{feed.api_name}"
    return Table(spark, folder, f"{_LINEAGE_SCHEMA}, reason string, payload string")


def undeclared_table(spark: SparkSession, processed: str) -> HourlyTable:
    """Return the table of schemaless envelopes from arbitrary APIs, partitioned by API."""
    schema = (
        f"api_name string, {_LINEAGE_SCHEMA}, first_fetched_at timestamp, copies bigint, "
        f"{_DOCUMENT_SCHEMA}, processed_time timestamp"
    )
    return HourlyTable(
        spark, f"{processed}/undeclared", schema, above=["api_name", "endpoint"]
    )


def undeclared_quarantine_table(spark: SparkSession, processed: str) -> Table:
    """Return the table of payloads that :func:`curate_undeclared` could not parse, with reasons."""
    schema = f"api_name string, {_LINEAGE_SCHEMA}, reason string, payload string"
    return Table(spark, f"{processed}/_set_aside/undeclared", schema)


def _merge_duplicates(df: DataFrame) -> DataFrame:
    """Merge rows with the same content, keeping the first response and summing ``copies``."""
    aggregations = [
        F.min(name).alias(name)
        for name in _FIRST_RESPONSE_COLUMNS
        if name in df.columns
    ]
    aggregations.append(F.sum("copies").alias("copies"))
    document_columns = [name for name in _DOCUMENT_COLUMNS if name in df.columns]
    aggregations += [
        F.min_by(name, "first_response_id").alias(name) for name in document_columns
    ]
    key_columns = df.drop(*_FIRST_RESPONSE_COLUMNS, "copies", *document_columns).columns
    return df.groupBy(*key_columns).agg(*aggregations)


def _deduplicate_payloads(raw: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Deduplicate payloads per endpoint and hour."""
    first_response_id = F.col("response_id").alias("first_response_id")
    # Most polls return exactly the previous payload, so deduplicate first to parse it only once.
    return _merge_duplicates(
        raw.select(
            *extra_columns,
            *_PARTITION_COLUMNS,
            "payload",
            first_response_id,
            F.lit(1).alias("copies"),
        )
    )


def _deduplicate_envelopes(parsed: DataFrame) -> DataFrame:
    """Deduplicate parsed envelopes, keeping the raw payload only for rows that failed to parse."""
    invalid_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    return _merge_duplicates(parsed.withColumn("payload", invalid_payload))


def _quarantine_unreadable(
    envelopes: DataFrame, table: Table, label: str = ""
) -> DataFrame:
    """Quarantine unparseable payloads in ``table`` and return the valid envelopes."""
    materialized, metrics = materialize_with_metrics(
        envelopes, unreadable=F.count("reason")
    )
    if metrics["unreadable"]:
        invalid_rows = materialized.where(F.col("reason").isNotNull()).select(
            *table.schema.names
        )
        table.append_unseen(invalid_rows, ["first_response_id"], label=label)
    return materialized.where(F.col("reason").isNull()).drop("reason", "payload")


def _parse_and_quarantine(
    raw: DataFrame, feed: Feed, processed: str, label: str = ""
) -> DataFrame:
    if feed.shape is None:
        parsed = with_document(_deduplicate_payloads(raw), feed.ignored, F.lit(True))
    else:
        parsed = drop_fields(
            with_feed_fields(_deduplicate_payloads(raw), feed), feed.ignored
        )
    table = quarantine_table(raw.sparkSession, processed, feed)
    return _quarantine_unreadable(_deduplicate_envelopes(parsed), table, label)


def _write_envelopes(
    envelopes: DataFrame,
    table: HourlyTable,
    clock: datetime | None,
    append: bool,
    hour_paths: Sequence[str] | None = None,
) -> Commit:
    """Append the envelopes, or overwrite only the hourly partitions that changed."""
    processed_time = F.lit(as_utc(clock))
    if append:
        return table.append(envelopes.withColumn("processed_time", processed_time))
    if table.commits():
        partition_columns = [*table.above, "hour_path"]
        comparison_columns = [*partition_columns, "first_response_id", "copies"]
        changes = envelopes.join(
            table.read(hour_paths), comparison_columns, "left_anti"
        )
        envelopes = envelopes.join(
            changes.select(*partition_columns).distinct(),
            partition_columns,
            "left_semi",
        )
    return table.replace(envelopes.withColumn("processed_time", processed_time))


def curate(
    spark: SparkSession,
    feed: Feed,
    landing: str,
    processed: str,
    hour_paths: Sequence[str] | None = None,
    clock: datetime | None = None,
    append: bool = False,
) -> HourlyTable:
    """Update a feed's processed table from its raw JSON, for all or selected hourly partitions.

    Only changed partitions are overwritten, so reruns are idempotent. With ``append``, existing
    rows are kept and every run appends its output. Missing input is not an error.
    """
    table = processed_table(spark, processed, feed)
    raw = read_landing(spark, landing, RAW, feed.api_name, hour_paths)
    _write_envelopes(
        _parse_and_quarantine(raw, feed, processed), table, clock, append, hour_paths
    )
    return table


def curate_lookback(
    spark: SparkSession,
    feed: Feed,
    landing: str,
    processed: str,
    clock: datetime,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Append and return the envelopes for the hour containing ``clock - lookback``.

    The lookback lets the first scheduled run of an hour pick up the previous hour's last files.
    """
    hour_paths = [lookback_hour(clock, lookback)]
    table = curate(spark, feed, landing, processed, hour_paths, clock, append=True)
    return table.read_commit(table.commits()[-1], hour_paths)


def curate_undeclared(
    raw: DataFrame,
    processed: str,
    clock: datetime | None = None,
    append: bool = False,
    ignored: Sequence[str] = ("source",),
    exempt_apis: Sequence[str] = (NEWS.api_name,),
) -> Commit:
    """Curate responses like :func:`curate`, but for all APIs in one job and without a schema.

    Top-level fields listed in ``ignored`` are dropped, except for the APIs in ``exempt_apis``.
    """
    spark = raw.sparkSession
    first_fetched_at = F.col("fetched_at").alias("first_fetched_at")
    payloads = _deduplicate_payloads(raw, "api_name", first_fetched_at)
    parsed = with_document(
        payloads, ignored, ~F.col("api_name").isin(list(exempt_apis))
    )
    quarantine = undeclared_quarantine_table(spark, processed)
    envelopes = _quarantine_unreadable(_deduplicate_envelopes(parsed), quarantine)
    return _write_envelopes(
        envelopes, undeclared_table(spark, processed), clock, append
    )


def backfill(
    spark: SparkSession,
    archive_root: str,
    processed: str,
    first_hour: str = FIRST_HOUR,
    last_hour: str = LAST_HOUR,
    clock: datetime | None = None,
) -> Commit:
    """Append archived envelopes for a range of hours, reading only those partitions."""
    objects = archive.read_payload_objects(spark, archive_root, first_hour, last_hour)
    raw = objects.withColumn("hour_path", hour_path("fetched_at"))
    return curate_undeclared(raw, processed, clock, append=True)


def merge_new_files(raw: DataFrame, feed: Feed, processed: str, label: str) -> None:
    """Merge unprocessed responses into their hourly partitions without reparsing existing data."""
    table = processed_table(raw.sparkSession, processed, feed)
    if table.find(label):
        return
    feed_responses = raw.where(F.col("api_name") == feed.api_name)
    merged = _parse_and_quarantine(feed_responses, feed, processed, label)
    if table.commits():
        existing = table.read(hours.collect_distinct_hours(merged)).drop(
            "processed_time"
        )
        affected_rows = existing.join(
            merged.select(*_PARTITION_COLUMNS).distinct(),
            _PARTITION_COLUMNS,
            "left_semi",
        )
        merged = _merge_duplicates(merged.unionByName(affected_rows))
    table.replace(merged.withColumn("processed_time", F.lit(as_utc(None))), label)


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast an undeclared feed's ``document`` column to a struct inferred from all input rows.

    Fields with conflicting types remain variants, and all-null fields become strings.
    Envelopes stored in ``document_text`` are left unchanged.
    """
    [[inferred_schema]] = df.agg(F.schema_of_variant_agg("document")).collect()
    ddl = _INFERRED_TYPE.sub(
        lambda match: _DDL_TYPES.get(match[0], match[0]), inferred_schema
    )
    return df.withColumn("document", F.col("document").cast(ddl))


def quarantine_responses(
    responses: DataFrame, folder: str, feeds: Sequence[Feed] = DECLARED_FEEDS
) -> Table:
    """Quarantine successful responses that cannot be parsed, with their raw payload and reason."""
    successful = responses.where(has_success_status()).select(
        "response_id", "api_name", hour_path("fetched_at").alias("hour_path"), "payload"
    )
    invalid_rows = (
        with_rejection_reason(successful, feeds)
        .where(F.col("reason").isNotNull())
        .distinct()
    )
    schema = "response_id bigint, api_name string, hour_path string, reason string, payload string"
    table = Table(responses.sparkSession, folder, schema)
    table.append_unseen(invalid_rows, ["response_id"])
    return table
