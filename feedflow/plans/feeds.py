"""Queries for fetching, ingesting and curating the polled feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.analytics import polls
from feedflow.functions.http import has_success_status, classify_response
from feedflow.functions.large_json import parse_with_schema
from feedflow.functions.strict_json import extract_integer, extract_string
from feedflow.functions.times import as_utc, from_micros
from feedflow.jobs import compact, curate
from feedflow.jobs.ingest import ingest
from feedflow.plans.stores import create_lake
from feedflow.sources import http
from feedflow.sources.archive import write_payload_objects
from feedflow.sources.envelopes import (
    CALENDAR,
    DECLARED_FEEDS,
    NEWS,
    Feed,
    filter_successful_responses,
)
from feedflow.sources.lake import summarize_lake
from feedflow.sources.landing import RAW, read_landing
from feedflow.sources.tables import read_table, read_tables, stream_table
from feedflow.storage.scratch import new_scratch_path
from feedflow.streaming import feeds as streams


def _land_and_curate(responses: DataFrame, feed: Feed) -> DataFrame:
    spark = responses.sparkSession
    scratch_dir = new_scratch_path(spark, "curate")
    ingest(filter_successful_responses(responses, feed), f"{scratch_dir}/landing")
    return curate.curate(
        spark, feed, f"{scratch_dir}/landing", f"{scratch_dir}/processed"
    ).read()


def _api_name_column(feed: Feed) -> Column:
    return F.lit(feed.api_name).alias("api_name")


def fetch_feed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each feed's request against its latest recorded response and classify the outcome."""
    requests, responses = read_tables(
        spark, data_dir, "feed_requests", "feed_responses"
    )
    replay_requests = http.with_recorded_responses(requests, responses)
    results = http.fetch(
        replay_requests, http.replay_transport, http.estimate_task_count(requests)
    )
    results = results.withColumn("outcome", classify_response(is_checked=True))
    valid_payload = F.when(F.col("outcome") == "ok", F.col("payload")).alias("payload")
    return results.select(
        "feed_id", "request_url", "response_id", "http_status", "outcome", valid_payload
    )


def ingest_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid responses by API, endpoint and hour, and return outcomes and object keys."""
    landing_dir = new_scratch_path(spark, "landing")
    ingest(read_table(spark, data_dir, "feed_responses"), landing_dir)
    return read_landing(spark, landing_dir).select(
        "response_id", "feed_id", "outcome", "object_key"
    )


def curate_calendar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate calendar envelopes per hour, ignoring the source server."""
    return _land_and_curate(read_table(spark, data_dir, "feed_responses"), CALENDAR)


def curate_news_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate news envelopes per hour and store them in full without a declared schema."""
    curated = _land_and_curate(
        read_table(spark, data_dir, "feed_responses"), Feed(NEWS.api_name)
    )
    articles = F.try_variant_get("document", "$.articles", "array<variant>")
    article_ids = F.transform(
        articles, lambda article: extract_integer(article, "$.id")
    )
    fallback_schema = StructType.fromDDL(
        "source string, articles array<struct<id bigint>>"
    )
    oversized_doc = parse_with_schema(
        F.col("document_text").cast("binary"), fallback_schema
    )["fields"]
    return curated.select(
        "endpoint",
        "hour_path",
        "first_response_id",
        "copies",
        F.coalesce(
            extract_string(F.col("document"), "$.source"), oversized_doc["source"]
        ).alias("source"),
        F.coalesce(article_ids, oversized_doc["articles"]["id"]).alias("article_ids"),
        "processed_time",
    )


def backfill_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both feeds as individual files, backfill all hours, then rerun the latest hour."""
    responses = read_table(spark, data_dir, "feed_responses")
    archive_dir = new_scratch_path(spark, "backfill")
    is_declared = F.col("api_name").isin([feed.api_name for feed in DECLARED_FEEDS])
    write_payload_objects(responses.where(is_declared), archive_dir)

    processed_dir = f"{archive_dir}/processed"
    first_run_time = as_utc(None)
    table = curate.undeclared_table(spark, processed_dir)
    curate.backfill(spark, archive_dir, processed_dir, clock=first_run_time)
    if latest_hour := table.read().agg(F.max("hour_path")).first()[0]:
        curate.backfill(spark, archive_dir, processed_dir, latest_hour, latest_hour)
    return table.read().select(
        F.when(F.col("processed_time") == first_run_time, 1)
        .otherwise(2)
        .alias("run_no"),
        "api_name",
        "endpoint",
        "first_fetched_at",
        "hour_path",
        F.col("copies").alias("files"),
        "processed_time",
    )


def curate_unknown_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every API as a newly added feed with no declared schema.

    Returns each stored envelope as JSON with its inferred type, from one table covering all hours.
    """
    responses = read_table(spark, data_dir, "feed_responses")
    scratch_dir = new_scratch_path(spark, "curate")
    landing_dir = f"{scratch_dir}/landing"
    processed_dir = f"{scratch_dir}/processed"
    ingest(responses.where(has_success_status()), landing_dir)
    curate.curate_undeclared(
        read_landing(spark, landing_dir, RAW), processed_dir, ignored=()
    )
    return (
        curate.undeclared_table(spark, processed_dir)
        .read()
        .select(
            "api_name",
            "endpoint",
            "hour_path",
            "first_response_id",
            "copies",
            F.schema_of_variant("document").alias("document_type"),
            F.coalesce(F.to_json("document"), "document_text").alias("document"),
        )
    )


def curate_lookback_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one scheduled curation of both feeds as of the latest poll time."""
    responses = read_table(spark, data_dir, "feed_responses")
    run_time = from_micros(
        responses.agg(F.max(F.unix_micros("fetched_at"))).first()[0] or 0
    )
    scratch_dir = new_scratch_path(spark, "curate")
    landing_dir = f"{scratch_dir}/landing"
    processed_dir = f"{scratch_dir}/processed"
    ingest(responses.where(has_success_status()), landing_dir)

    def curate_feed(feed: Feed) -> DataFrame:
        curated = curate.curate_lookback(
            spark, feed, landing_dir, processed_dir, run_time
        )
        columns = (
            "endpoint",
            "hour_path",
            "first_response_id",
            "copies",
            "processed_time",
        )
        return curated.select(_api_name_column(feed), *columns)

    return curate_feed(CALENDAR).union(curate_feed(NEWS))


def quarantine_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine response payloads that curation cannot parse, with the reason for each."""
    responses = read_table(spark, data_dir, "feed_responses")
    return curate.quarantine_responses(
        responses, new_scratch_path(spark, "quarantine")
    ).read()


def dedup_without_nested_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate calendar envelopes, also ignoring each event's nested source link."""
    responses = read_table(spark, data_dir, "feed_responses")
    return polls.collapse_without(responses, CALENDAR, "body.source")


def compact_calendar_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append snapshots to hourly partitions, compact them and return the resulting rows."""
    snapshots = read_table(spark, data_dir, "calendar_snapshots")
    table = compact.snapshot_table(spark, new_scratch_path(spark, "snapshots"))
    compact.append_snapshots(snapshots, table)
    compact.compact_snapshots(table)
    event_count = F.array_size("body").alias("event_count")
    return table.read().select(
        "hour_path", "snapshot_id", "processed_time", event_count, "stored_rows"
    )


def scan_processed_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both processed tables to a lake partitioned by hour and summarize its contents."""
    return summarize_lake(spark, create_lake(spark, data_dir))


def object_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that would overwrite each other if keyed by API, endpoint and second."""
    return polls.key_collisions(read_table(spark, data_dir, "feed_responses"))


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize poll outcomes and payload changes per feed and hour."""
    return polls.hourly_health(
        read_table(spark, data_dir, "feed_responses"),
        read_table(spark, data_dir, "feed_requests"),
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive failed polls, with its length and recovery time."""
    return polls.outages(read_table(spark, data_dir, "feed_responses"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed field path and JSON type, and when it appeared and disappeared."""
    return polls.schema_drift(read_table(spark, data_dir, "feed_responses"))


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per API and hour."""
    return polls.latency_percentiles(read_table(spark, data_dir, "feed_responses"))


def poll_yield_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each feed's polls with new data, for tuning its polling interval."""
    return polls.poll_yield(read_table(spark, data_dir, "feed_responses"))


def curation_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly curation lag and the number of snapshots that scheduled runs would miss."""

    def compute_lag(feed: Feed) -> DataFrame:
        snapshots = read_table(spark, data_dir, f"{feed.api_name}_snapshots")
        return polls.curation_lag(snapshots, curate.LOOKBACK).select(
            _api_name_column(feed), "*"
        )

    return compute_lag(CALENDAR).union(compute_lag(NEWS))


def stream_poll_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one snapshot per feed and minute from the response stream."""
    output_dir = new_scratch_path(spark, "polls")
    responses = stream_table(spark, data_dir, "feed_responses")
    streams.land_minute_snapshots(responses, output_dir).awaitTermination()
    return streams.snapshot_index(spark, output_dir).read().drop("fetched_at")


def stream_curate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate both feeds from the raw file stream and list the stored envelopes."""
    scratch_dir = new_scratch_path(spark, "curate")
    landing_dir = f"{scratch_dir}/landing"
    processed_dir = f"{scratch_dir}/processed"
    ingest(
        read_table(spark, data_dir, "feed_responses").where(has_success_status()),
        landing_dir,
    )
    streams.curate_continuously(spark, landing_dir, processed_dir).awaitTermination()

    def read_curated(feed: Feed, items_column: str) -> DataFrame:
        curated = curate.processed_table(spark, processed_dir, feed).read()
        item_count = F.array_size(items_column).alias("item_count")
        return curated.select(
            _api_name_column(feed),
            "endpoint",
            "hour_path",
            "first_response_id",
            item_count,
        )

    return read_curated(CALENDAR, "body").unionByName(read_curated(NEWS, "articles"))
