"""Streaming jobs that poll, curate and publish feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedflow.analytics.polls import POLL_ORDER
from feedflow.functions.http import is_usable, classify_response
from feedflow.functions.text import fingerprint
from feedflow.functions.times import object_key, read_instant
from feedflow.jobs.curate import merge_new_files, processed_table
from feedflow.jobs.ingest import LANDED, land
from feedflow.jobs.publish import PublishedLog, build_streaming_event_messages
from feedflow.operators.joins import filter_to_time_range
from feedflow.operators.pick import first_by
from feedflow.sinks.topics import Topic
from feedflow.sources.arrivals import stream_arrivals
from feedflow.sources.envelopes import (
    DECLARED_FEEDS,
    NEWS,
    Feed,
    filter_successful_responses,
    parse_envelopes,
)
from feedflow.sources.http import Transport
from feedflow.sources.landing import list_raw_files, read_raw_files
from feedflow.sources.poll_stream import stream_polls
from feedflow.sources.sightings import (
    extract_article_sightings,
    extract_event_sightings,
    get_sighting_order_columns,
)
from feedflow.storage import hours
from feedflow.storage.scratch import materialize
from feedflow.storage.tables import HourlyTable, KeyedTable, Table
from feedflow.streaming.runner import (
    for_each_batch,
    has_run,
    upsert_stream,
    require_sole_writer,
)

# Maximum number of hourly partitions listed and curated per pass when processing a backlog.
_MAX_HOURS_PER_PASS = 72


def poll_continuously(
    requests: DataFrame,
    transport: Transport,
    landing: str,
    interval: str = "1 minute",
    tasks: int | None = None,
) -> StreamingQuery:
    """Poll every feed once per interval and write the responses to the landing zone.

    Polls missed during downtime are not backfilled. A replayed batch writes only the feeds that
    its first attempt did not, and reads no files that predate it.
    """

    def process_batch(responses: DataFrame, label: str) -> None:
        # A live response cannot be refetched, so materialize it before any downstream use.
        land(
            materialize(responses),
            classify_response(LANDED, is_checked=True),
            landing,
            label,
        )

    polls = stream_polls(requests, transport, interval, tasks)
    return for_each_batch(polls, process_batch, landing, interval)


def snapshot_index(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that maps each feed and minute to its snapshot response."""
    schema = (
        "feed_id bigint, poll_minute timestamp, response_id bigint, object_key string, "
        "fetched_at timestamp"
    )
    return KeyedTable(spark, f"{output}/snapshots", schema, ["feed_id", "poll_minute"])


def land_minute_snapshots(
    responses: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Write the earliest usable response per feed and minute to ``<output>/landing``.

    An earlier response that arrives late is also written and replaces that minute's index entry.
    """
    index = snapshot_index(responses.sparkSession, output)

    def process_batch(batch: DataFrame, label: str) -> None:
        earliest = materialize(first_by(batch, index.key, POLL_ORDER))
        indexed = filter_to_time_range(
            index.read(), "poll_minute", earliest, "poll_minute"
        )
        existing = indexed.select(*index.key, F.struct(*POLL_ORDER).alias("holder"))
        is_earlier = F.col("holder").isNull() | (
            F.struct(*POLL_ORDER) < F.col("holder")
        )
        new_snapshots = earliest.join(existing, index.key, "left").where(is_earlier)
        land(new_snapshots, F.lit(LANDED), f"{output}/landing", label)
        index.upsert(new_snapshots.withColumn("object_key", object_key()), label)

    usable = responses.where(is_usable())
    with_poll_minute = usable.withColumn(
        "poll_minute", F.date_trunc("minute", "fetched_at")
    )
    return for_each_batch(with_poll_minute, process_batch, output, interval)


def curate_continuously(
    spark: SparkSession,
    landing: str,
    processed: str,
    feeds: Sequence[Feed] = DECLARED_FEEDS,
    interval: str | None = None,
    rescan: bool = False,
) -> StreamingQuery:
    """Merge each new raw file into its hourly partition, no matter how late it arrives.

    A batch lists only partitions with arrival notifications and reads only their new files. Curated
    file names are stored by hour, so there is no streaming state to grow or to expire before a late
    file arrives. All partitions are scanned on the first run and with ``rescan``, which finds files
    that have no notification from an ingest job.
    """
    manifest = HourlyTable(
        spark, f"{processed}/_raw_files", "name string, hour_path string"
    )

    def process_batch(arrivals: DataFrame, label: str) -> None:
        for feed in feeds:
            # Files already curated by another job would be double-counted.
            require_sole_writer(processed_table(spark, processed, feed), label)
        pending_hours = hours.collect_distinct_hours(arrivals)
        for start in range(0, len(pending_hours), _MAX_HOURS_PER_PASS):
            curate_hours(
                pending_hours[start : start + _MAX_HOURS_PER_PASS], f"{label}.{start}"
            )

    def curate_hours(hour_paths: list[str], label: str) -> None:
        files = list_raw_files(spark, landing, hour_paths)
        # Commit the file list first so a replay processes the same files even if more have arrived.
        commit = manifest.append(
            files.join(manifest.read(hour_paths), "name", "left_anti"), label
        )
        if file_names := [
            row.name for row in manifest.read_commit(commit, hour_paths).collect()
        ]:
            raw = read_raw_files(spark, landing, file_names)
            for feed in feeds:
                merge_new_files(raw, feed, processed, label)

    arrivals = stream_arrivals(spark, landing, rescan or not has_run(spark, processed))
    return for_each_batch(arrivals, process_batch, processed, interval)


def publish_new_summaries(
    responses: DataFrame, log: PublishedLog, topic: Topic, interval: str | None = None
) -> StreamingQuery:
    """Publish each event summary only the first time it is seen.

    The state store is seeded from ``log`` on the first run, so a batch looks up only its own
    messages without scanning history. After that, this stream must be the log's only publisher.
    """
    spark = responses.sparkSession
    seed = Table(spark, f"{log.folder}/seed", log.known.schema)
    commit = seed.find("seed") or seed.replace(log.known.read(), "seed")
    published = spark.readStream.schema(seed.schema).parquet(
        f"{seed.root}/commit={commit.number}"
    )
    messages = build_streaming_event_messages(responses).withColumn(
        "fingerprint", fingerprint("value")
    )
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    sightings = messages.withColumn("batch_time", F.current_timestamp()).unionByName(
        published.withColumn("batch_time", F.timestamp_seconds(F.lit(0))),
        allowMissingColumns=True,
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    updates = sightings.groupBy("fingerprint").agg(
        F.max("value").alias("value"), is_new
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        new_messages = materialize(batch.where("is_new AND value IS NOT NULL"))
        if not log.known.find(label):
            topic.publish(new_messages, label)
            log.known.append(new_messages, label)

    return for_each_batch(updates, process_batch, log.folder, interval, "update")


def first_sightings_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each article's first sighting and its delay since publication."""
    schema = (
        "article_id bigint, first_seen timestamp, feed_id bigint, title string, "
        "delay_seconds bigint"
    )
    return KeyedTable(spark, output, schema, ["article_id"])


def track_new_articles(
    responses: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate articles across overlapping news pages, keeping the first sighting of each."""
    pages = parse_envelopes(filter_successful_responses(responses, NEWS), NEWS)
    sightings = extract_article_sightings(
        pages, "article_id", "feed_id", "title", "published_on"
    )
    valid_sightings = sightings.where(F.col("article_id").isNotNull())
    earliest = first_by(
        valid_sightings, ["article_id"], get_sighting_order_columns(sightings)
    ).withColumns(
        {
            "first_seen": F.col("fetched_at"),
            "delay_seconds": F.try_subtract(
                F.unix_seconds("fetched_at"), "published_on"
            ),
        }
    )
    return upsert_stream(
        earliest, first_sightings_table(responses.sparkSession, output), interval
    )


def _event_days_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = (
        "event_id bigint, first_day date, current_day date, moved_days int, title_en string, "
        "last_seen timestamp"
    )
    return KeyedTable(spark, output, schema, ["event_id"])


def get_rescheduled_events(spark: SparkSession, output: str) -> DataFrame:
    """Return the events from :func:`track_reschedules` whose current and original dates differ."""
    return _event_days_table(spark, output).read().where(F.col("moved_days") != 0)


def track_reschedules(
    snapshots: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Track the original and current scheduled date of each event."""
    sightings = extract_event_sightings(snapshots, "event_id", "date_event", "title_en")
    order_columns = get_sighting_order_columns(sightings)
    first_and_last = (
        sightings.withColumn("day", F.to_date(read_instant(F.col("date_event"))))
        .dropna(subset=["event_id", "day"])
        .groupBy("event_id")
        .agg(
            F.min(F.struct(*order_columns, "day")).alias("first"),
            F.max(F.struct(*order_columns, "day", "title_en")).alias("last"),
        )
    )
    event_days = first_and_last.select(
        "event_id",
        F.col("first.day").alias("first_day"),
        F.col("last.day").alias("current_day"),
        F.datediff("last.day", "first.day").alias("moved_days"),
        "last.title_en",
        F.col("last.fetched_at").alias("last_seen"),
    )
    return upsert_stream(
        event_days, _event_days_table(snapshots.sparkSession, output), interval
    )
