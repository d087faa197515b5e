"""Streaming jobs that publish deduplicated summaries of processed events as they are written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedflow.functions.text import fingerprint
from feedflow.jobs.publish import build_messages_with_duplicates
from feedflow.sinks.topics import FolderTopic, Topic
from feedflow.sources.lake import read_completed_commits, stream_envelopes
from feedflow.sources.topics import stream_folder
from feedflow.storage.scratch import materialize, materialize_with_metrics
from feedflow.storage.tables import Table
from feedflow.streaming.bot import Bot
from feedflow.streaming.runner import await_all, for_each_batch

_SIGHTING_SCHEMA = "fingerprint binary, value string, table string, commit_no bigint"


def _deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit each key only in the first batch that contains it. Requires update output mode.

    Unlike ``dropDuplicates``, this aggregates before the shuffle, so hot keys do not cause skew.
    """
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    grouped = df.withColumn("batch_time", F.current_timestamp()).groupBy(*key_columns)
    flagged = grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    return flagged.where("is_new").drop("is_new")


def published_table(spark: SparkSession, output: str) -> Table:
    """Return the table of fingerprints for messages published by :func:`publish_lake`."""
    return Table(spark, f"{output}/published", "fingerprint binary")


def publish_lake(
    spark: SparkSession,
    root: str,
    topic: Topic,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each event summary under ``root`` once, regardless of its source job or API.

    A batch reads only new files and deduplicates against the state store. Messages from an
    uncommitted write stay pending until it commits or they also appear in a committed write.
    """
    published = published_table(spark, output)
    pending_table = Table(spark, f"{output}/held", _SIGHTING_SCHEMA)
    sightings = build_messages_with_duplicates(
        stream_envelopes(spark, root), "table", "commit_no"
    )
    sightings = sightings.withColumn("fingerprint", fingerprint("value"))
    # Committing a write adds no file visible to the stream, so use a heartbeat to trigger a batch.
    heartbeats = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    stream = sightings.unionByName(
        _deduplicate_stream(sightings, ["fingerprint"]), True
    ).unionByName(heartbeats.select(F.col("value").alias("commit_no")), True)

    def process_batch(batch: DataFrame, label: str) -> None:
        incoming = materialize(batch.where("fingerprint IS NOT NULL").distinct())
        pending = pending_table.read()
        if pending_table.find(label) or incoming.isEmpty() and pending.isEmpty():
            return
        unpublished = incoming.where("value IS NULL").unionByName(pending)
        all_messages = incoming.where("value IS NOT NULL").unionByName(pending)
        candidates, metrics = materialize_with_metrics(
            all_messages.join(unpublished, "fingerprint", "left_semi"),
            tables=F.collect_set(
                F.when(F.col("commit_no").isNotNull(), F.col("table"))
            ),
        )
        committed = _get_committed_fingerprints(candidates, metrics["tables"])
        if incoming.isEmpty() and committed.isEmpty():
            return
        # Persist the selection first: more writes may have committed by the time of a replay.
        to_publish = published.read_commit(published.append(committed, label))
        messages = (
            candidates.join(to_publish, "fingerprint", "left_semi")
            .select("value")
            .distinct()
        )
        topic.publish(messages, label)
        pending_table.replace(
            candidates.join(to_publish, "fingerprint", "left_anti").distinct(), label
        )

    return for_each_batch(stream, process_batch, output, interval, "update")


def _get_committed_fingerprints(candidates: DataFrame, tables: list[str]) -> DataFrame:
    commits = read_completed_commits(candidates.sparkSession, tables)
    joined = candidates.join(commits, ["table", "commit_no"], "left")
    return (
        joined.where("commit_no IS NULL OR since IS NOT NULL")
        .select("fingerprint")
        .distinct()
    )


def publish_by_feed(
    snapshots: DataFrame, topic: FolderTopic, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish each feed's distinct summaries once, using the feed ID as the target bot ID."""
    messages = build_messages_with_duplicates(snapshots, "feed_id").withColumnRenamed(
        "feed_id", "bot_id"
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        topic.publish_in_order(materialize(batch), label)

    new_messages = _deduplicate_stream(messages, ["bot_id", "value"])
    return for_each_batch(new_messages, process_batch, output, interval, "update")


def publish_and_relay(
    snapshots: DataFrame,
    topic: FolderTopic,
    bot: Bot,
    commands: DataFrame | None = None,
    batch_records: int | None = None,
    interval: str | None = None,
) -> None:
    """Run :func:`publish_by_feed` and a bot that reads only the topic folder, from the beginning.

    Without an interval, they process the available data sequentially. With an interval, they run
    concurrently until either fails.
    """
    publisher = publish_by_feed(snapshots, topic, f"{bot.output}/publisher", interval)
    try:
        if not interval:
            publisher.awaitTermination()
        records = stream_folder(
            snapshots.sparkSession,
            topic.folder,
            bot.output,
            batch_records=batch_records,
        )
        await_all(publisher, bot.start(records, commands, interval))
    finally:
        publisher.stop()
