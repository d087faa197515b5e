"""Streaming jobs that forward posts, count mentions and build author sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedflow.functions.text import cashtags
from feedflow.functions.times import MICROS_PER_SECOND, SECONDS_PER_HOUR
from feedflow.jobs.publish import forward_posts
from feedflow.operators.joins import anti_join_stored, filter_to_time_range
from feedflow.schemas import TABLES
from feedflow.sinks.topics import Topic
from feedflow.sources.posts import is_late, post_lines
from feedflow.storage.scratch import materialize
from feedflow.storage.tables import KeyedTable, Table
from feedflow.streaming.runner import for_each_batch

SESSION_GAP_SECONDS = 30 * 60


def forward_continuously(
    lines: DataFrame, topic: Topic, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish each new line's post and quarantine malformed lines in ``<output>/set_aside``."""
    seen = Table(
        lines.sparkSession, f"{output}/seen", "line_id bigint, received_at timestamp"
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        if not seen.find(label):
            new_lines = anti_join_stored(batch, seen.read(), ["line_id"], "received_at")
            forward_posts(new_lines, topic, f"{output}/set_aside", label)
            seen.append(new_lines.select(*seen.schema.names).distinct(), label)

    return for_each_batch(lines, process_batch, output, interval)


def window_counts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of post counts per coin in one-hour windows that slide every 15 minutes."""
    schema = "window_start timestamp, symbol string, posts bigint"
    return KeyedTable(spark, f"{output}/windows", schema, ["window_start", "symbol"])


def late_lines_table(spark: SparkSession, output: str) -> Table:
    """Return the table of lines that arrived too late to be counted."""
    return Table(spark, f"{output}/late", TABLES["post_lines"])


def _assign_windows(mentions: DataFrame) -> DataFrame:
    window = F.window("created_at", "1 hour", "15 minutes")
    return mentions.select(window["start"].alias("window_start"), "symbol", "post_id")


def count_mentions(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count the distinct posts that mention each coin in sliding event-time windows.

    Lateness is based on a line's own creation and receipt timestamps rather than on earlier
    arrivals, so the counts do not depend on micro-batch boundaries.
    """
    spark = lines.sparkSession
    counts = window_counts_table(spark, output)
    late_lines = late_lines_table(spark, output)
    counted_mentions = Table(
        spark,
        f"{output}/counted",
        "symbol string, post_id string, created_at timestamp",
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        batch = materialize(batch.distinct())
        late_lines.append_unseen(
            batch.where(is_late()), ["line_id"], "received_at", label
        )
        mentions = batch.where(~is_late()).select(
            F.explode("symbols").alias("symbol"), "post_id", "created_at"
        )
        existing_mentions = filter_to_time_range(
            counted_mentions.read(),
            "created_at",
            mentions,
            "created_at",
            SECONDS_PER_HOUR,
            SECONDS_PER_HOUR,
        )
        windowed = _assign_windows(mentions).distinct()
        increments = (
            windowed.join(
                _assign_windows(existing_mentions), windowed.columns, "left_anti"
            )
            .groupBy(*counts.key)
            .agg(F.count("*").alias("gained"))
        )
        existing_counts = filter_to_time_range(
            counts.read(), "window_start", mentions, "created_at", SECONDS_PER_HOUR
        )
        totals = increments.join(existing_counts, counts.key, "left")
        counts.upsert(
            totals.withColumn("posts", F.zeroifnull("posts") + F.col("gained")), label
        )
        # Write this last so a replay of an incomplete batch still treats its mentions as new.
        counted_mentions.append(mentions, label)

    timestamped_posts = post_lines(lines).where(F.col("created_at").isNotNull())
    posts = timestamped_posts.select(
        "line_id",
        "stream_id",
        "received_at",
        "post_id",
        "created_at",
        cashtags(F.col("text")).alias("symbols"),
        F.when(is_late(), F.col("raw_line")).alias("raw_line"),
    )
    return for_each_batch(posts, process_batch, output, interval)


def sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of author sessions, keyed by end time so old sessions can be skipped."""
    schema = "author_id string, started_at timestamp, ended_at timestamp, posts bigint"
    return KeyedTable(spark, f"{output}/sessions", schema, ["author_id", "ended_at"])


def _aggregate_spans(spans: DataFrame, *group_columns) -> DataFrame:
    return spans.groupBy("author_id", *group_columns).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("posts").alias("posts"),
    )


def merge_into_sessions(posts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessionize new (author_id, created_at) posts and merge them with existing sessions.

    Posts in the same time bucket, one session gap wide, always share a session. Pre-aggregating by
    bucket limits the window input to two rows per author and half hour, regardless of post volume.
    """
    gap_micros = SESSION_GAP_SECONDS * MICROS_PER_SECOND
    created_at = F.col("created_at")
    post_spans = posts.withColumns(
        {"started_at": created_at, "ended_at": created_at, "posts": F.lit(1)}
    )
    buckets = _aggregate_spans(
        post_spans, F.floor(F.unix_seconds(created_at) / SESSION_GAP_SECONDS)
    )
    spans = buckets.select(*sessions.columns).unionByName(sessions)

    author_window = Window.partitionBy("author_id").orderBy("started_at", "ended_at")
    max_prior_end = F.max("ended_at").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros("started_at") - F.unix_micros(max_prior_end) > gap_micros
    )
    sessionized = spans.withColumn("after_gap", is_new_session).withColumn(
        "session_no", F.count_if("after_gap").over(author_window)
    )
    return _aggregate_spans(sessionized, "session_no").drop("session_no")


def track_sessions(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Group each author's posts into sessions. A late post can extend or merge earlier sessions."""
    spark = lines.sparkSession
    sessions = sessions_table(spark, output)
    seen = Table(
        spark,
        f"{output}/seen",
        "post_id string, author_id string, created_at timestamp",
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        new_posts = seen.append_unseen(
            batch.distinct(), seen.schema.names, "created_at", label
        )
        recent = filter_to_time_range(
            sessions.read(),
            "ended_at",
            new_posts,
            "created_at",
            SESSION_GAP_SECONDS,
            None,
        )
        affected = recent.join(
            new_posts.select("author_id").distinct(), "author_id", "left_semi"
        )
        merged = materialize(merge_into_sessions(new_posts, affected))
        sessions.upsert(
            merged, label, remove=affected.join(merged, sessions.key, "left_anti")
        )

    posts = post_lines(lines).select(*seen.schema.names).dropna()
    return for_each_batch(posts, process_batch, output, interval)
