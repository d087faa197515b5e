"""Publish processed events, articles and posts to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.strict_json import is_blank
from feedflow.functions.summaries import format_coin_label, build_summary_message
from feedflow.functions.text import fingerprint, first_symbol
from feedflow.functions.times import epoch_instant
from feedflow.operators.bloom import (
    FILTER_SCHEMA,
    build_filter,
    filter_definitely_absent,
)
from feedflow.operators.joins import anti_join_stored
from feedflow.schemas import TABLES
from feedflow.sinks.topics import Topic, build_headers
from feedflow.sources.envelopes import (
    CALENDAR,
    filter_successful_responses,
    parse_envelopes,
)
from feedflow.sources.lake import FLAT_EVENT_COLUMNS, read_processed_events
from feedflow.sources.posts import parse_lines
from feedflow.sources.sightings import extract_event_sightings, latest_articles
from feedflow.storage.scratch import materialize, materialize_with_metrics
from feedflow.storage.tables import Commit, Table


def build_event_messages(processed: DataFrame) -> DataFrame:
    """Return the distinct event summaries in a ``value`` column.

    Input with a ``body`` column is treated as event envelopes; otherwise each row is one event.
    """
    # Distinct (date, label) pairs always produce distinct messages, so deduplicate before formatting.
    return _format_messages(_extract_event_labels(processed).distinct())


def build_messages_with_duplicates(
    processed: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each event's summary as ``value``, with ``extra_columns`` and without deduplication."""
    return _format_messages(_extract_event_labels(processed, *extra_columns))


def _extract_event_labels(processed: DataFrame, *extra_columns: str) -> DataFrame:
    if "body" in processed.columns:
        envelopes = processed.select("body", *extra_columns)
        events = extract_event_sightings(
            envelopes, "date_event", "title_en", "coins", *extra_columns
        )
    else:
        missing = [name for name in FLAT_EVENT_COLUMNS if name not in processed.columns]
        if missing:
            raise ValueError(
                f"Events need a body column, or else these: {', '.join(missing)}"
            )
        events = processed.withColumn("title_en", F.col("title.en"))
    label = format_coin_label(F.col("title_en"), first_symbol(F.col("coins")))
    return events.select(*extra_columns, "date_event", label.alias("label"))


def _format_messages(event_labels: DataFrame) -> DataFrame:
    message = build_summary_message(F.col("date_event"), F.col("label"))
    return event_labels.withColumn("value", message).drop("date_event", "label")


def build_streaming_event_messages(responses: DataFrame) -> DataFrame:
    """Build summaries from a stream of calendar responses.

    Each distinct payload is parsed once, but the output may contain duplicate summaries.
    """
    keyed_payloads = filter_successful_responses(responses, CALENDAR).select(
        "payload", fingerprint("payload").alias("key")
    )
    return build_messages_with_duplicates(
        parse_envelopes(keyed_payloads.dropDuplicates(["key"]), CALENDAR)
    )


def build_polled_event_messages(responses: DataFrame) -> DataFrame:
    """Build distinct summaries from calendar responses, parsing each distinct payload once."""
    payloads = (
        filter_successful_responses(responses, CALENDAR).select("payload").distinct()
    )
    return build_event_messages(parse_envelopes(payloads, CALENDAR))


def build_article_messages(
    snapshots: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Build distinct summaries of each article's latest version, limited to IDs in ``only`` if given.

    Unlike events, articles with no coin symbol fall back to their title.
    """
    articles = latest_articles(snapshots, "title", "symbols", "published_on")
    if only is not None:
        articles = articles.join(only, "article_id", "left_semi")
    published_at = F.date_format(
        epoch_instant(F.col("published_on")), "yyyy-MM-dd'T'HH:mm:ss'Z'"
    )
    label = F.coalesce(format_coin_label(F.col("title"), F.get("symbols", 0)), "title")
    return articles.select(
        build_summary_message(published_at, label).alias("value")
    ).distinct()


def preview(messages: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` messages in code point order, with a 1-based ``position``."""
    first_messages = messages.orderBy("value").limit(limit)
    collected = first_messages.agg(
        F.array_sort(F.collect_list("value")).alias("values")
    )
    numbered = collected.select(F.posexplode("values").alias("index", "value"))
    return numbered.select((F.col("index") + 1).alias("position"), "value")


def publish_summaries(
    spark: SparkSession, processed: str, topic: Topic
) -> Commit | None:
    """Publish summaries of all events under ``processed``, including previously published ones."""
    return topic.publish(build_event_messages(read_processed_events(spark, processed)))


class PublishedLog:
    """Persistent log of the messages published to a topic, with one fingerprint per message."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.known = Table(spark, f"{folder}/known", "fingerprint binary")
        self.outgoing = Table(
            spark, f"{folder}/outgoing", "fingerprint binary, value string"
        )

    def remember(self, messages: DataFrame, label: str = "") -> None:
        """Mark distinct messages as published without sending them."""
        self.known.append(
            messages.select(fingerprint("value").alias("fingerprint")), label
        )

    def publish_new(self, messages: DataFrame, topic: Topic) -> None:
        """Publish the messages that are not yet in the log. ``messages`` must be distinct."""
        self._flush(topic)
        fingerprinted = messages.select(
            fingerprint("value").alias("fingerprint"), "value"
        )
        self.outgoing.append(
            anti_join_stored(fingerprinted, self.known.read(), ["fingerprint"])
        )
        self._flush(topic)

    def _flush(self, topic: Topic) -> None:
        """Publish the pending batch. It is already persisted, so a retry sends the same messages."""
        append_commits = [
            commit for commit in self.outgoing.commits() if commit.is_append
        ]
        for commit in append_commits[-1:]:
            label = f"outgoing-{commit.number}"
            if not self.known.find(label):
                pending = self.outgoing.read_commit(commit)
                topic.publish(pending, label)
                self.known.append(pending, label)


def store_digest(published: DataFrame, folder: str) -> Table:
    """Write a Bloom filter of distinct published messages, using three bytes per message."""
    messages, metrics = materialize_with_metrics(published, messages=F.count("*"))
    bloom_table = Table(published.sparkSession, folder, FILTER_SCHEMA)
    bloom_table.replace(build_filter(messages, "value", metrics["messages"]))
    return bloom_table


def filter_unpublished(candidates: DataFrame, bloom_table: Table) -> DataFrame:
    """Return the candidates that are definitely absent from the Bloom filter.

    Published messages are always excluded, but rare false positives also drop new ones.
    """
    return filter_definitely_absent(candidates, "value", bloom_table.read())


def forward_posts(
    lines: DataFrame, topic: Topic, quarantine_path: str, label: str = ""
) -> Commit | None:
    """Publish the text of each valid post and quarantine all other non-blank lines.

    Record headers contain the line, stream and post IDs.
    """
    is_post = F.col("post_id").isNotNull()
    parsed = parse_lines(lines.where(~is_blank(F.col("raw_line")))).select(
        "line_id",
        "stream_id",
        "received_at",
        "post_id",
        F.when(is_post, F.col("text")).otherwise(F.col("raw_line")).alias("value"),
    )
    parsed = materialize(parsed.distinct())
    invalid_lines = parsed.where(~is_post).withColumnRenamed("value", "raw_line")
    table = Table(lines.sparkSession, quarantine_path, TABLES["post_lines"])
    table.append_unseen(invalid_lines, ["line_id"], "received_at", label)
    posts = parsed.where(is_post).select(
        "value", build_headers("line_id", "stream_id", "post_id")
    )
    return topic.publish(posts, label)
