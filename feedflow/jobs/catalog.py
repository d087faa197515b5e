"""Current-state tables with one row per event or article, updated incrementally from new polls.

Each merge upserts only the changed rows in a single atomic commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.text import first_symbol
from feedflow.sources.envelopes import (
    CALENDAR,
    NEWS,
    Feed,
    filter_successful_responses,
    parse_envelopes,
)
from feedflow.sources.sightings import (
    extract_article_sightings,
    latest_events,
    get_sighting_order_columns,
)
from feedflow.storage.scratch import materialize
from feedflow.storage.tables import KeyedTable

_EVENT_VALUE_COLUMNS = ("date_event", "title_en", "symbol", "category", "votes")
_ARTICLE_VALUE_COLUMNS = (
    "title",
    "text",
    "lang",
    "publisher",
    "published_on",
    "sentiment",
)


def event_catalog(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the catalog table that holds the latest version of each event."""
    schema = (
        "event_id bigint, date_event string, title_en string, symbol string, category string, "
        "votes bigint, last_seen timestamp"
    )
    return KeyedTable(spark, folder, schema, ["event_id"])


def article_catalog(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the catalog table with each article's latest version and first and last seen times."""
    schema = (
        "article_id bigint, title string, text string, lang string, publisher string, "
        "published_on bigint, sentiment string, first_seen timestamp, last_seen timestamp"
    )
    return KeyedTable(spark, folder, schema, ["article_id"])


def _parse_distinct_payloads(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse each distinct payload once, keeping its latest response and earliest fetch time."""
    payloads = (
        filter_successful_responses(responses, feed)
        .groupBy("payload")
        .agg(
            F.max(F.struct("fetched_at", "response_id")).alias("_last"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    return parse_envelopes(payloads.select("payload", "_last.*", "first_seen"), feed)


def get_latest_events(envelopes: DataFrame) -> DataFrame:
    """Return a catalog row with each event's latest version in snapshots or parsed responses."""
    events = latest_events(
        envelopes, "date_event", "title_en", "coins", "category", "votes"
    )
    events = events.withColumn("symbol", first_symbol(F.col("coins")))
    return events.select(
        "event_id", *_EVENT_VALUE_COLUMNS, F.col("fetched_at").alias("last_seen")
    )


def get_latest_articles(envelopes: DataFrame) -> DataFrame:
    """Return a catalog row with each article's latest version in snapshots or parsed responses."""
    if "first_seen" not in envelopes.columns:
        envelopes = envelopes.withColumn("first_seen", F.col("fetched_at"))
    sightings = extract_article_sightings(
        envelopes, "article_id", "first_seen", *_ARTICLE_VALUE_COLUMNS
    )
    latest = F.max(
        F.struct(*get_sighting_order_columns(sightings), *_ARTICLE_VALUE_COLUMNS)
    )
    articles = (
        sightings.where(F.col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(latest.alias("_latest"), F.min("first_seen").alias("first_seen"))
    )
    value_columns = [
        F.col("_latest")[name].alias(name) for name in _ARTICLE_VALUE_COLUMNS
    ]
    last_seen = F.col("_latest.fetched_at").alias("last_seen")
    return articles.select("article_id", *value_columns, "first_seen", last_seen)


def _join_existing_rows(updates: DataFrame, catalog: KeyedTable) -> DataFrame:
    existing = catalog.read()
    existing_structs = existing.select(
        *catalog.key, F.struct(*existing.columns).alias("stored")
    )
    return updates.join(existing_structs, catalog.key, "left")


def merge_events(catalog: KeyedTable, responses: DataFrame) -> DataFrame:
    """Upsert new and more recently seen events, and return (event_id, action) for each.

    The action is ``inserted``, ``updated``, or ``unchanged`` if only ``last_seen`` advanced.
    """
    joined = _join_existing_rows(
        get_latest_events(_parse_distinct_payloads(responses, CALENDAR)), catalog
    )
    existing = F.col("stored")
    existing_values = F.struct(
        *[existing[name].alias(name) for name in _EVENT_VALUE_COLUMNS]
    )
    is_unchanged = F.struct(*_EVENT_VALUE_COLUMNS) == existing_values
    action = (
        F.when(existing.isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    newer_rows = joined.where(
        existing.isNull() | (F.col("last_seen") > existing["last_seen"])
    )
    changes = materialize(newer_rows.withColumn("action", action).drop("stored"))
    catalog.upsert(changes)
    return changes.select("event_id", "action")


def merge_articles(catalog: KeyedTable, responses: DataFrame) -> DataFrame:
    """Upsert articles and return (article_id, is_new) for each changed row.

    Only a newer record overwrites the content, but an older one can still update ``first_seen``.
    """
    joined = _join_existing_rows(
        get_latest_articles(_parse_distinct_payloads(responses, NEWS)), catalog
    )
    existing = F.col("stored")
    is_newer = existing.isNull() | (F.col("last_seen") > existing["last_seen"])
    merged_columns = [
        F.when(is_newer, F.col(name)).otherwise(existing[name]).alias(name)
        for name in (*_ARTICLE_VALUE_COLUMNS, "last_seen")
    ]
    changes = joined.where(
        is_newer | (F.col("first_seen") < existing["first_seen"])
    ).select(
        "article_id",
        *merged_columns,
        F.least("first_seen", existing["first_seen"]).alias("first_seen"),
        existing.isNull().alias("is_new"),
    )
    changes = materialize(changes)
    catalog.upsert(changes)
    return changes.select("article_id", "is_new")
