"""Explode envelopes into the events and articles they contain.

A sighting is one element of an envelope's array. Feeds return the same pages repeatedly, so an
event or article can appear in many sightings, and its fields may change between them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.operators.pick import last_by

_EVENT_PATHS = {"event_id": "id", "title_en": "title.en", "title_es": "title.es"}
_ARTICLE_PATHS = {"article_id": "id"}

# Chronological sort keys. Stored envelopes have a snapshot ID; newly polled ones a response ID.
_ENVELOPE_ORDER = ("fetched_at", "snapshot_id", "response_id", "processed_time")


def get_sighting_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that sort the sightings in ``df`` chronologically."""
    return [*(name for name in _ENVELOPE_ORDER if name in df.columns), "position"]


def _explode_sightings(
    envelopes: DataFrame,
    array_col: str,
    field_paths: Mapping[str, str],
    fields: Sequence[str],
) -> DataFrame:
    envelope_cols = [
        name for name in envelopes.columns if name in (*_ENVELOPE_ORDER, *fields)
    ]
    item_fields = [name for name in fields if name not in envelope_cols]
    # Select nested fields before exploding so the Parquet scan can prune the rest.
    nested_cols = [
        F.col(f"{array_col}.{field_paths.get(name, name)}").alias(name)
        for name in item_fields
    ]
    exploded = F.posexplode(F.arrays_zip(*nested_cols)).alias("position", "_item")
    return envelopes.select(*envelope_cols, exploded).select(
        *envelope_cols, "position", "_item.*"
    )


def extract_event_sightings(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Explode ``body``, keeping null elements, and select the sort keys and ``fields``."""
    return _explode_sightings(envelopes, "body", _EVENT_PATHS, fields)


def extract_article_sightings(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Explode ``articles``, keeping null elements, and select the sort keys and ``fields``."""
    return _explode_sightings(envelopes, "articles", _ARTICLE_PATHS, fields)


def _get_latest_sightings(sightings: DataFrame, id_col: str) -> DataFrame:
    keyed_df = sightings.where(F.col(id_col).isNotNull())
    return last_by(keyed_df, [id_col], get_sighting_order_columns(sightings))


def latest_events(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Return the latest record for each non-null event ID."""
    return _get_latest_sightings(
        extract_event_sightings(envelopes, "event_id", *fields), "event_id"
    )


def latest_articles(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Return the latest record for each non-null article ID."""
    return _get_latest_sightings(
        extract_article_sightings(envelopes, "article_id", *fields), "article_id"
    )
