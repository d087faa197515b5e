"""Parse response payloads of any size or nesting depth into envelopes.

Rejected payloads get a ``reason``: empty, invalid_json, not_object or wrong_shape.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.functions import large_json
from feedflow.functions.http import has_success_status
from feedflow.functions.strict_json import (
    to_canonical_json,
    matches_schema,
    is_blank,
    starts_with_object,
    parse_strict,
    parse_lossless,
    parse_valid,
)
from feedflow.functions.text import fingerprint
from feedflow.operators.columns import with_column_evaluated_once
from feedflow.schemas import CALENDAR_PAYLOAD_SCHEMA, NEWS_PAYLOAD_SCHEMA


@dataclass(frozen=True)
class Feed:
    """Parsing configuration for one API's payloads.

    ``shape`` is the declared schema; without one, any JSON object is accepted in full. ``ignored``
    lists the fields that curation drops before comparing envelopes. Ignoring nested fields requires
    a declared schema (see ``drop_fields``).
    """

    api_name: str
    shape: str | None = None
    ignored: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.-]+", self.api_name):
            raise ValueError(
                f"An API name must be usable as a folder name: {self.api_name!r}"
            )
        if self.shape is None and any("." in name for name in self.ignored):
            raise ValueError("Nested fields can be ignored only in a declared shape.")

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.shape)


# The calendar's top-level source field only identifies the server that responded.
CALENDAR = Feed("calendar", CALENDAR_PAYLOAD_SCHEMA, ignored=("source",))
NEWS = Feed("news", NEWS_PAYLOAD_SCHEMA)
DECLARED_FEEDS = (CALENDAR, NEWS)


def filter_successful_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the responses from a feed's API that have a successful HTTP status."""
    return responses.where((F.col("api_name") == feed.api_name) & has_success_status())


def _parse_payloads(responses: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        responses, "document", parse_strict(F.col("payload"))
    )


def _is_rejected_by_parser() -> Column:
    return large_json.get_oversized_payload(F.col("payload"), F.col("document"))


def _validate_payloads(
    parsed: DataFrame, fallback_result: Column, is_schema_valid: Column
) -> DataFrame:
    """Add the rejection ``reason``, and the fallback parser's result as ``_large``."""
    payload = F.col("payload")
    reason = (
        F.when(is_blank(payload), "empty")
        .when(F.col("document").isNull() & F.col("_large").isNull(), "invalid_json")
        .when(~starts_with_object(payload), "not_object")
        .when(~is_schema_valid, "wrong_shape")
    )
    return with_column_evaluated_once(
        parsed.withColumn("_large", fallback_result), "reason", reason
    )


def with_rejection_reason(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add the ``reason`` to rows from multiple APIs. Undeclared APIs skip schema validation."""
    is_large = _is_rejected_by_parser().isNotNull() & large_json.is_valid_or_null(
        _is_rejected_by_parser()
    )
    large_matches_schema = F.when(is_large, True)
    small_matches_schema = F.lit(True)
    for feed in (feed for feed in feeds if feed.shape):
        matches_api = F.col("api_name") == feed.api_name
        fallback_result = large_json.parse_with_schema(
            F.when(matches_api, _is_rejected_by_parser()), feed.schema
        )
        large_matches_schema = F.coalesce(fallback_result["fits"], large_matches_schema)
        small_matches_schema = F.when(
            matches_api, matches_schema("document", feed.schema)
        ).otherwise(small_matches_schema)
    validated = _validate_payloads(
        _parse_payloads(responses),
        large_matches_schema,
        F.coalesce("_large", small_matches_schema),
    )
    return validated.select(*responses.columns, "reason")


def with_feed_fields(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add the ``reason`` and the feed's declared fields, which are null for rejected payloads."""
    fallback_result = large_json.parse_with_schema(
        _is_rejected_by_parser(), feed.schema
    )
    is_schema_valid = F.coalesce("_large.fits", matches_schema("document", feed.schema))
    fields = F.coalesce("_large.fields", F.col("document").cast(feed.schema))
    validated = _validate_payloads(
        _parse_payloads(responses), fallback_result, is_schema_valid
    )
    typed = with_column_evaluated_once(
        validated, "_envelope", F.when(F.col("reason").isNull(), fields)
    )
    return typed.select(*responses.columns, "reason", "_envelope.*")


def with_document(
    responses: DataFrame, ignored_fields: Sequence[str], condition: Column
) -> DataFrame:
    """Add the ``reason`` and parsed object, dropping ``ignored_fields`` where ``condition`` holds.

    The object is stored in the variant ``document``, or in ``document_text`` if it exceeds variant
    limits. Either way, objects with the same canonical JSON have the same ``document_key``.
    """
    document = F.col("document")
    is_valid = F.col("reason").isNull()

    def drop_ignored_fields(variant: Column) -> Column:
        if not ignored_fields:
            return variant
        fields = variant.try_cast("map<string, variant>")
        retained_fields = F.map_filter(
            fields, lambda name, _: ~name.isin(list(ignored_fields))
        )
        return F.when(condition, F.to_variant_object(retained_fields)).otherwise(
            variant
        )

    fields_to_drop = F.when(
        condition, F.lit(list(ignored_fields)).cast("array<string>")
    )
    validated = _validate_payloads(
        _parse_payloads(responses),
        large_json.normalize_json(_is_rejected_by_parser(), fields_to_drop),
        F.lit(True),
    )
    # Dropping fields may bring an oversized payload within limits, so reparse its normalized forms.
    text = F.col("_large.text")
    canonical = F.col("_large.canonical")
    output_document = F.when(text.isNull(), drop_ignored_fields(document)).otherwise(
        parse_valid(text)
    )
    comparison_document = F.when(text.isNull(), document).otherwise(
        parse_valid(canonical)
    )
    lossless_document = drop_ignored_fields(
        parse_lossless(F.coalesce(canonical, "payload"))
    )
    comparison_json = F.when(
        comparison_document.isNotNull(),
        to_canonical_json(F.coalesce(lossless_document, comparison_document)),
    )
    return with_column_evaluated_once(validated, "document", output_document).select(
        *responses.columns,
        "reason",
        F.when(is_valid, fingerprint(comparison_json.otherwise(canonical))).alias(
            "document_key"
        ),
        "document",
        F.when(is_valid & document.isNull(), text).alias("document_text"),
    )


def parse_envelopes(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return rows that match the feed's schema, replacing ``payload`` with its parsed fields."""
    return (
        with_feed_fields(responses, feed)
        .where(F.col("reason").isNull())
        .drop("payload", "reason")
    )
