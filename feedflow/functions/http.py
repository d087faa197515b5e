"""Column expressions for building request URLs and classifying HTTP responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflow.functions.strict_json import is_json

FAILED_OUTCOMES = ("no_answer", "http_error", "not_json")


def form_encode(text: Column) -> Column:
    """URL-encode a query name or value: spaces as ``+``, all but ``A-Za-z0-9_.-~`` as ``%XX``."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def request_url(url: Column, params: Column) -> Column:
    """Append query parameters to ``url`` in order, skipping any with a null name or value."""

    def encode_param(param: Column) -> Column:
        return F.concat(
            form_encode(param["name"]), F.lit("="), form_encode(param["value"])
        )

    query = F.nullif(F.array_join(F.transform(params, encode_param), "&"), F.lit(""))
    separator = F.when(url.contains("?"), "&").otherwise("?")
    return F.coalesce(F.concat(url, separator, query), url)


def has_success_status() -> Column:
    """Check whether the HTTP status is below 400. Null if the status is missing."""
    return F.col("http_status") < 400


def classify_response(success_label: str = "ok", is_checked: bool = False) -> Column:
    """Return the first of ``FAILED_OUTCOMES`` that applies, otherwise ``success_label``.

    Set ``is_checked`` to reuse the ``is_json`` column from the task that fetched the response.
    """
    is_valid = F.col("is_json") if is_checked else is_json(F.col("payload"))
    return (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(~has_success_status(), "http_error")
        .when(~is_valid, "not_json")
        .otherwise(success_label)
    )


def is_usable() -> Column:
    """Check whether a response has a success status and a valid JSON payload."""
    return classify_response() == "ok"
