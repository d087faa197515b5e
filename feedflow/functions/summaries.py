"""Column expressions for building one-line summaries of events and articles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedflow.functions.times import read_instant

# An em dash surrounded by spaces separates the date from the label.
_SEPARATOR = " — "


def format_coin_label(title: Column, symbol: Column) -> Column:
    """Format a label as ``Title (SYMBOL)``, or return null if either part is null."""
    return F.concat(title, F.lit(" ("), symbol, F.lit(")"))


def build_summary_message(date_text: Column, label: Column) -> Column:
    """Compact JSON such as ``{"timestamp":"2025-03-01","summary":"2025-03-01 — Fork (ABC)"}``.

    The timestamp is ``date_text`` verbatim and is left out if null. The summary has whichever of
    the UTC day and the label exist.
    """
    utc_date = F.date_format(read_instant(date_text), "yyyy-MM-dd")
    summary = F.concat_ws(_SEPARATOR, utc_date, label)
    message = F.struct(date_text.alias("timestamp"), summary.alias("summary"))
    return F.to_json(message, {"ignoreNullFields": "true"})
