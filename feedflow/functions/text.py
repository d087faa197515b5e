"""Column expressions for deriving coin symbols, tags, tokens and hash keys from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cashtags(text: Column) -> Column:
    """Extract the distinct symbols mentioned as ``$symbol``, in uppercase."""
    matches = F.regexp_extract_all(text, F.lit(r"\$([A-Za-z][A-Za-z0-9]*)"), 1)
    return F.array_distinct(F.transform(matches, lambda tag: F.upper(tag)))


def hashtags(text: Column) -> Column:
    """Extract the distinct tags mentioned as ``#tag``, in lowercase."""
    matches = F.regexp_extract_all(text, F.lit(r"#([A-Za-z][A-Za-z0-9_]*)"), 1)
    return F.array_distinct(F.transform(matches, lambda tag: F.lower(tag)))


def clean_symbol(symbol: Column) -> Column:
    """Trim and uppercase a symbol, returning null if the result is empty."""
    return F.nullif(F.upper(F.trim(symbol)), F.lit(""))


def clean_symbols(symbols: Column) -> Column:
    """Normalize and deduplicate an array of symbols, dropping nulls and blanks."""
    return F.array_distinct(F.array_compact(F.transform(symbols, clean_symbol)))


def first_symbol(coins: Column) -> Column:
    """Return the symbol of an event's first coin verbatim, with no fallback to later coins."""
    return F.get(coins, 0)["symbol"]


def words(text: Column) -> Column:
    """Split text into lowercase Unicode alphanumeric tokens. Null input yields an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def fingerprint(value: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to use as a compact key in shuffles and comparisons."""
    return F.unhex(F.sha2(value, 256))
