"""Benchmark decontamination using only built-in DataFrame functions.

Texts are tokenized into words: runs of digits, letters and non-ASCII characters, with A-Z
lower-cased. The windows (word n-grams) of the benchmark items are broadcast as a hash table. Each
document position probes the table with a hash of the words starting there, and matches are verified
by comparing the words themselves. Only hits are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.llm.rows import (
    quoted_col,
    row_key,
    get_configured_session,
    unique_name,
    join_results,
)
from feedflow.llm.text import ascii_lower
from feedflow.storage.scratch import materialize, materialize_with_metrics

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Hash table overhead in bytes, per word and per window, on top of the text itself.
_WORD_OVERHEAD, _WINDOW_OVERHEAD = 16, 96


@dataclass(frozen=True)
class BenchmarkWindows:
    """Materialized benchmark windows, split into parts that are each small enough to broadcast."""

    rows: DataFrame
    lengths: list[int]
    parts: int

    def unnamed(self) -> BenchmarkWindows:
        """Return a copy with null item ids, so hits on a widely shared window don't repeat them."""
        return replace(
            self, rows=self.rows.withColumn("item", F.lit(None).cast("string"))
        )


def build_benchmark_windows(
    benchmark: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    window_words: int = 13,
    broadcast_bytes: int = 128 << 20,
) -> BenchmarkWindows:
    """Build sliding windows of ``window_words`` words per item; a shorter item is one window.

    Items with no words produce no windows. Items with the same id are treated as one, and items
    with a null id produce hits but are omitted from ``item_ids``. If the windows exceed
    ``broadcast_bytes`` in total, they are split into parts of that size and the corpus is scanned
    once per part.
    """
    get_configured_session(benchmark)
    items = benchmark.select(
        quoted_col(id_col).cast("string").alias("item"),
        _tokenize(quoted_col(text_col)).alias("words"),
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    starts = items.where(F.size("words") > 0).withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start))
    )
    windows = starts.select(
        "item", F.slice("words", "start", window_words).alias("window")
    )
    window_bytes = (
        F.octet_length(F.concat_ws("", "item", "window"))
        + F.size("window") * _WORD_OVERHEAD
    )
    materialized, metrics = materialize_with_metrics(
        windows.distinct(),
        lengths=F.collect_set(F.size("window")),
        bytes=F.coalesce(F.sum(window_bytes + _WINDOW_OVERHEAD), F.lit(1)),
    )
    num_parts = math.ceil(metrics["bytes"] / broadcast_bytes)
    return BenchmarkWindows(
        materialized, sorted(metrics["lengths"]) or [window_words], num_parts
    )


def find_contamination(
    docs: DataFrame,
    windows: BenchmarkWindows,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold_denominator: int = 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to every row.

    ``hit_words`` holds the zero-based positions of words covered by a matching window, and
    ``item_ids`` the matching benchmark items, sorted as strings. A text is contaminated if it has
    hits covering at least ``1 / threshold_denominator`` of its words. Null or empty texts have no
    words and are clean, and long texts are searched in full. Duplicate rows get the same result,
    empty input returns no rows, and an empty benchmark matches nothing.
    """
    matches = _match_benchmark_windows(
        docs, windows, id_col, text_col, threshold_denominator
    )
    return join_results(docs, row_key(id_col, text_col), matches)


def drop_contaminated(
    docs: DataFrame,
    windows: BenchmarkWindows,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold_denominator: int = 20,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag and return the rest unchanged."""
    key_col = unique_name("key")
    matches = _match_benchmark_windows(
        docs, windows.unnamed(), id_col, text_col, threshold_denominator
    )
    contaminated_keys = materialize(
        matches.where("contaminated").select(F.col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def remove_spans(
    docs: DataFrame,
    windows: BenchmarkWindows,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove matched words and their trailing separators from each text, keeping all rows.

    Texts without hits, including nulls, are unchanged.
    """
    hit_words_col = unique_name("hit_words")
    text = quoted_col(text_col)
    matches = _match_benchmark_windows(
        docs, windows.unnamed(), id_col, text_col, 1
    ).where("size(hit_words) > 0")
    hits = materialize(matches.select("key", F.col("hit_words").alias(hit_words_col)))

    def concat_unmatched(tokens: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), hit_words_col
        )
        return F.array_join(F.transform(positions, lambda i: F.get(tokens, i)), "")

    prefix = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    # Bind the tokens to a lambda argument so the regex runs once, not once per position.
    cleaned_text = F.concat(
        prefix, F.get(F.transform(F.array(tokens), concat_unmatched), 0)
    )
    with_hits = join_results(docs, row_key(id_col, text_col), hits)
    output_text = F.when(F.col(hit_words_col).isNull(), text).otherwise(cleaned_text)
    return with_hits.withColumn(text_col, output_text).drop(hit_words_col)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(f"[^{_SEPARATORS}]+"), 0)


def _hash_window(
    words_col: str, start: Column, lengths: list[int], length: Column
) -> Column:
    """Hash ``length`` words beginning at ``start``. Null padding does not affect the hash."""
    words = [F.get(words_col, start + offset) for offset in range(max(lengths))]
    for offset in range(min(lengths), max(lengths)):
        words[offset] = F.when(length > offset, words[offset])
    return F.xxhash64(*words)


def _match_benchmark_windows(
    docs: DataFrame,
    windows: BenchmarkWindows,
    id_col: str,
    text_col: str,
    threshold_denominator: int,
) -> DataFrame:
    """Return one match summary per document key. Parts are scanned one by one to bound memory."""
    get_configured_session(docs)
    tokenized_docs = docs.select(
        row_key(id_col, text_col).alias("key"),
        _tokenize(quoted_col(text_col)).alias("words"),
    )
    part_id = F.pmod(F.xxhash64("item", "window"), F.lit(windows.parts))
    scans = [
        materialize(
            _scan(tokenized_docs, windows.rows.where(part_id == part), windows.lengths)
        )
        for part in range(windows.parts)
    ]

    def merge_arrays(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
            name
        )

    aggs = [
        F.max("n_words").alias("n_words"),
        merge_arrays("hit_words"),
        merge_arrays("item_ids"),
    ]
    matches = reduce(DataFrame.union, scans).groupBy("key").agg(*aggs)
    hit_count = F.size("hit_words").cast("bigint")
    is_contaminated = (hit_count > 0) & (
        hit_count * threshold_denominator >= F.col("n_words")
    )
    return matches.withColumn("contaminated", is_contaminated)


def _scan(
    tokenized_docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return a row for each verified hit and for the first position of each document.

    Positions are generated, hashed and probed in one whole-stage codegen loop, so the word array
    they reference is never copied. If window lengths vary, each position first looks up its word
    and hashes only the lengths of the windows that start with that word.
    """
    lookup = windows.groupBy("window").agg(F.collect_set("item").alias("item_ids"))
    length = F.size("window")
    lookup = lookup.withColumn(
        "window_hash", _hash_window("window", F.lit(0), lengths, length)
    )

    start = F.col("start")
    positions = tokenized_docs.select(
        "key", "words", F.posexplode_outer("words").alias("start", "word")
    )
    if len(lengths) > 1:
        by_first_word = windows.groupBy(F.col("window")[0].alias("word"))
        lengths_by_word = F.broadcast(
            by_first_word.agg(F.collect_set(length).alias("lengths"))
        )
        positions = positions.join(lengths_by_word, "word", "left")
        positions = positions.withColumn("length", F.explode_outer("lengths"))
    probe_hash = _hash_window("words", start, lengths, F.col("length"))
    join_condition = (F.col("probe") == F.col("window_hash")) & (
        F.slice("words", start + 1, F.size("window")) == F.col("window")
    )
    joined = positions.withColumn("probe", probe_hash).join(
        F.broadcast(lookup), join_condition, "left"
    )
    is_hit = F.col("window").isNotNull()
    return joined.where(is_hit | (F.coalesce(start, F.lit(0)) == 0)).select(
        "key",
        F.size("words").cast("bigint").alias("n_words"),
        F.when(is_hit, F.sequence(start, start + F.size("window") - 1)).alias(
            "hit_words"
        ),
        "item_ids",
    )
