"""Exact deduplication that handles heavy hitters separately to avoid skew.

A per-partition Misra-Gries summary finds candidate frequent digests. An exact count verifies them
and selects the id to keep for each. The results are broadcast, so very large duplicate groups are
resolved without a shuffle. All other digests have small groups and go through a regular shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.llm.rows import (
    quoted_col,
    deduplicate_by_key,
    get_configured_session,
    unique_name,
    join_results,
)
from feedflow.llm.text import ascii_lower
from feedflow.storage.scratch import materialize

COUNTERS = 8192


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = COUNTERS,
) -> DataFrame:
    """Return one row (id, keep_id, group_size, kept, text_sha256) per input row.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty.
    The maximum id in each group is kept, and a null id only if the group has no other. Duplicate
    rows each count towards ``group_size`` and get the same result. Texts are compared in full
    regardless of length, and empty input produces empty output. The text and all other columns are
    dropped so that only digests are shuffled.

    At most ``counters`` heavy hitters are broadcast, and no shuffled group holds more than
    1 / (``counters`` + 1) of the rows. The result does not depend on ``counters``.
    """
    digests_df = _hash_documents(docs, id_col, text_col)
    joined_df = digests_df.join(
        F.broadcast(find_heavy_hitters(digests_df, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    frequent_df = joined_df.where("group_size IS NOT NULL")
    infrequent_df = joined_df.where("group_size IS NULL").withColumns(
        {
            "keep_id": F.max("id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return frequent_df.unionByName(infrequent_df).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = COUNTERS,
) -> DataFrame:
    """Return exactly one unmodified row per group found by :func:`find_exact_duplicates`."""
    digest_col, keep_id_col, size_col = (
        unique_name(name) for name in ("digest", "keep_id", "size")
    )
    heavy_hitters_df = find_heavy_hitters(
        _hash_documents(docs, id_col, text_col), counters
    ).toDF("key", keep_id_col, size_col)
    hashed_df = docs.withColumn(digest_col, _hash_text(text_col))
    joined_df = join_results(
        hashed_df, F.col(digest_col), F.broadcast(heavy_hitters_df)
    )
    candidates_df = joined_df.where(
        F.col(size_col).isNull() | quoted_col(id_col).eqNullSafe(F.col(keep_id_col))
    )
    return deduplicate_by_key(
        candidates_df.drop(keep_id_col, size_col), digest_col, quoted_col(id_col).desc()
    ).drop(digest_col)


def find_heavy_hitters(digests_df: DataFrame, counters: int) -> DataFrame:
    """Return (digest, keep_id, group_size) for digests in over 1 / (``counters`` + 1) of the rows.

    Summaries are merged by summing their counters and keeping the largest, following Agarwal et
    al., "Mergeable Summaries" (2012). They count 64-bit hashes; verification counts full digests.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for batch in batches:
            keys, counts = misra_gries(keys, counts, batch["hash"].to_numpy(), counters)
        yield pa.record_batch([keys, counts], ["hash", "count"])

    hashed_df = digests_df.withColumn("hash", F.xxhash64("digest"))
    summaries_df = hashed_df.select("hash").mapInArrow(
        summarize_partition, "hash bigint, count bigint"
    )
    merged_df = summaries_df.groupBy("hash").agg(F.sum("count").alias("count"))
    candidates_df = (
        merged_df.orderBy(F.desc("count"), "hash").limit(counters).select("hash")
    )
    groups = hashed_df.join(F.broadcast(candidates_df), "hash", "left_semi").groupBy(
        "digest"
    )
    exact_counts_df = groups.agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    size_threshold = max(digests_df.count() // (counters + 1), 1)
    return materialize(exact_counts_df.where(F.col("group_size") > size_threshold))


def misra_gries(
    keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray, counters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the summary updated with ``new_keys``, keeping at most ``counters`` entries."""
    keys, inverse = np.unique(np.concatenate([keys, new_keys]), return_inverse=True)
    counts = np.bincount(
        inverse, np.concatenate([counts, np.ones(len(new_keys))])
    ).astype(np.int64)
    if len(keys) > counters:
        counts -= np.partition(counts, -counters - 1)[-counters - 1]
    return keys[counts > 0], counts[counts > 0]


def _hash_text(text_col: str) -> Column:
    return F.unhex(F.sha2(ascii_lower(quoted_col(text_col)), 256))


def _hash_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    get_configured_session(docs)
    return materialize(
        docs.select(
            quoted_col(id_col).alias("id"), _hash_text(text_col).alias("digest")
        )
    )
