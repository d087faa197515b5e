"""Incremental, reversible deduplication of lines that appear in many documents.

An index tracks the exact document frequency of each line. Lines that reach the threshold are also
stored in sharded cuckoo filters, which are updated in place on insert and delete. Cleaning a text
probes the filters and checks only the hits against the exact counts. Deleting documents from the
index therefore restores any lines that fall back below the threshold.

Texts are split on ``\\n``. Lines are compared after trimming ASCII whitespace and lowercasing A-Z.
Blank lines are never counted or dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.rows import (
    quoted_col,
    row_key,
    get_configured_session,
    unique_name,
    join_group_results,
    join_results,
)
from feedflow.llm.sharded_filters import BROADCAST_BYTES, KEYS_PER_SHARD, ShardedFilters
from feedflow.llm.text import ascii_lower, digest
from feedflow.storage.files import create_empty_df
from feedflow.storage.scratch import materialize

_WHITESPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class LineIndex:
    """Line reference counts, plus cuckoo filters of common lines. Updates return a new index.

    A document is identified by its id and text, and null is a valid id. Updates are idempotent:
    inserting a duplicate row, replaying a batch or deleting a missing document is a no-op. Each
    update rewrites the counts (about 25 bytes per distinct line) without rereading earlier texts.
    """

    members: DataFrame
    counts: DataFrame
    filters: ShardedFilters
    min_documents: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_documents: int = 10,
        lines_per_shard: int = KEYS_PER_SHARD,
    ) -> LineIndex:
        """Create an empty index. Lines in at least ``min_documents`` documents count as common."""
        if min_documents < 1 or lines_per_shard < 1:
            raise ValueError("min_documents and lines_per_shard must be at least 1.")
        tables = (
            create_empty_df(spark, schema)
            for schema in ("member binary", "line binary, documents bigint")
        )
        return cls(*tables, ShardedFilters.empty(spark, lines_per_shard), min_documents)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by :meth:`save`."""
        names = ("settings", "members", "counts", "filters")
        settings, members, counts, filters = (
            spark.read.parquet(f"{path}/{name}") for name in names
        )
        min_documents, *shard_config = settings.first()
        return cls(
            members, counts, ShardedFilters(filters, *shard_config), min_documents
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, as a completion marker."""
        settings = self.counts.sparkSession.range(1).select(
            F.lit(self.min_documents).alias("min_documents"),
            F.lit(self.filters.shards).alias("shards"),
            F.lit(self.filters.keys_per_shard).alias("lines_per_shard"),
        )
        tables = dict(
            members=self.members, counts=self.counts, filters=self.filters.table
        )
        for name, df in (tables | {"settings": settings}).items():
            df.write.parquet(f"{path}/{name}")

    def insert(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> LineIndex:
        """Return a new index that includes ``docs``."""
        hashed_docs = _hash_document_lines(docs, id_col, text_col)
        new_docs = materialize(hashed_docs.join(self.members, "member", "left_anti"))
        return self._changed(
            new_docs, +1, self.members.union(new_docs.select("member"))
        )

    def delete(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> LineIndex:
        """Return a new index without ``docs``, whose texts must match those originally inserted."""
        hashed_docs = _hash_document_lines(docs, id_col, text_col)
        existing_docs = materialize(
            hashed_docs.join(self.members, "member", "left_semi")
        )
        return self._changed(
            existing_docs, -1, self.members.join(existing_docs, "member", "left_anti")
        )

    def clean(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Remove common lines from each row's text and add ``n_lines`` and ``n_dropped``.

        Remaining lines are joined with ``\\n``; if none remain, the text is empty. A null or empty
        text counts as one blank line and is unchanged. Texts and lines may be of any length.
        Duplicate rows get identical results, and empty input gives empty output.

        Filters totaling up to ``broadcast_bytes`` are broadcast; otherwise the line digests are
        shuffled to the filter shards. If a filter of the affected texts fits the same limit,
        unaffected texts skip the shuffle.
        """
        get_configured_session(docs)
        text = quoted_col(text_col)
        dropped_col = unique_name("dropped")
        # Compute the key before exploding, or every line would carry its document's full text.
        key = row_key(id_col, text_col)
        hashed_docs = docs.select(key.alias("key"), _hash_lines(text).alias("all"))
        lines = hashed_docs.select(
            "key", F.posexplode_outer("all").alias("position", "line")
        )
        candidates = self.filters.passing(
            lines.where("line IS NOT NULL"), "line", broadcast_bytes
        )
        common_lines = self.counts.where(F.col("documents") >= self.min_documents)
        common_lines = common_lines.select(F.col("line").alias("key"), "documents")
        line = F.col("line")
        salt_key = F.struct("key", "position")
        with_counts = join_group_results(
            candidates, line, salt_key, common_lines, "documents", "count"
        )
        matches_by_doc = with_counts.where("count IS NOT NULL").groupBy("key")
        positions = materialize(
            matches_by_doc.agg(F.collect_set("position").alias(dropped_col))
        )

        def join_kept_lines(raw_lines: Column) -> Column:
            kept_positions = F.array_except(
                F.sequence(F.lit(0), F.size(raw_lines) - 1), dropped_col
            )
            return F.array_join(
                F.transform(kept_positions, lambda pos: F.get(raw_lines, pos)), "\n"
            )

        raw_lines = F.split(F.coalesce(text, F.lit("")), "\n")
        # Pass the lines as a lambda argument so the text is split once, not once per position.
        cleaned_text = F.get(F.transform(F.array(raw_lines), join_kept_lines), 0)
        output_cols = {
            text_col: F.when(F.col(dropped_col).isNull(), text).otherwise(cleaned_text),
            "n_lines": F.size(raw_lines).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("bigint"),
        }
        joined = _join_sparse_results(docs, key, positions, broadcast_bytes)
        return joined.withColumns(output_cols).drop(dropped_col)

    def _changed(
        self, hashed_docs: DataFrame, sign: int, members: DataFrame
    ) -> LineIndex:
        """Add ``sign`` to the counts of the documents' lines and update the filters to match."""
        deltas = hashed_docs.select(
            F.explode("lines").alias("line"), F.lit(sign).alias("change")
        )
        merged = deltas.unionByName(self.counts, allowMissingColumns=True)
        old_count, delta = (
            F.coalesce(F.sum(name), F.lit(0)) for name in ("documents", "change")
        )
        agg_exprs = [old_count.alias("before"), (old_count + delta).alias("documents")]
        totals = materialize(merged.groupBy("line").agg(*agg_exprs))

        was_common, is_common = (
            F.col(name) >= self.min_documents for name in ("before", "documents")
        )
        filter_updates = (
            totals.where(was_common | is_common)
            .select("line", was_common, is_common)
            .toDF("key", "was", "now")
        )
        return replace(
            self,
            members=materialize(members),
            counts=totals.where("documents > 0").select("line", "documents"),
            filters=self.filters.updated(filter_updates),
        )


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_documents: int = 10,
) -> DataFrame:
    """Index ``docs`` and remove their common lines in one call; see :meth:`LineIndex.clean`."""
    index = LineIndex.empty(get_configured_session(docs), min_documents).insert(
        docs, id_col, text_col
    )
    return index.clean(docs, id_col, text_col)


def _hash_lines(text: Column) -> Column:
    """Return the digest of each normalized line, with null for blank lines."""
    lines = F.split(ascii_lower(text), "\n")
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(_WHITESPACE)))
    return F.transform(trimmed, lambda line: F.when(line != "", digest(line)))


def _hash_document_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one (member, lines) row per distinct document, with its distinct line digests."""
    get_configured_session(docs)
    doc_hash = digest(F.to_json(row_key(id_col, text_col)))
    line_hashes = F.array_compact(F.array_distinct(_hash_lines(quoted_col(text_col))))
    return docs.select(doc_hash.alias("member"), line_hashes.alias("lines")).distinct()


def _join_sparse_results(
    docs: DataFrame, key: Column, results: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Like ``join_results``, but prefilter on the result keys so unmatched rows can skip the join."""

    def hash_key(col: Column) -> Column:
        return digest(F.to_json(col))

    keys = results.select(hash_key(F.col("key")), F.lit(False), F.lit(True))
    key_filter = ShardedFilters.empty(docs.sparkSession).updated(
        keys.toDF("key", "was", "now")
    )
    if key_filter.size() > broadcast_bytes:
        return join_results(docs, key, results)
    may_match = key_filter.may_hold(hash_key(key))
    null_cols = [
        F.lit(None).cast(field.dataType) for field in results.drop("key").schema
    ]
    joined = join_results(docs.where(may_match), key, results)
    return joined.union(docs.where(~may_match).select("*", *null_cols))
