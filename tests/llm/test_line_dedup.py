from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedflow.llm.cuckoo import CuckooFilter
from feedflow.llm.line_dedup import LineIndex, drop_common_lines
from feedflow.llm.sharded_filters import ShardedFilters
from feedflow.llm.text import digest
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, collect, documents, sort_rows

FIRST_BATCH = [
    (n, f"own {n}\nshared {n % 5}\n\n \tMENU{' ' * n}\r\npair {n // 2}")
    for n in range(12)
]
SECOND_BATCH = [
    (n, "\n".join(f"pair {line}" for line in range(300))) for n in range(20, 23)
]
TRICKY_ROWS = [
    (30, "a\na\na"),
    (31, "É"),
    (32, "é"),
    (33, "É"),
    (34, "menu"),
    (None, "Menu\n"),
]


def brute_force(indexed_rows, rows, min_documents):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_counts = Counter(
        k
        for _, text in set(indexed_rows)
        for k in set(map(normalize_line, (text or "").split("\n")))
    )
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize_line(line)
            or doc_counts[normalize_line(line)] < min_documents
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


def collect_cleaned(df):
    return collect(df, "doc_id", "text", "n_lines", "n_dropped")


def test_cuckoo_filter_has_no_false_negatives_and_supports_removal():
    keys = np.random.default_rng(0).integers(0, 1 << 64, 30_000, dtype=np.uint64)
    cuckoo_filter = CuckooFilter.of(keys[:9000])
    assert cuckoo_filter.add(keys[9000:15_000])
    cuckoo_filter.remove(keys[:5000])
    matches = CuckooFilter.from_bytes(cuckoo_filter.to_bytes()).contains(keys)
    assert matches[5000:15_000].all()
    assert matches[:5000].sum() + matches[15_000:].sum() < 10
    assert not cuckoo_filter.add(keys[15_000:])


@pytest.mark.parametrize("least", [2, 3, 10])
def test_drop_common_lines_matches_brute_force(spark, least):
    rows = FIRST_BATCH + TRICKY_ROWS + EDGE_CASE_ROWS
    result_df = drop_common_lines(documents(spark, rows), min_documents=least)
    assert collect_cleaned(result_df) == brute_force(rows, rows, least)


def test_deleting_documents_from_index_restores_dropped_lines(spark, tmp_path):
    first_df, second_df, combined_df = (
        documents(spark, rows)
        for rows in (FIRST_BATCH, SECOND_BATCH, FIRST_BATCH + SECOND_BATCH)
    )
    LineIndex.empty(spark, min_documents=3, lines_per_shard=50).insert(first_df).save(
        str(tmp_path)
    )
    full_index = (
        LineIndex.load(spark, str(tmp_path)).insert(combined_df).insert(second_df)
    )
    assert collect_cleaned(full_index.clean(combined_df)) == brute_force(
        FIRST_BATCH + SECOND_BATCH, FIRST_BATCH + SECOND_BATCH, 3
    )
    assert collect_cleaned(
        full_index.clean(combined_df, broadcast_bytes=0)
    ) == collect_cleaned(full_index.clean(combined_df))
    assert full_index.filters.shards == 8

    reduced_index = full_index.delete(second_df).delete(
        documents(spark, SECOND_BATCH + TRICKY_ROWS)
    )
    assert collect_cleaned(reduced_index.clean(combined_df)) == brute_force(
        FIRST_BATCH, FIRST_BATCH + SECOND_BATCH, 3
    )
    empty_index = reduced_index.delete(first_df)
    assert empty_index.counts.count() == empty_index.members.count() == 0
    assert not any(any(row["filter"]) for row in empty_index.filters.table.collect())


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_sharded_filters_match_keys_with_and_without_broadcast(
    spark, settings, broadcast_bytes
):
    df = spark.range(4000).select("id", digest(F.col("id").cast("string")).alias("key"))
    changes_df = df.where("id < 1000").selectExpr("key", "false AS was", "true AS now")
    filters = ShardedFilters.empty(spark, keys_per_shard=100).updated(changes_df)
    with settings({"execution.arrow.maxRecordsPerBatch": 77}):
        matched_ids = sorted(
            row.id for row in filters.passing(df, "key", broadcast_bytes).collect()
        )
    assert (
        filters.shards == 16
        and matched_ids[:1000] == [*range(1000)]
        and len(matched_ids) < 1005
    )


def test_handles_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0
