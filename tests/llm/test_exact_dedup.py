from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedflow.llm import exact_dedup
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, collect, documents, sort_rows

ROWS = [
    *((n, "Hot" if n % 2 else "hOT") for n in range(100)),
    (99, "Hot"),
    (None, "hot"),
    *((100 + n, f"text {n // 3}") for n in range(60)),
    (200, "É"),
    (201, "é"),
    *EDGE_CASE_ROWS,
]


def groups() -> dict[str, list]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[ascii_lower(text)].append(doc_id)
    return ids_by_text


def get_retained_id(ids: list) -> int | None:
    return max(set(ids) - {None}, default=None)


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), max_size=6), st.integers(1, 5)
)
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    keys = counts = np.empty(0, np.int64)
    for batch in batches:
        keys, counts = exact_dedup.misra_gries(
            keys, counts, np.array(batch, np.int64), counters
        )
    true_counts = Counter(sum(batches, []))
    summary = dict(zip(keys, counts))
    assert len(summary) <= counters
    max_error = true_counts.total() / (counters + 1)
    assert all(
        count - max_error <= summary.get(key, 0) <= count
        for key, count in true_counts.items()
    )


@pytest.mark.parametrize("counters", [1, 4, 8192])
def test_duplicate_groups_match_brute_force(spark, counters):
    result_df = exact_dedup.find_exact_duplicates(
        documents(spark, ROWS), counters=counters
    )
    expected = [
        (
            n,
            get_retained_id(ids),
            len(ids),
            n == get_retained_id(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups().items()
        for n in ids
    ]
    assert sort_rows(map(tuple, result_df.collect())) == sort_rows(expected)


@pytest.mark.parametrize("counters", [4, 8192])
def test_keeps_one_row_per_duplicate_group(spark, counters):
    deduplicated_df = exact_dedup.drop_exact_duplicates(
        documents(spark, ROWS), counters=counters
    )
    rows = sort_rows(
        (n, ascii_lower(text)) for n, text in collect(deduplicated_df, "doc_id", "text")
    )
    assert rows == sort_rows(
        (get_retained_id(ids), text) for text, ids in groups().items()
    )


def test_find_heavy_hitters_returns_only_hot_key(spark):
    digests_df = exact_dedup._hash_documents(documents(spark, ROWS), "doc_id", "text")
    [heavy_hitter] = exact_dedup.find_heavy_hitters(digests_df, counters=4).collect()
    assert (heavy_hitter.keep_id, heavy_hitter.group_size) == (99, 102)


def test_handles_empty_input(spark):
    assert exact_dedup.find_exact_duplicates(documents(spark, [])).count() == 0
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).count() == 0
