from __future__ import annotations

import random
import re

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from feedflow.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect,
    documents,
    sort_rows,
    generate_text,
)

MASK_64 = (1 << 64) - 1


def generate_near_duplicate(seed: int) -> str:
    words = generate_text(seed % 3, 400).split()
    rng = random.Random(seed)
    for _ in range(seed % 4):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


ROWS = [
    *((n, generate_near_duplicate(n)) for n in range(150)),
    (150, "Two WORDS"),
    (151, "two\twords"),
    *EDGE_CASE_ROWS,
]


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    """Return (doc_id, fingerprint, component_id) tuples computed by comparing all pairs."""
    fingerprints = [fingerprint(text) for _, text in ROWS]
    components = [{i} for i in range(len(ROWS))]
    for i, fp in enumerate(fingerprints):
        for j in range(i):
            if (fp ^ fingerprints[j]).bit_count() <= 4:
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    component_ids = [
        min({ROWS[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return list(zip((doc_id for doc_id, _ in ROWS), fingerprints, component_ids))


@given(
    st.integers(0, 5).flatmap(lambda size: st.sets(st.integers(0, 63), max_size=size))
)
def test_some_covering_mask_excludes_all_differing_bits_within_radius(bits):
    diff_mask, fixed_mask = sum(1 << bit for bit in bits), 0
    for _ in range(3):
        masks = [
            mask & MASK_64 for mask in simhash.covering_masks(len(bits), fixed_mask)
        ]
        assert all(mask & fixed_mask == fixed_mask for mask in masks)
        fixed_mask = next(mask for mask in masks if not mask & diff_mask)


@pytest.mark.parametrize("bucket_size", [8192, 32])
def test_groups_match_brute_force(spark, expected, bucket_size):
    result_df = simhash.find_near_duplicates(
        documents(spark, ROWS), bucket_size=bucket_size
    )
    rows = collect(result_df, "doc_id", "fingerprint", "component_id")
    assert sort_rows(
        (doc_id, fp & MASK_64, component_id) for doc_id, fp, component_id in rows
    ) == sort_rows(expected)


def test_oversized_buckets_preserve_connected_components(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(62) for _ in range(3)]
    flip_masks = (sum(1 << bit for bit in rng.sample(range(20), 4)) for _ in range(900))
    fingerprints = {centres[n % 3] ^ mask for n, mask in enumerate(flip_masks)}
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint bigint")

    def collect_components(bucket_size: int) -> set:
        return set(
            simhash.connected_components(
                simhash._build_similarity_edges(df, 4, bucket_size)
            ).collect()
        )

    assert collect_components(32) == collect_components(8192)


def test_deduplication_keeps_one_row_per_group(spark, expected):
    actual_rows = collect(
        simhash.drop_near_duplicates(documents(spark, ROWS)), "doc_id", "text"
    )
    expected_rows = {
        row
        for row, (doc_id, _, component_id) in zip(ROWS, expected)
        if doc_id == component_id
    }
    assert actual_rows == sort_rows(expected_rows)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).count() == 0
