"""Test embedding near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import product
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedflow.llm import embedding_dedup
from feedflow.llm.embedding_dedup import SearchConfig, find_near_duplicates
from feedflow.llm.multi_index import MultiIndex
from feedflow.llm.queries import similar_embedding_groups
from tests.llm.corpus import EXTRA_COLUMNS, collect, sort_rows

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_unit_vectors(seed: int, count: int, dim: int = 32) -> np.ndarray:
    return normalize(np.random.default_rng(seed).normal(size=(count, dim)))


def rotate_vectors(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with its original."""
    directions = random_unit_vectors(seed, *vectors.shape)
    orthogonal = normalize(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings(spark, data, element_type: str = "double"):
    rows = list(enumerate(data.tolist())) if isinstance(data, np.ndarray) else data
    df = spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    ).coalesce(3)
    return df.select(
        "*", *[F.lit(name).alias(name) for name in [*EXTRA_COLUMNS, "kept"]]
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.9
    labels = np.arange(len(vectors))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    link_counts = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (n, link_counts[n], component_id, n == component_id)
        for n, component_id in enumerate(labels.tolist())
    ]


def test_nearest_cells_are_ordered_by_distance():
    vectors = random_unit_vectors(1, 600, 9)
    index = MultiIndex.fit(vectors, 49, 0.9, 0.95)
    centroids = np.array(
        [np.concatenate(subvectors) for subvectors in product(*index.codebooks)]
    )
    expected_order = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert 1 < index.visits < 49
    for visits in (1, index.visits, 49):
        assert (
            replace(index, visits=visits).nearest_cells(vectors)
            == expected_order[:, :visits]
        ).all()


def test_links_only_pairs_above_similarity_threshold(spark):
    base = random_unit_vectors(2, 1500, 64)
    vectors = np.concatenate(
        [
            base,
            rotate_vectors(base[:1000], 0.9001, 3),
            rotate_vectors(base[1000:], 0.8999, 4),
        ]
    )
    rows = find_near_duplicates(
        make_embeddings(spark, vectors), search=SearchConfig(cell_size=8)
    ).collect()
    links = np.array([row.n_links for row in sorted(rows)])
    true_links = np.array([row[1] for row in brute_force_dedup(vectors)])
    assert (links <= true_links).all() and links.sum() >= 0.93 * true_links.sum()
    assert rows[0].recall == pytest.approx(links.sum() / true_links.sum(), abs=0.03)


@pytest.mark.parametrize("part_size", [8192, 40])
def test_full_recall_is_exact_with_dense_clusters_duplicates_and_tiling(
    spark, part_size
):
    base = random_unit_vectors(5, 200)
    dense_cluster, border_points = (
        rotate_vectors(base[[0] * 150], cosine, 6) for cosine in (0.995, 0.93)
    )
    loose_cluster = rotate_vectors(base[[1] * 80], 0.95, 7)
    chain = [base[2:3]]
    for step in range(12):
        chain.append(rotate_vectors(chain[-1], 0.92, 10 + step))
    vectors = np.concatenate(
        [
            base,
            dense_cluster,
            dense_cluster[:20],
            border_points,
            loose_cluster,
            *chain,
            4 * base[[3] * 300],
        ]
    )
    search_config = SearchConfig(
        recall=1.0, cell_size=16, part_components=32 * part_size
    )
    result_df = find_near_duplicates(
        make_embeddings(spark, vectors), search=search_config
    )
    assert collect(result_df, *RESULT_COLUMNS) == sort_rows(brute_force_dedup(vectors))


def test_skips_pairwise_comparison_within_dense_cluster(spark):
    cluster_df = make_embeddings(
        spark, rotate_vectors(random_unit_vectors(8, 1)[[0] * 2000], 0.995, 9)
    )
    vectors_df = cluster_df.selectExpr(
        "unhex(md5(string(vec_id))) key", "vec_id id", "embedding vector"
    )
    indexed_df, _ = embedding_dedup._build_index(vectors_df, SearchConfig())
    assert (
        indexed_df.count() == 2000
        and embedding_dedup._assign_tiles(indexed_df, 32 * 50).isEmpty()
    )


def test_expands_search_when_recall_is_below_target(spark):
    base = random_unit_vectors(30, 400)
    vectors = np.concatenate([base, rotate_vectors(base, 0.91, 31)])
    with mock.patch.object(
        MultiIndex, "_calibrated", lambda index, *_: replace(index, visits=4)
    ):
        result_df = find_near_duplicates(
            make_embeddings(spark, vectors), search=SearchConfig(cell_size=8)
        )
    rows = result_df.collect()
    assert rows[0].recall >= 0.95 and sum(row.n_links for row in rows) >= 0.95 * 800


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300, 1e299]),
    ]
    rows += [
        (None, [1e-310, -0.0]),
        (12, [1.0, 0.0, 0.0]),
        (None, [0.0, 1.0]),
        (13, [2.0]),
    ]
    rows += [(14, [5.0]), (15, [-1.0])]
    expected = [(n, 0, n, True) for n in (*range(7), 12, None, 15)]
    expected += [(10, 3, 10, True)] * 2 + [(11, 3, 10, False), (None, 3, 10, False)]
    expected += [(13, 1, 13, True), (14, 1, 13, False)]
    result_df = find_near_duplicates(
        make_embeddings(spark, rows), search=SearchConfig(sample_size=1)
    )
    assert collect(result_df, *RESULT_COLUMNS) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_embeddings(spark, [], "float")).collect() == []


def test_similar_embedding_groups_matches_brute_force(spark, tmp_path):
    base = random_unit_vectors(40, 500, 64)
    vectors = np.concatenate(
        [base, rotate_vectors(base[:60], 0.99, 41), base[:9]]
    ).astype(np.float32)
    pq.write_table(
        make_embeddings(spark, vectors, "float").toArrow(),
        tmp_path / "embeddings.parquet",
    )
    result_df = similar_embedding_groups(spark, str(tmp_path))
    assert result_df.dtypes[:4] == list(
        zip(RESULT_COLUMNS, ["bigint", "bigint", "bigint", "boolean"])
    )
    assert sorted(row[:4] for row in result_df.collect()) == brute_force_dedup(
        vectors.astype(float)
    )
