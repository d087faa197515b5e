"""Near-duplicate detection for embeddings, using cosine similarity and an inverted multi-index.

Exact duplicates are collapsed first. Each distinct vector is assigned to its nearest index cell
(its home cell) and probes as many additional cells as the target recall requires. Vectors only
probe cells numbered at or above their home cell, so each candidate pair is generated at most once
and then verified by exact cosine similarity.

Neighbouring cells form a *block*, and a vector's probes are grouped by block. A block's *resident*
vectors (those whose home cell is in it) and probing vectors are split into parts of bounded size.
Each pair of parts that may contain links is compared in a *tile*. A tile emits a link count and
one spanning forest edge per vector, never the full list of pairs. A *crowd* is a dense cluster
within half the threshold angle of one centroid. Its members are all linked by the triangle
inequality, so the parts of a large crowd need not be compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.llm.multi_index import MultiIndex
from feedflow.llm.rows import (
    quoted_col,
    get_configured_session,
    unique_name,
    join_group_results,
)
from feedflow.operators.graphs import connected_components
from feedflow.session import shuffle_partitions
from feedflow.storage.scratch import materialize

# Limits on the total vector components in the sample and on the similarities computed per batch.
_SAMPLE_COMPONENTS = 1 << 24
_COSINE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Similarity search settings. Only ``threshold`` and ``recall`` define what must be found."""

    threshold: float = 0.9
    recall: float = 0.95
    """Target fraction of links to find, even for pairs exactly at the threshold."""
    sample_size: int = 32_768
    """Maximum number of distinct vectors used to fit the codebooks."""
    audit_size: int = 1024
    """Number of sampled vectors compared against all vectors to measure recall."""
    cell_size: int = 128
    """Target number of vectors per cell."""
    part_components: int = 1 << 21
    """Limit on the total vector components per part. A task holds two parts."""

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError(
                "The threshold and the recall must be above 0 and at most 1."
            )


def find_near_duplicates(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the minimum reachable id), ``kept`` and ``recall``.

    Two rows are linked if their double-precision cosine similarity is at least the threshold.
    Pairs below it are never linked, and exact duplicates always are. ``recall`` is the fraction of
    true links found for the audit sample, excluding links within crowds, which are always found.
    The search is widened until it reaches the target recall.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate rows link to each other and get
    identical results. A null id is the minimum only if its component has no other id. Empty input
    produces empty output.
    """
    get_configured_session(rows)
    row_id = quoted_col(id_col)
    vector = quoted_col(vector_col)
    if rows.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    key = F.when(_is_valid_vector(vector), _hash_vector(vector))
    keyed_df = rows.select(key.alias("key"), row_id.alias("id"), vector.alias("vector"))
    indexed_df, recall = _build_index(keyed_df.where("key IS NOT NULL"), search)
    components_df = _compute_components(
        indexed_df, materialize(_search_tiles(indexed_df, search))
    )

    result_col = unique_name("found")
    joined_df = join_group_results(
        rows, key, row_id, components_df, "copies", result_col
    )
    component_id = F.coalesce(F.col(result_col)["component_id"], row_id)
    output_columns = {
        "n_links": F.zeroifnull(F.col(result_col)["n_links"]),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(row_id),
        "recall": F.lit(recall),
    }
    return joined_df.withColumns(output_columns).drop(result_col)


def _is_valid_vector(vector: Column) -> Column:
    # Spark sorts NaN above infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return has_no_nulls & (max_abs > 0) & (max_abs < math.inf)


def _hash_vector(vector: Column) -> Column:
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes))


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to avoid overflow."""
    values = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.linalg.norm(values, axis=1)


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """Yield (dimension, rows, unit vectors) for each distinct dimension of ``vector``."""
    dims = pc.list_value_length(rows["vector"])
    for dim in pc.unique(dims).to_pylist():
        group = rows.filter(pc.equal(dims, dim))
        values, norms = _scale_vectors(group["vector"])
        yield dim, group, values / norms[:, None]


def _build_index(valid_df: DataFrame, search: SearchConfig) -> tuple[DataFrame, float]:
    """Return the distinct vectors with their cell assignments, and the measured recall."""
    stats_df = valid_df.agg(
        F.approx_count_distinct("key", 0.02), F.avg(F.size("vector"))
    )
    num_distinct, mean_dim = stats_df.first()
    sample_size = max(
        1, min(search.sample_size, int(_SAMPLE_COMPONENTS / (mean_dim or 1)))
    )
    # Keys are uniformly distributed, so the smallest ones form a random sample. Filtering on an
    # upper bound avoids shuffling the rest.
    max_key = min(
        2**64 - 1, 2**64 * 2 * sample_size // max(num_distinct, 1)
    ).to_bytes(8, "big")
    candidates_df = valid_df.where(F.col("key") <= F.lit(max_key)).dropDuplicates(
        ["key"]
    )
    sample = (
        candidates_df.orderBy("key")
        .limit(sample_size)
        .select("key", "vector")
        .toArrow()
    )
    cells_per_sample = num_distinct / max(len(sample), 1) / search.cell_size
    indexes = {
        dim: MultiIndex.fit(
            unit_vectors,
            math.ceil(len(unit_vectors) * cells_per_sample),
            search.threshold,
            search.recall,
        )
        for dim, _, unit_vectors in _group_by_dimension(sample)
    }
    vectors_df = valid_df.groupBy("key").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    max_audit_key = max(sample["key"][: search.audit_size].to_pylist(), default=b"")
    while True:
        indexed_df = materialize(_place(vectors_df, indexes, search))
        audit_sample = (
            indexed_df.where(F.col("key") <= F.lit(max_audit_key)).drop("id").toArrow()
        )
        recall = _estimate_recall(indexed_df, audit_sample, search.threshold)
        if recall >= search.recall or all(
            index.is_exhaustive for index in indexes.values()
        ):
            return indexed_df, recall
        indexes = {dim: index.widened() for dim, index in indexes.items()}


def _place(
    vectors_df: DataFrame, indexes: Mapping[int, MultiIndex], search: SearchConfig
) -> DataFrame:
    """Add ``cells`` (home cell first), ``crowd`` and ``block_width`` (cells per block).

    Vectors whose dimension is too rare to appear in the sample share a single cell.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows, unit_vectors in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            index = indexes.get(dim) or MultiIndex.fit(
                unit_vectors[:0], 1, search.threshold, 1
            )
            cells = index.nearest_cells(unit_vectors)
            is_probed = cells >= cells[:, :1]
            offsets = np.concatenate([[0], np.cumsum(is_probed.sum(axis=1))]).astype(
                np.int32
            )
            # Resident vectors are replicated for every part of probing vectors, so size blocks
            # for them to fill only a quarter of a part.
            block_width = math.ceil(search.part_components / dim / search.cell_size / 4)
            new_columns = {
                "cells": pa.ListArray.from_arrays(offsets, cells[is_probed]),
                "crowd": pa.array(index.crowd_of(unit_vectors), pa.int32()),
                "block_width": pa.array(np.full(len(rows), block_width), pa.int32()),
            }
            yield pa.record_batch(
                [*rows.columns, *new_columns.values()],
                [*rows.schema.names, *new_columns],
            )

    schema = (
        f"{vectors_df.schema.toDDL()}, cells array<int>, crowd int, block_width int"
    )
    return vectors_df.mapInArrow(assign_cells, schema)


def _estimate_recall(
    indexed_df: DataFrame, audit_sample: pa.Table, threshold: float
) -> float:
    """Estimate recall by brute-force comparison of the audit sample against all vectors."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries_by_dim = {
            dim: (_IndexedVectors(rows), unit_vectors)
            for dim, rows, unit_vectors in _group_by_dimension(audit_sample)
        }
        num_links = num_found = 0
        chunk_size = max(1, _COSINE_BATCH_SIZE // max(len(audit_sample), 1))
        chunks = (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        )
        for dim, rows, unit_vectors in (
            group for chunk in chunks for group in _group_by_dimension(chunk)
        ):
            if dim in queries_by_dim:
                (queries, query_vectors), candidates = queries_by_dim[
                    dim
                ], _IndexedVectors(rows)
                is_same_crowd = (queries.crowds[:, None] == candidates.crowds) & (
                    candidates.crowds > 0
                )
                left, right = np.nonzero(
                    (query_vectors @ unit_vectors.T >= threshold) & ~is_same_crowd
                )
                is_distinct = queries.keys[left] != candidates.keys[right]
                left = left[is_distinct]
                right = right[is_distinct]
                is_found = queries.visit(left, candidates.homes[right])
                is_found |= candidates.visit(right, queries.homes[left])
                num_links = num_links + len(left)
                num_found = num_found + int(is_found.sum())
        yield pa.record_batch({"links": [num_links], "found": [num_found]})

    counts_df = indexed_df.drop("id").mapInArrow(
        count_links, "links bigint, found bigint"
    )
    num_links, num_found = counts_df.agg(F.sum("links"), F.sum("found")).first()
    return num_found / num_links if num_links else 1.0


class _IndexedVectors:
    """Task-local index data. ``cells`` and ``visitors`` hold each probe's cell and row index."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.keys = np.array(rows["key"].to_pylist(), "S16")
        self.crowds = np.asarray(rows["crowd"])
        self.cells = np.asarray(pc.list_flatten(rows["cells"]))
        probe_counts = np.asarray(pc.list_value_length(rows["cells"]))
        self.visitors = np.repeat(np.arange(len(rows)), probe_counts)
        self.homes = self.cells[np.cumsum(probe_counts) - probe_counts]

    def visit(self, row_indices: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return whether the vector at each row index probes the corresponding cell."""
        return np.isin(row_indices << 32 | cells, self.visitors << 32 | self.cells)


def _assign_tiles(indexed_df: DataFrame, part_components: int) -> DataFrame:
    """Replicate each vector to every tile (block, low, high) that needs it, adding its ``side``."""

    def get_block_id(cell: Column) -> Column:
        return F.floor(cell / F.col("block_width"))

    def get_first_part_id(group: Column) -> Column:
        return F.shiftleft(2 * group["crowd"] + group["is_resident"].cast("bigint"), 32)

    def get_part_ids(group: Column) -> Column:
        return F.sequence(
            get_first_part_id(group), get_first_part_id(group) + group["parts"] - 1
        )

    def is_matching_group(group: Column) -> Column:
        has_same_role = group["is_resident"] == F.col("is_resident")
        return has_same_role & group["crowd"].isin(0, F.col("crowd"))

    def is_candidate_group(group: Column) -> Column:
        needs_comparison = (group["crowd"] != F.col("group.crowd")) | (
            group["crowd"] == 0
        )
        return needs_comparison & (group["is_resident"] | F.col("is_resident"))

    def is_home_or_in_block(cell: Column, position: Column) -> Column:
        return (position == 0) | (get_block_id(cell) == F.col("number"))

    block_ids = F.array_distinct(F.transform("cells", get_block_id))
    probes_df = indexed_df.withColumn("number", F.explode(block_ids)).select(
        (F.shiftleft(F.size("vector").cast("bigint"), 32) + F.col("number")).alias(
            "block"
        ),
        F.filter("cells", is_home_or_in_block).alias("cells"),
        (get_block_id(F.col("cells")[0]) == F.col("number")).alias("is_resident"),
        *["key", "copies", "vector", "crowd"],
    )

    # A crowd gets dedicated parts in a block only if it exceeds one part. Smaller crowds are
    # grouped together as crowd 0.
    size_in_parts = (F.sum(F.size("vector")) / part_components).alias("parts")
    sizes_df = probes_df.groupBy("block", "is_resident", "crowd").agg(size_in_parts)
    crowd = F.when(F.col("parts") > 1, F.col("crowd")).otherwise(0).alias("crowd")
    groups_df = sizes_df.groupBy("block", "is_resident", crowd).agg(
        F.ceil(F.sum("parts")).alias("parts")
    )
    layout = F.collect_list(F.struct("crowd", "is_resident", "parts")).alias("layout")
    with_layout_df = probes_df.join(
        materialize(groups_df.groupBy("block").agg(layout)), "block"
    )
    group = F.col("group")
    paired_df = with_layout_df.withColumn(
        "group", F.array_max(F.filter("layout", is_matching_group))
    ).select(
        *probes_df.columns,
        (get_first_part_id(group) + F.pmod(F.xxhash64("key"), group["parts"])).alias(
            "own"
        ),
        F.explode(
            F.flatten(F.transform(F.filter("layout", is_candidate_group), get_part_ids))
        ).alias("other"),
    )
    tile_columns = {
        "low": F.least("own", "other"),
        "high": F.greatest("own", "other"),
        "side": F.signum(F.col("own") - F.col("other")).cast("tinyint"),
    }
    return paired_df.withColumns(tile_columns).drop("own", "other")


def _search_tiles(indexed_df: DataFrame, search: SearchConfig) -> DataFrame:
    """Return each linked vector's ``links`` count and union-find ``root`` within each tile."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("key")
        copies = np.asarray(tile["copies"])
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in _iter_verified_pairs(tile, search.threshold):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = _union_components(roots, left, right)
        result = pa.table(
            {"key": tile["key"], "links": link_counts, "root": tile["key"].take(roots)}
        )
        return result.filter(link_counts > 0)

    tile_keys = ["block", "low", "high"]
    # Tiles are compute-heavy for their size in bytes, so Spark must not coalesce their partitions.
    num_partitions = shuffle_partitions(indexed_df.sparkSession)
    tiles_df = _assign_tiles(indexed_df, search.part_components).repartition(
        num_partitions, *tile_keys
    )
    return tiles_df.groupBy(*tile_keys).applyInArrow(
        search_tile, "key binary, links bigint, root binary"
    )


def _iter_verified_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of a tile's linked (probing, resident) pairs in bounded batches."""
    (values, norms), indexed = _scale_vectors(tile["vector"]), _IndexedVectors(tile)
    sides = np.asarray(tile["side"])
    is_resident = np.asarray(tile["is_resident"])
    sort_order = np.argsort(indexed.cells, kind="stable")
    cells, starts = np.unique(indexed.cells[sort_order], return_index=True)
    for cell, probes in zip(cells, np.split(indexed.visitors[sort_order], starts[1:])):
        residents = probes[(indexed.homes[probes] == cell) & is_resident[probes]]
        if not len(residents):
            continue
        chunk_size = max(1, _COSINE_BATCH_SIZE // len(residents))
        for chunk in np.split(probes, range(chunk_size, len(probes), chunk_size)):
            similarities = (
                values[chunk]
                @ values[residents].T
                / np.outer(norms[chunk], norms[residents])
            )
            rows, columns = np.nonzero(similarities >= threshold)
            left, right = chunk[rows], residents[columns]
            is_canonical = (indexed.homes[left] != cell) | (left < right)
            needs_comparison = (indexed.crowds[left] != indexed.crowds[right]) | (
                indexed.crowds[left] == 0
            )
            should_emit = (
                is_canonical & needs_comparison & (sides[left] + sides[right] == 0)
            )
            yield left[should_emit], right[should_emit]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each node's root, the smallest index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _compute_components(indexed_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return ``copies``, ``n_links`` and ``component_id`` for each distinct vector with links."""
    vectors_df = indexed_df.select(
        "key", "id", "copies", "crowd", F.size("vector").alias("length")
    )
    crowd_members_df = vectors_df.where("crowd > 0")
    crowds_df = crowd_members_df.groupBy("length", "crowd").agg(
        F.sum("copies").alias("members"), F.min("key").alias("root")
    )
    # Each crowd contains several vectors of the bounded sample, so there are few enough crowds to
    # broadcast.
    implied_links_df = crowd_members_df.join(
        F.broadcast(crowds_df), ["length", "crowd"]
    )
    links_df = links_df.union(
        implied_links_df.selectExpr("key", "members - copies AS links", "root")
    )
    roots_df = connected_components(
        links_df.selectExpr("key AS source", "root AS target")
    )

    combined_df = vectors_df.selectExpr("key", "id", "copies", "copies - 1 AS links")
    for other_df in (links_df.drop("root"), roots_df.toDF("key", "root")):
        combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)
    totals_df = combined_df.groupBy("key").agg(
        F.min("id").alias("id"),
        F.sum("copies").alias("copies"),
        F.sum("links").alias("n_links"),
        F.coalesce(F.min("root"), "key").alias("root"),
    )
    linked_vectors_df = materialize(totals_df.where("n_links > 0"))
    components_df = linked_vectors_df.groupBy(F.col("root").alias("key")).agg(
        F.min("id").alias("id"), F.count("*").alias("members")
    )
    joined_df = join_group_results(
        linked_vectors_df,
        F.col("root"),
        F.col("key"),
        components_df,
        "members",
        "first",
    )
    return joined_df.selectExpr("key", "copies", "n_links", "first.id AS component_id")
