"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Following Pagh, "Locality-sensitive Hashing without False Negatives" (2016), each bit position is
assigned a vector over GF(2) of length radius + 1. Each non-zero vector v defines a mask of the
positions whose vector has an odd dot product with v. Any ``radius`` vectors are all orthogonal to
some v, so two fingerprints within that Hamming distance match under at least one mask. There are
no false negatives.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from functools import reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedflow.llm.rows import (
    quoted_col,
    deduplicate_by_key,
    row_key,
    get_configured_session,
    unique_name,
    join_group_results,
    join_results,
)
from feedflow.llm.text import batch_by_bytes, utf8
from feedflow.operators.graphs import connected_components
from feedflow.session import shuffle_partitions
from feedflow.storage.scratch import materialize, materialize_with_metrics

_SEED = 42
_BUCKET_KEY = ["mask", "masked"]


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of ``text`` as the strict bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text with fewer than ``shingle_words``
    words forms a single shingle, and null or blank text has fingerprint 0.
    """

    def compute_simhash(data: bytes) -> int:
        words = data.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_size)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_simhash(data)
                for batch in batch_by_bytes(texts)
                for data in batch
            ],
            pa.int64(),
        )

    return simhash(utf8(text))


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build masks containing ``fixed_mask`` so that some mask omits any ``radius`` other bits."""
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    random.Random(fixed_mask).shuffle(free_bits)
    # Assign unit vectors first so that every mask includes at least one free bit.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    masks = [
        fixed_mask
        | sum(
            1 << bit
            for bit, u in zip(free_bits, cycle(vectors))
            if (u & v).bit_count() & 1
        )
        for v in vectors
    ]
    return [mask - (1 << 64) if mask >= 1 << 63 else mask for mask in masks]


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
    bucket_size: int = 8192,
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the minimum ID in the row's connected component.

    Two fingerprints are connected if their Hamming distance is at most ``radius``. Null and blank
    texts have fingerprint 0, which is matched like any other. Null IDs sort last, and duplicate
    rows get identical results. ``bucket_size`` limits how many fingerprints a task compares at a
    time and does not affect the result. Every shingle contributes to the fingerprint regardless of
    text length, and empty input yields empty output.
    """
    groups = _find_duplicate_groups(
        docs, id_col, text_col, shingle_words, radius, bucket_size
    )
    results = groups.select(
        "key", "fingerprint", F.col("first.id").alias("component_id")
    )
    return join_results(docs, row_key(id_col, text_col), results)


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
    bucket_size: int = 8192,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_duplicates` group, by minimum ID."""
    key_col = unique_name("key")
    groups = _find_duplicate_groups(
        docs, id_col, text_col, shingle_words, radius, bucket_size
    )
    flagged = groups.select(
        F.col("key").alias(key_col), F.expr("key = first AS stays"), "count"
    )
    # Materialize for size statistics: Spark can broadcast a small table and avoid shuffling text.
    duplicates = materialize(flagged.where("NOT stays OR count > 1"))
    keyed = docs.withColumn(key_col, row_key(id_col, text_col))
    deduped = keyed.join(duplicates, key_col, "left_anti")
    repeated_keys = duplicates.where("stays")
    if not repeated_keys.isEmpty():
        deduped = deduped.union(
            deduplicate_by_key(keyed.join(repeated_keys, key_col, "left_semi"), key_col)
        )
    return deduped.drop(key_col)


def _find_duplicate_groups(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    radius: int,
    bucket_size: int,
) -> DataFrame:
    """Return the row ``count``, ``fingerprint`` and canonical key (``first``) for each ``key``."""
    if shingle_words < 1 or not 0 <= radius <= 10 or bucket_size < 2 << radius:
        raise ValueError(
            "Needs shingle_words >= 1, radius 0 to 10, bucket_size >= 2^(radius + 1)."
        )
    get_configured_session(docs)
    simhash = fingerprint(quoted_col(text_col), shingle_words).alias("fingerprint")
    doc_hashes = docs.select(row_key(id_col, text_col).alias("key"), simhash)
    doc_hashes = materialize(doc_hashes.groupBy("key", "fingerprint").count())

    # Exact duplicates share a fingerprint, so only distinct fingerprints need to be compared.
    rank = F.struct(F.col("key.id").isNull().alias("unnamed"), "key")
    size = F.count("*").alias("size")
    vertices = materialize(
        doc_hashes.groupBy("fingerprint").agg(F.min(rank).alias("rank"), size)
    )
    edges = _build_similarity_edges(vertices.select("fingerprint"), radius, bucket_size)
    components = connected_components(edges).toDF("fingerprint", "root")
    labeled = vertices.join(components, "fingerprint", "left")
    labeled = labeled.withColumn("root", F.coalesce("root", "fingerprint"))

    # Handle skew: one group may contain most fingerprints, and one fingerprint most documents.
    root = F.col("root")
    simhash = F.col("fingerprint")
    canonical = labeled.groupBy(root.alias("key")).agg(
        F.min("rank")["key"].alias("first"), size
    )
    hash_groups = join_group_results(labeled, root, simhash, canonical, "size", "group")
    hash_groups = hash_groups.select(simhash.alias("key"), "size", "group.first")
    doc_groups = join_group_results(
        doc_hashes, simhash, F.col("key"), hash_groups, "size", "class"
    )
    return doc_groups.select(*doc_hashes.columns, "class.first")


def _build_similarity_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Build (source, target) edges with the same connectivity as all pairs within ``radius``.

    Members of an oversized bucket differ only outside its mask, so covering masks over those bits
    split the bucket without losing any matching pair. Each iteration roughly halves the free bits.
    """
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    members, fixed_masks, edge_dfs = fingerprints.withColumn("fixed", F.lit(0)), [0], []
    while fixed_masks:
        # The masks depend only on the radius and the iteration, never on the data size.
        mask_map = {
            mask: sorted(set(covering_masks(radius, mask))) for mask in fixed_masks
        }
        masks = F.from_json(F.lit(json.dumps(mask_map)), "map<string, array<bigint>>")
        row_masks = F.element_at(masks, F.col("fixed").cast("string"))
        # Repartition first: an input split of fingerprints is small but fans out when exploded.
        keyed = members.repartition(num_partitions).withColumn(
            "mask", F.explode(row_masks)
        )
        keyed = keyed.select(
            "fingerprint", "mask", F.expr("fingerprint & mask AS masked")
        )

        is_oversize = F.col("count") > bucket_size
        collisions, metrics = materialize_with_metrics(
            keyed.groupBy(*_BUCKET_KEY).count().where("count > 1"),
            oversize=F.collect_set(F.when(is_oversize, F.col("mask"))),
        )
        buckets = keyed.join(
            collisions.where(~is_oversize), _BUCKET_KEY, "left_semi"
        ).groupBy(*_BUCKET_KEY)
        buckets = buckets.agg(F.collect_list("fingerprint").alias("members")).select(
            "members"
        )
        edge_dfs.append(
            buckets.mapInArrow(
                _make_spanning_forest_builder(radius), "source bigint, target bigint"
            )
        )

        fixed_masks = metrics["oversize"]
        if fixed_masks:
            oversized = keyed.join(
                collisions.where(is_oversize), _BUCKET_KEY, "left_semi"
            )
            members = materialize(
                oversized.selectExpr("fingerprint", "mask AS fixed").distinct()
            )
    return reduce(DataFrame.union, edge_dfs)


def _make_spanning_forest_builder(radius: int):
    """Return a ``mapInArrow`` function that connects bucket members to their component's minimum.

    Each bucket produces fewer edges than it has members.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, targets = [], []
            for bucket in batch["members"]:
                for root, *others in _find_bucket_components(
                    bucket.values.to_numpy(), radius
                ):
                    sources += others
                    targets += [root] * len(others)
            columns = [pa.array(sources, pa.int64()), pa.array(targets, pa.int64())]
            yield pa.record_batch(columns, ["source", "target"])

    return build_edges


def _find_bucket_components(members: np.ndarray, radius: int) -> Iterator[list[int]]:
    """Yield connected components by BFS, each with its minimum first. Skips visited members."""
    unvisited = np.sort(members)
    while len(unvisited) > 1:
        component = [int(unvisited[0])]
        unvisited = unvisited[1:]
        for member in component:
            if not len(unvisited):
                break
            is_neighbor = (
                np.bitwise_count((unvisited ^ member).view(np.uint64)) <= radius
            )
            component += unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
        yield component
