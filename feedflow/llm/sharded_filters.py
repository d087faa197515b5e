"""Sharded cuckoo filters for approximate digest membership, stored as one row per shard."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.cuckoo import CuckooFilter
from feedflow.llm.rows import share
from feedflow.llm.text import digests_to_uint64_pairs
from feedflow.session import shuffle_partitions
from feedflow.storage.files import create_empty_df
from feedflow.storage.scratch import materialize

BROADCAST_BYTES = 128 << 20
KEYS_PER_SHARD = 1_000_000

_FILTER_SCHEMA = "shard int, filter binary"


@dataclass(frozen=True)
class ShardedFilters:
    table: DataFrame
    shards: int
    keys_per_shard: int = KEYS_PER_SHARD

    @classmethod
    def empty(
        cls, spark: SparkSession, keys_per_shard: int = KEYS_PER_SHARD
    ) -> ShardedFilters:
        return cls(create_empty_df(spark, _FILTER_SCHEMA), 1, keys_per_shard)

    def updated(self, keys: DataFrame) -> ShardedFilters:
        """Return the filters with the membership changes in ``keys`` applied.

        ``keys`` has a (key, was, now) row for every key in the set before or after the change.
        Keys are inserted and deleted incrementally. When capacity is exceeded, the shard count is
        doubled until the keys fit and all filters are rebuilt.
        """
        required_shards = math.ceil(keys.count() / self.keys_per_shard)
        filters = self
        if required_shards > self.shards:
            num_shards = 1 << (required_shards - 1).bit_length()
            filters = replace(self, table=self.table.limit(0), shards=num_shards)
        changes = keys.withColumn("shard", filters._shard(F.col("key"))).groupBy(
            "shard"
        )
        cogrouped = changes.cogroup(filters.table.groupBy("shard"))
        return replace(
            filters,
            table=materialize(cogrouped.applyInArrow(_update_shard, _FILTER_SCHEMA)),
        )

    def size(self) -> int:
        """Return the total size of the serialized filters in bytes."""
        return self.table.agg(F.sum(F.octet_length("filter"))).first()[0] or 0

    def passing(
        self, rows: DataFrame, digest_col: str, broadcast_bytes: int
    ) -> DataFrame:
        """Filter distinct ``rows`` to those whose ``digest_col`` may be in the set.

        If the filters are too large to broadcast, they are co-partitioned with the rows by shard.
        Rows are salted and each filter is replicated per salt, so the rows of a hot digest are
        spread across several partitions.
        """
        if self.size() <= broadcast_bytes:
            return rows.where(self.may_hold(F.col(digest_col)))
        num_partitions = shuffle_partitions(rows.sparkSession)
        num_salts = math.ceil(math.sqrt(num_partitions))
        filters = self.table.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        salt = F.pmod(F.hash(*rows.columns), F.lit(num_salts))
        probes = rows.withColumns(
            {"shard": self._shard(F.col(digest_col)), "place": salt}
        )
        partitioned = (
            probes.unionByName(filters, True)
            .repartition(num_partitions, "shard", "place")
            .drop("place")
        )

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cache = {}
            for batch in batches:
                is_filter = batch["filter"].is_valid()
                cache |= _deserialize_filters(batch.filter(is_filter))
                probe_rows = batch.filter(batch["filter"].is_null())
                matches = probe_rows.filter(
                    _probe(cache, probe_rows[digest_col], probe_rows["shard"])
                )
                yield matches.drop_columns(["shard", "filter"])
                cache = {shard: cache[shard] for shard in sorted(cache)[-1:]}

        ordered = partitioned.sortWithinPartitions("shard", F.col("filter").isNull())
        return ordered.mapInArrow(
            probe_partition, partitioned.drop("shard", "filter").schema
        )

    def may_hold(self, key: Column) -> Column:
        """Test if a digest may be in the set. Broadcasts all filters, so check their size first."""
        broadcast_filters = share(
            self.table, _deserialize_filters(self.table.toArrow())
        )

        @F.arrow_udf("boolean")
        def might_contain(keys: pa.Array, shards: pa.Array) -> pa.Array:
            return pa.array(_probe(broadcast_filters.value, keys, shards))

        # Mark the UDF nondeterministic so Spark cannot evaluate it before an upstream null filter.
        return might_contain.asNondeterministic()(key, self._shard(key))

    def _shard(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.shards)).cast("int")


def _deserialize_filters(stored: pa.Table | pa.RecordBatch) -> dict[int, CuckooFilter]:
    filters = map(CuckooFilter.from_bytes, stored["filter"].to_pylist())
    return dict(zip(stored["shard"].to_pylist(), filters))


def _probe(
    filters: Mapping[int, CuckooFilter], keys: pa.Array, shards: pa.Array
) -> np.ndarray:
    hashes = digests_to_uint64_pairs(keys)[:, 0]
    shards = shards.to_numpy()
    is_match = np.zeros(len(hashes), bool)
    order = np.argsort(shards)
    unique_shards, starts = np.unique(shards[order], return_index=True)
    for shard, row_indices in zip(unique_shards.tolist(), np.split(order, starts[1:])):
        if shard in filters:
            is_match[row_indices] = filters[shard].contains(hashes[row_indices])
    return is_match


def _update_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply inserts and deletes to a shard's filter, rebuilding it from all its keys if full."""
    hashes = digests_to_uint64_pairs(keys["key"])[:, 0]
    was_member = keys["was"].to_numpy()
    is_member = keys["now"].to_numpy()
    cuckoo = (
        CuckooFilter.from_bytes(stored["filter"][0].as_py()) if len(stored) else None
    )
    if cuckoo:
        cuckoo.remove(hashes[was_member & ~is_member])
    if not cuckoo or not cuckoo.add(hashes[is_member & ~was_member]):
        cuckoo = CuckooFilter.of(hashes[is_member])
    shard = (keys if len(keys) else stored)["shard"].slice(0, 1)
    return pa.table(
        {"shard": shard, "filter": pa.array([cuckoo.to_bytes()], pa.binary())}
    )
