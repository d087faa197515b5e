"""Joins that stay balanced when either side has skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.times import MICROS_PER_SECOND
from feedflow.operators.ordered import (
    partition_ordered_groups,
    last_non_null,
    running_sum,
)
from feedflow.session import shuffle_partitions
from feedflow.storage.files import count_input_files
from feedflow.storage.scratch import materialize

# Only the most skewed keys of a fan-out need splitting: every other key produces less than one
# ten-thousandth of the output. This limit also bounds the broadcast size.
_MAX_SKEWED_KEYS = 10_000

# Points per block in a range join. Each interval partially overlaps at most two blocks.
_POINTS_PER_BLOCK = 128


def join_aggregate(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key, which would prevent that, so it is
    rebalanced first.
    """
    return df.join(lookup.hint("rebalance"), list(on), how)


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, key_fraction: Column
) -> DataFrame:
    """Inner join ``df`` to a materialized ``lookup``, salting skewed keys.

    ``key_fraction`` is evaluated on ``lookup`` and estimates each key's fraction of ``df``. A key's
    rows are hashed by ``salt_by`` across that fraction of the partitions, and its lookup rows are
    replicated for each salt. The estimates affect only load balancing, never the result.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(key).alias("_key_hash")
    salts_needed = F.least(F.ceil(key_fraction * num_partitions), F.lit(num_partitions))
    skewed_keys = (
        lookup.where(salts_needed > 1)
        .groupBy(key_hash)
        .agg(F.max(salts_needed).alias("_salts"))
    )
    skewed_keys = F.broadcast(
        skewed_keys.orderBy(F.desc("_salts"), "_key_hash").limit(_MAX_SKEWED_KEYS)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.select("*", key_hash).join(
            skewed_keys, "_key_hash", "left"
        )
        return with_salt_counts.select(*side.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(df, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    # Materialize the lookup so Spark knows its size and can broadcast it if small, avoiding a shuffle.
    return salted_df.join(materialize(replicated_lookup), [key, "_salt"]).drop("_salt")


def fan_out(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id_cols: Sequence[str],
    right_id_cols: Sequence[str],
    pairs_per_tile: int = 1_000_000,
) -> DataFrame:
    """Run an inner join whose output far exceeds its inputs, such as messages to subscribers.

    AQE only considers input sizes and would compute a key's entire cross product in one task. Each
    skewed key is therefore split into a grid of tiles: a left row is replicated across one grid
    row and a right row across one grid column, so every pair matches in exactly one tile. Rows are
    assigned to tiles by hashing the id columns. Both inputs are read twice and should be
    materialized.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    grids = F.broadcast(
        _plan_skew_grids(left, right, on, pairs_per_tile, most_tiles=4 * num_partitions)
    )

    def assign_tiles(
        side: DataFrame, id_cols: Sequence[str], hash_axis: str, replica_axis: str
    ) -> DataFrame:
        def axis_size(axis: str) -> Column:
            return F.coalesce(f"{axis}s", F.lit(1))

        return (
            side.join(grids, list(on), "left")
            .withColumn(
                hash_axis,
                F.pmod(F.xxhash64(*id_cols), axis_size(hash_axis)).cast("int"),
            )
            .withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), axis_size(replica_axis) - 1)),
            )
            .drop("_tile_rows", "_tile_columns")
            .repartition(num_partitions, *on, "_tile_row", "_tile_column")
        )

    left_tiles = assign_tiles(left, left_id_cols, "_tile_row", "_tile_column")
    right_tiles = assign_tiles(right, right_id_cols, "_tile_column", "_tile_row")
    pairs = left_tiles.join(
        right_tiles.hint("merge"), [*on, "_tile_row", "_tile_column"]
    )
    return pairs.drop("_tile_row", "_tile_column")


def _plan_skew_grids(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    pairs_per_tile: int,
    most_tiles: int,
) -> DataFrame:
    """Return the grid dimensions for each skewed key, chosen to minimize row replication."""
    combined = left.select(*on, F.lit(True).alias("_is_left")).unionByName(
        right.select(*on, F.lit(False).alias("_is_left"))
    )
    key_counts = combined.groupBy(*on).agg(
        F.count_if("_is_left").cast("double").alias("_left"),
        F.count_if(~F.col("_is_left")).cast("double").alias("_right"),
    )
    num_pairs = F.col("_left") * F.col("_right")
    skewed_keys = (
        key_counts.where(num_pairs > pairs_per_tile)
        .orderBy(num_pairs.desc(), *on)
        .limit(_MAX_SKEWED_KEYS)
    )
    num_tiles = F.least(F.ceil(num_pairs / pairs_per_tile), F.lit(most_tiles))
    tile_rows = F.least(
        F.ceil(F.sqrt(num_tiles * F.col("_left") / F.col("_right"))), num_tiles
    )
    return skewed_keys.select(
        *on,
        tile_rows.cast("int").alias("_tile_rows"),
        F.ceil(num_tiles / tile_rows).cast("int").alias("_tile_columns"),
    )


def join_as_of(
    probes: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    time_col: str,
    probe_id_col: str,
    fact_id_col: str,
    output_col: str,
) -> DataFrame:
    """As-of join each probe row to the latest fact with the same key at or before its ``time_col``.

    The fact's columns are returned in the struct ``output_col``, which is null if there is no
    match. Ties on time are broken by the highest ``fact_id_col``. Both sides are unioned into one
    timeline, so the cost is that of a sort rather than a pairwise comparison.
    """
    fact_struct = F.struct(*[column for column in facts.columns if column not in on])
    fact_rows = facts.select(
        *on, time_col, F.col(fact_id_col).alias("_fact_id"), fact_struct.alias("_fact")
    )
    timeline = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        fact_rows.withColumn("_is_probe", F.lit(False)), allowMissingColumns=True
    )
    ordered = partition_ordered_groups(
        timeline, on, [time_col, "_is_probe", "_fact_id", probe_id_col]
    )
    matched = ordered.scan(**{output_col: last_non_null(F.col("_fact"))}).rows
    return matched.where("_is_probe").select(*probes.columns, output_col)


def count_before(
    probes: DataFrame,
    points: DataFrame,
    on: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """For each probe row, count the points with the same key strictly before its ``time_col``."""
    point_counts = points.groupBy(*on, time_col).agg(F.count("*").alias("_points"))
    salted_probes = probes.withColumn("_spread", F.xxhash64(*probes.columns))
    timeline = salted_probes.unionByName(point_counts, allowMissingColumns=True)
    # Probe rows have a null count and nulls sort first, so they precede points at the same time.
    ordered = partition_ordered_groups(timeline, on, [time_col, "_points", "_spread"])
    totals = ordered.scan(**{output_col: running_sum("_points")}).rows
    return totals.where(F.col("_points").isNull()).select(*probes.columns, output_col)


def join_range(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    order_by: Sequence[str],
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Range join each interval to the points with the same key in ``[start_col, end_col)``.

    The ``order_by`` columns must order points uniquely, and the first of them is the point's time.
    Intervals must be distinct rows, and a null ``end_col`` is unbounded. Points are numbered and
    intervals are converted to row number ranges, so the cost scales with the output size rather
    than with points times intervals.
    """
    time_col, *tie_breakers = order_by
    interval_cols = [name for name in intervals.columns if name not in on]
    bounds = intervals.select(
        *on,
        F.struct(*interval_cols).alias("_interval"),
        F.posexplode(F.array(start_col, end_col)).alias("_is_end", time_col),
    ).where(F.col(time_col).isNotNull())
    timeline = points.withColumn("_is_point", F.lit(1)).unionByName(
        bounds, allowMissingColumns=True
    )
    ordered = partition_ordered_groups(
        timeline, on, [time_col, "_is_point", *tie_breakers, "_interval"]
    )
    numbered = materialize(ordered.scan(_number=running_sum("_is_point")).rows)

    def count_points_before(is_end: int) -> Column:
        return F.max(F.when(F.col("_is_end") == is_end, F.col("_number")))

    def block_index(number: Column) -> Column:
        return F.floor(number / _POINTS_PER_BLOCK)

    totals = numbered.groupBy(*on).agg(F.max("_number").alias("_total"))
    ranges = (
        numbered.where(F.col("_is_point").isNull())
        .groupBy(*on, "_interval")
        .agg(
            (count_points_before(0) + 1).alias("_first"),
            count_points_before(1).alias("_last"),
        )
    )
    first, last = F.col("_first"), F.col("_last")
    range_blocks = materialize(
        join_aggregate(ranges, totals, on)
        .withColumn("_last", F.coalesce("_last", "_total"))
        .where(first <= last)
        .withColumn(
            "_block", F.explode(F.sequence(block_index(first), block_index(last)))
        )
    )
    point_blocks = numbered.where(F.col("_is_point").isNotNull()).select(
        *points.columns, "_number", block_index(F.col("_number")).alias("_block")
    )
    pairs = fan_out(
        point_blocks, range_blocks, [*on, "_block"], ["_number"], ["_interval"]
    )
    return pairs.where(F.col("_number").between(first, last)).select(
        *points.columns, "_interval.*"
    )


def anti_join_stored(
    df: DataFrame, stored: DataFrame, keys: Sequence[str], time_col: str | None = None
) -> DataFrame:
    """Return rows whose key is not in ``stored``, a file-backed table that may be much larger.

    Pass ``time_col`` if duplicates share a timestamp, to read only that time range of ``stored``.
    """
    if not count_input_files(stored):
        return df
    df = materialize(df)
    if time_col is not None:
        stored = filter_to_time_range(stored, time_col, df, time_col)
    # With the new rows as the build side, the stored table is scanned but not shuffled.
    existing_keys = stored.select(*keys).join(df.select(*keys), list(keys), "left_semi")
    return df.join(existing_keys, list(keys), "left_anti").select(*df.columns)


def filter_to_time_range(
    stored: DataFrame,
    stored_time_col: str,
    df: DataFrame,
    time_col: str,
    seconds_before: int = 0,
    seconds_after: int | None = 0,
) -> DataFrame:
    """Filter ``stored`` to the time range of ``df``, extended by the given margins.

    ``seconds_after=None`` removes the upper bound. The bounds are literals, so Parquet statistics
    can be used to skip files outside the range.
    """
    if not count_input_files(stored):
        return stored
    earliest, latest = df.agg(
        F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
    ).first()
    if earliest is None:
        return stored.limit(0)

    def add_seconds(micros: int, seconds: int) -> Column:
        return F.timestamp_micros(F.lit(micros + seconds * MICROS_PER_SECOND))

    stored = stored.where(
        F.col(stored_time_col) >= add_seconds(earliest, -seconds_before)
    )
    if seconds_after is None:
        return stored
    return stored.where(F.col(stored_time_col) <= add_seconds(latest, seconds_after))
