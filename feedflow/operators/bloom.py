"""A distributed Bloom filter, stored as a table of 4 KiB blocks so no machine has to hold it all.

Each value sets a few bits in one block. Membership tests are a balanced join on the block index.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_SCHEMA = "block bigint, blocks bigint, bits binary"

_BITS_PER_BLOCK = 32_768
_NUM_HASHES = 8
# With eight hash functions, the false positive rate is about 4 in 100,000.
_BITS_PER_VALUE = 24


def _block_index(value_col: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(value_col), F.lit(num_blocks))


def _bit_positions(value_col: str) -> Column:
    hashes = [F.xxhash64(F.lit(seed), value_col) for seed in range(_NUM_HASHES)]
    return F.array(*[F.pmod(hashed, F.lit(_BITS_PER_BLOCK)) for hashed in hashes])


def build_filter(df: DataFrame, value_col: str, expected_count: int) -> DataFrame:
    """Build a Bloom filter for a column of about ``expected_count`` distinct values, 3 bytes each."""
    num_blocks = max(1, math.ceil(expected_count * _BITS_PER_VALUE / _BITS_PER_BLOCK))
    hashed = df.select(
        _block_index(value_col, num_blocks).alias("block"),
        _bit_positions(value_col).alias("positions"),
    )
    # Repartition by block first, so that tasks do not each shuffle a partial bitmap per block.
    return (
        hashed.repartition("block")
        .select("block", F.explode("positions").alias("position"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("position").alias("bits"))
        .select("block", F.lit(num_blocks).cast("bigint").alias("blocks"), "bits")
    )


def filter_definitely_absent(
    df: DataFrame, value_col: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return rows whose value is definitely not in the filter. False positives are dropped too."""
    first_row = bloom_filter.select("blocks").first()
    if first_row is None:
        return df

    def is_bit_set(position: Column) -> Column:
        byte = F.substring(
            F.col("bits"), F.floor(position / 8).cast("int") + 1, F.lit(1)
        )
        return (
            F.getbit(
                F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
            )
            == 1
        )

    blocks = bloom_filter.select(F.col("block").alias("_block"), "bits")
    joined = df.withColumn("_block", _block_index(value_col, first_row.blocks)).join(
        blocks, "_block", "left"
    )
    is_absent = F.col("bits").isNull() | ~F.forall(
        _bit_positions(value_col), is_bit_set
    )
    return joined.where(is_absent).select(*df.columns)
