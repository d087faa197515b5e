"""Order-preserving (next-fit) bin packing that does not need a whole group in one task.

Bin boundaries depend on all preceding rows, but only through the fill level of the open bin. Each
block of rows therefore first computes a transition table: for every possible initial fill level,
the number of bins it opens and its final fill level. Chaining these small tables gives each block
its actual start state, after which all blocks assign bin numbers in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedflow.operators.ordered import partition_ordered_groups, row_number
from feedflow.storage.scratch import materialize, materialize_with_metrics


def _cumulative_sizes(block: pa.Table, capacity: int) -> np.ndarray:
    """Return the prefix sums, from 0, of a sorted block's row sizes, each capped at ``capacity``."""
    return np.concatenate(
        [[0], np.minimum(block["_size"].to_numpy(), capacity).cumsum()]
    )


def _first_overflow_index(prefix_sums: np.ndarray, start, remaining_capacity):
    """Return the index of the first row from ``start`` that overflows ``remaining_capacity``."""
    return (
        np.searchsorted(
            prefix_sums, prefix_sums[start] + remaining_capacity, side="right"
        )
        - 1
    )


def _compute_fill_transitions(
    prefix_sums: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of bins opened and the final fill level for each initial fill level."""
    start_fills = np.arange(capacity + 1)
    bins_opened = np.zeros_like(start_fills)
    end_fills = start_fills + prefix_sums[-1]
    starts = _first_overflow_index(prefix_sums, 0, capacity - start_fills)
    while (active := starts < len(prefix_sums) - 1).any():
        bins_opened[active] += 1
        end_fills[active] = prefix_sums[-1] - prefix_sums[starts[active]]
        starts[active] = _first_overflow_index(prefix_sums, starts[active], capacity)
    return bins_opened, end_fills


def _bins_opened(prefix_sums: np.ndarray, capacity: int, start_fill: int) -> np.ndarray:
    """Return the running count of bins opened in the block, up to and including each row."""
    opens_bin = np.zeros(len(prefix_sums) - 1, dtype=np.int64)
    start = _first_overflow_index(prefix_sums, 0, capacity - start_fill)
    while start < len(opens_bin):
        opens_bin[start] = 1
        start = _first_overflow_index(prefix_sums, start, capacity)
    return opens_bin.cumsum()


def _compute_block_start_states(
    numbered: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Return each block's initial fill level and the number of bins opened before it."""
    key_schema = numbered.select(*keys, "_block").schema

    def build_transitions(block: pa.Table) -> pa.Table:
        bins_opened, end_fills = _compute_fill_transitions(
            _cumulative_sizes(block.sort_by("_row"), capacity), capacity
        )
        table = block.select(key_schema.names).slice(0, 1)
        return table.append_column("_opened", [[bins_opened]]).append_column(
            "_fills", [[end_fills]]
        )

    def chain_transitions(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("_block")
        fills, bin_offsets = [capacity], [0]
        for bins_opened, end_fills in zip(blocks["_opened"], blocks["_fills"]):
            bin_offsets.append(bin_offsets[-1] + bins_opened[fills[-1]].as_py())
            fills.append(end_fills[fills[-1]].as_py())
        table = blocks.select(key_schema.names)
        return table.append_column("_fill", [fills[:-1]]).append_column(
            "_bins", [bin_offsets[:-1]]
        )

    def extend_schema(ddl: str) -> StructType:
        return StructType([*key_schema, *StructType.fromDDL(ddl)])

    return (
        numbered.select(*key_schema.names, "_row", "_size")
        .groupBy(*key_schema.names)
        .applyInArrow(
            build_transitions,
            extend_schema("_opened array<bigint>, _fills array<bigint>"),
        )
        .groupBy(*keys)
        .applyInArrow(chain_transitions, extend_schema("_fill bigint, _bins bigint"))
    )


def pack_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size_col: str,
    capacity: int,
    rows_per_block: int = 250_000,
) -> DataFrame:
    """Add a 1-based ``bin_no`` per key, opening a new bin when a row would overflow the current one.

    Sizes must be positive. A row larger than ``capacity`` gets its own bin.
    """
    numbered = partition_ordered_groups(df, keys, order_by).scan(_row=row_number()).rows
    numbered, metrics = materialize_with_metrics(
        numbered.withColumns(
            {
                "_block": F.floor((F.col("_row") - 1) / rows_per_block),
                "_size": F.col(size_col),
            }
        ),
        last_block=F.max("_block"),
    )
    if metrics["last_block"]:
        start_states = materialize(
            _compute_block_start_states(numbered, keys, capacity)
        )
        with_state = numbered.join(start_states, [*keys, "_block"])
    else:
        with_state = numbered.withColumns({"_fill": F.lit(capacity), "_bins": F.lit(0)})
    input_cols = df.columns

    def assign_bins(block: pa.Table) -> pa.Table:
        block = block.sort_by("_row")
        bins_opened = _bins_opened(
            _cumulative_sizes(block, capacity), capacity, block["_fill"][0].as_py()
        )
        return block.select(input_cols).append_column(
            "bin_no", [bins_opened + block["_bins"][0].as_py()]
        )

    schema = StructType(list(with_state.select(*input_cols).schema)).add(
        "bin_no", "long"
    )
    return with_state.groupBy(*keys, "_block").applyInArrow(assign_bins, schema)
