"""Window functions for groups of any size.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which fails when the data is skewed
towards one bot, feed or coin. This module range-partitions rows by (key, order) into evenly sized
slices. Windows run within each slice, and one summary row per slice carries running totals and
lag/lead values across slice boundaries::

    partition_ordered_groups(polls, ["feed_id"], ["fetched_at", "response_id"]).scan(
        poll_no=row_number(), status_before=lag("http_status")
    ).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedflow.storage.files import count_input_files
from feedflow.storage.scratch import materialize

_SLICE_COL = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into within-slice and cross-slice steps."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _frame_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column | str) -> Scan:
    """Sum ``value`` up to and including each row; the sum is 0 until the first non-null value."""
    return Scan(
        within=lambda window: F.sum(value).over(_frame_through_current(window)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            _frame_before_current(window)
        ),
        combine=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def row_number() -> Scan:
    """Number the rows in each group, starting at 1."""
    return running_sum(F.lit(1))


def last_non_null(value: Column) -> Scan:
    """Return the last non-null ``value`` before the current row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _frame_before_current(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, window: F.last(summary, True).over(
            _frame_before_current(window)
        ),
        combine=F.coalesce,
    )


def lag(col_name: str) -> Scan:
    """Return the column's value in the previous row, or null for a group's first row."""
    return _offset_scan(col_name, F.lag, F.max_by)


def lead(col_name: str) -> Scan:
    """Return the column's value in the next row, or null for a group's last row."""
    return _offset_scan(col_name, F.lead, F.min_by)


def _offset_scan(col_name: str, offset_fn: Callable, boundary_agg: Callable) -> Scan:
    # The struct distinguishes an adjacent row with a null value from one in another slice.
    wrapped = F.struct(col_name)
    return Scan(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: F.coalesce(local, carry)[col_name],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows split into slices by :func:`partition_ordered_groups`. Chained scans reuse the slices.

    ``edge_keys`` holds the first and last key of each slice, the only keys that can span a slice
    boundary; it is ``None`` if there is a single slice. Broadcasts are therefore limited to two
    rows per slice, regardless of data size.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    edge_keys: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COL)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``; later scans see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        """Add a column that later scans can use."""
        return replace(self, sliced=self.sliced.withColumn(name, value))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column for each scan."""
        window = Window.partitionBy(*self.keys, _SLICE_COL).orderBy(*self.order)
        df = self.sliced.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        carries = dict.fromkeys(scans, F.lit(None))
        if self.edge_keys is not None:
            join_conditions = _null_safe_conditions([*self.keys, _SLICE_COL], "_carry")
            df = df.join(F.broadcast(self._carries(scans)), join_conditions, "left")
            carries = {name: F.col(f"_carry.{name}") for name in scans}
        results = {
            name: scan.combine(F.col(name), carries[name])
            for name, scan in scans.items()
        }
        return replace(self, sliced=df.withColumns(results).drop("_carry"))

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the values carried into each slice of a group from the group's other slices."""
        boundary_rows = self.sliced.join(
            F.broadcast(self.edge_keys),
            _null_safe_conditions(self.keys, "_edge"),
            "semi",
        )
        sort_key = F.struct(*self.order)
        summaries = boundary_rows.groupBy(*self.keys, _SLICE_COL).agg(
            *[scan.summary(sort_key).alias(name) for name, scan in scans.items()]
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
        carries = [
            scan.across(F.col(name), window).alias(name) for name, scan in scans.items()
        ]
        return summaries.select(
            F.struct(*self.keys, _SLICE_COL, *carries).alias("_carry")
        )


def _null_safe_conditions(col_names: Sequence[str], struct_col: str) -> list[Column]:
    return [F.col(name).eqNullSafe(F.col(f"{struct_col}.{name}")) for name in col_names]


def partition_ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Range-partition ``df`` for per-key scans, ascending by ``order_by``, which should have no ties.

    The slices are materialized because range boundaries are sampled and could change if the plan
    were recomputed. Pass only the required columns.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE_COL, F.spark_partition_id()
    )
    sliced = materialize(partitioned)
    if count_input_files(sliced) <= 1:
        return OrderedGroups(sliced, keys, order_by, None)
    key = F.struct(*keys)
    bounds = sliced.groupBy(_SLICE_COL).agg(
        F.array(F.min(key), F.max(key)).alias("ends")
    )
    return OrderedGroups(
        sliced, keys, order_by, bounds.select(F.explode("ends").alias("_edge"))
    )
