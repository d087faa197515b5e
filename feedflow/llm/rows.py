"""Helpers for DataFrames with arbitrary extra columns and possibly null or duplicate IDs."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedflow.session import prepare
from feedflow.storage.scratch import materialize

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 << 20
# Number of largest groups to broadcast. Any other group has less than 1/10,000 of the rows.
_LARGEST_GROUPS = 10_000


def get_configured_session(rows: DataFrame) -> SparkSession:
    """Return the session of ``rows``, defaulting to small Arrow batches for Python workers."""
    spark = prepare(rows.sparkSession)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))
    return spark


class _CloudpickleWrapper:
    """Serializes a value with cloudpickle, like a task closure, and unpickles to that value."""

    def __init__(self, value: object):
        self.data = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)


def share(rows: DataFrame, value: object) -> Broadcast:
    """Broadcast a feedflow object without requiring feedflow to be installed on the workers."""
    return get_configured_session(rows).sparkContext.broadcast(
        _CloudpickleWrapper(value)
    )


def unique_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite join key from a document's ID and text hash. Null IDs compare as equal.

    Duplicate texts with different IDs get different keys, which avoids join skew.
    """
    return F.struct(
        quoted_col(id_col).alias("id"),
        F.xxhash64(quoted_col(text_col)).alias("text_hash"),
    )


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given fields of ``struct`` as top-level columns."""
    struct_col = unique_name("result")
    fields = {name: F.col(struct_col)[name] for name in field_names}
    return rows.withColumn(struct_col, struct).withColumns(fields).drop(struct_col)


def join_results(
    rows: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` onto ``rows``. ``results`` must be unique on its ``key`` column."""
    names = [name for name in results.columns if name != "key"]
    key_col = unique_name("key")
    struct_col = unique_name("result")
    lookup = results.select(
        F.col("key").alias(key_col), F.struct(*names).alias(struct_col)
    )
    joined = rows.withColumn(key_col, key).join(lookup, key_col, how)
    return joined.withColumns({name: F.col(struct_col)[name] for name in names}).drop(
        key_col, struct_col
    )


def join_group_results(
    rows: DataFrame,
    key: Column,
    salt_by: Column,
    groups: DataFrame,
    size: str,
    name: str,
) -> DataFrame:
    """Left join ``groups`` on ``key``, adding the matching row (or null) as the struct ``name``.

    To avoid skew, the largest groups by ``size`` are resolved with a broadcast join. Their rows,
    and rows with a null key, are salted with ``salt_by`` for the join with the remaining groups,
    so no hot key lands in a single task.
    """
    key_col = unique_name("key")
    salt_col = unique_name("salt")
    hot_col = unique_name("large")
    lookup = materialize(groups).select(
        F.col("key").alias(key_col), F.struct("*").alias(name)
    )
    hot_groups = lookup.orderBy(F.col(name)[size].desc(), key_col).limit(
        _LARGEST_GROUPS
    )
    keyed = rows.withColumn(key_col, key)
    keyed = keyed.join(F.broadcast(hot_groups.toDF(key_col, hot_col)), key_col, "left")
    needs_salt = F.col(hot_col).isNotNull() | F.col(key_col).isNull()
    key_hash = F.xxhash64(key_col)
    salted = keyed.withColumn(
        salt_col, F.when(needs_salt, F.xxhash64(salt_by)).otherwise(key_hash)
    )
    joined = salted.join(
        lookup.withColumn(salt_col, key_hash), [key_col, salt_col], "left"
    )
    return joined.withColumn(name, F.coalesce(hot_col, name)).drop(
        key_col, salt_col, hot_col
    )


def deduplicate_by_key(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """Keep the first row per ``key`` by ``order``, breaking ties deterministically by row hash.

    Each map task emits only one row per key, so a hot key does not overload a single task.
    """
    rank_col = unique_name("rank")
    tie_breaker = F.xxhash64(
        *[quoted_col(name).cast("string") for name in rows.columns]
    )
    window = Window.partitionBy(key).orderBy(*order, tie_breaker)
    return (
        rows.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )
