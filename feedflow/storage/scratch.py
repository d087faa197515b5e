"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet rather than cached, so losing an executor loses nothing, and later
steps see their true size and read only the columns they need.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from feedflow.session import is_local
from feedflow.storage.files import _locate

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path that all executors can access."""
    root = (
        spark.conf.get(_CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_SETTING} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/feedflow/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once into scratch storage and read it back, truncating its lineage."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "scratch")
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return ``metrics`` aggregated over all rows."""
    materialized_df = materialize(df)
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialized_df, materialized_df.agg(*agg_exprs).collect()[0].asDict()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results materialized in this scope.

    DataFrames that depend on them must be consumed inside the ``with`` block.
    """
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            file_system, hadoop_path = _locate(spark, folder)
            file_system.delete(hadoop_path, True)
