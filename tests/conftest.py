from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from feedflow import prepare
from feedflow.plans import named_queries
from tests import odd_tables
from tests.runs import EXACT_QUERIES, Run, write_tables

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        # Fast JIT compilation and skipping checksum files speed up the thousands of tiny jobs.
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    )
    session = prepare(builder.getOrCreate())
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def on_given_tables(spark, data_root) -> Run:
    return Run(spark, f"{data_root}/sf0.01", EXACT_QUERIES)


@pytest.fixture(scope="session")
def dirty_dir(data_root) -> str:
    """Return the path to the small dataset with nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(f"{data_root}/odd"):
        pytest.skip("TEST_DATA_DIR has no folder named odd.")
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def on_dirty_tables(spark, dirty_dir) -> Run:
    return Run(spark, dirty_dir, named_queries())


@pytest.fixture(scope="session")
def on_odd_tables(spark, tmp_path_factory) -> Run:
    data_dir = write_tables(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)
    return Run(spark, data_dir, named_queries())


@pytest.fixture(scope="session")
def on_empty_tables(spark, tmp_path_factory) -> Run:
    return Run(
        spark, write_tables(tmp_path_factory.mktemp("empty"), {}), named_queries()
    )


@pytest.fixture
def settings(spark):
    """Return a context manager that overrides SQL configs. Keys omit the ``spark.sql.`` prefix."""

    @contextmanager
    def override_conf(overrides: dict[str, object]) -> Iterator[None]:
        new_conf = {f"spark.sql.{key}": str(value) for key, value in overrides.items()}
        original_conf = {key: spark.conf.get(key, None) for key in new_conf}
        for key, value in new_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def many_slices(settings) -> Iterator[None]:
    """Keep small inputs in multiple shuffle partitions to mimic large datasets."""
    with settings(
        {"adaptive.coalescePartitions.enabled": "false", "shuffle.partitions": 7}
    ):
        yield
