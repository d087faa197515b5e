"""Comparing results as sets of rows, whichever engine produced them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

import duckdb
from pyspark.sql import DataFrame

from feedflow.schemas import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view for each input table of a data folder."""
    database = duckdb.connect(config={"threads": 2})
    database.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        database.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return database


def run_query(database: duckdb.DuckDBPyConnection, text: str) -> list[dict]:
    return database.sql(text).arrow().read_all().to_pylist()


def collect_rows(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, Mapping):
        return tuple(
            (name, _normalize_value(item)) for name, item in sorted(value.items())
        )
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return value


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Both hold the same rows equally often, in any order."""
    found = Counter(map(_normalize_value, actual))
    wanted = Counter(map(_normalize_value, expected))
    unexpected = list(found - wanted)
    missing = list(wanted - found)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {str(unexpected[:2])[:700]}; "
        f"{len(missing)} missing, such as {str(missing[:2])[:700]}"
    )
