"""Builders for small test inputs. All IDs, texts and errors in the tests are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedflow.schemas import TABLES

BLOCKED_ERROR = "403 refused: bot was blocked by this account"
START_TIME = datetime(2025, 3, 1, 9, tzinfo=timezone.utc)


def at(minutes: float = 0, **delta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(minutes=minutes, **delta_kwargs)


def make_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts, given a DDL schema or an input table name."""
    struct_type = StructType.fromDDL(TABLES.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def frame(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLES.get(schema, schema)
    )


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    df = frame(spark, f"n int, value {data_type}", enumerate(values))
    results = df.select("n", expression(F.col("value")).alias("result")).toArrow()
    return results.sort_by("n")["result"].to_pylist()


def make_response(response_id: int, payload, minutes: float = 0, **overrides) -> dict:
    """Build a calendar API response. Payloads other than strings and None are JSON-encoded."""
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    defaults = dict(feed_id=1, api_name="calendar", endpoint="events", http_status=200)
    return {
        **defaults,
        "response_id": response_id,
        "fetched_at": at(minutes),
        "payload": text,
        **overrides,
    }


def make_event(
    event_id: int | None, title="Launch", symbol="AAA", date="2025-03-05", **overrides
) -> dict:
    coins = [{"symbol": symbol}]
    return {
        "id": event_id,
        "date_event": date,
        "title": {"en": title},
        "coins": coins,
        **overrides,
    }


def record(
    offset: int,
    value: bytes | None = b"hello",
    minutes: float | None = None,
    **overrides,
) -> dict:
    """Build a record for bot 1 on the plain topic. ``minutes`` defaults to the offset."""
    defaults = dict(
        bot_id=1, topic="x-stream-data", partition_no=0, record_offset=offset
    )
    record_time = at(offset if minutes is None else minutes)
    return {**defaults, "record_time": record_time, "record_value": value, **overrides}


def make_failure(
    chat_id: int, offset: int, error: str | None = BLOCKED_ERROR, minutes: float = 0
) -> dict:
    keys = dict(bot_id=1, chat_id=chat_id, topic="x-stream-data", partition_no=0)
    return {
        **keys,
        "record_offset": offset,
        "failed_at": at(minutes),
        "error_text": error,
    }


def make_command(
    update_id: int, chat_id: int | None, minutes: float, text: str | None = "/start"
) -> dict:
    return dict(
        update_id=update_id,
        bot_id=1,
        chat_id=chat_id,
        sent_at=at(minutes),
        message_text=text,
    )


def run_in_parallel(jobs: Mapping[str, Callable]) -> dict[str, Future]:
    """Run jobs concurrently. Spark is mostly idle on small inputs, so this is much faster."""
    with ThreadPoolExecutor(min(os.cpu_count() or 1, 8)) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}
