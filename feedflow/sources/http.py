"""Poll HTTP feeds from the executors.

A transport is any callable that takes a request (a dict of its columns plus ``request_url``) and
returns a :class:`TransportResponse`. If it raises, the error is recorded for that request only.
"""

from __future__ import annotations

import math
import os
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedflow.functions.deep_json import is_valid
from feedflow.functions.http import request_url
from feedflow.operators.pick import last_by
from feedflow.schemas import TABLES
from feedflow.session import shuffle_partitions

FETCH_RESULT_SCHEMA = f"{TABLES['feed_responses']}, request_url string, is_json boolean"

_REQUESTS_PER_TASK = 128


class TransportResponse(NamedTuple):
    http_status: int | None
    payload: str | None = None
    response_id: int | None = None


Transport = Callable[[dict], TransportResponse]

# Default endpoint and query parameters per API, used unless a request table specifies others.
STANDARD_QUERIES = {
    "calendar": ("events", {"page": "1", "max": "16"}),
    "news": ("articles/list", {"lang": "EN", "limit": "10"}),
}


def build_standard_requests(spark: SparkSession, urls: Mapping[str, str]) -> DataFrame:
    """Build a request table with the standard query for each API in ``urls``."""
    rows = []
    for feed_id, (api_name, (endpoint, params)) in enumerate(
        STANDARD_QUERIES.items(), 1
    ):
        if api_name in urls:
            headers = [("Accept", "application/json")]
            rows.append(
                (
                    feed_id,
                    api_name,
                    endpoint,
                    urls[api_name],
                    headers,
                    [*params.items()],
                )
            )
    return spark.createDataFrame(rows, TABLES["feed_requests"])


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends GET requests over the network.

    ``secret_headers`` maps an API name to {header: environment variable}. The variables are read on
    the executor at request time, so secrets never appear in a table, query plan or result.
    """

    secret_headers: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    timeout_seconds: float = 30.0

    def __call__(self, request: dict) -> TransportResponse:
        import requests

        entries = (header for header in request["headers"] or [] if header)
        headers = {
            h["name"]: h["value"]
            for h in entries
            if None not in (h["name"], h["value"])
        }
        secrets = self.secret_headers.get(request["api_name"], {})
        headers.update({name: os.environ[env_var] for name, env_var in secrets.items()})
        try:
            response = requests.get(
                request["request_url"], headers=headers, timeout=self.timeout_seconds
            )
        except requests.RequestException as error:
            # Drop the original message because it can leak a header value.
            raise ConnectionError(type(error).__name__) from None
        return TransportResponse(
            response.status_code, response.content.decode("utf-8-sig", "replace")
        )


def with_recorded_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each request to its feed's latest recorded response, for :func:`replay_transport`."""
    recorded = responses.select("feed_id", "fetched_at", *TransportResponse._fields)
    latest = last_by(recorded, ["feed_id"], ["fetched_at", "response_id"])
    lookup_df = latest.select(
        "feed_id", F.struct(*TransportResponse._fields).alias("recorded")
    )
    return requests.join(lookup_df, "feed_id", "left")


def replay_transport(request: dict) -> TransportResponse:
    """Return the recorded response, to simulate a poll without network access."""
    if request["recorded"] is None:
        raise ConnectionError("nothing was recorded for this feed")
    return TransportResponse(**request["recorded"])


def _poll(request: dict, transport: Transport) -> dict:
    fetched_at = datetime.now(timezone.utc)
    start_time = time.monotonic()
    try:
        result = transport(request)._asdict()
    except Exception as error:
        result = {"error_text": f"{type(error).__name__}: {error}"}
    elapsed_ms = round((time.monotonic() - start_time) * 1000)
    timing = {"fetched_at": fetched_at, "elapsed_ms": elapsed_ms}
    return (
        request | result | timing | {"is_json": is_valid(result.get("payload") or "")}
    )


def poll_all(
    batches: Iterator[pa.RecordBatch],
    transport: Transport,
    schema: pa.Schema,
    threads: int = 8,
) -> Iterator[pa.RecordBatch]:
    """Send a task's requests, up to ``threads`` concurrently, and yield the response batches."""
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            responses = pool.map(
                lambda request: _poll(request, transport), batch.to_pylist()
            )
            yield pa.RecordBatch.from_pylist(list(responses), schema)


def estimate_task_count(requests: DataFrame) -> int:
    """Estimate the tasks needed: at least two, but capped at the shuffle partition count."""
    target_tasks = max(2, math.ceil(requests.count() / _REQUESTS_PER_TASK))
    return min(target_tasks, shuffle_partitions(requests.sparkSession))


def repartition_requests(
    requests: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    """Repartition the requests into ``num_tasks`` partitions and add ``request_url``.

    A request table is slow to poll but small in bytes, so Spark would not split it on its own.
    """
    repartitioned = requests.repartition(
        num_tasks or estimate_task_count(requests), "feed_id"
    )
    return repartitioned.withColumn(
        "request_url", request_url(F.col("url"), F.col("params"))
    )


def fetch(
    requests: DataFrame,
    transport: Transport,
    num_tasks: int | None = None,
    threads: int = 8,
) -> DataFrame:
    """Send one GET per row, using ``num_tasks`` tasks with ``threads`` concurrent requests each.

    Returns the response columns plus ``request_url`` and an ``is_json`` flag for the payload. Every
    evaluation resends the requests, so materialize the result before reusing it.
    """
    schema = StructType.fromDDL(FETCH_RESULT_SCHEMA)
    poll = partial(
        poll_all, transport=transport, schema=to_arrow_schema(schema), threads=threads
    )
    return repartition_requests(requests, num_tasks).mapInArrow(poll, schema)
