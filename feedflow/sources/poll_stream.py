"""Streaming source that polls feeds. Its offset (tick) is the index of the current time interval."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedflow.session import prepare
from feedflow.sources.http import (
    FETCH_RESULT_SCHEMA,
    Transport,
    repartition_requests,
    poll_all,
)
from feedflow.storage.scratch import materialize
from feedflow.storage.shared_files import open_file


def stream_polls(
    requests: DataFrame,
    transport: Transport,
    interval: str = "1 minute",
    num_tasks: int | None = None,
) -> DataFrame:
    """Stream one response per feed per ``interval``, with the same schema as ``fetch``.

    Each micro-batch polls only its latest tick, so ticks missed during downtime are not backfilled.
    ``response_id`` is derived from the feed and tick, so it is stable when a batch is replayed.
    Every evaluation of a batch resends the requests, so materialize it before reusing it.
    """
    spark = prepare(requests.sparkSession)
    request_files = sorted(
        materialize(repartition_requests(requests, num_tasks)).inputFiles()
    )
    first_tick = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast("interval")
    interval_seconds = spark.range(1).select(first_tick.cast("double")).first()[0]
    source_name = f"feedflow_polls_{uuid.uuid4().hex}"

    class PollDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def streamReader(self, schema: StructType) -> PollReader:
            return PollReader(
                to_arrow_schema(schema), request_files, transport, interval_seconds
            )

    spark.dataSource.register(PollDataSource)
    return spark.readStream.format(source_name).schema(FETCH_RESULT_SCHEMA).load()


@dataclass
class PollReader(DataSourceStreamReader):
    """Stream reader that polls feeds, with one input partition per request file in ``shares``."""

    schema: pa.Schema
    shares: list[str]
    transport: Transport
    seconds: float

    def initialOffset(self) -> dict:
        return {"tick": 0}

    def latestOffset(self) -> dict:
        return {"tick": int(time.time() // self.seconds)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((path, end["tick"])) for path in self.shares]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        path, tick = partition.value

        def compute_response_id(feed_id: int) -> int:
            digest = hashlib.blake2b(
                f"{feed_id} {tick * self.seconds}".encode(), digest_size=8
            )
            return int.from_bytes(digest.digest(), signed=True)

        with open_file(path) as request_file:
            requests = pq.ParquetFile(request_file).iter_batches()
            for batch in poll_all(requests, self.transport, self.schema):
                ids = pa.array(
                    map(compute_response_id, batch["feed_id"].to_pylist()), pa.int64()
                )
                yield batch.set_column(0, self.schema.field("response_id"), ids)
