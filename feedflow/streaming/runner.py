"""Helpers for running streaming queries with idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedflow.storage.files import has_data
from feedflow.storage.scratch import scratch_scope
from feedflow.storage.tables import KeyedTable, Table

BatchHandler = Callable[[DataFrame, str], None]


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    output: str,
    interval: str | None = None,
    output_mode: str = "append",
    until_idle: bool = False,
) -> StreamingQuery:
    """Call ``handler(batch, label)`` for every micro-batch.

    A batch replayed after a failure keeps its label, which tables use as an idempotency key.
    Without an interval, the query processes the data available at startup. With ``until_idle``, it
    instead blocks until the sources are drained, as required by sources that limit their batch size.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The query ID comes from the checkpoint, so a new checkpoint never reuses a label.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(batch, f"{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    writer = writer.option("checkpointLocation", f"{output}/_checkpoint")
    if interval:
        return writer.trigger(processingTime=interval).start()
    if not until_idle:
        return writer.trigger(availableNow=True).start()
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def has_run(spark: SparkSession, output: str) -> bool:
    """Return whether the query for this output folder has ever started a batch."""
    return has_data(spark, f"{output}/_checkpoint/offsets")


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def require_sole_writer(table: Table, label: str) -> None:
    """Raise if ``table`` has commits from any writer but the stream that produced ``label``."""
    query_id = label.rpartition("-")[0]
    if any(not commit.label.startswith(query_id) for commit in table.commits()):
        raise ValueError(
            f"{table.root} was written by another job. Give this stream a new folder."
        )


def upsert_stream(
    updates: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting each batch's changed rows."""

    def process_batch(batch: DataFrame, label: str) -> None:
        if table.find(label):
            # The state store advances only if the batch is computed, so evaluate it on replay too.
            batch.write.format("noop").mode("append").save()
        else:
            table.upsert(batch, label)

    return for_each_batch(updates, process_batch, table.root, interval, "update")
