"""Consumer groups that start at the latest offsets and write every later record to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedflow.schemas import RECORD_ID_DDL, RECORD_KEY, TABLES
from feedflow.storage.tables import KeyedTable, Table
from feedflow.streaming.runner import for_each_batch

PARTITION_KEY = ["bot_id", "topic", "partition_no"]


class Consumer:
    """The streaming job and tables for one or more consumer groups, keyed by ``bot_id``."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.skipped = Table(spark, f"{output}/skipped", RECORD_ID_DDL)
        self.consumed = Table(spark, f"{output}/consumed", TABLES["topic_records"])
        self.offsets = KeyedTable(
            spark, f"{output}/offsets", RECORD_ID_DDL, PARTITION_KEY
        )

    def connect(self, existing_df: DataFrame) -> None:
        """On first connection only, skip past each partition's highest offset in ``existing_df``.

        Broker and topic folder sources can start at the latest offsets without this call.
        """
        if not self.skipped.commits() and not self.consumed.commits():
            self.skipped.replace(_get_max_offsets(existing_df))

    def start(
        self, records_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that stores each non-skipped record once and commits offsets per batch."""
        return for_each_batch(
            records_df, self._step, self.output, interval, until_idle=True
        )

    def report(self, records_df: DataFrame) -> DataFrame:
        """Return skipped and consumed counts, consumed bytes and offset range per partition."""
        skipped_df = self._placed(records_df.select(*RECORD_KEY).distinct()).where(
            "is_skipped"
        )
        consumed_df = self.consumed.read().select(
            *RECORD_KEY, F.octet_length("record_value").alias("bytes")
        )
        consumed_offset = F.when(F.col("is_skipped").isNull(), F.col("record_offset"))
        combined_df = consumed_df.unionByName(skipped_df, allowMissingColumns=True)
        return combined_df.groupBy(*PARTITION_KEY).agg(
            F.count("is_skipped").alias("skipped"),
            F.count(consumed_offset).alias("consumed"),
            F.zeroifnull(F.sum("bytes")).alias("consumed_bytes"),
            F.min(consumed_offset).alias("first_offset"),
            F.max(consumed_offset).alias("last_offset"),
        )

    def _placed(self, records_df: DataFrame) -> DataFrame:
        skipped_offsets_df = self.skipped.read().withColumnRenamed(
            "record_offset", "skipped_to"
        )
        is_skipped = F.coalesce(
            F.col("record_offset") <= F.col("skipped_to"), F.lit(False)
        )
        joined_df = records_df.join(skipped_offsets_df, PARTITION_KEY, "left")
        return joined_df.withColumn("is_skipped", is_skipped).drop("skipped_to")

    def _step(self, batch_df: DataFrame, label: str) -> None:
        eligible_df = (
            self._placed(batch_df).where("NOT is_skipped").drop("is_skipped").distinct()
        )
        new_records_df = self.consumed.append_unseen(
            eligible_df, RECORD_KEY, "record_time", label
        )
        batch_offsets_df = _get_max_offsets(new_records_df)
        committed_offsets_df = self.offsets.read().join(
            batch_offsets_df, PARTITION_KEY, "left_semi"
        )
        self.offsets.upsert(
            _get_max_offsets(batch_offsets_df.unionByName(committed_offsets_df)), label
        )


def _get_max_offsets(records_df: DataFrame) -> DataFrame:
    return records_df.groupBy(*PARTITION_KEY).agg(
        F.max("record_offset").alias("record_offset")
    )
