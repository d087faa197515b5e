"""Topic sinks backed by Kafka or by a folder that stores records with the same schema.

Both accept rows with a ``value`` and optional ``headers``. Records have no key.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.operators.ordered import partition_ordered_groups, row_number
from feedflow.storage.tables import Commit, KeyedTable, Table

_HEADERS_TYPE = "array<struct<key string, value binary>>"
_KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    f"headers {_HEADERS_TYPE}"
)
_NEXT_OFFSETS_SCHEMA = "bot_id bigint, next_offset bigint"
# The lower 33 bits of monotonically_increasing_id() are the row number within a partition.
_ROWS_PER_TASK = 1 << 33


def build_headers(*names: str) -> Column:
    """Build record headers from the given columns, encoded as strings."""
    values = (F.col(name).cast("string").cast("binary") for name in names)
    entries = (
        F.struct(F.lit(name).alias("key"), value.alias("value"))
        for name, value in zip(names, values)
    )
    return F.array(*entries).alias("headers")


def get_header(name: str) -> Column:
    """Return the value of a record header as a string."""
    return F.try_element_at(F.map_from_entries("headers"), F.lit(name)).cast("string")


def _to_keyless_records(
    messages: DataFrame, topic: str, *extra_columns: Column | str
) -> DataFrame:
    headers = F.col("headers") if "headers" in messages.columns else F.lit(None)
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        headers.cast(_HEADERS_TYPE).alias("headers"),
        *extra_columns,
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Task retries may produce duplicates."""

    name: str
    brokers: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    """Kafka producer settings, such as ``security.protocol``."""

    def publish(self, messages: DataFrame, label: str = "") -> None:
        writer = _to_keyless_records(messages, self.name).write.format("kafka")
        for name, value in {**self.settings, "bootstrap.servers": self.brokers}.items():
            writer = writer.option(f"kafka.{name}", value)
        writer.save()


class FolderTopic:
    """A topic stored as a table. Publishing with a previously used label is a no-op.

    The folder holds either a single bot's topic or, with :meth:`publish_in_order`, one topic per
    bot. Within a commit, each partition's records are stored in offset order.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.name, self.folder = name, folder
        self.table = Table(spark, f"{folder}/{name}", f"{_KAFKA_SCHEMA}, bot_id bigint")

    def publish(self, messages: DataFrame, label: str = "") -> Commit:
        """Append the messages, using the Spark partition ID as the topic partition."""
        row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
        metadata_columns = {
            "partition": F.spark_partition_id(),
            "offset": row_index + self._next_offset(),
            "timestamp": F.current_timestamp(),
            "bot_id": F.lit(None),
        }
        return self.table.append(
            _to_keyless_records(messages, self.name).withColumns(metadata_columns),
            label,
        )

    def publish_in_order(self, messages: DataFrame, label: str = "") -> Commit:
        """Append the messages to a single partition per ``bot_id``, with contiguous offsets.

        Offsets for a high-volume bot are assigned across multiple tasks.
        """
        if commit := self.table.find(label):
            return commit
        numbered = (
            partition_ordered_groups(messages, ["bot_id"], ["value"])
            .scan(number=row_number())
            .rows
        )
        offset = F.zeroifnull("next_offset") + F.col("number") - 1
        with_next_offsets = numbered.join(self._next_offsets(), "bot_id", "left")
        records = _to_keyless_records(
            with_next_offsets, self.name, "bot_id", offset.alias("offset")
        )
        partitioned = records.repartitionByRange("bot_id", "offset")
        metadata_columns = {"partition": F.lit(0), "timestamp": F.current_timestamp()}
        sorted_records = partitioned.sortWithinPartitions(
            "bot_id", "offset"
        ).withColumns(metadata_columns)
        return self.table.append(sorted_records, label)

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read all records, or those of one commit, with the columns of Spark's Kafka source."""
        return self.table.read() if commit is None else self.table.read_commit(commit)

    def texts(self) -> DataFrame:
        """Return the topic and decoded value of every record."""
        return self.read().select("topic", F.col("value").cast("string"))

    def _next_offsets(self) -> DataFrame:
        """Update and return each bot's next offset, scanning only the latest append's records."""
        offsets_table = KeyedTable(
            self.table.spark,
            f"{self.table.root}/_ends",
            _NEXT_OFFSETS_SCHEMA,
            ["bot_id"],
        )
        for last_commit in [
            commit for commit in self.table.commits() if commit.is_append
        ][-1:]:
            per_bot = self.table.read_commit(last_commit).groupBy("bot_id")
            offsets_table.upsert(
                per_bot.agg((F.max("offset") + 1).alias("next_offset")),
                str(last_commit.number),
            )
        return offsets_table.read()

    def _next_offset(self) -> int:
        for commit in reversed(self.table.commits()):
            max_offset = self.table.read_commit(commit).agg(F.max("offset")).first()[0]
            if max_offset is not None:
                return max_offset + 1
        return 0


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession,
    name: str,
    folder: str | None = None,
    brokers: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> Topic:
    """Return a Kafka topic if ``brokers`` is set, otherwise a topic stored in ``folder``."""
    if brokers:
        return KafkaTopic(name, brokers, settings or {})
    if not folder:
        raise ValueError("A topic needs either brokers or a folder.")
    return FolderTopic(spark, name, folder)
