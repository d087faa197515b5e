"""Stream and decode topic records, and render them as chat messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.chat import (
    ATTACHMENT_NAME,
    escape_html,
    message_kind,
    readable_json,
)
from feedflow.schemas import PLAIN_TOPIC, RECORD_KEY, SUMMARY_TOPIC
from feedflow.sinks.topics import FolderTopic
from feedflow.sources.appends import stream_appends


def as_topic_records(kafka_df: DataFrame, bot_id: int) -> DataFrame:
    """Convert rows in the Kafka source schema to topic records, using ``bot_id`` if none is set."""
    bot_id_cols = ["bot_id"] if "bot_id" in kafka_df.columns else []
    return kafka_df.select(
        F.coalesce(*bot_id_cols, F.lit(bot_id).cast("bigint")).alias("bot_id"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_time"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    bot_id: int = 1,
    topics: Sequence[str] = (SUMMARY_TOPIC, PLAIN_TOPIC),
    starting_offsets: str = "earliest",
    batch_records: int | None = None,
) -> DataFrame:
    """Read the file-backed topics in ``folder`` as one stream, checkpointing under ``output``.

    Each micro-batch reads the next offset range from a subset of partitions, limited to committed
    records and to ``batch_records`` in total. ``starting_offsets`` applies only to the job's first
    run. Topics with no records yet are allowed.
    """
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError(
            "A folder of topics is read from the earliest or the latest records."
        )
    tables = [FolderTopic(spark, name, folder).table for name in topics]
    checkpoint_path = f"{output}/_checkpoint/topics.json"
    df = stream_appends(
        tables, checkpoint_path, batch_records, starting_offsets == "latest"
    )
    return as_topic_records(df, bot_id)


def stream_kafka(
    spark: SparkSession,
    brokers: str,
    bot_id: int,
    topics: Sequence[str] = (SUMMARY_TOPIC, PLAIN_TOPIC),
    starting_offsets: str = "latest",
    group_id: str | None = None,
    batch_records: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a bot's Kafka topics. ``starting_offsets`` applies only if there is no checkpoint.

    ``settings`` are Kafka client properties (e.g. ``security.protocol``), never stored in a table.
    """
    optional = {"kafka.group.id": group_id, "maxOffsetsPerTrigger": batch_records}
    options = {
        **{f"kafka.{name}": value for name, value in (settings or {}).items()},
        **{name: value for name, value in optional.items() if value is not None},
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
    }
    return as_topic_records(
        spark.readStream.format("kafka").options(**options).load(), bot_id
    )


def is_decodable() -> Column:
    """Return whether the record value is non-null, valid UTF-8."""
    return F.coalesce(
        F.is_valid_utf8(F.col("record_value").cast("string")), F.lit(False)
    )


def decode_status() -> Column:
    """Classify the record value as ``ok``, ``null_value`` or ``invalid_utf8``."""
    is_null = F.col("record_value").isNull()
    return (
        F.when(is_null, "null_value")
        .when(is_decodable(), "ok")
        .otherwise("invalid_utf8")
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records that were read more than once."""
    return records.select(*RECORD_KEY, "record_time", "record_value").distinct()


def get_message_keys(records: DataFrame) -> DataFrame:
    """Return the distinct keys and timestamps of decodable records, without shuffling values."""
    return records.where(is_decodable()).select(*RECORD_KEY, "record_time").distinct()


def decode(records: DataFrame) -> DataFrame:
    """Add ``status``, ``text`` (null unless decodable; never repaired) and ``byte_count``."""
    return records.withColumns(
        {
            "status": decode_status(),
            "text": F.try_validate_utf8(F.col("record_value").cast("string")),
            "byte_count": F.octet_length("record_value"),
        }
    )


def render_messages(records: DataFrame) -> DataFrame:
    """Filter to decodable records and add their display ``text``.

    Values from the plain topic pass through unchanged. On other topics, valid JSON is
    pretty-printed and flagged as ``reformatted``.
    """
    value = F.col("record_value").cast("string")
    pretty_json = readable_json(F.when(F.col("topic") != PLAIN_TOPIC, value))
    rendered = records.where(is_decodable()).withColumn("_readable", pretty_json)
    return rendered.withColumns(
        {
            "reformatted": F.col("_readable").isNotNull(),
            "text": F.coalesce("_readable", value),
        }
    ).drop("_readable", "record_value")


def package_messages(rendered: DataFrame) -> DataFrame:
    """Add the payload for each ``text``: escaped ``html`` if it fits inline, else an attachment."""
    is_inline = F.col("kind") == "inline"
    return (
        rendered.withColumn("_escaped", escape_html(F.col("text")))
        .withColumn("escaped_length", F.length("_escaped"))
        .withColumn("kind", message_kind(F.col("escaped_length")))
        .withColumns(
            {
                "html": F.when(
                    is_inline, F.concat(F.lit("<pre>"), "_escaped", F.lit("</pre>"))
                ),
                "file_name": F.when(~is_inline, ATTACHMENT_NAME),
                "file_bytes": F.when(~is_inline, F.col("text").cast("binary")),
            }
        )
        .drop("_escaped")
    )
