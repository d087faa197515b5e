"""Reports on bot topic traffic and chat delivery failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.chat import PERMANENT_ERRORS, classify_failure
from feedflow.functions.text import fingerprint
from feedflow.operators.ordered import partition_ordered_groups, lag
from feedflow.schemas import RECORD_KEY
from feedflow.sources.topics import is_decodable


def count_duplicate_messages(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Count duplicate message payloads and the resulting redundant sends per bot and topic."""
    messages = records.where(is_decodable()).select(
        *RECORD_KEY, fingerprint("record_value").alias("value")
    )
    copy_count = F.count("*").alias("copies")
    value_counts = (
        messages.distinct().groupBy("bot_id", "topic", "value").agg(copy_count)
    )
    topic_stats = value_counts.groupBy("bot_id", "topic").agg(
        F.sum("copies").alias("messages"),
        F.count("*").alias("distinct_values"),
        (F.sum("copies") - F.count("*")).alias("replays"),
        F.max("copies").alias("most_copies"),
    )
    audience_sizes = subscribers.groupBy("bot_id").agg(
        F.count_distinct("chat_id").alias("chats")
    )
    wasted_sends = F.col("replays") * F.zeroifnull("chats")
    return (
        topic_stats.join(audience_sizes, "bot_id", "left")
        .withColumn("wasted_sends", wasted_sends)
        .drop("chats")
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consumed records, per bot and topic partition."""
    partition_keys = ["bot_id", "topic", "partition_no"]
    consumed = records.select(*RECORD_KEY, "record_time").distinct()
    lagged = partition_ordered_groups(consumed, partition_keys, ["record_offset"]).scan(
        offset_before=lag("record_offset"), time_before=lag("record_time")
    )
    first_missing = F.col("offset_before") + 1
    last_missing = F.col("record_offset") - 1
    return lagged.rows.where(first_missing < F.col("record_offset")).select(
        *partition_keys,
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        (last_missing - first_missing + 1).alias("missing"),
        "time_before",
        F.col("record_time").alias("time_after"),
    )


def build_failure_report(failures: DataFrame) -> DataFrame:
    """Count delivery failures and the affected chats and messages per bot, day and cause."""
    cause = classify_failure(F.col("error_text")).alias("cause")
    return (
        failures.distinct()
        .groupBy("bot_id", F.to_date("failed_at").alias("day"), cause)
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("chat_id").alias("chats"),
            F.count_distinct("topic", "partition_no", "record_offset").alias(
                "messages"
            ),
        )
        .withColumn("permanent", F.col("cause").isin(*PERMANENT_ERRORS))
    )
