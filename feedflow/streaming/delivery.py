"""Streaming jobs for bot topics, subscribers and send failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedflow.analytics.membership import (
    to_change_records,
    get_current_membership,
    deduplicate_subscribers,
    get_signups_and_removals,
)
from feedflow.functions.times import MICROS_PER_SECOND
from feedflow.jobs.relay import SEND_SCHEMA, MessageStager, fan_out_to_subscribers
from feedflow.jobs.subscribers import update_files
from feedflow.operators.joins import filter_to_time_range
from feedflow.schemas import CHAT_KEY, RECORD_ID_DDL, RECORD_KEY, SEND_KEY
from feedflow.storage.scratch import materialize
from feedflow.storage.tables import KeyedTable, Table
from feedflow.streaming.runner import for_each_batch, upsert_stream

# Maximum expected delay between a record and its send failure.
FAILURE_DELAY_SECONDS = 10 * 60


def membership_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of subscription status and last change time per bot and chat."""
    schema = "bot_id bigint, chat_id bigint, active boolean, changed_at timestamp"
    return KeyedTable(spark, output, schema, CHAT_KEY)


def track_membership(
    subscribers: DataFrame,
    commands: DataFrame,
    failures: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert membership from sign-ups and failures. Late changes never overwrite newer ones."""
    table = membership_table(subscribers.sparkSession, output)
    if not table.commits():
        table.replace(
            get_current_membership(to_change_records(subscribers, None, False))
        )
    return upsert_stream(
        get_current_membership(get_signups_and_removals(commands, failures)),
        table,
        interval,
    )


def save_subscriber_files(
    commands: DataFrame,
    failures: DataFrame,
    folder: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep each ``<folder>/<bot id>/subscribers.json`` current from sign-ups and failures.

    A set starts as its file has it. The state store knows each chat's latest change, so a late one
    undoes no newer one, and a batch touches only the files of its own bots.
    """
    latest_change = F.max(F.struct("changed_at", "removed"))
    chat_states = (
        get_signups_and_removals(commands, failures)
        .groupBy(*CHAT_KEY)
        .agg(
            (~latest_change["removed"]).alias("active"),
            F.bool_or(~F.col("removed")).alias("signed_up"),
        )
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        update_files(materialize(batch), folder)

    return for_each_batch(chat_states, process_batch, output, interval, "update")


def outbox_table(spark: SparkSession, output: str) -> Table:
    """Return the outbox table: one row per message and chat. Content is staged once, separately."""
    return Table(spark, f"{output}/outbox", SEND_SCHEMA)


def fill_outbox(
    records: DataFrame, subscribers: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Stage each record once and fan it out to every subscriber of its bot."""
    spark = records.sparkSession
    stager = MessageStager(spark, output)
    outbox = outbox_table(spark, output)
    chats = deduplicate_subscribers(subscribers)

    def process_batch(batch: DataFrame, label: str) -> None:
        outbox.append(
            fan_out_to_subscribers(stager.receive(batch, label), chats), label
        )

    return for_each_batch(records, process_batch, output, interval)


def matches_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of send failures, each with its matching record if one exists."""
    schema = (
        f"{RECORD_ID_DDL}, chat_id bigint, failed_at timestamp, matched boolean, "
        "record_time timestamp, byte_count int"
    )
    return KeyedTable(spark, f"{output}/matches", schema, [*SEND_KEY, "failed_at"])


def match_failures(
    failures: DataFrame, records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Join each failure to its record if the record arrived at most ten minutes earlier.

    A failure without a record is written immediately as unmatched and updated if the record arrives
    later. A watermarked outer join would have to drop late records instead.
    """
    spark = records.sparkSession
    matches = matches_table(spark, output)
    records_table = Table(
        spark,
        f"{output}/records",
        f"{RECORD_ID_DDL}, record_time timestamp, byte_count int",
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        is_failure = F.col("failed_at").isNotNull()
        new_records = (
            batch.where(~is_failure).select(*records_table.schema.names).distinct()
        )
        new_records = records_table.append_unseen(
            new_records, RECORD_KEY, "record_time", label
        )
        unmatched = filter_to_time_range(
            matches.read(),
            "failed_at",
            new_records,
            "record_time",
            0,
            FAILURE_DELAY_SECONDS,
        ).where(~F.col("matched"))
        pending = (
            batch.where(is_failure)
            .select(*matches.key)
            .union(unmatched.select(*matches.key))
        )
        pending = materialize(pending.distinct())

        candidate_records = filter_to_time_range(
            records_table.read(),
            "record_time",
            pending,
            "failed_at",
            FAILURE_DELAY_SECONDS,
        )
        delay_micros = F.unix_micros("failed_at") - F.unix_micros("record_time")
        is_in_window = delay_micros.between(
            0, FAILURE_DELAY_SECONDS * MICROS_PER_SECOND
        )
        match_results = pending.join(
            candidate_records, list(RECORD_KEY), "left"
        ).withColumns(
            {
                "matched": is_in_window.eqNullSafe(True),
                "record_time": F.when(is_in_window, F.col("record_time")),
                "byte_count": F.when(is_in_window, F.col("byte_count")),
            }
        )
        matches.upsert(match_results, label)

    record_sizes = records.select(
        *RECORD_KEY, "record_time", F.octet_length("record_value").alias("byte_count")
    )
    combined = failures.select(*matches.key).unionByName(
        record_sizes, allowMissingColumns=True
    )
    return for_each_batch(combined, process_batch, output, interval)
