"""Relay topic records to the chats subscribed to each bot."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.analytics.membership import (
    get_current_membership,
    build_membership_changelog,
    deduplicate_subscribers,
)
from feedflow.functions.chat import escape_html, is_permanent_error
from feedflow.operators.joins import join_aggregate, fan_out, anti_join_stored
from feedflow.operators.ordered import partition_ordered_groups, row_number
from feedflow.schemas import CHAT_KEY, RECORD_ID_DDL, RECORD_KEY, RECORD_ORDER, SEND_KEY
from feedflow.sinks.chat import (
    CONTENT_COLUMNS,
    TERM_KEY,
    Sender,
    dry_run,
    make_per_row_sender,
)
from feedflow.sources.topics import (
    decode,
    decode_status,
    deduplicate_records,
    is_decodable,
    get_message_keys,
    package_messages,
    render_messages,
)
from feedflow.storage.files import create_empty_df
from feedflow.storage.scratch import materialize
from feedflow.storage.tables import Commit, KeyedTable, Table

SEND_SCHEMA = f"{RECORD_ID_DDL}, chat_id bigint, record_time timestamp, kind string"
RESULT_SCHEMA = f"{SEND_SCHEMA}, status string, answer string"

REPLY_TOPIC = "replies"


class MessageStager:
    """Stages each record as a packaged message once and quarantines undecodable records."""

    def __init__(self, spark: SparkSession, folder: str):
        record_ddl = f"{RECORD_ID_DDL}, record_time timestamp"
        content_ddl = "kind string, html string, file_name string, file_bytes binary"
        self.messages = Table(
            spark, f"{folder}/messages", f"{record_ddl}, {content_ddl}"
        )
        self.undecodable = Table(
            spark,
            f"{folder}/undecodable",
            f"{record_ddl}, status string, record_value binary",
        )

    def receive(self, records: DataFrame, label: str = "") -> DataFrame:
        """Stage new records and return their messages."""
        invalid_records = deduplicate_records(records.where(~is_decodable()))
        self.undecodable.append_unseen(
            invalid_records.withColumn("status", decode_status()),
            RECORD_KEY,
            "record_time",
            label,
        )
        commit = self.messages.find(label) or self.messages.append(
            self.unknown(records), label
        )
        return self.messages.read_commit(commit)

    def unknown(self, records: DataFrame) -> DataFrame:
        """Return messages for the decodable records that have not been staged yet."""
        decodable = deduplicate_records(records.where(is_decodable()))
        new_records = anti_join_stored(
            decodable, self.messages.read(), RECORD_KEY, "record_time"
        )
        return package_messages(render_messages(new_records)).select(
            *self.messages.schema.names
        )


def fan_out_to_subscribers(messages: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return one row per message and subscriber, joined on ``bot_id``."""
    return fan_out(messages, subscribers, ["bot_id"], RECORD_KEY, ["chat_id"])


def write_outbox(records: DataFrame, subscribers: DataFrame, folder: str) -> Table:
    """Write one outbox row per message and recipient, with the required ``send_order`` per chat."""
    # All chats of a bot share the same order, so compute it before the fan-out.
    messages = partition_ordered_groups(
        get_message_keys(records), ["bot_id"], RECORD_ORDER
    )
    numbered = messages.scan(send_order=row_number())
    outbox = Table(
        records.sparkSession,
        folder,
        f"{RECORD_ID_DDL}, chat_id bigint, send_order bigint",
    )
    outbox.replace(
        fan_out_to_subscribers(numbered.rows, deduplicate_subscribers(subscribers))
    )
    return outbox


def is_removed() -> Column:
    """Return whether a send caused its chat to be unsubscribed."""
    return F.col("status") == "removed"


def send(outbox: DataFrame, messages: DataFrame, sender: Sender) -> DataFrame:
    """Send the outbox and add a ``status`` to each result: delivered, failed or removed.

    Every evaluation resends the messages, so materialize the result exactly once before using it.
    """
    status = (
        F.when(F.col("delivered"), "delivered")
        .when(is_permanent_error(F.col("answer")), "removed")
        .otherwise("failed")
    )
    return sender(outbox, messages).withColumn("status", status).drop("delivered")


def send_replies(acknowledgements: DataFrame, sender: Sender) -> DataFrame:
    """Send replies to subscribe commands, using each command's ``update_id`` as the record offset."""
    outbox = acknowledgements.select(
        *CHAT_KEY,
        F.lit(REPLY_TOPIC).alias("topic"),
        F.lit(0).alias("partition_no"),
        F.col("update_id").alias("record_offset"),
        F.col("sent_at").alias("record_time"),
        # Each command starts its own subscription term, so a failed reply does not block others.
        F.col("update_id").alias("term"),
        F.lit("inline").alias("kind"),
        escape_html(F.col("reply")).alias("html"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("binary").alias("file_bytes"),
    )
    return send(outbox.drop(*CONTENT_COLUMNS), outbox, sender)


def drop_sends_after_removal(sends: DataFrame) -> DataFrame:
    """Keep each subscription's sends up to and including the first with status ``removed``."""
    position = F.struct(*RECORD_ORDER)
    first_removals = (
        sends.where(is_removed()).groupBy(*TERM_KEY).agg(F.min(position).alias("_end"))
    )
    valid_sends = join_aggregate(sends, first_removals, TERM_KEY).where(
        F.col("_end").isNull() | (position <= F.col("_end"))
    )
    return valid_sends.select(*sends.columns)


def relay(
    records: DataFrame,
    subscriber_table: KeyedTable,
    output: str,
    sender: Sender,
    sends_per_slice: int = 10_000_000,
) -> Table:
    """Send each new record to its bot's subscribers and unsubscribe chats with permanent errors.

    Returns a table with one result per attempted send. Records from earlier runs are not resent.
    Chats are processed in slices of about ``sends_per_slice`` sends. Each slice is committed before
    the next starts, so resuming an interrupted run repeats at most one slice.
    """
    spark = records.sparkSession
    stager = MessageStager(spark, output)
    results = Table(spark, f"{output}/results", RESULT_SCHEMA)
    stager.receive(records)
    for label, pending_commit in _get_pending_commits(stager, subscriber_table).items():
        messages = stager.messages.read_commit(pending_commit)
        subscribers = subscriber_table.read()
        num_slices = _get_previous_slice_count(results, label) or _compute_slice_count(
            messages, subscribers, sends_per_slice
        )
        slice_results = [create_empty_df(spark, RESULT_SCHEMA)]
        for slice_index in range(num_slices):
            slice_label = f"{label}-slice-{slice_index}-of-{num_slices}"
            commit = results.find(slice_label)
            if commit is None:
                chats = subscribers.where(
                    F.pmod(F.xxhash64(*CHAT_KEY), F.lit(num_slices)) == slice_index
                )
                commit = results.append(
                    _send_to_chats(messages, chats, sender), slice_label
                )
            slice_results.append(results.read_commit(commit))
        removals = reduce(DataFrame.union, slice_results).where(is_removed())
        subscriber_table.upsert(subscribers.limit(0), label, remove=removals)
    return results


def dry_run_relay(
    records: DataFrame,
    subscriber_table: Table,
    output: str,
    num_tasks: int | None = None,
) -> Table:
    """Build the requests that :func:`relay` would send and store them with status ``rehearsed``.

    Nothing is marked as relayed and the subscriber table is unchanged, so a real run still sends
    every message.
    """
    spark = records.sparkSession
    stager = MessageStager(spark, output)
    pending = map(
        stager.messages.read_commit,
        _get_pending_commits(stager, subscriber_table).values(),
    )
    messages = materialize(reduce(DataFrame.union, pending, stager.unknown(records)))
    results = _send_to_chats(
        messages, subscriber_table.read(), make_per_row_sender(dry_run, num_tasks)
    )
    dry_run_table = Table(spark, f"{output}/rehearsal", RESULT_SCHEMA)
    dry_run_table.replace(results.withColumn("status", F.lit("rehearsed")))
    return dry_run_table


def _get_pending_commits(
    stager: MessageStager, subscriber_table: Table
) -> dict[str, Commit]:
    """Return the staged commits that are not fully relayed, keyed by their completion label."""
    completed_labels = {commit.label for commit in subscriber_table.commits()}
    staged_commits = {
        f"relay-{commit.number}": commit
        for commit in stager.messages.commits()
        if commit.is_append
    }
    return {
        label: commit
        for label, commit in staged_commits.items()
        if label not in completed_labels
    }


def _get_previous_slice_count(results: Table, label: str) -> int | None:
    """Return the slice count of an interrupted run, if any.

    A retry must reuse it, because a different count would assign chats to different slices.
    """
    slice_labels = [
        commit.label
        for commit in results.commits()
        if commit.label.startswith(f"{label}-slice-")
    ]
    return int(slice_labels[0].rpartition("-")[2]) if slice_labels else None


def _compute_slice_count(
    messages: DataFrame, subscribers: DataFrame, sends_per_slice: int
) -> int:
    counts_per_bot = [df.groupBy("bot_id").count() for df in (messages, subscribers)]
    joined = counts_per_bot[0].join(counts_per_bot[1].toDF("bot_id", "chats"), "bot_id")
    total_sends = joined.agg(F.sum(F.col("count") * F.col("chats"))).first()[0]
    return math.ceil((total_sends or 0) / sends_per_slice)


def _send_to_chats(messages: DataFrame, chats: DataFrame, sender: Sender) -> DataFrame:
    outbox = fan_out_to_subscribers(messages.drop(*CONTENT_COLUMNS), chats).withColumn(
        "term", F.lit(0)
    )
    return send(outbox, messages, sender)


def queue_retries(
    failures: DataFrame,
    records: DataFrame,
    subscribers: DataFrame,
    commands: DataFrame,
    folder: str,
) -> Table:
    """Write an ordered retry queue of sends to active subscribers that failed with transient errors."""
    transient_failures = (
        failures.groupBy(*SEND_KEY)
        .agg(
            F.count_distinct("failed_at").alias("attempts"),
            F.max("failed_at").alias("last_failed_at"),
            F.count_if(is_permanent_error(F.col("error_text"))).alias("_removals"),
        )
        .where(F.col("_removals") == 0)
    )
    members = get_current_membership(
        build_membership_changelog(subscribers, commands, failures)
    )
    retryable = join_aggregate(
        transient_failures, members.where("active").select(*CHAT_KEY), CHAT_KEY, "inner"
    )
    decoded = decode(deduplicate_records(records.where(is_decodable())))
    retries = join_aggregate(
        retryable,
        decoded.select(*RECORD_KEY, "record_time", "text"),
        RECORD_KEY,
        "inner",
    )
    numbered = partition_ordered_groups(retries, CHAT_KEY, RECORD_ORDER).scan(
        retry_order=row_number()
    )
    schema = (
        f"{RECORD_ID_DDL}, chat_id bigint, attempts bigint, last_failed_at timestamp, "
        "retry_order int, text string"
    )
    queue = Table(failures.sparkSession, folder, schema)
    queue.replace(numbered.rows)
    return queue
