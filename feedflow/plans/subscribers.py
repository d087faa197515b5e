"""Queries for bot subscriber state and membership changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.analytics import membership
from feedflow.jobs import subscribers as jobs
from feedflow.models.churn import predict_churn_risk
from feedflow.plans.stores import create_subscriber_store
from feedflow.sources.tables import read_table, read_tables, stream_table
from feedflow.storage.scratch import new_scratch_path
from feedflow.streaming import delivery as streams

_MEMBERSHIP_TABLES = ("subscribers", "bot_commands", "send_failures")


def _load_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return membership.build_membership_changelog(
        *read_tables(spark, data_dir, *_MEMBERSHIP_TABLES)
    )


def register_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each bot's new sign-ups to the subscriber store and acknowledge every sign-up."""
    commands = read_table(spark, data_dir, "bot_commands")
    acknowledgements = jobs.acknowledgement_table(
        spark, new_scratch_path(spark, "acknowledgements")
    )
    return jobs.register(
        create_subscriber_store(spark, data_dir), commands, acknowledgements
    )


def acknowledge_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an acknowledgement for each sign-up, even if the chat was already subscribed."""
    commands = read_table(spark, data_dir, "bot_commands")
    table = jobs.acknowledgement_table(
        spark, new_scratch_path(spark, "acknowledgements")
    )
    return jobs.acknowledge(commands, table)


def prune_unreachable_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chats with permanent send failures from each bot's stored subscribers."""
    return jobs.prune(
        create_subscriber_store(spark, data_dir),
        read_table(spark, data_dir, "send_failures"),
    )


def import_subscriber_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each bot's subscribers from its latest saved file, as on a restart."""
    saved_files = read_table(spark, data_dir, "subscriber_files")
    return jobs.import_files(
        jobs.subscriber_store(spark, new_scratch_path(spark, "subscribers")),
        saved_files,
    )


def subscriber_import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the entries an import would drop from each file, so their IDs can be recovered."""
    return jobs.find_import_losses(read_table(spark, data_dir, "subscriber_files"))


def subscriber_restore_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscribers that restoring the latest files would drop, reactivate or wrongly add."""
    current_membership = membership.get_current_membership(
        _load_membership_changes(spark, data_dir)
    )
    return jobs.preview_restore(
        read_table(spark, data_dir, "subscriber_files"), current_membership
    )


def recover_subscriber_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each bot's latest file, replay the logs to update it and read it back."""
    files_dir = new_scratch_path(spark, "files")
    saved_at = jobs.restore_files(
        read_table(spark, data_dir, "subscriber_files"), files_dir
    )
    logs = read_tables(spark, data_dir, "bot_commands", "send_failures")
    summary = jobs.recover_files(files_dir, *logs, saved_at)
    return summary.join(
        jobs.read_files(spark, files_dir).select("bot_id", "file_text"), "bot_id"
    )


def export_subscriber_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each bot's subscribers as a sorted JSON array and read that version back."""
    subscribers = read_table(spark, data_dir, "subscribers")
    table = jobs.export_table(spark, new_scratch_path(spark, "exports"))
    jobs.export(subscribers, table)
    return jobs.read_exported_files(table)


def subscriber_membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription periods for each bot and chat."""
    return membership.build_membership_periods(
        _load_membership_changes(spark, data_dir)
    )


def subscriber_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gained, churned and total subscribers per bot and day."""
    return membership.compute_daily_growth(_load_membership_changes(spark, data_dir))


def subscriber_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each daily sign-up cohort on each subsequent day."""
    return membership.compute_cohort_retention(
        _load_membership_changes(spark, data_dir)
    )


def message_audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chats that were subscribed when each message arrived."""
    records = read_table(spark, data_dir, "topic_records")
    return membership.compute_audience_sizes(
        records, _load_membership_changes(spark, data_dir)
    )


def predict_subscriber_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out subscriber's risk of churning (becoming unreachable) within a week."""
    return predict_churn_risk(*read_tables(spark, data_dir, *_MEMBERSHIP_TABLES))


def stream_subscriber_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership state after processing the sign-up and send failure streams."""
    output_dir = new_scratch_path(spark, "membership")
    subscribers = read_table(spark, data_dir, "subscribers")
    commands = stream_table(spark, data_dir, "bot_commands")
    failures = stream_table(spark, data_dir, "send_failures")
    streams.track_membership(
        subscribers, commands, failures, output_dir
    ).awaitTermination()
    return streams.membership_table(spark, output_dir).read()


def stream_save_subscriber_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed membership changes to each bot's subscriber file and read the files back."""
    output_dir = new_scratch_path(spark, "saving")
    files_dir = f"{output_dir}/files"
    jobs.create_missing_files(read_table(spark, data_dir, "subscribers"), files_dir)
    commands = stream_table(spark, data_dir, "bot_commands")
    failures = stream_table(spark, data_dir, "send_failures")
    streams.save_subscriber_files(
        commands, failures, files_dir, output_dir
    ).awaitTermination()
    subscriber_count = (
        F.json_array_length("file_text").cast("bigint").alias("subscriber_count")
    )
    return jobs.read_files(spark, files_dir).select(
        "bot_id", subscriber_count, "file_text"
    )
