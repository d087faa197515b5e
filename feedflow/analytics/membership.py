"""Bot subscription history and membership metrics.

The stored subscribers are the initial state. A sign-up adds a chat and a permanent send failure
removes it; if both have the same timestamp, the removal takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.chat import is_permanent_error, is_signup
from feedflow.operators.ordered import (
    OrderedGroups,
    lead,
    partition_ordered_groups,
    lag,
    running_sum,
)
from feedflow.operators.pick import last_by
from feedflow.schemas import CHAT_KEY, RECORD_KEY, RECORD_ORDER
from feedflow.sources.topics import get_message_keys


def deduplicate_subscribers(subscribers: DataFrame) -> DataFrame:
    """Deduplicate subscribers on (bot_id, chat_id) to prevent duplicate sends."""
    return subscribers.select(*CHAT_KEY).distinct()


def signups(commands: DataFrame) -> DataFrame:
    """Return sign-up commands with a non-null ``chat_id``."""
    return commands.where(
        F.col("chat_id").isNotNull() & is_signup(F.col("message_text"))
    )


def filter_permanent_failures(failures: DataFrame) -> DataFrame:
    """Return the failures that indicate a chat is permanently unreachable."""
    return failures.where(is_permanent_error(F.col("error_text")))


def to_change_records(df: DataFrame, time_col: str | None, removed: bool) -> DataFrame:
    """Map rows to (bot_id, chat_id, changed_at, removed). No ``time_col`` means initial state."""
    changed_at = F.col(time_col) if time_col else F.lit(None).cast("timestamp")
    return df.select(
        *CHAT_KEY, changed_at.alias("changed_at"), F.lit(removed).alias("removed")
    )


def get_signups_and_removals(commands: DataFrame, failures: DataFrame) -> DataFrame:
    """Return sign-ups and removals as change records. Supports batch and streaming input."""
    added = to_change_records(signups(commands), "sent_at", False)
    return added.unionByName(
        to_change_records(filter_permanent_failures(failures), "failed_at", True)
    )


def build_membership_changelog(
    subscribers: DataFrame, commands: DataFrame, failures: DataFrame
) -> DataFrame:
    """Union the initial subscribers with all sign-ups and removals."""
    return to_change_records(subscribers, None, False).unionByName(
        get_signups_and_removals(commands, failures)
    )


def get_current_membership(changes: DataFrame) -> DataFrame:
    """Return the latest ``active`` status and change timestamp for each bot and chat."""
    latest = last_by(changes, CHAT_KEY, ["changed_at", "removed"])
    return latest.select(*CHAT_KEY, (~F.col("removed")).alias("active"), "changed_at")


def _compute_membership_deltas(changes: DataFrame) -> OrderedGroups:
    """Compute ``step`` per chat and change timestamp: 1 if joined, -1 if removed, otherwise 0."""
    states = changes.groupBy(*CHAT_KEY, "changed_at").agg(
        (~F.max("removed")).cast("int").alias("member"),
        (~F.min("removed")).alias("signed_up"),
    )
    ordered = partition_ordered_groups(states, CHAT_KEY, ["changed_at"]).scan(
        member_before=lag("member")
    )
    return ordered.with_column("step", F.col("member") - F.zeroifnull("member_before"))


def _get_nonzero_deltas(changes: DataFrame) -> OrderedGroups:
    return _compute_membership_deltas(changes).where(F.col("step") != 0)


def build_membership_periods(changes: DataFrame) -> DataFrame:
    """Return one row per continuous membership period. A null start or end means unbounded."""
    transitions = _get_nonzero_deltas(changes).scan(
        period_no=running_sum("member"), left_at=lead("changed_at")
    )
    return transitions.rows.where(F.col("step") == 1).select(
        *CHAT_KEY,
        F.col("period_no").cast("int"),
        F.col("changed_at").alias("joined_at"),
        "left_at",
    )


def compute_daily_growth(changes: DataFrame) -> DataFrame:
    """Count joined chats, lost chats and end-of-day members per bot for each day with a change."""
    daily = (
        _get_nonzero_deltas(changes)
        .rows.groupBy("bot_id", F.to_date("changed_at").alias("day"))
        .agg(
            F.count_if(F.col("step") == 1).alias("joined"),
            F.count_if(F.col("step") == -1).alias("lost"),
        )
    )
    # Initial subscribers have a null day, which sorts first. Each bot has only one row per day.
    cumulative_window = Window.partitionBy("bot_id").orderBy("day")
    members = F.sum(F.col("joined") - F.col("lost")).over(cumulative_window)
    return daily.withColumn("members", members).where(F.col("day").isNotNull())


def compute_audience_sizes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the chats subscribed to each message's bot as of the message's arrival time."""
    deltas = (
        _get_nonzero_deltas(changes)
        .rows.groupBy("bot_id", F.col("changed_at").alias("record_time"))
        .agg(F.sum("step").alias("step"))
    )
    # Deltas have a null topic and nulls sort first, so they apply to records at the same timestamp.
    timeline = get_message_keys(records).unionByName(deltas, allowMissingColumns=True)
    running_totals = partition_ordered_groups(timeline, ["bot_id"], RECORD_ORDER).scan(
        audience=running_sum("step")
    )
    return running_totals.rows.where(F.col("step").isNull()).select(
        *RECORD_KEY, "audience"
    )


def compute_cohort_retention(changes: DataFrame, num_days: int = 14) -> DataFrame:
    """Compute daily retention over ``num_days`` days, with cohorts based on first sign-up date.

    Initial subscribers are excluded from all cohorts. Chats that resubscribe count as retained.
    """
    deltas = _compute_membership_deltas(changes).rows.withColumn(
        "day", F.to_date("changed_at")
    )
    cohorts = (
        deltas.groupBy(*CHAT_KEY)
        .agg(
            F.min(F.when(F.col("signed_up"), F.col("day"))).alias("cohort_day"),
            F.max(F.col("day").isNull()).alias("was_stored"),
        )
        .where(~F.col("was_stored") & F.col("cohort_day").isNotNull())
    )
    daily_deltas = deltas.groupBy(*CHAT_KEY, "day").agg(F.sum("step").alias("step"))
    age = F.datediff("day", "cohort_day")
    net_changes = (
        daily_deltas.join(cohorts, list(CHAT_KEY))
        .where(age.between(0, num_days - 1))
        .groupBy("cohort_day", age.alias("changed_at_age"))
        .agg(F.sum("step").alias("step"), F.count_if(age == 0).alias("founders"))
    )
    last_day = deltas.agg(F.max("day")).scalar()
    remaining_ages = F.explode(F.sequence("changed_at_age", F.lit(num_days - 1)))
    return (
        net_changes.withColumn("age_days", remaining_ages)
        .where(F.date_add("cohort_day", "age_days") <= last_day)
        .groupBy("cohort_day", "age_days")
        .agg(F.sum("founders").alias("cohort_size"), F.sum("step").alias("retained"))
        .withColumn("share", F.col("retained") / F.col("cohort_size"))
    )
