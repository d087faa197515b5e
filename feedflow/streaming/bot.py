"""End-to-end streaming bot that relays topic messages while tracking sign-ups and removals.

A sign-up makes a chat a member regardless of its history, starting a subscription period (``term``)
that lasts until the chat's next sign-up. Within a period, messages are sent in order until one
fails permanently. Periods are independent, so they can all be processed in parallel.

Each micro-batch recomputes every affected bot from that bot's earliest row in the batch. For
in-order input, this covers only the new rows. Late data causes everything after it to be
recomputed: sends that already have a response keep it and are not repeated, and those that now fall
after a removal are marked ``withdrawn``. The result is therefore independent of arrival order.

No history before the recompute scope is read. Current members come from keyed state (see
``roster``), and each change in scope records the chat's prior membership so it can be rolled back.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedflow.analytics.membership import signups
from feedflow.jobs import subscribers
from feedflow.jobs.relay import (
    RESULT_SCHEMA,
    MessageStager,
    is_removed,
    send,
    send_replies,
    drop_sends_after_removal,
)
from feedflow.operators.joins import join_range
from feedflow.operators.ordered import lead, partition_ordered_groups
from feedflow.operators.pick import first_by
from feedflow.schemas import CHAT_KEY, RECORD_ID_DDL, RECORD_ORDER, SEND_KEY
from feedflow.sinks.chat import CONTENT_COLUMNS, TERM_KEY, Sender
from feedflow.sources.appends import stream_appends
from feedflow.storage.files import count_input_files, create_empty_df
from feedflow.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from feedflow.storage.tables import KeyedTable, Table
from feedflow.streaming.roster import look_up_members
from feedflow.streaming.runner import for_each_batch

_MEMBERS_PER_SHARD = 100_000
_MIN_SHARDS = 4
_CHAT_KEY_COLUMNS = list(CHAT_KEY)


class Bot:
    """The streaming job and tables for one or more bots, keyed by ``bot_id``.

    Members are initialized from ``store`` on the first run, after which the bot maintains it.
    If a ``files`` folder is given, each bot's ``subscribers.json`` is loaded on every start and
    overwritten by every batch that changes its membership.

    Each bot's members are split across ``shards``. The shard count is fixed on the first run and
    by default targets 100,000 members per shard for the largest bot. A shard can hold a hundred
    times that many.
    """

    def __init__(
        self,
        store: KeyedTable,
        output: str,
        sender: Sender,
        files: str | None = None,
        shards: int | None = None,
    ):
        spark = store.spark
        self.store = store
        self.output = output
        self.sender = sender
        self.files, self.shards = files, shards
        self.signups = subscribers.acknowledgement_table(
            spark, f"{output}/acknowledgements"
        )
        self.replies = Table(spark, f"{output}/replies", RESULT_SCHEMA)
        self.mailroom = MessageStager(spark, output)
        # Including record_time in the key lets time filters skip files before versions are merged.
        key = [*SEND_KEY, "record_time"]
        sends_schema = f"{RESULT_SCHEMA}, term bigint, withdrawn boolean"
        self.sends = KeyedTable(spark, f"{output}/sends", sends_schema, key)
        changes_schema = f"{RECORD_ID_DDL}, chat_id bigint, record_time timestamp, was_member boolean"
        self.changes = KeyedTable(spark, f"{output}/changes", changes_schema, key)
        # Final membership of each chat a batch changed. The next batch applies it to keyed state.
        outcomes_schema = "bot_id bigint, chat_id bigint, active boolean"
        self.outcomes = Table(spark, f"{output}/outcomes", outcomes_schema)

    def start(
        self,
        records_df: DataFrame,
        commands_df: DataFrame | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start processing topic records and commands. With no interval, run until both are idle."""
        with scratch_scope(self.store.spark):
            num_shards = self._load_members()
        progress_path = f"{self.output}/_checkpoint/outcomes.json"
        # No effective batch size limit: each batch must see all earlier outcomes.
        outcomes_df = stream_appends([self.outcomes], progress_path, batch_rows=2**62)
        signups_df = None if commands_df is None else signups(commands_df)
        streams = {"record": records_df, "signup": signups_df}
        streams["member"] = look_up_members(
            outcomes_df, records_df, signups_df, num_shards
        )
        tagged_dfs = [
            df.withColumn("part", F.lit(name)) for name, df in streams.items() if df
        ]
        stream_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )
        return for_each_batch(
            stream_df, self._step, self.output, interval, until_idle=True
        )

    def results(self) -> DataFrame:
        """Return one row per send with its ``status``, excluding withdrawn sends."""
        return self.sends.read().where(~F.col("withdrawn")).drop("term", "withdrawn")

    def report(self) -> DataFrame:
        """Return send counts and membership status for every current or former member chat."""
        statuses_df = (
            self.results()
            .select(*CHAT_KEY, "status")
            .unionByName(
                self.outcomes.read().select(*CHAT_KEY), allowMissingColumns=True
            )
            .unionByName(self.store.read().withColumn("status", F.lit("member")))
        )
        status = F.col("status")
        return statuses_df.groupBy(*CHAT_KEY).agg(
            F.count_if(status == "delivered").alias("delivered"),
            F.count_if(status.isin("failed", "removed")).alias("failed"),
            F.count_if(is_removed()).alias("removals"),
            (F.count_if(status == "member") > 0).alias("active"),
        )

    def _load_members(self) -> int:
        """Seed state from the store, apply subscriber file changes and return the shard count."""
        if not self.outcomes.commits():
            initial_members_df = self.store.read().withColumn("active", F.lit(True))
            max_members = (
                initial_members_df.groupBy("bot_id")
                .count()
                .agg(F.max("count"))
                .first()[0]
                or 0
            )
            num_shards = self.shards or max(
                _MIN_SHARDS, math.ceil(max_members / _MEMBERS_PER_SHARD)
            )
            self.outcomes.append(initial_members_df, f"shards-{num_shards}")
        if self.files:
            diff_df = subscribers.reconcile_files(self.store.read(), self.files)
            if not diff_df.isEmpty():
                self._record(diff_df)
        return int(self.outcomes.commits()[0].label.removeprefix("shards-"))

    def _record(self, states_df: DataFrame, label: str = "") -> None:
        self.outcomes.append(states_df, label)
        self.store.upsert(
            states_df.where("active"), label, remove=states_df.where("NOT active")
        )

    def _step(self, batch_df: DataFrame, label: str) -> None:
        # State is updated only when the batch is evaluated, so materialize it even on a replay.
        part = F.col("part")
        input_df, counts = materialize_with_metrics(
            batch_df,
            records=F.count_if(part == "record"),
            signups=F.count_if(part == "signup"),
        )
        if not any(counts.values()) or self.changes.find(label):
            return
        messages_df = create_empty_df(
            batch_df.sparkSession, self.mailroom.messages.schema
        )
        signups_df = create_empty_df(batch_df.sparkSession, self.signups.schema)
        if counts["records"]:
            messages_df = self.mailroom.receive(input_df.where(part == "record"), label)
        if counts["signups"]:
            signups_df = subscribers.acknowledge(input_df, self.signups, label=label)
            if not self.replies.find(label):
                self.replies.append(send_replies(signups_df, self.sender), label)
        signups_df = signups_df.select(*CHAT_KEY, *_signup_sort_key(F.col("sent_at")))
        if scope := _RecomputeScope.of(messages_df, signups_df):
            self._serve(
                scope, input_df.where(part == "member").select(*CHAT_KEY), label
            )

    def _serve(self, scope: _RecomputeScope, members_df: DataFrame, label: str) -> None:
        changelog_df = self.changes.read()
        rolled_back_df = (
            materialize(scope.of_chats(changelog_df))
            if count_input_files(changelog_df)
            else changelog_df
        )
        periods_df = materialize(
            _build_subscription_periods(scope, members_df, rolled_back_df)
        )
        sends_commit = self.sends.find(label) or self.sends.upsert(
            self._replay(scope, periods_df), label
        )
        removals_df = self.sends.read_commit(sends_commit).where(
            is_removed() & ~F.col("withdrawn")
        )
        period_status_df = periods_df.join(
            removals_df.select(*TERM_KEY, *RECORD_ORDER), list(TERM_KEY), "left"
        )
        period_status_df = materialize(
            period_status_df.withColumn("active", F.col("topic").isNull())
        )

        states_df = period_status_df.where(
            "ends_at IS NULL AND (signed_up OR NOT active)"
        )
        if states_df.isEmpty():
            return
        if self.files:
            subscribers.update_files(
                states_df.withColumn("signed_up", F.lit(True)), self.files
            )
        self._record(states_df, label)
        changes_df = _get_membership_changes(period_status_df)
        stale_changes_df = rolled_back_df.join(
            changes_df, self.changes.key, "left_anti"
        )
        self.changes.upsert(changes_df, label, remove=stale_changes_df)

    def _replay(self, scope: _RecomputeScope, periods_df: DataFrame) -> DataFrame:
        """Send pending messages and return all new and updated sends in ``scope``."""
        messages_df = scope.of_bots(self.mailroom.messages.read())
        ranges_df = periods_df.select(*TERM_KEY, "starts_at", "ends_at")
        outbox_df = join_range(
            messages_df.drop(*CONTENT_COLUMNS),
            ranges_df,
            ["bot_id"],
            RECORD_ORDER,
            "starts_at",
            "ends_at",
        ).drop("starts_at", "ends_at")

        prior_sends_df = scope.of_chats(self.sends.read()).drop("withdrawn")
        if prior_sends_df.isEmpty():
            return send(outbox_df, messages_df, self.sender).withColumn(
                "withdrawn", F.lit(False)
            )

        prior_results_df = prior_sends_df.select(*SEND_KEY, "status", "answer")
        eligible_df = drop_sends_after_removal(
            materialize(outbox_df.join(prior_results_df, list(SEND_KEY), "left"))
        )
        has_result = F.col("status").isNotNull()
        new_results_df = send(
            eligible_df.where(~has_result).drop("status", "answer"),
            messages_df,
            self.sender,
        )
        valid_df = materialize(
            drop_sends_after_removal(
                materialize(new_results_df).unionByName(eligible_df.where(has_result))
            )
        )
        withdrawn_df = prior_sends_df.join(valid_df, list(SEND_KEY), "left_anti")
        return valid_df.withColumn("withdrawn", F.lit(False)).unionByName(
            withdrawn_df.withColumn("withdrawn", F.lit(True))
        )


def _signup_sort_key(timestamp: Column) -> list[Column]:
    """Build a sort key that orders a sign-up before all records with the same timestamp."""
    sort_values = (timestamp, F.lit(""), F.lit(-1), F.lit(-1).cast("bigint"))
    return [value.alias(name) for name, value in zip(RECORD_ORDER, sort_values)]


@dataclass(frozen=True)
class _RecomputeScope:
    """The rows a batch must recompute: those of each bot's affected chats, from ``since`` onward.

    If a bot has new messages, all of its chats are affected; otherwise, only those signing up.
    """

    rewinds: DataFrame
    earliest: Column
    joining: DataFrame

    @classmethod
    def of(
        cls, messages_df: DataFrame, signups_df: DataFrame
    ) -> _RecomputeScope | None:
        events_df = signups_df.unionByName(
            messages_df.select("bot_id", *RECORD_ORDER), True
        )
        per_bot_df = events_df.groupBy("bot_id").agg(
            F.min(F.struct(*RECORD_ORDER)).alias("since"),
            F.bool_or(F.col("chat_id").isNull()).alias("has_messages"),
        )
        start_positions_df, metrics = materialize_with_metrics(
            per_bot_df, earliest=F.min(F.unix_micros("since.record_time"))
        )
        if metrics["earliest"] is None:
            return None
        return cls(
            start_positions_df,
            F.timestamp_micros(F.lit(metrics["earliest"])),
            signups_df,
        )

    def of_bots(self, df: DataFrame) -> DataFrame:
        return self._since(df).select(*df.columns)

    def of_chats(self, df: DataFrame) -> DataFrame:
        return self.affected(self._since(df)).select(*df.columns)

    def affected(self, scoped_df: DataFrame) -> DataFrame:
        signup_chats_df = self.joining.select(
            *CHAT_KEY, F.lit(True).alias("is_joining")
        ).distinct()
        return scoped_df.join(signup_chats_df, _CHAT_KEY_COLUMNS, "left").where(
            "has_messages OR is_joining"
        )

    def _since(self, df: DataFrame) -> DataFrame:
        # A literal lower bound is pushed down, so Parquet statistics can skip older files.
        recent_df = df.where(F.col("record_time") >= self.earliest).join(
            self.rewinds, "bot_id"
        )
        return recent_df.where(F.struct(*RECORD_ORDER) >= F.col("since"))


def _build_subscription_periods(
    scope: _RecomputeScope, members_df: DataFrame, rolled_back_df: DataFrame
) -> DataFrame:
    """Build the subscription periods in ``scope``.

    Chats that are already members when the scope begins get a period starting just before it.
    """
    restored_df = (
        first_by(rolled_back_df, CHAT_KEY, RECORD_ORDER)
        .where("was_member")
        .select(*CHAT_KEY)
    )
    members_df = members_df.join(rolled_back_df, _CHAT_KEY_COLUMNS, "left_anti").union(
        restored_df
    )
    before_scope_start = F.col("since.record_time") - F.expr("INTERVAL 1 MICROSECOND")
    member_starts_df = scope.affected(members_df.join(scope.rewinds, "bot_id")).select(
        *CHAT_KEY,
        before_scope_start.alias("starts_at"),
        F.lit(False).alias("signed_up"),
    )
    signups_df = scope.joining.unionByName(
        rolled_back_df.where("topic = ''").drop("was_member")
    )
    starts_df = member_starts_df.union(
        signups_df.select(*CHAT_KEY, "record_time", F.lit(True)).distinct()
    )
    periods_df = (
        partition_ordered_groups(starts_df, CHAT_KEY, ["starts_at"])
        .scan(ends_at=lead("starts_at"))
        .rows
    )
    return periods_df.withColumn("term", F.unix_micros("starts_at"))


def _get_membership_changes(period_status_df: DataFrame) -> DataFrame:
    """Return the sign-ups and removals that bound the periods, each with a ``was_member`` flag."""
    signups_df = period_status_df.where("signed_up").select(
        *CHAT_KEY,
        *_signup_sort_key(F.col("starts_at")),
        F.lit(False).alias("was_member"),
    )
    renewals_df = period_status_df.where("active AND ends_at IS NOT NULL").select(
        *CHAT_KEY, *_signup_sort_key(F.col("ends_at")), F.lit(True)
    )
    removals_df = period_status_df.where("NOT active").select(
        *CHAT_KEY, *RECORD_ORDER, F.lit(True)
    )
    grouped_changes = (
        signups_df.union(renewals_df)
        .union(removals_df)
        .groupBy(*CHAT_KEY, *RECORD_ORDER)
    )
    return grouped_changes.agg(F.max("was_member").alias("was_member"))
