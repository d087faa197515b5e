"""Subscriber store that tracks which chats follow each bot. All updates are atomic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.analytics.membership import (
    to_change_records,
    filter_permanent_failures,
    signups,
    deduplicate_subscribers,
    get_signups_and_removals,
)
from feedflow.operators.ordered import partition_ordered_groups, row_number
from feedflow.operators.pick import last_by
from feedflow.schemas import CHAT_KEY, TABLES
from feedflow.sources.subscriber_files import read_subscriber_files, with_chat_ids
from feedflow.storage.scratch import materialize
from feedflow.storage.shared_files import read_named_files, write_named_files
from feedflow.storage.tables import KeyedTable, Table

ACKNOWLEDGEMENT = "You are subscribed."
FILE_NAME = "subscribers.json"

_CHATS_PER_PART = 100_000


def subscriber_store(
    spark: SparkSession, folder: str, initial: DataFrame | None = None
) -> KeyedTable:
    """Open the store in ``folder``, seeding it with ``initial`` if it has no commits."""
    store = KeyedTable(spark, folder, TABLES["subscribers"], CHAT_KEY)
    if initial is not None and not store.commits():
        store.replace(deduplicate_subscribers(initial))
    return store


def acknowledgement_table(spark: SparkSession, folder: str) -> Table:
    """Open the table of acknowledgements to send, with one row per sign-up."""
    schema = "bot_id bigint, update_id bigint, chat_id bigint, sent_at timestamp, reply string"
    return Table(spark, folder, schema)


def acknowledge(
    commands: DataFrame, table: Table, reply: str = ACKNOWLEDGEMENT, label: str = ""
) -> DataFrame:
    """Append and return a reply for each unacknowledged sign-up, even from existing subscribers."""
    requests = (
        signups(commands).select("bot_id", "update_id", "chat_id", "sent_at").distinct()
    )
    replies = requests.withColumn("reply", F.lit(reply))
    return table.append_unseen(replies, ["bot_id", "update_id"], "sent_at", label)


def register(store: Table, commands: DataFrame, acknowledgements: Table) -> DataFrame:
    """Acknowledge sign-ups, merge their chats into the store and return the updated subscribers."""
    acknowledge(commands, acknowledgements)
    signup_stats = (
        signups(commands)
        .groupBy(*CHAT_KEY)
        .agg(
            F.count_distinct("update_id").alias("acknowledgements"),
            F.min("sent_at").alias("first_signup_at"),
        )
    )
    existing = store.read().withColumn("is_new", F.lit(False))
    merged = existing.join(signup_stats, list(CHAT_KEY), "full")
    merged = materialize(merged.fillna({"is_new": True, "acknowledgements": 0}))
    store.replace(merged)
    return merged


def prune(store: Table, failures: DataFrame) -> DataFrame:
    """Remove chats with permanent send failures and return every chat with a ``kept`` flag."""
    removals = (
        filter_permanent_failures(failures)
        .groupBy(*CHAT_KEY)
        .agg(F.min("failed_at").alias("removed_at"))
    )
    flagged = store.read().join(removals, list(CHAT_KEY), "left")
    flagged = materialize(
        flagged.select(
            *CHAT_KEY, F.col("removed_at").isNull().alias("kept"), "removed_at"
        )
    )
    store.replace(flagged.where("kept"))
    return flagged


def parse_saved_subscribers(saved_files: DataFrame) -> DataFrame:
    """Parse each bot's latest saved file into (bot_id, chat_id, file_id) rows.

    Parsing stops at the first invalid id. A malformed file yields no rows, with no fallback to
    older files.
    """
    latest_files = with_chat_ids(
        last_by(saved_files, ["bot_id"], ["saved_at", "file_id"])
    )
    return latest_files.select("bot_id", _explode_importable_ids(), "file_id")


def _explode_importable_ids() -> Column:
    return F.explode(
        F.array_distinct(F.slice("chat_ids", 1, F.col("importable")))
    ).alias("chat_id")


def preview_restore(saved_files: DataFrame, membership: DataFrame) -> DataFrame:
    """Return the chats whose current ``membership`` would change if the files were imported.

    ``effect`` is ``lost`` for an active subscriber missing from the file, ``revived`` for a
    permanently removed chat, and ``stranger`` for a chat the bot has no record of.
    """
    restored = parse_saved_subscribers(saved_files).select(
        *CHAT_KEY, F.lit(True).alias("is_saved")
    )
    current = membership.join(
        saved_files.select("bot_id").distinct(), "bot_id", "left_semi"
    )
    is_saved = F.col("is_saved").isNotNull()
    active = F.col("active")
    effect = (
        F.when(active & ~is_saved, "lost")
        .when(is_saved & ~active, "revived")
        .when(active.isNull(), "stranger")
    )
    joined = current.join(restored, list(CHAT_KEY), "full")
    return joined.select(*CHAT_KEY, effect.alias("effect"), "changed_at").dropna(
        subset="effect"
    )


def import_files(store: Table, saved_files: DataFrame) -> DataFrame:
    """Overwrite each bot's subscribers from its latest saved file and return the imported rows.

    Bots without a file keep their subscribers.
    """
    imported = materialize(parse_saved_subscribers(saved_files))
    unaffected = store.read().join(
        saved_files.select("bot_id").distinct(), "bot_id", "left_anti"
    )
    store.replace(unaffected.unionByName(imported.select(*CHAT_KEY)))
    return imported


def find_import_losses(saved_files: DataFrame) -> DataFrame:
    """Report what an import would skip per file: a missing list, invalid ids and ids after them."""
    parsed = with_chat_ids(saved_files)
    importable = F.col("importable")
    skipped_ids = F.slice(
        "chat_ids", importable + 1, F.array_size("chat_ids") - importable
    )
    losses = parsed.where(
        importable.isNull() | (importable < F.array_size("chat_ids"))
    ).select(
        "file_id",
        "bot_id",
        "importable",
        F.posexplode_outer(skipped_ids).alias("offset", "chat_id"),
    )
    reason = (
        F.when(importable.isNull(), "no_list")
        .when(F.col("chat_id").isNull(), "bad_id")
        .otherwise("after_bad_id")
    )
    position = F.coalesce(importable + F.col("offset"), F.lit(-1))
    return losses.select(
        "file_id",
        position.alias("position"),
        "bot_id",
        reason.alias("reason"),
        "chat_id",
    )


def export_table(spark: SparkSession, folder: str) -> Table:
    """Open the versioned export table. Large files are split so no task holds an entire file."""
    return Table(
        spark, folder, "bot_id bigint, part_no bigint, chats bigint, lines string"
    )


def export(subscribers: DataFrame, table: Table) -> None:
    """Atomically commit a new export version with each bot's chat ids in ascending order."""
    table.replace(_build_export_parts(deduplicate_subscribers(subscribers)))


def _build_export_parts(subscribers: DataFrame) -> DataFrame:
    chats = partition_ordered_groups(subscribers, ["bot_id"], ["chat_id"])
    numbered = chats.scan(line_no=row_number()).rows
    part_no = F.floor((F.col("line_no") - 1) / _CHATS_PER_PART).alias("part_no")
    sorted_ids = F.sort_array(F.collect_list("chat_id")).cast("array<string>")
    return numbered.groupBy("bot_id", part_no).agg(
        F.count("*").alias("chats"), F.array_join(sorted_ids, ",\n  ").alias("lines")
    )


def read_exported_files(table: Table) -> DataFrame:
    """Read the latest committed export, rendering each bot's chat ids as an indented JSON array."""
    parts = F.sort_array(F.collect_list(F.struct("part_no", "lines")))["lines"]
    file_text = F.concat(F.lit("[\n  "), F.array_join(parts, ",\n  "), F.lit("\n]"))
    return (
        table.read()
        .groupBy("bot_id")
        .agg(F.sum("chats").alias("subscriber_count"), file_text.alias("file_text"))
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The file that each bot has at its fixed place, ``<folder>/<bot id>/subscribers.json``."""
    return read_subscriber_files(spark, f"{folder}/*/{FILE_NAME}")


def write_files(table: Table, folder: str) -> None:
    """Write the latest export to each bot's canonical path. A bot with no chats left gets ``[]``.

    Each file is replaced atomically, so an interrupted write leaves the old file readable.
    """
    bots = materialize(read_files(table.spark, folder).select("bot_id"))
    _write_files(table.read(), bots, folder)


def restore_files(saved_files: DataFrame, folder: str) -> DataFrame:
    """Copy each bot's latest backup verbatim to its canonical path. Return (bot_id, saved_at)."""
    latest_files = materialize(
        last_by(saved_files, ["bot_id"], ["saved_at", "file_id"])
    )
    contents = latest_files.select(
        _file_name(), F.lit(0).alias("part_no"), F.col("file_text").alias("text")
    )
    write_named_files(contents, folder)
    return latest_files.select("bot_id", "saved_at")


def recover_files(
    folder: str,
    commands: DataFrame,
    failures: DataFrame,
    saved_at: DataFrame | None = None,
) -> DataFrame:
    """Replay the sign-ups and removals since each bot's file was saved, then rewrite the file.

    A malformed or missing file is treated as empty. Save times default to file modification times
    unless (bot_id, saved_at) rows are provided. Returns each bot's ``subscriber_count`` and the
    number of chats ``added`` and ``dropped``. Rerunning leaves the files unchanged.
    """
    saved_files = read_files(commands.sparkSession, folder)
    save_times = materialize(
        saved_files.select("bot_id", "saved_at") if saved_at is None else saved_at
    )
    events = get_signups_and_removals(commands, failures).join(
        save_times, "bot_id", "left"
    )
    new_events = events.where(
        F.col("saved_at").isNull() | (F.col("changed_at") >= F.col("saved_at"))
    )
    changes = to_change_records(
        parse_saved_subscribers(saved_files), None, False
    ).union(new_events.drop("saved_at"))
    chats = materialize(
        changes.groupBy(*CHAT_KEY).agg(
            F.max(F.col("changed_at").isNull()).alias("before"),
            (~F.max(F.struct("changed_at", "removed"))["removed"]).alias("after"),
        )
    )
    was_active = F.col("before")
    is_active = F.col("after")
    per_bot = chats.unionByName(
        save_times.select("bot_id"), allowMissingColumns=True
    ).groupBy("bot_id")
    summary = per_bot.agg(
        F.count_if(is_active).alias("subscriber_count"),
        F.count_if(is_active & ~was_active).alias("added"),
        F.count_if(was_active & ~is_active).alias("dropped"),
    )
    _write_files(
        _build_export_parts(chats.where(is_active).select(*CHAT_KEY)),
        summary.select("bot_id"),
        folder,
    )
    return summary


def create_missing_files(subscribers: DataFrame, folder: str) -> None:
    """Write a subscriber file for each bot in ``subscribers`` that does not have one."""
    bots_with_files = materialize(
        read_files(subscribers.sparkSession, folder).select("bot_id")
    )
    unsaved_subscribers = deduplicate_subscribers(subscribers).join(
        bots_with_files, "bot_id", "left_anti"
    )
    _write_files(
        _build_export_parts(unsaved_subscribers), bots_with_files.limit(0), folder
    )


def reconcile_files(stored: DataFrame, folder: str) -> DataFrame:
    """Create missing files; return (bot_id, chat_id, active) where files differ from ``stored``."""
    create_missing_files(stored, folder)
    file_subscribers = parse_saved_subscribers(read_files(stored.sparkSession, folder))
    joined = file_subscribers.join(
        stored.withColumn("is_stored", F.lit(True)), list(CHAT_KEY), "full"
    )
    differences = joined.where("file_id IS NULL OR is_stored IS NULL")
    return materialize(
        differences.select(*CHAT_KEY, F.col("is_stored").isNull().alias("active"))
    )


def update_files(states: DataFrame, folder: str) -> None:
    """Incrementally update the files from one (bot_id, chat_id, active, signed_up) row per chat.

    Reads only these bots' files and atomically replaces each one whose subscribers changed. A bot
    without a file gets one if any of its chats signed up. The update is idempotent.
    """
    bots = states.groupBy("bot_id").agg(F.bool_or("signed_up").alias("signed_up"))
    saved_files = materialize(read_named_files(bots.select("*", _file_name()), folder))
    parsed = with_chat_ids(
        saved_files.select("bot_id", F.col("text").alias("file_text"))
    )
    existing = parsed.select(
        "bot_id", _explode_importable_ids(), F.lit(True).alias("was_active")
    )
    chats = existing.join(states.select(*CHAT_KEY, "active"), list(CHAT_KEY), "full")
    chats = materialize(chats.fillna({"was_active": False, "active": True}))
    new_bots = saved_files.where("text IS NULL AND signed_up").select("bot_id")
    changed_bots = (
        chats.where("active != was_active").select("bot_id").union(new_bots).distinct()
    )
    subscribers = (
        chats.where("active")
        .join(changed_bots, "bot_id", "left_semi")
        .select(*CHAT_KEY)
    )
    _write_files(_build_export_parts(subscribers), changed_bots, folder)


def _file_name() -> Column:
    return F.concat_ws("/", "bot_id", F.lit(FILE_NAME)).alias("name")


def _write_files(parts: DataFrame, bots: DataFrame, folder: str) -> None:
    """Write a subscriber file for every bot in ``parts`` or ``bots``."""
    prefix = F.when(F.col("part_no") == 0, "[\n  ").otherwise(",\n  ")
    bodies = parts.select("bot_id", "part_no", F.concat(prefix, "lines").alias("text"))
    bot_parts = bodies.select("bot_id", "part_no").unionByName(
        bots, allowMissingColumns=True
    )
    last_part_no = F.max("part_no")
    footers = bot_parts.groupBy("bot_id").agg(
        (last_part_no + 1).alias("part_no"),
        F.when(last_part_no.isNull(), "[]").otherwise("\n]").alias("text"),
    )
    write_named_files(
        bodies.union(footers).select(_file_name(), "part_no", "text"), folder
    )
