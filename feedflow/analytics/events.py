"""Calendar event analytics: change history, data quality, upcoming events and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.chat import INLINE_LIMIT, escape_html, message_kind
from feedflow.functions.summaries import format_coin_label
from feedflow.functions.text import clean_symbols, first_symbol
from feedflow.functions.times import read_instant
from feedflow.operators.ordered import lead, partition_ordered_groups, lag, row_number
from feedflow.operators.packing import pack_in_order
from feedflow.operators.pick import first_by, last_by, top_per_group
from feedflow.sources.sightings import extract_event_sightings, latest_events


def explode_events(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot into one row per event, with its date, English title and first coin."""
    events = extract_event_sightings(
        snapshots, "event_id", "date_event", "title_en", "coins"
    )
    flattened = events.select(
        "snapshot_id",
        "processed_time",
        "position",
        "event_id",
        "date_event",
        read_instant(F.col("date_event")).alias("event_time"),
        "title_en",
        first_symbol(F.col("coins")).alias("symbol"),
    )
    return flattened.distinct()


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each event's date, title and first coin."""
    events = extract_event_sightings(
        snapshots, "event_id", "date_event", "title_en", "coins"
    )
    state = F.struct(
        "date_event", "title_en", first_symbol(F.col("coins")).alias("symbol")
    )
    tiebreak_cols = ["snapshot_id", "processed_time", "position"]
    states = events.where(F.col("event_id").isNotNull()).select(
        "event_id", "fetched_at", *tiebreak_cols, state.alias("state")
    )
    states = last_by(states, ["event_id", "fetched_at"], tiebreak_cols).drop(
        *tiebreak_cols
    )
    versions = (
        partition_ordered_groups(states, ["event_id"], ["fetched_at"])
        .scan(state_before=lag("state"))
        .where(~F.col("state").eqNullSafe(F.col("state_before")))
        .scan(version=row_number(), valid_to=lead("fetched_at"))
    )
    return versions.rows.select(
        "event_id",
        F.col("version").cast("int"),
        "state.*",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def diff_page_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the event ids added and removed between consecutive snapshots of a feed's page."""
    empty_ids = F.array().cast("array<bigint>")
    ids = F.coalesce(
        F.sort_array(F.array_distinct(F.array_compact("body.id"))), empty_ids
    )
    pages = snapshots.select(
        "snapshot_id", "processed_time", "feed_id", "fetched_at", ids.alias("ids")
    )
    pages = first_by(pages, ["snapshot_id"], ["processed_time"]).drop("processed_time")
    lagged = partition_ordered_groups(
        pages, ["feed_id"], ["fetched_at", "snapshot_id"]
    ).scan(previous_snapshot_id=lag("snapshot_id"), ids_before=lag("ids"))
    previous_ids = F.coalesce("ids_before", empty_ids)
    return lagged.rows.where(F.col("ids") != previous_ids).select(
        "snapshot_id",
        "feed_id",
        "previous_snapshot_id",
        F.array_except("ids", previous_ids).alias("entered_ids"),
        F.array_except(previous_ids, "ids").alias("left_ids"),
    )


def compute_summary_quality(snapshots: DataFrame) -> DataFrame:
    """Count current events with incomplete summaries, by feed and data quality issue."""
    events = latest_events(snapshots, "feed_id", "date_event", "title_en", "coins")
    no_date = F.col("date_event").isNull()
    no_valid_date = read_instant(F.col("date_event")).isNull()
    no_title = F.col("title_en").isNull()
    no_symbol = first_symbol(F.col("coins")).isNull()
    quality_checks = {
        "no_date": no_date,
        "bad_date": no_valid_date & ~no_date,
        "no_title": no_title,
        "no_symbol": no_symbol,
        "empty_summary": no_valid_date & (no_title | no_symbol),
        "several_coins": F.array_size("coins") > 1,
    }
    return events.groupBy("feed_id").agg(
        F.count("*").alias("events"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ],
    )


def get_upcoming_events_by_coin(snapshots: DataFrame, top_n: int = 16) -> DataFrame:
    """Return the next ``top_n`` events for each coin, as of the latest snapshot."""
    as_of = snapshots.agg(F.max("fetched_at")).scalar()
    upcoming = (
        latest_events(snapshots, "date_event", "title_en", "coins")
        .withColumn("event_time", read_instant(F.col("date_event")))
        .where(F.col("event_time") >= as_of)
        .withColumn("symbol", F.explode(clean_symbols(F.col("coins.symbol"))))
    )
    next_events = top_per_group(upcoming, ["symbol"], ["event_time", "event_id"], top_n)
    return next_events.select(
        "symbol", "position", "event_id", "event_time", "title_en"
    )


def build_daily_digest(snapshots: DataFrame) -> DataFrame:
    """Pack each day's sorted, distinct event labels into as few inline messages as possible."""
    lines = (
        latest_events(snapshots, "date_event", "title_en", "coins")
        .select(
            F.to_date(read_instant(F.col("date_event"))).alias("event_day"),
            format_coin_label(F.col("title_en"), first_symbol(F.col("coins"))).alias(
                "line"
            ),
        )
        .dropna()
        .distinct()
    )
    # Each size includes a newline, but a message's last line has none, so capacity is limit + 1.
    sized_lines = lines.withColumn("size", F.length(escape_html(F.col("line"))) + 1)
    packed = pack_in_order(
        sized_lines, ["event_day"], ["line"], "size", INLINE_LIMIT + 1
    )
    return packed.groupBy(
        "event_day", F.col("bin_no").cast("int").alias("message_no")
    ).agg(
        F.count("*").cast("int").alias("line_count"),
        message_kind(F.sum("size") - 1).alias("kind"),
        F.array_join(F.sort_array(F.collect_list("line")), "\n").alias("text"),
    )
