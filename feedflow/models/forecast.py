"""Baseline forecast of mentions per coin, used to detect unusual activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.text import cashtags
from feedflow.functions.times import SECONDS_PER_HOUR
from feedflow.sources.posts import deduplicate_posts
from feedflow.storage.scratch import materialize_with_metrics

_HOURS_PER_DAY = 24
# Daily totals are capped at this many Poisson standard deviations above the coin's daily median.
_BURST_DEVIATIONS = 3


def forecast_next_day_mentions(raw_posts: DataFrame) -> DataFrame:
    """Forecast each coin's hourly mentions for the latest day from the preceding days.

    The forecast is the coin's mean daily total, with bursts capped so they do not inflate the
    baseline, distributed according to the historical hourly profile across all coins.
    """
    posts = deduplicate_posts(raw_posts, cashtags(F.col("text")).alias("symbols"))
    hourly = (
        posts.select(
            F.explode_outer("symbols").alias("symbol"),
            F.unix_date(F.to_date("received_at")).alias("day"),
            F.hour("received_at").alias("hour"),
        )
        .groupBy("symbol", "day", "hour")
        .agg(F.count("*").alias("mentions"))
    )
    hourly, day_range = materialize_with_metrics(
        hourly, first=F.min("day"), last=F.max("day")
    )
    target_day = day_range["last"] or 0
    num_days = max(target_day - (day_range["first"] or 0), 1)
    mentions = hourly.where(F.col("symbol").isNotNull())
    history = mentions.where(F.col("day") < target_day)

    # Each array has one total per day on which the coin was mentioned; missing days count as zero.
    daily_totals = (
        history.groupBy("symbol", "day")
        .agg(F.sum("mentions").alias("mentions"))
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list("mentions"), asc=False).alias("totals"))
    )
    median = F.zeroifnull(F.get("totals", num_days // 2))
    daily_cap = median + _BURST_DEVIATIONS * F.sqrt(median + 1)
    capped_sum = F.aggregate(
        "totals", F.lit(0.0), lambda acc, total: acc + F.least(total, daily_cap)
    )
    levels = daily_totals.select("symbol", (capped_sum / num_days).alias("level"))

    mentions_by_hour = dict(history.groupBy("hour").agg(F.sum("mentions")).collect())
    weights = [mentions_by_hour.get(hour, 0) + 1 for hour in range(_HOURS_PER_DAY)]
    hourly_shares = F.lit([weight / sum(weights) for weight in weights])

    expected = levels.select("*", F.posexplode(hourly_shares).alias("hour", "share"))
    actual = mentions.where(F.col("day") == target_day).select(
        "symbol", "hour", "mentions"
    )
    start_seconds = (
        F.lit(target_day).cast("bigint") * _HOURS_PER_DAY + F.col("hour")
    ) * SECONDS_PER_HOUR
    return expected.join(actual, ["symbol", "hour"], "left").select(
        "symbol",
        F.timestamp_seconds(start_seconds).alias("hour_start"),
        F.zeroifnull("mentions").alias("actual"),
        (F.col("level") * F.col("share")).alias("forecast"),
    )
