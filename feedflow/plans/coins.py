"""Queries for per-coin activity, mentions and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedflow.analytics import coins
from feedflow.models.forecast import forecast_next_day_mentions
from feedflow.sources.tables import read_table, read_tables


def coin_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, articles and posts per coin and day."""
    table_names = ("calendar_snapshots", "news_snapshots", "post_lines")
    return coins.aggregate_daily_activity(*read_tables(spark, data_dir, *table_names))


def trending_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten coins per hour by mention growth relative to the previous day."""
    return coins.get_trending_coins(read_table(spark, data_dir, "post_lines"))


def event_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts mentioning an event's coin in the day before and the day after the event."""
    table_names = ("calendar_snapshots", "post_lines")
    return coins.count_mentions_around_events(
        *read_tables(spark, data_dir, *table_names)
    )


def post_latest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest article from the preceding day for each coin a post mentions."""
    table_names = ("post_lines", "news_snapshots")
    return coins.get_latest_news_for_posts(*read_tables(spark, data_dir, *table_names))


def coin_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and seven-day net news sentiment per coin."""
    return coins.compute_sentiment_trend(read_table(spark, data_dir, "news_snapshots"))


def coin_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin pairs that co-occur in articles, with their lift."""
    return coins.compute_co_mentions(read_table(spark, data_dir, "news_snapshots"))


def approx_coin_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors mentioning each coin per day and over the trailing week."""
    return coins.estimate_reach(read_table(spark, data_dir, "post_lines"))


def forecast_coin_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly mentions per coin for the latest day."""
    return forecast_next_day_mentions(read_table(spark, data_dir, "post_lines"))
