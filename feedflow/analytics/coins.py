"""Coin mention analytics across events, articles and posts.

Window functions run over hourly or daily aggregates, so partitions stay small even for hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedflow.functions.text import cashtags, clean_symbol, clean_symbols, first_symbol
from feedflow.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_day,
    epoch_instant,
    hour_start,
    read_instant,
)
from feedflow.operators.joins import join_aggregate, count_before, join_as_of
from feedflow.operators.pick import top_per_group
from feedflow.sources.posts import deduplicate_posts, post_lines
from feedflow.sources.sightings import latest_articles, latest_events
from feedflow.storage.scratch import materialize_with_metrics

SENTIMENTS = ("positive", "neutral", "negative")

# 2^14 registers give a standard error below 1% and near-exact counts at low cardinality.
_REACH_HLL_PRECISION = 14


def _one_day_interval() -> Column:
    return F.expr("INTERVAL 24 HOURS")


def _trailing_week_window() -> WindowSpec:
    day_number = F.unix_date("day").cast("bigint")
    return Window.partitionBy("symbol").orderBy(day_number).rangeBetween(-6, 0)


def extract_post_mentions(lines: DataFrame) -> DataFrame:
    """Return one (post_id, symbol, received_at) row per coin mentioned in each post."""
    posts = deduplicate_posts(lines, cashtags(F.col("text")).alias("symbols"))
    return posts.select("post_id", F.explode("symbols").alias("symbol"), "received_at")


def extract_article_mentions(snapshots: DataFrame) -> DataFrame:
    """Return (article_id, symbol, day, published_at, sentiment) per coin in each dated article."""
    articles = latest_articles(snapshots, "symbols", "published_on", "sentiment")
    return articles.select(
        "article_id",
        F.explode(clean_symbols(F.col("symbols"))).alias("symbol"),
        epoch_day(F.col("published_on")).alias("day"),
        epoch_instant(F.col("published_on")).alias("published_at"),
        "sentiment",
    ).dropna(subset=["day"])


def aggregate_daily_activity(
    calendar: DataFrame, news: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count scheduled events, article mentions and post mentions per coin and day."""
    events = latest_events(calendar, "date_event", "coins").select(
        F.explode(clean_symbols(F.col("coins.symbol"))).alias("symbol"),
        read_instant(F.col("date_event")).alias("event_time"),
    )

    def tag_mentions(mentions: DataFrame, time_col: str, kind: str) -> DataFrame:
        return mentions.select(
            "symbol", F.to_date(time_col).alias("day"), F.lit(kind).alias("kind")
        )

    mentions = (
        tag_mentions(events.dropna(), "event_time", "events")
        .unionByName(tag_mentions(extract_article_mentions(news), "day", "articles"))
        .unionByName(tag_mentions(extract_post_mentions(lines), "received_at", "posts"))
    )
    return mentions.groupBy("symbol", "day").agg(
        *[
            F.count_if(F.col("kind") == kind).alias(kind)
            for kind in ("events", "articles", "posts")
        ]
    )


def get_trending_coins(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's top coins by mentions relative to their mean over the prior 24 hours.

    Add-one smoothing of the hourly mean keeps a single post from making a rare coin trend.
    """
    hourly = (
        extract_post_mentions(lines)
        .groupBy("symbol", hour_start("received_at").alias("hour_start"))
        .agg(F.count("*").alias("mentions"))
    )
    prior_24h_window = (
        Window.partitionBy("symbol")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-SECONDS_PER_DAY, -SECONDS_PER_HOUR)
    )
    scored = (
        hourly.withColumn(
            "prior_mentions", F.zeroifnull(F.sum("mentions").over(prior_24h_window))
        )
        .where(F.col("mentions") >= 2)
        .withColumn("score", 24 * F.col("mentions") / (F.col("prior_mentions") + 24))
    )
    order_by = [F.desc("score"), F.desc("mentions"), "symbol"]
    return top_per_group(scored, ["hour_start"], order_by, top_n).select(
        "hour_start", "position", "symbol", "mentions", "prior_mentions", "score"
    )


def count_mentions_around_events(calendar: DataFrame, lines: DataFrame) -> DataFrame:
    """Count posts mentioning each event's first coin in the 24 hours before and after the event.

    Both counts are differences of a running count at three timestamps, which avoids a range join.
    """
    events = latest_events(calendar, "date_event", "coins").select(
        "event_id",
        clean_symbol(first_symbol(F.col("coins"))).alias("symbol"),
        read_instant(F.col("date_event")).alias("event_time"),
    )
    event_time = F.col("event_time")
    boundaries = F.posexplode(
        F.array(
            event_time - _one_day_interval(),
            event_time,
            event_time + _one_day_interval(),
        )
    )
    probes = events.dropna().select("*", boundaries.alias("instant", "received_at"))
    running_counts = count_before(
        probes, extract_post_mentions(lines), ["symbol"], "received_at", "posts"
    )
    start_count, mid_count, end_count = (
        F.max(F.when(F.col("instant") == i, F.col("posts"))) for i in range(3)
    )
    return running_counts.groupBy("event_id", "symbol", "event_time").agg(
        (mid_count - start_count).alias("posts_before"),
        (end_count - mid_count).alias("posts_after"),
    )


def get_latest_news_for_posts(lines: DataFrame, news: DataFrame) -> DataFrame:
    """As-of join each post mention to the coin's latest article from the preceding 24 hours."""
    articles = (
        extract_article_mentions(news).dropna(subset=["published_at"]).drop("day")
    )
    articles = articles.withColumnRenamed("published_at", "received_at")
    matched = join_as_of(
        extract_post_mentions(lines),
        articles,
        ["symbol"],
        "received_at",
        "post_id",
        "article_id",
        "latest",
    )
    is_recent = (
        F.col("latest.received_at") >= F.col("received_at") - _one_day_interval()
    )
    article = F.when(is_recent, F.col("latest"))
    return matched.select(
        "post_id",
        "symbol",
        "received_at",
        article["article_id"].alias("article_id"),
        article["sentiment"].alias("sentiment"),
    )


def compute_sentiment_trend(news: DataFrame) -> DataFrame:
    """Compute article counts by sentiment and rolling 7-day net sentiment per coin and day."""
    daily = (
        extract_article_mentions(news)
        .groupBy("symbol", "day")
        .agg(
            F.count("*").alias("articles"),
            *[
                F.count_if(F.col("sentiment") == label).alias(label)
                for label in SENTIMENTS
            ],
        )
    )
    positive, neutral, negative = (
        F.sum(label).over(_trailing_week_window()) for label in SENTIMENTS
    )
    net_sentiment = F.try_divide(positive - negative, positive + neutral + negative)
    return daily.withColumn("score_7d", net_sentiment)


def compute_co_mentions(news: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of coins mentioned in the same article."""
    symbols = F.sort_array(clean_symbols(F.col("symbols")))
    # The output needs every pair, so group articles by coin set and explode each set only once.
    baskets = (
        latest_articles(news, "symbols")
        .groupBy(symbols.alias("symbols"))
        .agg(F.count("*").alias("articles"))
        .where(F.array_size("symbols") > 0)
    )
    baskets, metrics = materialize_with_metrics(baskets, articles=F.sum("articles"))
    basket_items = baskets.select(
        "*", F.posexplode("symbols").alias("index", "symbol_a")
    )
    remaining_symbols = F.slice("symbols", F.col("index") + 2, F.array_size("symbols"))
    pairs = (
        basket_items.select(
            "symbol_a", F.explode(remaining_symbols).alias("symbol_b"), "articles"
        )
        .groupBy("symbol_a", "symbol_b")
        .agg(F.sum("articles").alias("together"))
    )
    symbol_counts = basket_items.groupBy("symbol_a").agg(F.sum("articles"))
    for side in "ab":
        pairs = join_aggregate(
            pairs,
            symbol_counts.toDF(f"symbol_{side}", f"articles_{side}"),
            [f"symbol_{side}"],
        )
    count_product = F.col("articles_a").cast("double") * F.col("articles_b")
    lift = F.col("together").cast("double") * F.lit(metrics["articles"]) / count_product
    return pairs.select(
        "symbol_a",
        "symbol_b",
        "together",
        "articles_a",
        "articles_b",
        lift.alias("lift"),
    )


def estimate_reach(lines: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct authors mentioning each coin with HyperLogLog."""
    mentions = (
        post_lines(lines)
        .dropna(subset=["author_id"])
        .select(
            F.explode(cashtags(F.col("text"))).alias("symbol"),
            F.to_date("received_at").alias("day"),
            F.xxhash64("author_id").alias("author"),
        )
    )
    daily = mentions.groupBy("symbol", "day").agg(
        F.hll_sketch_agg("author", _REACH_HLL_PRECISION).alias("sketch")
    )
    return daily.select(
        "symbol",
        "day",
        F.hll_sketch_estimate("sketch").alias("authors"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(_trailing_week_window())
        ).alias("authors_7d"),
    )
