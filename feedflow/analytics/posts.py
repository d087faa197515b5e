"""Post stream analytics: stream health, hashtags, reply threads and author influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.strict_json import is_blank
from feedflow.functions.text import hashtags
from feedflow.functions.times import hour_start
from feedflow.operators.graphs import page_rank, find_roots
from feedflow.operators.joins import join_aggregate
from feedflow.operators.pick import first_by
from feedflow.sources.posts import (
    ARRIVAL_ORDER,
    deduplicate_posts,
    is_late,
    parse_lines,
)
from feedflow.storage.scratch import materialize

# A frequent-items sketch of this size overcounts by less than 0.1% of total occurrences.
_HASHTAG_SKETCH_SIZE = 4096


def compute_stream_health(lines: DataFrame) -> DataFrame:
    """Count blank and malformed lines and new, duplicate and late posts per connection and hour."""
    parsed = parse_lines(lines).select(
        "stream_id",
        *ARRIVAL_ORDER,
        "post_id",
        is_blank(F.col("raw_line")).alias("is_blank"),
        is_late().alias("is_late"),
    )
    parsed = materialize(parsed.distinct())
    group_keys = ["stream_id", hour_start("received_at").alias("hour_start")]
    totals = parsed.groupBy(*group_keys).agg(
        F.count("*").alias("lines"),
        F.count_if("is_blank").alias("blank"),
        F.count("post_id").alias("post_lines"),
    )
    first_arrivals = first_by(
        parsed.where(F.col("post_id").isNotNull()), ["post_id"], ARRIVAL_ORDER
    )
    new_post_counts = first_arrivals.groupBy(*group_keys).agg(
        F.count("*").alias("new_posts"), F.count_if("is_late").alias("late_posts")
    )
    return (
        totals.join(new_post_counts, ["stream_id", "hour_start"], "left")
        .fillna(0)
        .select(
            "stream_id",
            "hour_start",
            "lines",
            "blank",
            (F.col("lines") - F.col("blank") - F.col("post_lines")).alias("broken"),
            "new_posts",
            (F.col("post_lines") - F.col("new_posts")).alias("repeats"),
            "late_posts",
        )
    )


def find_frequent_hashtags(lines: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Estimate which tags reach ``min_share`` of daily occurrences, using a fixed-size sketch."""
    occurrences = deduplicate_posts(
        lines, hashtags(F.col("text")).alias("tags")
    ).select(F.to_date("received_at").alias("day"), F.explode("tags").alias("tag"))
    top_k = F.lit(int(2 / min_share))
    top_tags = F.call_function(
        "approx_top_k", F.col("tag"), top_k, F.lit(_HASHTAG_SKETCH_SIZE)
    )
    daily = occurrences.groupBy("day").agg(
        top_tags.alias("frequent"), F.count("*").alias("all_uses")
    )
    return (
        daily.select("day", "all_uses", F.inline("frequent").alias("tag", "uses"))
        .where(F.col("uses") >= min_share * F.col("all_uses"))
        .drop("all_uses")
    )


def find_thread_roots(lines: DataFrame) -> DataFrame:
    """Find the root post of each post's thread. Return nulls if the reply chain has a cycle."""
    edges = (
        deduplicate_posts(lines, "reply_to")
        .select("post_id", "reply_to")
        .toDF("node", "parent")
    )
    post_roots = find_roots(edges).toDF("post_id", "root_id", "depth")
    thread_sizes = post_roots.groupBy("root_id").agg(F.count("*").alias("thread_posts"))
    return join_aggregate(post_roots, thread_sizes, ["root_id"]).select(
        "post_id", "root_id", F.col("depth").cast("int"), "thread_posts"
    )


def compute_author_pagerank(lines: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute author PageRank, with edges from each reply's author to the parent post's author."""
    posts = deduplicate_posts(lines, "author_id", "reply_to").dropna(
        subset=["author_id"]
    )
    posts = materialize(posts.select("post_id", "author_id", "reply_to"))
    replies = posts.select(
        F.col("author_id").alias("source"), F.col("reply_to").alias("post_id")
    )
    parents = posts.select("post_id", F.col("author_id").alias("target"))
    edges = (
        replies.join(parents, "post_id")
        .where("source != target")
        .select("source", "target")
    )
    return page_rank(edges.distinct(), iterations).toDF(
        "author_id", "repliers", "score"
    )
