"""Queries for forwarding and analyzing the post stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.analytics import posts
from feedflow.jobs.publish import forward_posts
from feedflow.schemas import PLAIN_TOPIC
from feedflow.sinks.topics import FolderTopic, get_header
from feedflow.sources.posts import index_post_offsets, write_capture_files
from feedflow.sources.tables import read_table, stream_table
from feedflow.storage.scratch import new_scratch_path
from feedflow.streaming import posts as streams


def _read_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_lines")


def _read_forwarded_posts(topic: FolderTopic) -> DataFrame:
    return topic.read().select(
        get_header("line_id").cast("bigint").alias("line_id"),
        get_header("stream_id").cast("bigint").alias("stream_id"),
        get_header("post_id").alias("post_id"),
        "topic",
        F.col("value").cast("string"),
    )


def forward_posts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each post's text to the plain-text topic and return the published records."""
    lines = _read_post_lines(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "forward")
    topic = FolderTopic(spark, PLAIN_TOPIC, f"{scratch_dir}/topics")
    forward_posts(lines, topic, f"{scratch_dir}/set_aside")
    return _read_forwarded_posts(topic)


def stream_forward_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts to the plain-text topic and return the published records."""
    lines = stream_table(spark, data_dir, "post_lines")
    scratch_dir = new_scratch_path(spark, "forward")
    topic = FolderTopic(spark, PLAIN_TOPIC, f"{scratch_dir}/topics")
    streams.forward_continuously(lines, topic, scratch_dir).awaitTermination()
    return _read_forwarded_posts(topic)


def locate_captured_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each connection's lines to daily capture files and index each post's start offset."""
    lines = _read_post_lines(spark, data_dir)
    capture_dir = new_scratch_path(spark, "captures")
    write_capture_files(lines, capture_dir)
    return index_post_offsets(spark, capture_dir)


def post_stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keep-alives, malformed lines, duplicates and late posts per connection and hour."""
    return posts.compute_stream_health(_read_post_lines(spark, data_dir))


def post_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's thread root and reply depth."""
    return posts.find_thread_roots(_read_post_lines(spark, data_dir))


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by PageRank over the reply graph."""
    return posts.compute_author_pagerank(_read_post_lines(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags that account for approximately 1% or more of each day's hashtag uses."""
    return posts.find_frequent_hashtags(_read_post_lines(spark, data_dir))


def stream_coin_mention_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed posts per coin in one-hour sliding windows, dropping late posts."""
    output_dir = new_scratch_path(spark, "mentions")
    streams.count_mentions(
        stream_table(spark, data_dir, "post_lines"), output_dir
    ).awaitTermination()
    return streams.window_counts_table(spark, output_dir).read()


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed posts by author, splitting on gaps longer than 30 minutes."""
    output_dir = new_scratch_path(spark, "sessions")
    streams.track_sessions(
        stream_table(spark, data_dir, "post_lines"), output_dir
    ).awaitTermination()
    return streams.sessions_table(spark, output_dir).read()
