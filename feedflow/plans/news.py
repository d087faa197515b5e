"""Queries for news summaries, the article catalog and story grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedflow.analytics import articles
from feedflow.jobs import catalog, publish
from feedflow.models.labels import predict_article_sentiments
from feedflow.models.themes import cluster_news_themes
from feedflow.schemas import SUMMARY_TOPIC
from feedflow.sinks.topics import FolderTopic
from feedflow.sources.tables import read_table, stream_table
from feedflow.storage.scratch import new_scratch_path
from feedflow.streaming import feeds as streams


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_snapshots")


def _publish_and_read(messages: DataFrame) -> DataFrame:
    spark = messages.sparkSession
    topic = FolderTopic(spark, SUMMARY_TOPIC, new_scratch_path(spark, "topics"))
    topic.publish(messages)
    return topic.texts()


def publish_news_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a one-line summary of each article, in the same style as event summaries."""
    return _publish_and_read(
        publish.build_article_messages(_snapshots(spark, data_dir))
    )


def publish_story_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per story from its first article, skipping syndicated copies."""
    snapshots = _snapshots(spark, data_dir)
    first_articles = articles.get_first_article_per_story(snapshots)
    return _publish_and_read(
        publish.build_article_messages(snapshots, only=first_articles)
    )


def upsert_news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the article catalog from history, upsert new polls and flag new articles."""
    history = catalog.get_latest_articles(_snapshots(spark, data_dir))
    table = catalog.article_catalog(spark, new_scratch_path(spark, "articles"))
    table.replace(history)
    changes = catalog.merge_articles(
        table, read_table(spark, data_dir, "feed_responses")
    )
    return table.read().join(changes, "article_id", "left").fillna({"is_new": False})


def latest_news_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest articles per language from the stored snapshots."""
    return articles.get_latest_articles_by_language(_snapshots(spark, data_dir))


def link_syndicated_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to a story shared with its syndicated copies under other IDs."""
    return articles.get_story_coverage(_snapshots(spark, data_dir))


def stream_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's first occurrence in the news stream and its ingestion lag."""
    output_dir = new_scratch_path(spark, "articles")
    responses = stream_table(spark, data_dir, "feed_responses")
    streams.track_new_articles(responses, output_dir).awaitTermination()
    return streams.first_sightings_table(spark, output_dir).read()


def classify_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of each unlabeled or held-out article."""
    return predict_article_sentiments(_snapshots(spark, data_dir))


def cluster_news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles and return each article's theme with its distinguishing terms."""
    return cluster_news_themes(_snapshots(spark, data_dir))
