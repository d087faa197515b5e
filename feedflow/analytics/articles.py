"""Analytics on the latest version of each news article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.text import fingerprint
from feedflow.operators.graphs import connected_components
from feedflow.operators.joins import join_aggregate
from feedflow.operators.pick import first_by, top_per_group
from feedflow.sources.sightings import latest_articles
from feedflow.storage.scratch import materialize


def get_latest_articles_by_language(snapshots: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most recent articles per language code (case-insensitive)."""
    articles = (
        latest_articles(snapshots, "lang", "published_on", "title")
        .dropna(subset=["lang", "published_on"])
        .withColumn("lang", F.upper("lang"))
    )
    latest = top_per_group(
        articles, ["lang"], [F.desc("published_on"), F.desc("article_id")], top_n
    )
    return latest.select("lang", "position", "article_id", "published_on", "title")


def assign_story_ids(snapshots: DataFrame) -> DataFrame:
    """Cluster articles by matching URL or title, using each component's lowest id as ``story_id``.

    URL matching ignores the query and fragment. Title matching ignores case and extra spaces.
    """
    base_url = F.regexp_extract("url", r"\A[^?#]*", 0)
    normalized_title = F.trim(F.regexp_replace(F.lower("title"), " +", " "))
    fingerprints = F.array(
        *[
            fingerprint(F.nullif(text, F.lit("")))
            for text in (base_url, normalized_title)
        ]
    )
    articles = materialize(
        latest_articles(snapshots, "url", "title", "publisher").select(
            "article_id", "publisher", fingerprints.alias("marks")
        )
    )
    match_keys = articles.select(
        "article_id", F.posexplode("marks").alias("kind", "mark")
    ).dropna()
    # Link each article to the lowest id with the same fingerprint to avoid generating all pairs.
    duplicate_keys = (
        match_keys.groupBy("kind", "mark")
        .agg(F.min("article_id").alias("target"), F.count("*").alias("articles"))
        .where(F.col("articles") > 1)
    )
    edges = join_aggregate(match_keys, duplicate_keys, ["kind", "mark"], "inner")
    components = connected_components(
        edges.select(F.col("article_id").alias("source"), "target")
    )
    return articles.join(
        components.toDF("article_id", "story_id"), "article_id", "left"
    ).select(
        "article_id",
        F.coalesce("story_id", "article_id").alias("story_id"),
        "publisher",
    )


def get_story_coverage(snapshots: DataFrame) -> DataFrame:
    """Return each article with its story id and that story's article and publisher counts."""
    article_stories = assign_story_ids(snapshots)
    story_counts = article_stories.groupBy("story_id").agg(
        F.count("*").alias("story_articles"),
        F.count_distinct("publisher").alias("story_publishers"),
    )
    return join_aggregate(article_stories, story_counts, ["story_id"], "inner").select(
        "article_id", "story_id", "story_articles", "story_publishers"
    )


def get_first_article_per_story(snapshots: DataFrame) -> DataFrame:
    """Return the earliest published ``article_id`` for each story. Null dates sort last."""
    articles = assign_story_ids(snapshots).join(
        latest_articles(snapshots, "published_on"), "article_id"
    )
    candidates = articles.select(
        "story_id",
        F.col("published_on").isNull().alias("undated"),
        "published_on",
        "article_id",
    )
    first_articles = first_by(
        candidates, ["story_id"], ["undated", "published_on", "article_id"]
    )
    return first_articles.select("article_id")
