"""Cluster news articles into themes, using k-means over hashed TF-IDF vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.functions.text import words
from feedflow.operators.pick import top_per_group
from feedflow.sources.sightings import latest_articles
from feedflow.storage.scratch import materialize

_KEYWORDS_PER_THEME = 8


def cluster_news_themes(
    snapshots: DataFrame, themes: int = 12, seed: int = 7, num_features: int = 1 << 16
) -> DataFrame:
    """Return one row per article, with its ``theme_id`` and the theme's keywords.

    The full vocabulary is hashed into ``num_features`` features. Articles with an all-zero TF-IDF
    vector, such as those without words, are assigned to the largest theme.
    """
    distinct_words = F.array_distinct(words(F.concat_ws(" ", "title", "text")))
    articles = latest_articles(snapshots, "title", "text")
    articles = materialize(articles.select("article_id", distinct_words.alias("words")))
    clustered = materialize(_assign_themes(articles, themes, seed, num_features))
    enriched = clustered.join(
        materialize(_extract_theme_keywords(clustered)), "theme_id", "left"
    )
    keywords = F.coalesce("leading_words", F.array()).alias("leading_words")
    return enriched.select("article_id", "theme_id", keywords)


def _assign_themes(
    articles: DataFrame, themes: int, seed: int, num_features: int
) -> DataFrame:
    if articles.isEmpty():
        return articles.withColumn("theme_id", F.lit(0))
    tf = HashingTF(numFeatures=num_features, inputCol="words", outputCol="counts")
    tf = tf.transform(articles)
    tfidf = IDF(inputCol="counts", outputCol="weights").fit(tf).transform(tf)
    vectors = Normalizer(inputCol="weights", outputCol="features").transform(tfidf)
    is_nonzero = F.exists(
        F.unwrap_udt("features")["values"], lambda weight: weight != 0
    )
    vectors = materialize(
        vectors.select(*articles.columns, "features", is_nonzero.alias("tells"))
    )
    nonzero_df = vectors.where("tells")
    if nonzero_df.isEmpty():
        return articles.withColumn("theme_id", F.lit(0))

    model = KMeans(k=themes, seed=seed, maxIter=20, distanceMeasure="cosine").fit(
        nonzero_df
    )
    sizes = model.summary.clusterSizes
    assigned = model.transform(nonzero_df).selectExpr(
        *articles.columns, "prediction AS theme_id"
    )
    fallback = vectors.where("NOT tells").select(
        *articles.columns, F.lit(sizes.index(max(sizes)))
    )
    return assigned.union(fallback)


def _extract_theme_keywords(clustered: DataFrame) -> DataFrame:
    """Return each theme's top words, ranked by in-theme minus overall share of articles."""
    sizes = dict(clustered.groupBy("theme_id").count().collect())
    theme_size = F.get(
        F.lit([sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)]), "theme_id"
    )
    grouped = clustered.select("theme_id", F.explode("words").alias("word")).groupBy(
        "word", "theme_id"
    )
    word_stats = (
        grouped.count()
        .groupBy("word")
        .agg(
            F.sum("count").alias("overall"),
            F.collect_list(F.struct("theme_id", "count")).alias("own"),
        )
    )
    score = F.col("count") / theme_size - F.col("overall") / max(sum(sizes.values()), 1)
    scored = word_stats.select("word", "overall", F.inline("own")).withColumn(
        "lead", score
    )
    top_words = top_per_group(
        scored, ["theme_id"], [F.desc("lead"), "word"], _KEYWORDS_PER_THEME
    )
    keywords = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    return top_words.groupBy("theme_id").agg(keywords.alias("leading_words"))
