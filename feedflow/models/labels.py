"""Predict labels missing from the feeds, using naive Bayes over the full vocabulary.

Every fifth id is held out of training, so that each run can report its accuracy on unseen rows.
The model is based only on word counts, so predictions are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions.text import clean_symbols, words
from feedflow.operators.joins import join_salted
from feedflow.sources.sightings import latest_articles, latest_events
from feedflow.storage.scratch import materialize, materialize_with_metrics

# Log odds are summed as fixed-point integers, so summation order cannot change a prediction.
_FIXED_POINT_SCALE = 10**9


def is_held_out(id_col: str) -> Column:
    """Return whether a row belongs to the holdout set."""
    return F.col(id_col) % 5 == 0


def _compute_word_log_odds(
    train_df: DataFrame, priors: DataFrame, num_labels: int
) -> DataFrame:
    """Return (word, rows, evidence), with each word's log odds for every label it occurs with.

    No words are dropped. Instead, each is weighted by the chi-squared significance of its
    distribution over the labels.
    """
    counts = train_df.select("label", F.explode("tokens").alias("word")).groupBy(
        "word", "label"
    )
    counts = counts.count().join(priors, "label")
    label_stats = F.sort_array(
        F.collect_list(F.struct("label", "count", "prior"))
    ).alias("seen")
    word_stats = counts.groupBy("word").agg(label_stats, F.sum("count").alias("rows"))

    doc_freq = F.col("rows")
    dof = max(num_labels - 1, 1)
    sum_squares = F.aggregate(
        "seen", F.lit(0.0), lambda acc, x: acc + x["count"] ** 2 / x["prior"]
    )
    threshold = dof + 3 * (2 * dof) ** 0.5
    chi_squared = sum_squares / doc_freq - doc_freq
    weighted = word_stats.withColumn(
        "trust", 1 / (1 + F.exp((threshold - chi_squared) / 2))
    )

    def to_log_odds(stats: Column) -> Column:
        log_odds = F.col("trust") * F.log1p(
            stats["count"] / (num_labels * stats["prior"])
        )
        return F.struct(
            stats["label"].alias("label"),
            F.ceil(log_odds * _FIXED_POINT_SCALE).alias("units"),
        )

    return weighted.select(
        "word", "rows", F.transform("seen", to_log_odds).alias("evidence")
    )


def predict_labels(
    df: DataFrame, id_col: str, label_col: str, tokens: Column
) -> DataFrame:
    """Train on labelled rows outside the holdout set; predict a label and confidence for the rest.

    Both are null if the training set is empty. The model is a table of (word, label) counts, so it
    scales to any number of words and labels.
    """
    df = materialize(
        df.select(id_col, label_col, F.array_distinct(tokens).alias("tokens"))
    )
    is_train = F.col(label_col).isNotNull() & ~is_held_out(id_col)
    train_df = df.where(is_train).select(F.col(label_col).alias("label"), "tokens")
    label_counts, metrics = materialize_with_metrics(
        train_df.groupBy("label").count(),
        labels=F.count("*"),
        examples=F.sum("count"),
        commonest=F.max_by("label", F.struct("count", "label")),
    )
    if not metrics["labels"]:
        predicted = F.lit(None).cast("string")
        confidence = F.lit(None).cast("double")
        return df.select(
            id_col,
            label_col,
            predicted.alias("predicted"),
            confidence.alias("confidence"),
        )

    priors = label_counts.select(
        "label", (F.col("count") / metrics["examples"]).alias("prior")
    )
    model = materialize(_compute_word_log_odds(train_df, priors, metrics["labels"]))
    predict_df = df.where(~is_train).select(
        F.struct(id_col, label_col).alias("row"), "tokens"
    )
    row_words = predict_df.select("row", F.explode("tokens").alias("word"))
    matched = join_salted(
        row_words, model, "word", "row", F.col("rows") / metrics["examples"]
    )
    # Among labels with no evidence from a row's words, only the most frequent can score highest.
    fallback = predict_df.select("row", F.lit(metrics["commonest"]), F.lit(0))
    summed = (
        matched.select("row", F.inline("evidence"))
        .union(fallback)
        .groupBy("row", "label")
    )
    summed = summed.agg(F.sum("units").alias("units")).join(priors, "label")
    score = (F.log("prior") + F.col("units") / _FIXED_POINT_SCALE).alias("score")
    candidates = F.sort_array(
        F.collect_list(F.struct(score, "label", "prior")), asc=False
    )

    best = F.col("options")[0]
    # Labels without evidence account for the prior mass not covered by the candidates.
    normalizer = F.aggregate(
        "options",
        F.exp(-best["score"]),
        lambda acc, x: acc
        + F.exp(x["score"] - best["score"])
        - x["prior"] * F.exp(-best["score"]),
    )
    confidence = F.least(1 / normalizer, F.lit(1.0)).alias("confidence")
    ranked = summed.groupBy("row").agg(candidates.alias("options"))
    return ranked.select("row.*", best["label"].alias("predicted"), confidence)


def predict_event_categories(snapshots: DataFrame) -> DataFrame:
    """Predict the category of events from their titles and coins."""
    events = latest_events(snapshots, "title_en", "title_es", "coins", "category")
    symbols = F.coalesce(clean_symbols(F.col("coins.symbol")), F.array())
    tokens = F.concat(words(F.concat_ws(" ", "title_en", "title_es")), symbols)
    return predict_labels(events, "event_id", "category", tokens).drop("confidence")


def predict_article_sentiments(snapshots: DataFrame) -> DataFrame:
    """Predict the sentiment of articles from their full title and text, in any language."""
    articles = latest_articles(snapshots, "title", "text", "sentiment")
    return predict_labels(
        articles, "article_id", "sentiment", words(F.concat_ws(" ", "title", "text"))
    )
