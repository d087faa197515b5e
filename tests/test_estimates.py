"""Validate approximate queries against exact results and models against held-out labels.

Error bounds and row coverage are checked on both the large and the edge-case tables. Model
accuracy needs a large sample, so it is checked on the large tables only.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedflow.models.churn import predict_churn_risk
from feedflow.models.labels import predict_labels
from feedflow.models.themes import cluster_news_themes
from feedflow.plans import named_queries, sql
from tests.build import at, make_command, make_failure, frame
from tests.compare import assert_same_rows, run_query, collect_rows
from tests.runs import EXACT_QUERIES, Run

CLASSIFIERS = [
    ("classify_event_category", "event_id", "category", "latest_events", 0.3),
    ("classify_news_sentiment", "article_id", "sentiment", "latest_articles", 0.2),
]


@pytest.fixture(scope="module")
def on_large_tables(spark, data_root) -> Run:
    query_names = set(named_queries()) - {*EXACT_QUERIES, "curate_unknown_feed"}
    return Run(spark, f"{data_root}/sf0.1", sorted(query_names))


@pytest.fixture(params=["on_large_tables", "on_odd_tables"])
def run(request) -> Run:
    return request.getfixturevalue(request.param)


def index_by_key(rows: list[dict], *key_cols: str) -> dict:
    rows_by_key = {tuple(row[name] for name in key_cols): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def columns(rows: list[dict], *names: str) -> list[tuple]:
    return [tuple(row[name] for name in names) for row in rows]


def test_approx_reach_is_within_five_percent(run):
    exact = index_by_key(run.relation("coin_authors"), "symbol", "day")
    estimated = index_by_key(run.result("approx_coin_reach"), "symbol", "day")
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        for metric in ("authors", "authors_7d"):
            assert estimated[key][metric] == pytest.approx(row[metric], rel=0.05, abs=2)


def test_latency_percentile_rank_error_is_within_one_percent(run):
    exact = index_by_key(run.relation("hourly_latencies"), "api_name", "hour_start")
    estimated = index_by_key(
        run.result("approx_fetch_latency"), "api_name", "hour_start"
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        latencies = exact[key]["times"]
        assert row["responses"] == len(latencies)
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 1) / 100 * len(latencies)), 1)
            max_rank = math.ceil((percentile + 1) / 100 * len(latencies))
            assert row[f"p{percentile}_ms"] in latencies[min_rank - 1 : max_rank]


def test_top_hashtags_include_frequent_and_exclude_rare_tags(run):
    exact = index_by_key(run.relation("hashtag_uses"), "day", "tag")
    estimated = index_by_key(run.result("approx_top_hashtags"), "day", "tag")
    assert estimated.keys() >= {
        key for key, row in exact.items() if row["share"] >= 0.01
    }
    for key, row in estimated.items():
        assert exact[key]["share"] >= 0.005
        assert abs(row["uses"] / exact[key]["uses"] - 1) * exact[key]["share"] <= 0.005


def test_approx_deduplication_never_resends_and_rarely_drops_new_summaries(run):
    expected = index_by_key(
        run_query(run.database, sql.load_query_sql("stream_publish_new_summaries")),
        "value",
    ).keys()
    actual = index_by_key(run.result("approx_unseen_summaries"), "value").keys()
    assert actual <= expected and len(expected - actual) <= 2


def _count_training_labels(
    run: Run, id_col: str, label_col: str, source: str
) -> Counter:
    stored_rows = (row for row in run.relation(source) if row["origin"] == "stored")
    return Counter(
        row[label_col] for row in stored_rows if row[label_col] and row[id_col] % 5
    )


@pytest.mark.parametrize(
    "classifier", CLASSIFIERS, ids=lambda classifier: classifier[0]
)
def test_classifiers_predict_known_labels_for_unlabelled_and_held_out_rows(
    run, classifier
):
    query_name, id_col, label_col, source, _ = classifier
    stored_rows = [row for row in run.relation(source) if row["origin"] == "stored"]
    expected = [
        row for row in stored_rows if row[label_col] is None or row[id_col] % 5 == 0
    ]
    actual = run.result(query_name)
    train_labels = _count_training_labels(run, id_col, label_col, source)
    assert_same_rows(
        columns(actual, id_col, label_col), columns(expected, id_col, label_col)
    )
    assert all(
        row["predicted"] in train_labels and 0 <= row.get("confidence", 0) <= 1
        for row in actual
    )


@pytest.mark.parametrize(
    "classifier", CLASSIFIERS, ids=lambda classifier: classifier[0]
)
def test_classifiers_beat_majority_class_baseline(on_large_tables, classifier):
    query_name, id_col, label_col, source, margin = classifier
    [(majority_label, _)] = _count_training_labels(
        on_large_tables, id_col, label_col, source
    ).most_common(1)
    labelled = [row for row in on_large_tables.result(query_name) if row[label_col]]
    model_correct = sum(row["predicted"] == row[label_col] for row in labelled)
    baseline_correct = sum(row[label_col] == majority_label for row in labelled)
    assert (
        len(labelled) >= 300
        and (model_correct - baseline_correct) / len(labelled) >= margin
    )


def test_predictions_are_independent_of_held_out_labels_and_partitioning(spark):
    def get_predictions(held_out_label: str, num_partitions: int) -> dict:
        labels = ["ab"[n % 2] if n % 5 else held_out_label for n in range(40)]
        rows = [
            (n, label, [] if n == 10 else [f"w{n % 2}"])
            for n, label in enumerate(labels)
        ]
        rows = frame(spark, "id int, label_text string, words array<string>", rows)
        predictions_df = predict_labels(
            rows.repartition(num_partitions), "id", "label_text", F.col("words")
        )
        return {
            row.id: (row.predicted, row.confidence) for row in predictions_df.collect()
        }

    predictions = get_predictions("a", 1)
    assert predictions == get_predictions("never trained on", 3)
    assert [predictions[n][0] for n in (0, 5)] == ["a", "b"] and predictions[10][
        0
    ] in "ab"


@pytest.mark.parametrize(
    ("label", "expected"), [(None, (None, None)), ("a", ("a", 1.0))]
)
def test_classifier_handles_empty_training_set_or_vocabulary(spark, label, expected):
    rows = [(1, label, []), (5, "b", ["word"])]
    rows = frame(spark, "id int, label_text string, words array<string>", rows)
    [row] = (
        predict_labels(rows, "id", "label_text", F.col("words"))
        .where("id = 5")
        .collect()
    )
    assert (row.predicted, row.confidence) == expected


def test_classifier_handles_many_labels_and_large_vocabulary(spark):
    # Each of the 200 labels has ten words unique to it, and each row contains one of them.
    rows = [(n, f"label{n // 100}", [f"word{n // 10}"]) for n in range(20_000)]
    rows = frame(spark, "id int, label_text string, words array<string>", rows)
    predictions = predict_labels(rows, "id", "label_text", F.col("words")).collect()
    assert len(predictions) == 4000 and all(
        row.predicted == row.label_text for row in predictions
    )


def test_churn_risk_covers_held_out_subscribers(run):
    predictions = run.result("predict_subscriber_loss")
    cols = ("bot_id", "chat_id", "lost")
    held_out = [
        row for row in run.relation("members_a_week_ago") if row["chat_id"] % 5 == 0
    ]
    assert_same_rows(columns(predictions, *cols), columns(held_out, *cols))
    assert all(0 <= row["risk"] <= 1 for row in predictions)


def test_churn_risk_meets_minimum_auc(on_large_tables):
    predictions = on_large_tables.result("predict_subscriber_loss")
    churned, retained = (
        [row["risk"] for row in predictions if row["lost"] is flag]
        for flag in (True, False)
    )
    u_statistic = sum((a > b) + (a == b) / 2 for a in churned for b in retained)
    assert u_statistic / (len(churned) * len(retained)) >= 0.63


def test_churn_risk_ignores_scored_chat_activity_after_cutoff(spark):
    minutes_per_week = 7 * 24 * 60
    subscribers_df = frame(spark, "subscribers", [(1, n) for n in range(30)])
    timeouts = [make_failure(n, 1, "timeout") for n in range(0, 30, 3)]
    failures = timeouts + [
        make_failure(n, 2, minutes=minutes_per_week + 10) for n in (3, 6, 9, 12, 1)
    ]

    def get_risk_scores(commands, extra_failures) -> dict:
        failures_df = frame(spark, "send_failures", failures + extra_failures)
        scored_df = predict_churn_risk(
            subscribers_df, frame(spark, "bot_commands", commands), failures_df
        )
        return dict(scored_df.select("chat_id", "risk").collect())

    baseline = get_risk_scores([], [])
    assert baseline[15] > baseline[20]
    actual = get_risk_scores(
        [make_command(1, 20, 11, "/stop")], [make_failure(20, 3, minutes=11)]
    )
    assert actual == pytest.approx(baseline)


def test_forecast_covers_every_known_coin_and_hour(run):
    forecasts = run.result("forecast_coin_mentions")
    cols = ("symbol", "hour_start", "actual")
    assert_same_rows(
        columns(forecasts, *cols), columns(run.relation("flat_forecast"), *cols)
    )
    assert all(0 <= row["forecast"] < math.inf for row in forecasts)


def test_forecast_beats_constant_rate_baseline(on_large_tables):
    def sum_squared_errors(rows: list[dict]) -> float:
        return sum((row["forecast"] - row["actual"]) ** 2 for row in rows)

    baseline_sse = sum_squared_errors(on_large_tables.relation("flat_forecast"))
    assert (
        sum_squared_errors(on_large_tables.result("forecast_coin_mentions"))
        <= 0.8 * baseline_sse
    )


def test_clustering_returns_one_row_per_article(run):
    assignments = run.result("cluster_news_topics")
    articles = run.relation("latest_articles")
    assert_same_rows(
        columns(assignments, "article_id"), columns(articles, "article_id")
    )


def test_clustering_recovers_synthetic_themes(spark):
    rng = random.Random(3)

    def generate_text(theme: int) -> str:
        keywords = [f"theme{theme}word{n}" for n in rng.sample(range(20), 4)]
        return " ".join(
            [*keywords, *(f"filler{rng.randrange(400)}" for _ in range(15)), "the"]
        )

    articles = [{"id": n, "text": generate_text(n % 4)} for n in range(800)] + [
        {"id": 800}
    ]
    snapshot = dict(
        snapshot_id=1, fetched_at=at(), processed_time=at(), articles=articles
    )
    assignments = collect_rows(
        cluster_news_themes(frame(spark, "news_snapshots", [snapshot]), themes=4)
    )
    assert len(assignments) == 801 and all(
        row["theme_id"] is not None for row in assignments
    )

    theme_counts_by_cluster = defaultdict(Counter)
    for row in assignments:
        if row["article_id"] < 800:
            theme_counts_by_cluster[tuple(row["leading_words"])][
                row["article_id"] % 4
            ] += 1
    assert len(theme_counts_by_cluster) == 4
    for words, counts in theme_counts_by_cluster.items():
        [(theme, count)] = counts.most_common(1)
        assert count >= 190 and all(word.startswith(f"theme{theme}") for word in words)


def test_identical_articles_share_a_theme(spark):
    articles = [{"id": n, "text": "the same words"} for n in range(2)]
    snapshot = dict(
        snapshot_id=1, fetched_at=at(), processed_time=at(), articles=articles
    )
    assignments = cluster_news_themes(
        frame(spark, "news_snapshots", [snapshot])
    ).collect()
    assert [row.theme_id for row in assignments] == [0, 0]
