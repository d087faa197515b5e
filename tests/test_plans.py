"""Properties of the physical plans that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from feedflow.analytics import articles, coins, events
from feedflow.functions.http import classify_response
from feedflow.jobs import ingest, publish
from feedflow.jobs.relay import fan_out_to_subscribers
from feedflow.operators.joins import filter_to_time_range
from feedflow.sources.tables import read_table
from feedflow.sources.topics import get_message_keys


@pytest.fixture
def table(spark, data_root, settings):
    with settings(
        {"maxMetadataStringLength": 10_000, "autoBroadcastJoinThreshold": -1}
    ):
        yield lambda name: read_table(spark, f"{data_root}/sf0.001", name)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def extract_read_schema(plan: str) -> str:
    return re.search(r"ReadSchema: (.*)", plan)[1]


def test_event_summaries_use_one_shuffle_no_python_udfs_and_column_pruning(table):
    plan = get_executed_plan(publish.build_event_messages(table("calendar_snapshots")))
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert not re.search("votes|category|source|es:", extract_read_schema(plan))


def test_sentiment_trend_prunes_article_text(table):
    assert "text" not in extract_read_schema(
        get_executed_plan(coins.compute_sentiment_trend(table("news_snapshots")))
    )


def test_top_n_queries_apply_partial_limit_before_shuffle(table):
    for df in (
        articles.get_latest_articles_by_language(table("news_snapshots")),
        events.get_upcoming_events_by_coin(table("calendar_snapshots")),
        coins.get_trending_coins(table("post_lines")),
    ):
        assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(df))


def test_ingest_shuffles_and_parses_payloads_once(table, tmp_path):
    plan = get_executed_plan(
        ingest._prepare_new_responses(
            table("feed_responses"), classify_response(), str(tmp_path)
        )
    )
    assert plan.count("Exchange") == plan.count("parseJson") == 1


def test_fan_out_uses_equi_join_and_broadcasts_only_bounded_grid(table):
    plan = get_executed_plan(
        fan_out_to_subscribers(
            get_message_keys(table("topic_records")), table("subscribers")
        )
    )
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert (
        plan.count("BroadcastExchange")
        == plan.count("TakeOrderedAndProject(limit=10000")
        == 2
    )


def test_time_range_filter_is_pushed_down_to_parquet_scan(table):
    lines_df = table("post_lines")
    plan = get_executed_plan(
        filter_to_time_range(lines_df, "received_at", lines_df, "received_at")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(received_at.*LessThanOrEqual", plan
    )
