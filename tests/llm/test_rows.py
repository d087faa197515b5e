"""Tests for joining group results back to rows when the join key is skewed."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from feedflow.llm import rows


def test_join_spreads_skewed_keys_across_partitions_and_matches_other_keys(
    spark, many_slices, settings, monkeypatch
):
    monkeypatch.setattr(rows, "_LARGEST_GROUPS", 2)
    key_expr = "CASE WHEN id < 1500 THEN 0 WHEN id < 2700 THEN NULL ELSE id % 50 END"
    input_df = spark.range(3000).selectExpr("id", f"{key_expr} AS key")
    group_counts_df = input_df.where("key < 40").groupBy("key").count()
    with settings({"autoBroadcastJoinThreshold": -1}):
        joined_df = rows.join_group_results(
            input_df, F.col("key"), F.col("id"), group_counts_df, "count", "own"
        )
        actual = joined_df.select("key", "own.count", F.spark_partition_id()).collect()
    expected_sizes = {0: 1506} | dict.fromkeys(range(1, 40), 6)
    assert len(actual) == 3000 and all(
        size == expected_sizes.get(key) for key, size, _ in actual
    )
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 700
