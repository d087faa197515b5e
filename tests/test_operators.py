"""Tests that compare the generic operators with brute-force reference implementations.

The random inputs are skewed so that one hot key holds about half of the rows.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedflow.operators import bloom, graphs, joins, ordered
from feedflow.operators.columns import drop_fields
from feedflow.operators.packing import pack_in_order
from tests import brute_force
from tests.build import frame
from tests.compare import assert_same_rows


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


def _draw_skewed_key(rng: random.Random) -> int:
    return 5 if rng.random() < 0.5 else rng.randrange(12)


def test_scans_across_partitions_match_window_functions(spark, many_slices, draw):
    values = [None, None, None, 1, 2, -5]
    rows = [
        (
            _draw_skewed_key(draw) or None,
            n,
            draw.choice(values) if n % 400 < 150 else None,
        )
        for n in range(900)
    ]
    rows = frame(spark, "key int, n int, value int", rows)
    groups = ordered.partition_ordered_groups(rows, ["key"], ["n"])
    hot_key_partitions = (
        groups.sliced.where("key = 5").groupBy("_slice").count().collect()
    )
    assert (
        len(hot_key_partitions) >= 4
        and max(row["count"] for row in hot_key_partitions) < 200
    )

    actual = (
        groups.scan(
            total=ordered.running_sum("value"),
            known=ordered.last_non_null(F.col("value")),
            before=ordered.lag("value"),
        )
        .where(F.col("n") % 300 < 100)
        .scan(number=ordered.row_number(), after=ordered.lead("total"))
    )
    window = Window.partitionBy("key").orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = (
        rows.withColumn("total", F.zeroifnull(F.sum("value").over(window)))
        .withColumn("known", F.last("value", True).over(preceding_window))
        .withColumn("before", F.lag("value").over(window))
        .where(F.col("n") % 300 < 100)
        .withColumn("number", F.row_number().over(window))
        .withColumn("after", F.lead("total").over(window))
    )
    assert_same_rows(actual.rows.collect(), expected_df.collect())


@pytest.mark.parametrize("sizes", [(400, 300), (3000, 6), (6, 3000)])
def test_fan_out_distributes_hot_key_and_returns_all_pairs(
    spark, many_slices, draw, sizes
):
    left, right = (
        [(5, 0)] + [(_draw_skewed_key(draw), n) for n in range(1, size)]
        for size in sizes
    )
    input_dfs = frame(spark, "key int, a int", left), frame(
        spark, "key int, b int", right
    )
    pairs_df = joins.fan_out(*input_dfs, ["key"], ["a"], ["b"], pairs_per_tile=50)
    actual = pairs_df.select("key", "a", "b", F.spark_partition_id()).collect()
    expected = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(Counter(row[3] for row in actual).values()) < 0.35 * len(actual)


def test_join_aggregate_allows_aqe_skew_join(spark, settings):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(0, 100_000, 1, 8).select(
        key.alias("key"), F.sha2(F.col("id").cast("string"), 0)
    )
    skew_join_conf = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.advisoryPartitionSizeInBytes": "200k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "shuffle.partitions": 16,
    }
    with settings(skew_join_conf):
        joined_df = joins.join_aggregate(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 100_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_as_of_join_and_count_before(spark, many_slices, draw):
    probes, facts = (
        [(_draw_skewed_key(draw), draw.randrange(40), n) for n in range(300)]
        for _ in range(2)
    )
    probes_df = frame(spark, "key int, time int, probe int", probes)
    facts_df = frame(spark, "key int, time int, fact int", facts)

    latest_df = joins.join_as_of(
        probes_df, facts_df, ["key"], "time", "probe", "fact", "latest"
    )
    assert dict(latest_df.select("probe", "latest.fact").collect()) == {
        probe: max(
            ((t, n) for k, t, n in facts if k == key and t <= time), default=(0, None)
        )[1]
        for key, time, probe in probes
    }
    counts_df = joins.count_before(probes_df, facts_df, ["key"], "time", "facts")
    assert dict(counts_df.select("probe", "facts").collect()) == {
        probe: sum(k == key and t < time for k, t, _ in facts)
        for key, time, probe in probes
    }


def test_range_join(spark, many_slices, draw):
    points = [(_draw_skewed_key(draw), draw.randrange(100), n) for n in range(900)]
    starts = [
        (_draw_skewed_key(draw) + (n % 9 == 0) * 50, n, draw.randrange(-5, 105))
        for n in range(60)
    ]
    intervals = [
        (*row, draw.choice([None, row[2], row[2] + 1, row[2] + 60])) for row in starts
    ]
    joined_df = joins.join_range(
        frame(spark, "key int, time int, point int", points),
        frame(spark, "key int, span int, start int, end int", intervals),
        ["key"],
        ["time", "point"],
        "start",
        "end",
    )
    expected = [
        (point, span)
        for key, time, point in points
        for interval_key, span, start, end in intervals
        if key == interval_key and start <= time and (end is None or time < end)
    ]
    assert_same_rows(joined_df.select("point", "span").collect(), expected)


@pytest.mark.parametrize("block_rows", [1, 17, 10_000])
def test_bin_packing_matches_sequential_next_fit(spark, draw, block_rows):
    rows = [
        (_draw_skewed_key(draw), n, draw.choice([1, 1, 2, 3, 9, 19, 20, 21, 500]))
        for n in range(400)
    ]
    used_capacity = Counter()
    bin_counts = Counter()
    expected = {}
    for key, n, size in rows:
        if not bin_counts[key] or used_capacity[key] + size > 20:
            bin_counts[key], used_capacity[key] = bin_counts[key] + 1, 0
        used_capacity[key] += size
        expected[n] = bin_counts[key]
    items_df = frame(spark, "key int, n int, size int", rows)
    packed_df = pack_in_order(items_df, ["key"], ["n"], "size", 20, block_rows)
    assert dict(packed_df.select("n", "bin_no").collect()) == expected


def test_find_roots_handles_long_chains_stars_and_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 300)]
    star = [(n, 299) for n in range(300, 500)]
    cycles = [(600, 600), (601, 602), (602, 603), (603, 601), (604, 603)]
    edges_df = frame(
        spark, "node int, parent int", [(0, -1), (700, None), *chain, *star, *cycles]
    )
    expected = [(n, 0, min(n, 300)) for n in range(500)] + [(700, 700, 0)]
    expected += [(n, None, None) for n, _ in cycles]
    assert_same_rows(graphs.find_roots(edges_df).collect(), expected)


def test_connected_components_handles_shuffled_path_and_star(spark, draw):
    path = draw.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(500, 700)),
        (800, 800),
        (3, 3),
    ]
    components_df = graphs.connected_components(
        frame(spark, "source int, target int", edges)
    )
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(501, 700), 999], 500),
    }
    assert dict(components_df.collect()) == expected


@pytest.mark.parametrize("edges_per_part", [4, 1000])
def test_page_rank_matches_reference_implementation(spark, draw, edges_per_part):
    edges = {(_draw_skewed_key(draw), draw.randrange(40)) for _ in range(150)}
    ranks_df = graphs.page_rank(
        frame(spark, "source int, target int", edges), 7, 0.85, edges_per_part
    )
    assert dict(ranks_df.select("node", "score").collect()) == pytest.approx(
        brute_force.page_rank(edges, 7), rel=1e-12
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_values(start: int, end: int):
        return spark.range(start, end).select(
            F.concat(F.lit("message "), "id").alias("value")
        )

    filter_df = bloom.build_filter(make_values(0, 20_000), "value", 20_000).cache()
    assert filter_df.select(F.sum(F.length("bits"))).first()[0] < 4 * 20_000
    assert bloom.filter_definitely_absent(
        make_values(0, 20_000), "value", filter_df
    ).isEmpty()
    assert (
        bloom.filter_definitely_absent(
            make_values(20_000, 60_000), "value", filter_df
        ).count()
        > 39_980
    )


def test_drop_fields_handles_structs_nested_in_arrays(spark):
    schema = "source string, body array<struct<id int, source string, inner struct<a int, b int>>>"
    df = frame(
        spark,
        schema,
        [("s", [{"id": 1, "source": "x", "inner": {"a": 1, "b": 2}}, None])],
    )
    pruned_df = drop_fields(
        df, ["source", "body.source", "body.inner.a", "body.id.absent", "absent.x"]
    )
    assert pruned_df.first().asDict(True) == {
        "body": [{"id": 1, "inner": {"b": 2}}, None]
    }


@pytest.mark.parametrize("share", [0.0, 0.5, 7.0, None])
def test_salted_join_matches_unsalted_join_for_any_key_share(
    spark, many_slices, draw, share
):
    keys = [None, *(_draw_skewed_key(draw) for _ in range(300))]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, k int")
    lookup_df = spark.createDataFrame([(k, -k) for k in (2, 5, 5, 99)], "k int, v int")
    joined_df = joins.join_salted(df, lookup_df, "k", "id", F.lit(share).cast("double"))
    assert sorted(joined_df.collect()) == sorted(df.join(lookup_df, "k").collect())


def test_salted_join_distributes_hot_key_across_partitions(
    spark, many_slices, settings
):
    df = spark.range(2000).selectExpr("id", "sign(id) k")
    lookup_df = spark.sql("SELECT 1D k, 2 v")
    with settings({"autoBroadcastJoinThreshold": -1}):
        joined_df = joins.join_salted(df, lookup_df, "k", "id", F.lit(1.0))
        partition_sizes = Counter(
            partition_id
            for [partition_id] in joined_df.select(F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 1999 and max(partition_sizes.values()) < 1000
