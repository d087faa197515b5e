from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from feedflow.llm import mixing
from tests.llm.corpus import EDGE_CASE_ROWS, collect, documents


@pytest.fixture(scope="module")
def docs(spark):
    """Return three sources with 18,000, 1,990 and 10 documents of equal length."""
    source = F.expr("CASE WHEN id < 18000 THEN 'web' WHEN id < 19990 THEN 'books' END")
    return spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.lit("x" * 9).alias("text"),
        source.alias("source"),
    )


def test_sampling_rates_match_target_weights(docs):
    rates = mixing.compute_sampling_rates(
        docs, {"web": 1, "books": 3, "absent": 4}, epochs=2
    ).collect()
    assert {row.source: row.rate for row in rates} == pytest.approx(
        {"web": 0.25 * 40_000 / 18_000, "books": 0.75 * 40_000 / 1990, None: 0}
    )


def test_copy_counts_are_poisson_and_source_proportions_match_weights(docs):
    rows = mixing.mix_sources(docs, {"web": 0.45, "books": 0.15, None: 0.4}).collect()
    proportions = {
        source: count / 20_000
        for source, count in Counter(r.source for r in rows).items()
    }
    assert proportions == pytest.approx(
        {"web": 0.45, "books": 0.15, None: 0.4}, abs=0.015
    )

    copy_counts = Counter(row.doc_id for row in rows)
    web_histogram = Counter(copy_counts[doc_id] for doc_id in range(18_000))
    for count in range(4):
        probability = math.exp(-0.5) * 0.5**count / math.factorial(count)
        assert web_histogram[count] / 18_000 == pytest.approx(probability, abs=0.012)
    assert all(abs(copy_counts[doc_id] - 800) < 130 for doc_id in range(19_990, 20_000))
    assert {(row.doc_id, row.copy_no) for row in rows} == {
        (doc_id, copy_no)
        for doc_id, count in copy_counts.items()
        for copy_no in range(count)
    }
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert Counter(row.source for row in rows[:2000])["web"] == pytest.approx(
        900, abs=90
    )


def test_output_order_depends_only_on_seed(docs):
    def collect_mixed(df, seed):
        return mixing.mix_sources(
            df, mixing.compute_temperature_weights(0.5), seed=seed
        ).collect()

    assert (
        collect_mixed(docs, 1)
        == collect_mixed(docs.repartition(7), 1)
        != collect_mixed(docs, 2)
    )


def test_samples_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn(
        "source", F.when(F.col("doc_id") > 903, "a")
    )
    docs = docs.withColumn("copy_no", F.lit("replaced"))
    mixed_df = mixing.mix_sources(
        docs, mixing.compute_temperature_weights(1), epochs=15
    )
    copy_counts = Counter(collect(mixed_df, "doc_id", "text"))
    assert set(copy_counts) == set(EDGE_CASE_ROWS)
    assert copy_counts[EDGE_CASE_ROWS[6]] % 2 == 0


def test_handles_empty_inputs_and_rejects_negative_weights(docs):
    assert (
        mixing.mix_sources(
            docs.limit(0), mixing.compute_temperature_weights(0.5)
        ).count()
        == 0
    )
    assert mixing.mix_sources(docs, {}).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"web": -1})


def test_copy_count_matches_poisson_quantile_of_row_hash(docs):
    def poisson_quantile(probability: float, rate: float) -> int:
        log_probs = (n * math.log(rate) - rate - math.lgamma(n + 1) for n in count())
        return next(
            n
            for n, cdf in enumerate(accumulate(map(math.exp, log_probs)))
            if cdf > probability
        )

    rates = {
        "web": 0.5 * 20_000 / 18_000,
        "books": 0.4 * 20_000 / 1990,
        None: 0.1 * 20_000 / 10,
    }
    hashed_rows = docs.select(
        "doc_id", "source", F.xxhash64(F.lit(0), "doc_id", "text")
    ).collect()
    expected = {
        n: poisson_quantile(row_hash % 2**64 / 2**64, rates[source])
        for n, source, row_hash in hashed_rows
    }
    mixed_df = mixing.mix_sources(docs, {"web": 0.5, "books": 0.4, None: 0.1})
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(expected)
