"""Test periodic run detection against a brute-force search over all periods, on synthetic text."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedflow.llm.periodic_runs import collapse_runs, find_runs
from feedflow.llm.reports import periodic_run_report
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect,
    documents,
    sort_rows,
    generate_text,
)


def brute_force_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Try every period and return (start, length, period) runs sorted by start and period."""
    vocabulary: dict = {}
    word_ids = np.array(
        [vocabulary.setdefault(word, len(vocabulary)) for word in words], np.int32
    )
    period_by_span = {}
    for period in range(len(words) // min_repeats, 0, -1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, ends = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        lengths = ends - starts + period
        is_long = lengths >= max(min_words, min_repeats * period)
        period_by_span |= dict.fromkeys(
            zip(starts[is_long].tolist(), lengths[is_long].tolist()), period
        )
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def expected_report(doc_id: int | None, words: list[bytes]) -> tuple:
    runs = brute_force_runs(words)
    dropped_positions = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    collapsed_text = b" ".join(
        word for n, word in enumerate(words) if n not in dropped_positions
    )
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs).encode()
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(hashlib.sha256(b).hexdigest() for b in (serialized_runs, collapsed_text)),
    )


def generate_nested_repeats(seed: int, depth: int) -> list[str]:
    """Generate a word sequence with repeats nested to the given depth."""
    rng = random.Random(seed)
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    parts = [
        generate_nested_repeats(rng.getrandbits(30), depth - 1)
        for _ in range(rng.randint(1, 2))
    ]
    return [word for part in parts for word in part * rng.randint(1, 5)] + parts[0][:2]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=70), max_size=4), st.integers(3, 5)
)
def test_runs_do_not_cross_document_boundaries(texts, min_repeats):
    words = np.array([word for text in texts for word in text], np.int64)
    doc_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        [offset + start, length, period]
        for offset, text in zip(offsets, texts)
        for start, length, period in brute_force_runs(text, 1, min_repeats)
    ]
    assert find_runs(words, doc_indices, 1, min_repeats).tolist() == expected


@pytest.mark.parametrize("period", [1, 2, 3, 4, 5, 7, 8, 9, 31, 32, 33, 1000])
def test_minimum_run_length_is_inclusive(period):
    min_length = max(6, 4 * period)
    for length, expected in (min_length, [[1, min_length, period]]), (
        min_length - 1,
        [],
    ):
        words = np.array([period, *(n % period for n in range(length)), period + 1])
        assert find_runs(words, np.zeros_like(words), 6, 4).tolist() == expected


def test_report_matches_brute_force_including_edge_cases(spark):
    rows = [(n, " \n"[n % 2].join(generate_nested_repeats(n, 3))) for n in range(60)]
    rows += [
        *EDGE_CASE_ROWS,
        (70, "\x0b so  so\tso\r\nso so so \x0c"),
        (71, "É é É é É é É é "),
    ]
    actual = periodic_run_report(documents(spark, rows)).collect()
    expected = [
        expected_report(doc_id, (text or "").encode().split()) for doc_id, text in rows
    ]
    assert sort_rows(map(tuple, actual)) == sort_rows(expected)
    assert max(row.n_runs for row in actual) > 20


def test_collapse_runs_preserves_surrounding_whitespace(spark):
    rows = [
        (1, "Go:\n\tbuy now buy now\nbuy now buy now buy  it.\n"),
        (2, " a  b "),
        (3, None),
    ]
    docs = documents(spark, rows).withColumn("runs", F.lit("replaced"))
    assert collect(
        collapse_runs(docs), "doc_id", "n_words", "n_dropped", "collapsed"
    ) == [
        (1, 11, 7, "Go:\n\tbuy now  it.\n"),
        (2, 2, 0, " a  b "),
        (3, 0, 0, None),
    ]


def test_detects_very_long_runs_without_splitting(spark):
    pattern = f"start {generate_text(1, 49_998, 10**9)} end "
    rows = [(1, "again " * 500_000), (2, pattern * 5)]
    report_df = periodic_run_report(documents(spark, rows)).select(
        "start", "length", "period"
    )
    assert sorted(map(tuple, report_df.collect())) == [
        (0, 250_000, 50_000),
        (0, 500_000, 1),
    ]


def test_handles_empty_input_and_plans_single_udf_without_shuffle(spark):
    report_df = periodic_run_report(documents(spark, []))
    assert report_df.collect() == []
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("collapse(") == 1 and "Exchange" not in plan
