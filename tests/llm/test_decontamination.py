from __future__ import annotations

import re

import pytest

from feedflow.llm import decontamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect,
    documents,
    sort_rows,
    generate_text,
)

LONG = generate_text(1, 30)
SHORT = "Zq, the X-ray"
BENCHMARK_ITEMS = [
    (10, LONG),
    (9, LONG),
    (2, SHORT),
    (3, "Éq"),
    (4, ""),
    (5, None),
    (None, "no name here"),
]
ROWS = [
    (1, f"{generate_text(2, 200)} {LONG.replace(' ', '; ').replace('b', 'B')}"),
    (2, " ".join(LONG.split()[:12])),
    (3, " ".join(LONG.split()[3:16])),
    (4, f"zq THE x ray {generate_text(3, 76)}"),
    (5, f"zq THE x ray {generate_text(3, 77)}"),
    (6, "éq Éq Éqq"),
    (7, "zq the x"),
    (8, "No name, here"),
    (9, f"{generate_text(4, 50_000)} {LONG} {LONG}"),
    (9, f"{generate_text(4, 50_000)} {LONG} {LONG}"),
    *EDGE_CASE_ROWS,
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(text):
    doc_words = words(text)
    hits = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        size = min(13, len(item_words))
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + size]) in windows:
                hits.update(range(start, start + size))
                item_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(doc_words),
        sorted(hits),
        sorted(item_ids),
        bool(hits) and 20 * len(hits) >= len(doc_words),
    )


def windows_of(spark, items, **options):
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    return decontamination.build_benchmark_windows(benchmark_df, **options)


@pytest.mark.parametrize("broadcast_bytes, parts", [(1 << 20, 1), (5000, 3)])
def test_find_contamination_matches_brute_force(spark, broadcast_bytes, parts):
    windows = windows_of(spark, BENCHMARK_ITEMS, broadcast_bytes=broadcast_bytes)
    assert windows.parts == parts
    result_df = decontamination.find_contamination(documents(spark, ROWS), windows)
    columns = ("doc_id", "n_words", "hit_words", "item_ids", "contaminated")
    assert collect(result_df, *columns) == sort_rows(
        (doc_id, *brute_force(text)) for doc_id, text in ROWS
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    cleaned_df = decontamination.drop_contaminated(
        documents(spark, ROWS), windows_of(spark, BENCHMARK_ITEMS)
    )
    expected = [row for row in ROWS if row[0] not in (1, 3, 4, 6, 8)]
    assert collect(cleaned_df, "doc_id", "text") == sort_rows(expected)


def test_remove_spans_preserves_surrounding_text(spark):
    rows = [
        (1, f"« Before:\n{LONG}. After, ZQ the x-ray!"),
        (2, f"... {SHORT}"),
        *EDGE_CASE_ROWS,
    ]
    cleaned_df = decontamination.remove_spans(
        documents(spark, rows), windows_of(spark, BENCHMARK_ITEMS)
    )
    expected = [(1, "« Before:\nAfter, "), (2, "... "), *EDGE_CASE_ROWS]
    assert collect(cleaned_df, "doc_id", "text") == sort_rows(expected)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result_df = decontamination.find_contamination(
        documents(spark, ROWS[:2]), windows_of(spark, [])
    )
    assert collect(result_df, "doc_id", "contaminated") == [(1, False), (2, False)]
    cleaned_df = decontamination.drop_contaminated(
        documents(spark, []), windows_of(spark, BENCHMARK_ITEMS)
    )
    assert cleaned_df.count() == 0
