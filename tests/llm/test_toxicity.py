from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from feedflow.llm import crf, toxicity
from feedflow.llm.samples import SampleBound
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect,
    documents,
    sort_rows,
    generate_text,
)

# Synthetic insults.
INSULTS = ["grobnik", "fnarp", "wümpel"]


def generate_toxic_text(seed: int) -> str:
    words = generate_text(seed, 80).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


ROWS = [
    (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 80))
    for n in range(300)
]
LABELS = [(n, int(n % 5 == 0)) for n in range(300)]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def tagger(spark):
    edge_case_labels = [(900, 1), (901, 1), (906, None), (None, 1), (0, 1)]
    docs_df = documents(spark, ROWS + EDGE_CASE_ROWS)
    return toxicity.train_on_documents(
        docs_df, make_labels(spark, LABELS + edge_case_labels)
    )


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 5], [1, 1, 4, 2]])
def test_marginals_match_brute_force_enumeration(lengths):
    rng = np.random.default_rng(sum(lengths))
    model = crf.CrfModel(np.append(rng.normal(0, 2, 6), 0), bias=-0.7, stay=1.3)
    is_first = np.array(
        [position == 0 for length in lengths for position in range(length)]
    )
    sequences = crf.TokenSequences(rng.integers(-1, 6, (2, len(is_first))), is_first)

    labelings = np.array(list(itertools.product([0, 1], repeat=len(is_first))))
    toxic_transitions = labelings * np.roll(labelings, 1, axis=1) * ~is_first
    emission_scores = model.weights[sequences.attributes].sum(axis=0) + model.bias
    potentials = np.exp(
        labelings @ emission_scores + model.stay * toxic_transitions.sum(axis=1)
    )
    unary_marginals, pairwise_marginals = model.marginals(sequences)
    assert unary_marginals == pytest.approx(potentials @ labelings / potentials.sum())
    assert pairwise_marginals == pytest.approx(
        potentials @ toxic_transitions / potentials.sum()
    )


def test_classifies_unseen_documents(spark, tagger):
    rows = [
        (n, generate_toxic_text(n) if n % 2 else generate_text(n, 80))
        for n in range(1000, 1100)
    ]
    scored_rows = collect(
        toxicity.score_toxicity(documents(spark, rows), tagger), "doc_id", "score"
    )
    assert all((score >= 0.5) == bool(doc_id % 2) for doc_id, score in scored_rows)


def test_toxic_spans_use_code_point_offsets(spark, tagger):
    text = f"é😀 {generate_text(1, 20)}, GROBNIK fnarp! {generate_text(2, 20)} (wümpel)"
    [row] = toxicity.score_toxicity(documents(spark, [(1, text)]), tagger).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "GROBNIK fnarp",
        "wümpel",
    ]


def test_long_text_is_not_truncated(spark, tagger):
    text = f"{generate_text(3, 200_000)} fnarp"
    [row] = toxicity.score_toxicity(documents(spark, [(1, text)]), tagger).collect()
    assert row.spans[-1].end == len(text)


def test_edge_case_rows_are_retained_as_non_toxic(spark, tagger):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (5, generate_toxic_text(5))])
    scores = dict(collect(toxicity.score_toxicity(docs_df, tagger), "text", "score"))
    assert scores[None] == scores[""] == 0
    assert collect(toxicity.drop_toxic(docs_df, tagger), "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS
    )


def test_benign_words_in_toxic_near_duplicates_are_not_learned_as_toxic(spark):
    benign_text = "quartz lantern meadow"
    near_duplicates = [
        (500 + n, f"{generate_toxic_text(7)} {benign_text} edit{n}") for n in range(100)
    ]
    labels_df = make_labels(
        spark, LABELS + [(doc_id, 1) for doc_id, _ in near_duplicates]
    )
    tagger = toxicity.train_on_documents(
        documents(spark, ROWS + near_duplicates), labels_df
    )
    [row] = toxicity.score_toxicity(
        documents(spark, [(1, benign_text)]), tagger
    ).collect()
    assert row.score < 0.5


def test_training_on_annotated_spans(spark):
    pattern = re.compile("|".join(INSULTS))
    rows = [
        (text, [match.span() for match in pattern.finditer(text)] or None)
        for _, text in ROWS
    ]
    schema = "text string, spans array<struct<start: int, end: int>>"
    annotated_df = spark.createDataFrame(
        [*rows, (None, None), ("x", [(None, 1)])], schema
    )
    tagger = toxicity.train_on_spans(
        annotated_df, sample=SampleBound(total_bytes=60_000)
    )
    text = generate_toxic_text(2000)
    [row] = toxicity.score_toxicity(documents(spark, [(1, text)]), tagger).collect()
    assert row.score > 0.5
    assert " ".join(
        text[s.start : s.end] for s in row.spans
    ).split() == pattern.findall(text)


def test_empty_training_set_flags_nothing_as_toxic(spark):
    empty_df = documents(spark, [])
    tagger = toxicity.train_on_documents(empty_df, make_labels(spark, []))
    assert toxicity.score_toxicity(empty_df, tagger).count() == 0
    assert toxicity.drop_toxic(documents(spark, EDGE_CASE_ROWS), tagger).count() == len(
        EDGE_CASE_ROWS
    )
