from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedflow.llm import kneser_ney
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect,
    documents,
    sort_rows,
    generate_text,
)

START, END = "<start of text>", "<end of text>"
TRAINING_ROWS = [
    *((n, generate_text(n % 70, n % 23, vocabulary=40)) for n in range(200)),
    *EDGE_CASE_ROWS,
]
UNSEEN_ROWS = [
    (300, "ke KE li never-seen ke"),
    (301, "</s> <s>"),
    (302, generate_text(302, 500)),
]


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), END]


class ReferenceModel:
    """Pure-Python reference implementation of the modified Kneser-Ney language model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        raw_counts = Counter()
        predecessors = defaultdict(set)
        self.words = Counter(token for text in texts for token in tokens(text))
        for sequence in ([START, *tokens(text)] for text in texts):
            for end in range(2, len(sequence) + 1):
                for start in range(max(end - order, 0), end):
                    raw_counts[tuple(sequence[start:end])] += 1
                    predecessors[tuple(sequence[start:end])].add(sequence[start - 1])
        self.counts = {
            ngram: (
                count
                if len(ngram) == order or ngram[0] == START
                else len(predecessors[ngram])
            )
            for ngram, count in raw_counts.items()
        }
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.discounts = [
            self._discounts([counts_of_counts[n, c] for c in range(5)])
            for n in range(order + 1)
        ]
        self.totals, self.spared = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.spared[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    @staticmethod
    def _discounts(n: list[int]) -> list[float]:
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.chance(ngram[1:])
        count = self.counts.get(ngram, 0)
        context = ngram[:-1]
        if not self.totals[context]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.spared[context] * lower_order_prob
        ) / self.totals[context]

    def scores(self, text: str | None) -> tuple:
        sequence = [START, *tokens(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        ngrams = (
            tuple(sequence[max(end - self.order, 0) : end])
            for end in range(2, len(sequence) + 1)
        )
        return (
            len(sequence) - 1,
            sum(token in self.words for token in sequence[1:]),
            sum(
                math.log10((self.words[token] + 1) / smoothed_total)
                for token in sequence[1:]
            ),
            sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([text for _, text in TRAINING_ROWS[:200]], 3)
    for context in [(START,), (START, "ke"), ("ke", "ke"), ("never", "seen")]:
        probabilities = [
            model.chance((*context, word)) for word in [*model.words, "unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    model_dir = str(tmp_path / "the model")
    training_df = documents(spark, TRAINING_ROWS)
    kneser_ney.train_language_model(
        training_df, model_dir, order, text_bytes_per_shard=150_000
    )
    model = kneser_ney.LanguageModel.load(spark, model_dir)
    reference = ReferenceModel([text for _, text in TRAINING_ROWS], order)
    assert model.shards > 3
    assert (model.tokens, model.vocabulary) == (
        reference.words.total(),
        len(reference.words),
    )

    scored_df = kneser_ney.score_texts(
        documents(spark, TRAINING_ROWS + UNSEEN_ROWS), model
    )
    rows = collect(
        scored_df, "doc_id", "text", "n_tokens", "n_known", "base_score", "score"
    )
    assert [row[:2] for row in rows] == sort_rows(TRAINING_ROWS + UNSEEN_ROWS)
    for _, text, *scores in rows:
        assert scores == pytest.approx(reference.scores(text))


def test_many_shards_respect_file_limit_and_preserve_scores(spark, tmp_path):
    rows = TRAINING_ROWS[:200]
    total_bytes = sum(len((text or "").encode()) + 1 for _, text in rows)
    shard_options = dict(
        text_bytes_per_shard=total_bytes // 1000, fan_out=16, most_files=3
    )
    model = kneser_ney.train_language_model(
        documents(spark, rows), str(tmp_path), 2, **shard_options
    )
    assert model.shards == 3 and len(list(tmp_path.glob("*/*"))) == 3 * 3
    reference = ReferenceModel([text for _, text in rows], 2)
    scored_df = kneser_ney.score_texts(documents(spark, rows + UNSEEN_ROWS), model)
    for text, *scores in collect(
        scored_df, "text", "n_tokens", "n_known", "base_score", "score"
    ):
        assert scores == pytest.approx(reference.scores(text))


@pytest.mark.parametrize("shards", [128, 10_000, 20_000_000])
def test_blocks_per_task_are_bounded_by_fan_out(shards):
    ngrams = np.arange(100_000)[None]
    assert (
        1
        < len(
            kneser_ney._ShardRouter(shards, 128).to_blocks(ngrams, np.ones_like(ngrams))
        )
        <= 128
    )


def test_handles_empty_training_corpus(spark, tmp_path):
    model = kneser_ney.train_language_model(documents(spark, []), str(tmp_path), 2)
    scored_df = kneser_ney.score_texts(documents(spark, [(1, "a b")]), model)
    assert collect(scored_df, "n_tokens", "n_known", "score", "perplexity") == [
        (3, 0, 0, 1)
    ]
    assert kneser_ney.score_texts(documents(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="new or empty"):
        kneser_ney.train_language_model(documents(spark, []), str(tmp_path))
