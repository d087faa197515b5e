"""Training for the paragraph classifier used in license scans.

The model is a multinomial logistic regression over hashed word unigrams and bigrams. It is trained
on paragraphs of the given full license texts, augmented notices, and non-license paragraphs. Its
temperature and unknown-class bias are calibrated on full licenses, notice variants and non-license
paragraphs held out from an initial fit.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from feedflow.llm import license_texts
from feedflow.llm.text import TokenizedBatch, find_sorted_indices, splitmix64

UNKNOWN = "unknown"
LEGAL_WORDS = re.compile(
    rb"(?i)licen[cs]|copyright|rights|permi[st]|public domain|spdx"
)

# Split at blank lines and at line breaks that follow a sentence, but not at wrapped lines.
_PARAGRAPH_BREAK = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)")
_NOTICES_PER_CLASS = 320
_WORD_DROPOUT_RATE = 0.04
# Shorter license paragraphs, such as headings, are uninformative on their own.
_MIN_WORDS = 12
_EPOCHS, _BATCH, _STEP = 20, 128, 0.5


@dataclass(frozen=True)
class LicenseClassifier:
    """Paragraph classifier. Class 0 is non-license text, 1 is unknown, and the rest are families."""

    classes: list[str | None]
    ngrams: np.ndarray
    weights: np.ndarray
    """Calibrated weights: one row per n-gram, followed by a bias row."""
    template_classes: np.ndarray
    template_room: np.ndarray
    """Maximum paragraph n-gram count per template. Stops headings from matching longer text."""
    postings: tuple[np.ndarray, np.ndarray, np.ndarray]
    """Inverted index of (n-gram, template, fraction of template weight), sorted by n-gram."""

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, num_rows: int
    ) -> np.ndarray:
        return _softmax(_compute_logits(self.weights, rows, features, num_rows))

    def similarities(self, features: np.ndarray) -> np.ndarray:
        """Return, per class, the highest weighted fraction of a template found in a paragraph."""
        ngram_ids, template_ids, weights = self.postings
        starts, ends = (
            np.searchsorted(ngram_ids, features, side) for side in ("left", "right")
        )
        sizes = ends - starts
        matches = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        containment = np.bincount(
            template_ids[matches], weights[matches], len(self.template_classes)
        )
        scores = np.zeros(len(self.classes))
        np.maximum.at(
            scores,
            self.template_classes,
            containment * (len(features) <= self.template_room),
        )
        return scores


class _Example(NamedTuple):
    label: int
    text: bytes
    is_held_out: bool = False


def find_paragraph_spans(text: bytes) -> list[tuple[int, int]]:
    offsets = [
        0,
        *(
            offset
            for match in _PARAGRAPH_BREAK.finditer(text)
            for offset in match.span()
        ),
        len(text),
    ]
    return [(start, end) for start, end in list(pairwise(offsets))[::2] if start < end]


def extract_features(
    texts: Sequence[bytes], vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse features as sorted (text index, vocabulary index) coordinates."""
    rows, hashes = _extract_ngrams(texts)
    # Most n-grams are out of vocabulary, so prefilter on the top hash bits to avoid searching.
    has_prefix = np.zeros(1 << 20, bool)
    has_prefix[vocab >> 44] = True
    rows, hashes = (values[has_prefix[hashes >> 44]] for values in (rows, hashes))
    features = find_sorted_indices(vocab, hashes)
    return np.divmod(
        np.unique((rows * len(vocab) + features)[features >= 0]), len(vocab)
    )


def fit_license_classifier(
    notices: Mapping[str, Sequence[str]],
    background: Sequence[str],
    full_texts: Sequence[tuple[str, bytes]] = (),
) -> LicenseClassifier:
    """Fit a classifier on per-family ``notices``, full (family, text) licenses and background text."""
    forms = license_texts.NOTICE_FORMS
    names = license_texts.OTHER_LICENSES
    unknown_notices = [form.format(name) for form in forms for name in [*names, ""]]
    class_texts = {
        None: license_texts.HARD_NEGATIVES,
        UNKNOWN: unknown_notices,
        **notices,
    }
    classes = list(class_texts | dict(full_texts))
    clauses = list(_generate_clause_examples(full_texts, classes))
    templates = [
        _Example(i, t.encode())
        for i, texts in enumerate(class_texts.values())
        for t in texts
    ]
    templates += clauses
    denials = [denial.encode() for denial in license_texts.DENIALS]
    vocab = np.unique(
        _extract_ngrams([*denials, *(template.text for template in templates)])[1]
    )

    examples = list(_augment_notices(list(class_texts.values()), background))
    for clause in clauses:
        if len(clause.text.split()) >= _MIN_WORDS:
            examples += clause, clause._replace(
                label=0, text=_shuffle_neutral_words(clause.text)
            )
    train, holdout = (
        [ex for ex in examples if ex.is_held_out == flag] for flag in (False, True)
    )
    temperature, unknown_bias = _fit_calibration(
        _fit_logistic_regression(train, vocab, len(classes)), holdout, vocab
    )
    weights = _fit_logistic_regression(examples, vocab, len(classes)) / temperature
    weights[-1, 1] += unknown_bias
    labels = np.array([template.label for template in templates])
    word_counts = np.array(
        [len(TokenizedBatch.of([template.text]).hashes) for template in templates]
    )
    is_heading = (word_counts < _MIN_WORDS) & (
        np.arange(len(word_counts)) >= len(word_counts) - len(clauses)
    )
    max_ngrams = np.where(is_heading, 4 * word_counts, np.inf)
    postings = _build_postings(templates, labels, vocab)
    return LicenseClassifier(classes, vocab, weights, labels, max_ngrams, postings)


def _generate_clause_examples(
    full_texts: Sequence[tuple[str, bytes]], classes: list
) -> Iterator[_Example]:
    """Yield one example per paragraph, holding out a family's first license if it has several."""
    families = [family for family, _ in full_texts]
    for i, (family, text) in enumerate(full_texts):
        is_held_out = families.count(family) > 1 and families.index(family) == i
        for start, end in find_paragraph_spans(text):
            yield _Example(classes.index(family), text[start:end], is_held_out)


def _shuffle_neutral_words(text: bytes) -> bytes:
    """Shuffle a clause's non-legal words into a negative, so vocabulary alone is not a signal."""
    neutral_words = [word for word in text.split() if not LEGAL_WORDS.search(word)]
    return b" ".join(random.Random(0).sample(neutral_words, len(neutral_words)))


def _augment_notices(
    class_texts: list[Sequence[str]], background: Sequence[str]
) -> Iterator[_Example]:
    """Yield notices with varied openings, versions, word dropout and context, plus negatives."""
    rng = random.Random(0)
    contexts = [*background[1::2], *license_texts.HARD_NEGATIVES]
    holdout_phrases = [*license_texts.OTHER_LICENSES[::2], license_texts.OPENINGS[-1]]

    def replace_opening(text: str, openings: Sequence[str]) -> str:
        return re.sub(
            "^(Licensed|Released|Distributed)(?= under)", rng.choice(openings), text
        )

    for label, notices in enumerate(class_texts):
        for _ in range(_NOTICES_PER_CLASS * (1 if label > 1 else 3)):
            notice = rng.choice(notices)
            negated = replace_opening(notice, license_texts.DENIALS)
            if negated != notice and rng.random() < 0.5:
                yield _Example(0, negated.encode())
            text = replace_opening(notice, license_texts.OPENINGS)
            if rng.random() < 0.3:
                text = re.sub(
                    r"\d(\.\d)?", rng.choice(["", "1.0", "2", "2.0", "3.0"]), text
                )
            if label == 1 and rng.random() < 0.5:
                text = rng.choice(license_texts.NOTICE_FORMS).format("Unheard")
            # Never drop names, since some families differ by only one.
            words, dropout_rate = text.split(), _WORD_DROPOUT_RATE * (
                text.count(" ") > 8
            )
            kept_words = [
                word
                for word in words
                if not word.islower() or rng.random() >= dropout_rate
            ]
            context = rng.choice(contexts) if rng.random() < 0.5 else ""
            is_held_out = any(phrase in text for phrase in holdout_phrases)
            yield _Example(
                label, " ".join([context, *kept_words]).encode(), is_held_out
            )
    for text in rng.choices(contexts, k=6 * _NOTICES_PER_CLASS):
        yield _Example(0, text.encode())
    for text in rng.sample(
        background[::2], min(len(background) // 2, 4 * _NOTICES_PER_CLASS)
    ):
        yield _Example(0, text.encode(), is_held_out=True)
    # Notice fragments are negatives: a single word, or a few shuffled neutral words.
    for _ in range(4 * _NOTICES_PER_CLASS):
        words = rng.choice(rng.choice(class_texts)).encode().split()
        neutral_words = [word for word in words if not LEGAL_WORDS.search(word)]
        yield _Example(0, rng.choice(words))
        sampled_words = rng.sample(
            neutral_words, min(len(neutral_words), rng.randint(2, 8))
        )
        yield _Example(0, b" ".join(sampled_words))


def _fit_logistic_regression(
    examples: Sequence[_Example], vocab: np.ndarray, num_classes: int
) -> np.ndarray:
    """Minimize cross-entropy with AdaGrad. Each batch updates only its n-grams and the bias."""
    shuffled = random.Random(0).sample(examples, len(examples))
    rows, features = extract_features([example.text for example in shuffled], vocab)
    targets = np.eye(num_classes, dtype=np.float32)[
        [example.label for example in shuffled]
    ]
    batches = []
    for start in range(0, len(shuffled), _BATCH):
        batch_slice = slice(*np.searchsorted(rows, [start, start + _BATCH]))
        feature_ids, columns = np.unique(features[batch_slice], return_inverse=True)
        inputs = np.zeros(
            (len(targets[start : start + _BATCH]), len(feature_ids) + 1), bool
        )
        inputs[rows[batch_slice] - start, columns] = inputs[:, -1] = True
        batches.append(
            (np.append(feature_ids, -1), inputs, targets[start : start + _BATCH])
        )
    weights = np.zeros((len(vocab) + 1, num_classes), np.float32)
    grad_sq_sums = np.full((len(weights), 1), 1, np.float32)
    for feature_ids, inputs, batch_targets in batches * _EPOCHS:
        inputs = inputs.astype(np.float32)
        gradient = inputs.T @ (_softmax(inputs @ weights[feature_ids]) - batch_targets)
        grad_sq_sums[feature_ids] += (gradient**2).mean(axis=1, keepdims=True)
        weights[feature_ids] -= _STEP * gradient / np.sqrt(grad_sq_sums[feature_ids])
    return weights


def _fit_calibration(
    weights: np.ndarray, holdout: Sequence[_Example], vocab: np.ndarray
) -> tuple:
    """Grid-search the temperature and unknown-class bias that minimize the holdout Brier score.

    Classes are weighted equally, regardless of their number of examples.
    """
    rows, features = extract_features([example.text for example in holdout], vocab)
    identity = np.eye(weights.shape[1])
    targets = identity[[example.label for example in holdout]]
    logits = _compute_logits(weights, rows, features, len(holdout))
    bias_scale = identity[1] * _compute_damping(rows, len(holdout))

    def brier_score(params: tuple[float, float]) -> float:
        errors = (_softmax(logits / params[0] + params[1] * bias_scale) - targets) ** 2
        return errors.sum(axis=1) @ (1 / (targets @ targets.sum(axis=0)))

    return min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-1, 3, 17)), key=brier_score
    )


def _build_postings(
    templates: Sequence[_Example], labels: np.ndarray, vocab: np.ndarray
) -> tuple:
    """Build an inverted index of templates, weighting n-grams by inverse squared class frequency."""
    rows, features = extract_features([template.text for template in templates], vocab)
    class_counts = np.bincount(np.unique(np.stack([features, labels[rows]]), axis=1)[0])
    weights = 1 / class_counts[features] ** 2
    order = np.argsort(features, kind="stable")
    return (
        features[order],
        rows[order],
        (weights / np.bincount(rows, weights)[rows])[order],
    )


def _compute_logits(
    weights: np.ndarray, rows: np.ndarray, features: np.ndarray, num_rows: int
) -> np.ndarray:
    sums = [
        np.bincount(rows, class_weights[features], num_rows)
        for class_weights in weights.T
    ]
    return (np.stack(sums, axis=1) + weights[-1]) * _compute_damping(rows, num_rows)


def _compute_damping(rows: np.ndarray, num_rows: int) -> np.ndarray:
    """Return a logit scale that shrinks with n-gram count, since n-grams are not independent."""
    return (1 + np.bincount(rows, minlength=num_rows)[:, None] / _MIN_WORDS) ** -0.5


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_ngrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word unigram and bigram."""
    tokens = TokenizedBatch.of([text.replace(b"icenc", b"icens") for text in texts])
    has_previous = ~tokens.is_first
    bigrams = (splitmix64(np.roll(tokens.hashes, 1)) + tokens.hashes)[has_previous]
    return np.append(tokens.owners, tokens.owners[has_previous]), np.append(
        tokens.hashes, bigrams
    )
