"""Toxic span tagging with a linear-chain conditional random field (CRF).

The CRF is trained on a size-limited sample of labelled tokens and then applied to each full text.
Token labels come from annotated spans or are inferred from document-level labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm import crf
from feedflow.llm.rows import (
    quoted_col,
    get_configured_session,
    share,
    with_struct_fields,
)
from feedflow.llm.samples import SampleBound, fetch_texts, text_metadata_columns
from feedflow.llm.text import (
    TokenizedBatch,
    byte_to_char_offsets,
    batch_by_bytes,
    find_sorted_indices,
    splitmix64,
    utf8,
)
from feedflow.storage.scratch import materialize

SAMPLE_PER_CLASS = SampleBound(total_bytes=8 << 20)

_RESULT_SCHEMA = (
    "score double, spans array<struct<start: int, end: int, probability: double>>"
)
_SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]
)
_BATCH_BYTES = 256 << 10
_STEM_BYTES, _SUFFIX_BYTES = (4, 5, 6, 7, 8), 4
# Maximum expected number of clean words falsely flagged as toxic, per word frequency.
_FALSE_DISCOVERY_RATE = 0.05
_MIN_DOCUMENTS = 3
# Before calibration, a text's odds of being toxic are twice its soft count of toxic tokens.
_PRIOR_CALIBRATION = (math.log(2), 1.0, 0.0)
# Used when the CRF has too little evidence to classify texts: scores rank them but stay near 0.
_RANKING_ONLY_CALIBRATION = (-7.0, 0.1, -0.1)


@dataclass(frozen=True)
class ToxicityTagger:
    """A trained CRF and its feature vocabulary, built from the toxic tokens in the sample."""

    known: np.ndarray
    field: crf.CrfModel
    calibration: np.ndarray
    """Logistic regression weights that map a text's marginals to its score."""

    def tag(self, texts: Sequence[bytes], threshold: float) -> pa.StructArray:
        """Return the toxicity score and toxic spans for each text."""
        tokens = TokenizedBatch.of(texts)
        toxic_probs, _ = self.field.marginals(_build_crf_chains(tokens, self.known))
        has_tokens = np.bincount(tokens.owners, minlength=len(texts)) > 0
        scores = (
            _logistic(_calibration_features(tokens, toxic_probs) @ self.calibration)
            * has_tokens
        )

        is_toxic = toxic_probs >= threshold
        continues_span = is_toxic & np.roll(is_toxic, 1) & ~tokens.is_first
        first_indices = np.flatnonzero(is_toxic & ~continues_span)
        last_indices = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
        doc_indices = tokens.owners[first_indices]
        text_starts = byte_to_char_offsets(
            tokens.folded, tokens.text_starts[doc_indices]
        )
        span_fields = [
            byte_to_char_offsets(tokens.folded, tokens.starts[first_indices])
            - text_starts,
            byte_to_char_offsets(tokens.folded, tokens.ends[last_indices])
            - text_starts,
            np.maximum.reduceat(toxic_probs * is_toxic, first_indices),
        ]
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(span_fields, _SPAN_TYPE)
        ]
        spans = pa.ListArray.from_arrays(
            pa.array(
                np.searchsorted(doc_indices, np.arange(len(texts) + 1)), pa.int32()
            ),
            pa.StructArray.from_arrays(arrays, fields=list(_SPAN_TYPE)),
        )
        return pa.StructArray.from_arrays([pa.array(scores), spans], ["score", "spans"])


def score_toxicity(
    docs: DataFrame,
    tagger: ToxicityTagger,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score`` and ``spans`` columns without a shuffle.

    The sum of squared token marginals gives a soft count of toxic tokens. The score, from 0 to 1,
    combines that count with the text length. A span is a run of tokens whose marginals are at
    least ``threshold``, given as zero-based, end-exclusive code point offsets. A text that is null
    or has no tokens scores 0 and has no spans. Results depend only on the text, so duplicate rows
    get identical results. Each text is tagged as one sequence regardless of length. Empty input
    returns an empty DataFrame.
    """
    broadcast_tagger = share(docs, tagger)

    @F.arrow_udf(_RESULT_SCHEMA)
    def tag(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_tagger.value.tag(batch, threshold)
                for batch in batch_by_bytes(texts)
            ]
        )

    return with_struct_fields(
        docs, tag.asNondeterministic()(utf8(quoted_col(text_col))), ["score", "spans"]
    )


def drop_toxic(
    docs: DataFrame,
    tagger: ToxicityTagger,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    packed = docs.select(F.struct("*").alias("row"), quoted_col(text_col).alias("text"))
    scored = score_toxicity(packed, tagger, threshold=threshold)
    return scored.where(F.col("score") < threshold).select("row.*")


def train_on_spans(
    annotated: DataFrame,
    text_col: str = "text",
    spans_col: str = "spans",
    sample: SampleBound = SAMPLE_PER_CLASS,
) -> ToxicityTagger:
    """Train on annotated toxic (start, end) spans, with offsets as in :func:`score_toxicity`.

    ``sample`` limits texts with and without spans separately. Null spans are treated as empty, and
    the spans of duplicate texts are merged.
    """
    get_configured_session(annotated)
    text = quoted_col(text_col)
    offsets = F.transform(
        quoted_col(spans_col), lambda span: F.array(span["start"], span["end"])
    )
    metadata = annotated.select(*text_metadata_columns(text), offsets.alias("spans"))
    all_spans = F.flatten(F.collect_set("spans")).alias("spans")
    metadata = metadata.groupBy("text_hash", "bytes").agg(all_spans)
    table = _collect_sample(
        annotated, text_col, metadata.withColumn("toxic", F.size("spans") > 0), sample
    )
    annotations = iter(table["spans"].to_pylist())

    def label_tokens(texts: list[bytes]) -> tuple[TokenizedBatch, np.ndarray]:
        tokens = TokenizedBatch.of(texts)
        starts, ends = (
            byte_to_char_offsets(tokens.folded, pos)
            for pos in (tokens.starts, tokens.ends)
        )
        tags = np.zeros(len(starts), bool)
        for doc_index, text_start in enumerate(
            byte_to_char_offsets(tokens.folded, tokens.text_starts)
        ):
            for start, end in filter(lambda span: None not in span, next(annotations)):
                tags |= (
                    (tokens.owners == doc_index)
                    & (starts < text_start + end)
                    & (ends > text_start + start)
                )
        return tokens, tags

    batches = [
        label_tokens(batch) for batch in batch_by_bytes(table["text"], _BATCH_BYTES)
    ]
    return _fit(batches, np.array(table["toxic"].to_pylist(), bool))


def train_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: SampleBound = SAMPLE_PER_CLASS,
    min_lift: float = 20.0,
) -> ToxicityTagger:
    """Train on document-level ``labels``: toxic (1) or clean (0).

    A token in a toxic document is labelled toxic if it or one of its stems is at least ``min_lift``
    times as frequent in toxic documents as in clean ones, and the difference is statistically
    significant. Stems pool the evidence for inflected forms. Near-duplicates are counted once.

    ``sample`` limits toxic and clean texts separately. Rows with a null id, text or label are
    ignored, and a text with conflicting labels is treated as toxic. If no token is significant, the
    strongest candidates are still used to rank the texts, but all scores are close to 0. Scores are
    also close to 0 if the training set is empty.
    """
    get_configured_session(docs)
    doc_labels = labels.select(
        quoted_col(id_col).alias("id"),
        quoted_col(label_col).cast("boolean").alias("is"),
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.max("is").alias("toxic"))
    metadata = docs.select(
        quoted_col(id_col).alias("id"), *text_metadata_columns(quoted_col(text_col))
    ).join(doc_labels, "id")
    metadata = metadata.groupBy("text_hash", "bytes").agg(F.max("toxic").alias("toxic"))
    table = _collect_sample(docs, text_col, metadata, sample)
    table = table.filter(_novelty_mask(table["text"]))
    is_toxic = np.array(table["toxic"].to_pylist(), bool)

    batches = [
        TokenizedBatch.of(batch)
        for batch in batch_by_bytes(table["text"], _BATCH_BYTES)
    ]
    batch_ends = np.cumsum([len(tokens.text_starts) for tokens in batches])
    in_toxic_doc = [
        mask[tokens.owners]
        for mask, tokens in zip(np.split(is_toxic, batch_ends), batches)
    ]

    def label_batches(
        max_false_discoveries: float,
    ) -> list[tuple[TokenizedBatch, np.ndarray]]:
        tags = [np.zeros_like(mask) for mask in in_toxic_doc]
        for stem_bytes in (None, *_STEM_BYTES):
            stems = [_encode_stems(tokens, stem_bytes) for tokens in batches]
            toxic_stems = _select_toxic_stems(
                batches, stems, in_toxic_doc, min_lift, max_false_discoveries
            )
            for batch_tags, batch_stems, mask in zip(tags, stems, in_toxic_doc):
                batch_tags |= mask & (
                    find_sorted_indices(toxic_stems, batch_stems) >= 0
                )
        return list(zip(batches, tags))

    labelled_batches = label_batches(_FALSE_DISCOVERY_RATE)
    if any(tags.any() for _, tags in labelled_batches):
        return _fit(labelled_batches, is_toxic)
    return replace(
        _fit(label_batches(math.inf), is_toxic),
        calibration=np.array(_RANKING_ONLY_CALIBRATION),
    )


def _collect_sample(
    docs: DataFrame, text_col: str, metadata: DataFrame, bound: SampleBound
) -> pa.Table:
    metadata = materialize(metadata)
    sampled = bound.choose(metadata.where("toxic")).union(
        bound.choose(metadata.where("NOT toxic"))
    )
    table = fetch_texts(docs, quoted_col(text_col), sampled)
    # The two classes cover different hash ranges, so hash order alone would not interleave them.
    return table.take(np.random.default_rng(0).permutation(len(table)))


def _novelty_mask(texts: pa.ChunkedArray) -> pa.Array:
    """Return a mask of texts in which at least half the word trigrams occur in no earlier text."""
    trigrams, doc_indices, num_docs = [], [], 0
    for batch in batch_by_bytes(texts):
        tokens = TokenizedBatch.of(batch)
        bigrams = splitmix64(tokens.hashes) + np.roll(tokens.hashes, 1)
        trigrams.append(splitmix64(bigrams) + np.roll(tokens.hashes, 2))
        doc_indices.append((tokens.owners + num_docs).astype(np.int32))
        num_docs += len(batch)
    doc_indices = np.concatenate(doc_indices)
    _, first_indices, inverse = np.unique(
        np.concatenate(trigrams), return_index=True, return_inverse=True
    )
    is_new = doc_indices[first_indices][inverse] == doc_indices
    return pa.array(
        2 * np.bincount(doc_indices, is_new, num_docs)
        >= np.bincount(doc_indices, minlength=num_docs)
    )


def _select_toxic_stems(
    batches: Sequence[TokenizedBatch],
    stems: Sequence[np.ndarray],
    in_toxic_doc: Sequence[np.ndarray],
    min_lift: float,
    max_false_discoveries: float,
) -> np.ndarray:
    """Select stems associated with toxic documents, using a likelihood-ratio test on their counts.

    Each distinct word is counted once per document, so repetition within a document adds no evidence.
    """
    occurrences = []
    toxic_mask = []
    toxic_doc_stems = []
    for tokens, batch_stems, is_toxic in zip(batches, stems, in_toxic_doc):
        doc_hashes = splitmix64(tokens.owners.astype(np.uint64))
        distinct_indices = np.unique(tokens.hashes + doc_hashes, return_index=True)[1]
        occurrences.append(batch_stems[distinct_indices])
        toxic_mask.append(is_toxic[distinct_indices])
        first_indices = np.unique(
            (batch_stems + doc_hashes)[is_toxic], return_index=True
        )[1]
        toxic_doc_stems.append(batch_stems[is_toxic][first_indices])
    occurrences = np.concatenate(occurrences)
    toxic_mask = np.concatenate(toxic_mask)
    if toxic_mask.all() or not toxic_mask.any():
        return occurrences[:0]
    candidates, doc_counts = np.unique(
        np.concatenate(toxic_doc_stems), return_counts=True
    )
    candidates = candidates[doc_counts >= _MIN_DOCUMENTS]
    all_stems, all_counts = np.unique(occurrences, return_counts=True)
    counts = all_counts[find_sorted_indices(all_stems, candidates)]
    toxic_counts = np.bincount(
        find_sorted_indices(candidates, occurrences[toxic_mask]) + 1,
        minlength=len(counts) + 1,
    )[1:]

    base_rate = toxic_mask.mean()
    clean_counts = counts - toxic_counts
    log_likelihood_ratio = toxic_counts * np.log(toxic_counts / (counts * base_rate))
    log_likelihood_ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (counts * (1 - base_rate))
    )
    expected_false_discoveries = np.bincount(all_counts)[counts] * np.exp(
        -log_likelihood_ratio
    )
    meets_min_lift = toxic_counts / base_rate >= min_lift * clean_counts / (
        1 - base_rate
    )
    return candidates[
        meets_min_lift & (expected_false_discoveries <= max_false_discoveries)
    ]


def _fit(
    batches: Sequence[tuple[TokenizedBatch, np.ndarray]], is_toxic: np.ndarray
) -> ToxicityTagger:
    """Fit the CRF on token tags, then fit the score calibration on document labels."""
    toxic_features = [
        feature[tags]
        for tokens, tags in batches
        for feature in _extract_features(tokens)
    ]
    features, counts = np.unique(np.concatenate(toxic_features), return_counts=True)
    vocabulary = features[counts > 1]
    chains = [_build_crf_chains(tokens, vocabulary) for tokens, _ in batches]
    model = crf.fit(
        [(sequences, tags) for sequences, (_, tags) in zip(chains, batches)],
        len(vocabulary),
    )

    marginals = (model.marginals(sequences)[0] for sequences in chains)
    inputs = np.vstack(
        [
            _calibration_features(tokens, probs)
            for (tokens, _), probs in zip(batches, marginals)
        ]
    )
    weights = np.array(_PRIOR_CALIBRATION)
    for _ in range(200 if len(vocabulary) else 0):
        # Newton steps towards the MAP estimate, halved to avoid overshooting.
        scores = _logistic(inputs @ weights)
        gradient = inputs.T @ (is_toxic - scores) - (weights - _PRIOR_CALIBRATION)
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + np.eye(len(weights))
        weights += np.linalg.solve(hessian, gradient) / 2
    return ToxicityTagger(vocabulary, model, weights)


def _calibration_features(
    tokens: TokenizedBatch, toxic_probs: np.ndarray
) -> np.ndarray:
    """Return per-text features: intercept, log soft toxic count and log(token count / 100)."""
    num_docs = len(tokens.text_starts)
    # Square the marginals so that small probabilities do not add up to a high score in long texts.
    soft_counts = np.bincount(tokens.owners, toxic_probs**2, num_docs)
    lengths = np.bincount(tokens.owners, minlength=num_docs)
    return np.stack(
        [np.ones(num_docs), np.log(soft_counts + 1e-3), np.log((lengths + 1) / 100)],
        axis=1,
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _build_crf_chains(
    tokens: TokenizedBatch, vocabulary: np.ndarray
) -> crf.TokenSequences:
    index_type = np.min_scalar_type(-len(vocabulary) - 1)
    indices = [
        find_sorted_indices(vocabulary, feature).astype(index_type)
        for feature in _extract_features(tokens)
    ]
    return crf.TokenSequences(np.stack(indices), tokens.is_first)


def _extract_features(tokens: TokenizedBatch) -> Iterator[np.ndarray]:
    """Return hashed features for each token: word, stems, suffix, previous word and next word."""
    has_previous = ~tokens.is_first
    features = chain(
        (_encode_stems(tokens, stem_bytes) for stem_bytes in (None, *_STEM_BYTES)),
        [
            _pack_bytes(
                tokens,
                np.maximum(tokens.starts, tokens.ends - _SUFFIX_BYTES),
                tokens.ends,
            )
        ],
        [
            np.roll(tokens.hashes, 1) * has_previous,
            np.roll(tokens.hashes * has_previous, -1),
        ],
    )
    return (
        splitmix64(values) + np.uint64(index) for index, values in enumerate(features)
    )


def _encode_stems(tokens: TokenizedBatch, stem_bytes: int | None) -> np.ndarray:
    """Encode each token's first ``stem_bytes`` bytes as an integer, or the whole token if None."""
    if stem_bytes is None:
        return tokens.hashes
    return _pack_bytes(
        tokens, tokens.starts, np.minimum(tokens.ends, tokens.starts + stem_bytes)
    )


def _pack_bytes(
    tokens: TokenizedBatch, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Pack each text slice of one to eight bytes into a uint64."""
    windows = np.ndarray(
        len(tokens.folded) + 1, "<u8", tokens.folded + bytes(8), strides=(1,)
    )
    return windows[starts] << (64 - 8 * (ends - starts)).astype(np.uint64)
