"""License detection with a trained paragraph classifier.

The classifier (see ``license_model``) distinguishes known license families, unknown licenses and
non-license text. A family is reported only if the paragraph is also similar to one of that
family's templates: its notices and the paragraphs of its full texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedflow.llm import license_texts
from feedflow.llm.license_model import (
    LEGAL_WORDS,
    UNKNOWN,
    LicenseClassifier,
    fit_license_classifier,
    find_paragraph_spans,
    extract_features,
)
from feedflow.llm.rows import quoted_col, get_configured_session, share
from feedflow.llm.samples import SampleBound, fetch_texts, text_metadata_columns
from feedflow.llm.text import byte_to_char_offsets, batch_by_bytes, utf8

BACKGROUND_SAMPLE = SampleBound(total_bytes=1 << 20)

_FINDINGS_SCHEMA = (
    "array<struct<family: string, predicted: string, probability: double, similarity: double, "
    "start: int, end: int>>"
)
# Matches a compound SPDX expression, either after an SPDX tag or as a whole paragraph.
_SPDX_EXPRESSION = re.compile(
    rb"\W*+(SPDX-License-Identifier:\W*+)?([\w.+-]++(?:\)? (?:OR|AND) \(?[\w.+-]++)++)(?(1)|\W*\Z)"
)
# Minimum template similarity to report a finding, and to treat a paragraph as a quotation.
_LEAST_SHARE, _QUOTED_SHARE = 0.3, 0.8


class _ParagraphPrediction(NamedTuple):
    """Classifier output for a paragraph that contains license terms."""

    owner: int
    start: int
    end: int
    predicted: int
    probability: float
    similarities: np.ndarray


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    text_col: str = "text",
    min_confidence: float = 0.6,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Add ``licenses``, with one finding per license paragraph, and their sorted ``families``.

    A finding has the ``predicted`` class, its ``probability``, its ``similarity`` (the weighted
    fraction of that class's closest template found in the paragraph), and the paragraph's code
    point offsets. Its ``family`` is ``unknown`` unless the scores reach ``min_confidence`` and
    ``min_similarity``. Licenses share clauses and reference each other, so a paragraph that also
    appears in the text of the document's dominant family is assigned to that family. Each license
    in an SPDX expression produces a separate finding.

    Every paragraph is classified, regardless of text length and without a shuffle. Null and empty
    texts have no findings, duplicate rows get identical results, and empty input gives empty output.
    """
    shared_model = share(docs, classifier)
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        results = (
            detect_licenses(shared_model.value, batch, min_confidence, min_similarity)
            for batch in batch_by_bytes(texts)
        )
        return pa.array(
            [findings for batch in results for findings in batch], arrow_type
        )

    scanned = docs.withColumn(
        "licenses", scan.asNondeterministic()(utf8(quoted_col(text_col)))
    )
    return scanned.withColumn(
        "families", F.array_sort(F.array_distinct("licenses.family"))
    )


def read_license_texts(directory: str) -> list[tuple[str, bytes]]:
    """Return (family, text) for each distinct license in a local directory, or [] if it is missing.

    Files are named by SPDX identifier, as in the SPDX list and Debian's common licenses.
    """
    families = sorted(
        [*license_texts.TEMPLATES, *license_texts.FAMILY_ALIASES], key=len
    )
    family_by_text = {}
    for path in sorted(filter(Path.is_file, Path(directory).glob("*"))):
        matches = [name for name in families if re.match(rf"{name}\b", path.name)] or [
            UNKNOWN
        ]
        family_by_text[path.read_bytes()] = license_texts.FAMILY_ALIASES.get(
            matches[-1], matches[-1]
        )
    return [(family, text) for text, family in family_by_text.items()]


def train_license_classifier(
    docs: DataFrame,
    full_texts: Sequence[tuple[str, bytes]] = (),
    text_col: str = "text",
    notices: Mapping[str, Sequence[str]] = license_texts.TEMPLATES,
    sample_bound: SampleBound = BACKGROUND_SAMPLE,
) -> LicenseClassifier:
    """Train a classifier on full licenses, augmented ``notices`` and a sample of the corpus.

    Sampled paragraphs without legal keywords serve as context for notices and as negative
    examples. If the corpus has no text, a few built-in sentences are used instead.
    """
    get_configured_session(docs)
    text = quoted_col(text_col)
    table = fetch_texts(
        docs,
        text,
        sample_bound.choose(docs.select(*text_metadata_columns(text)).distinct()),
    )
    paragraphs = [
        doc[slice(*span)]
        for doc in table["text"].to_pylist()
        for span in find_paragraph_spans(doc)
    ]
    background = [
        para.decode(errors="replace")
        for para in paragraphs
        if not LEGAL_WORDS.search(para)
    ]
    return fit_license_classifier(notices, background, full_texts)


def detect_licenses(
    model: LicenseClassifier,
    texts: Sequence[bytes],
    min_confidence: float,
    min_similarity: float,
) -> list[list[tuple]]:
    """Return the license findings for each text."""

    def resolve_label(pred: _ParagraphPrediction) -> int:
        is_similar = pred.similarities[pred.predicted] >= min_similarity
        return (
            pred.predicted if is_similar and pred.probability >= min_confidence else 1
        )

    findings = [[] for _ in texts]
    for doc_idx, group in groupby(
        _classify_paragraphs(model, texts), lambda pred: pred.owner
    ):
        predictions, bytes_by_label = list(group), Counter()
        for pred in predictions:
            bytes_by_label[resolve_label(pred)] += pred.end - pred.start
        [(dominant_label, _)] = bytes_by_label.most_common(1)
        spans = byte_to_char_offsets(
            texts[doc_idx], [pred[1:3] for pred in predictions]
        ).tolist()
        for pred, span in zip(predictions, spans):
            is_quoted = pred.similarities[dominant_label] >= _QUOTED_SHARE
            family = model.classes[dominant_label if is_quoted else resolve_label(pred)]
            scores = pred.probability, pred.similarities[pred.predicted]
            findings[doc_idx].append(
                (family, model.classes[pred.predicted], *scores, *span)
            )
    return findings


def _classify_paragraphs(
    model: LicenseClassifier, texts: Sequence[bytes]
) -> Iterator[_ParagraphPrediction]:
    locations, paragraphs = [], []
    for doc_idx, text in enumerate(texts):
        may_have_expression = b" OR " in text or b" AND " in text
        for start, end in find_paragraph_spans(text):
            parts = (
                _split_spdx_expression(text[start:end])
                if may_have_expression
                else [text[start:end]]
            )
            locations += [(doc_idx, start, end)] * len(parts)
            paragraphs += parts
    rows, features = extract_features(paragraphs, model.ngrams)
    probabilities = model.probabilities(rows, features, len(locations))
    for row in np.flatnonzero(probabilities[:, 0] < 0.5):
        label = 1 + int(probabilities[row, 1:].argmax())
        row_features = features[slice(*np.searchsorted(rows, [row, row + 1]))]
        similarities = model.similarities(row_features)
        if similarities[1:].max() >= _LEAST_SHARE:
            yield _ParagraphPrediction(
                *locations[row], label, probabilities[row, label], similarities
            )


def _split_spdx_expression(paragraph: bytes) -> list[bytes]:
    """Split a compound SPDX expression into one tag per license, leaving other paragraphs as is."""
    match = _SPDX_EXPRESSION.match(paragraph)
    # Without an SPDX tag, require a version number to avoid matching headlines.
    if not match or not (match[1] or re.search(rb"-\d", match[2])):
        return [paragraph]
    license_ids = re.findall(rb"[\w.+-]+", match[2])[::2]
    return [b"SPDX-License-Identifier: " + license_id for license_id in license_ids]
