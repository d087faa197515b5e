"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A *run* is a maximal sequence of words with smallest period q. Runs are detected with the
Karp-Miller-Rosenberg dictionary of basic factors, which ranks the n-grams of 1, 2, 4, ... words by
prefix doubling so that equal n-grams have equal ranks.

The occurrences of an n-gram of L words within a window of 2L words form an arithmetic progression,
so the gap between consecutive occurrences is the smallest period of their combined span. Each gap
is a candidate period. Adjacent positions with the same gap are merged into a maximal run, and runs
found at several n-gram sizes are deduplicated. A run of period q is detected at the first L >= q if
it has at least q + L words, which always holds for three repeats. Ranks are collision-free, so
there are no false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.llm.rows import quoted_col, get_configured_session, with_struct_fields
from feedflow.llm.text import batch_by_bytes, utf8

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_FIELDS = ["n_words", "n_dropped", "runs", "collapsed"]
_RESULT_TYPE = (
    "struct<n_words bigint, n_dropped bigint, "
    "runs array<struct<start bigint, length bigint, period bigint>>, collapsed binary>"
)


def collapse_runs(
    docs: DataFrame, text_col: str = "text", min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add the ``runs``, ``collapsed``, ``n_words`` and ``n_dropped`` columns to each document.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. ``runs`` lists the
    (start, length, period) of every run with at least ``min_words`` words and ``min_repeats``
    periods, sorted by start and then period. ``collapsed`` omits every word after the first period
    of any run, along with its preceding whitespace; the rest of the text is unchanged.

    Null or blank text has no words or runs and is returned unchanged. Rows are processed
    independently without a shuffle, so duplicate rows get identical results and empty input yields
    empty output. Texts are never truncated, and memory use is linear in text length.
    """
    if min_repeats < 3:
        raise ValueError("A run needs at least three repeats.")
    get_configured_session(docs)

    @F.arrow_udf(_RESULT_TYPE)
    def collapse(texts: pa.Array) -> pa.Array:
        chunks = [
            _collapse_batch(batch, min_words, min_repeats)
            for batch in batch_by_bytes(texts)
        ]
        return pa.concat_arrays(chunks)

    text = quoted_col(text_col)
    result = collapse(utf8(text))
    collapsed = F.coalesce(result["collapsed"].cast("string"), text)
    return with_struct_fields(
        docs, result.withField("collapsed", collapsed), _RESULT_FIELDS
    )


def find_runs(
    word_ids: np.ndarray, text_ids: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return sorted (start, length, period) rows for the runs in concatenated texts.

    ``word_ids`` holds the dictionary-encoded words, and ``text_ids`` the index of each word's text.
    """
    runs = [np.empty((0, 3), np.int64)]
    for ngram_size, positions, gaps in _find_ngram_repeats(word_ids, text_ids):
        order = np.argsort(positions)
        positions, gaps = positions[order], gaps[order]
        continues_run = (np.diff(positions, prepend=-2) == 1) & (
            np.diff(gaps, prepend=0) == 0
        )
        run_starts = np.flatnonzero(~continues_run)
        periods = gaps[run_starts]
        lengths = np.diff(run_starts, append=len(positions)) - 1 + periods + ngram_size
        is_long_enough = lengths >= np.maximum(min_words, min_repeats * periods)
        runs.append(
            np.column_stack([positions[run_starts], periods, lengths])[is_long_enough]
        )
    return np.unique(np.concatenate(runs), axis=0)[:, [0, 2, 1]]


def _find_ngram_repeats(
    word_ids: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, positions, gaps) for n-grams that recur within a window of 2n words.

    An n-gram that occurs only once in its text cannot be part of a repeat and is pruned, so
    ordinary prose has few candidates left after a few iterations. Ranks for each size are derived
    from those of the previous size, which are then discarded.
    """
    ngram_size = 1
    positions = np.arange(len(word_ids))
    keys = text_ids * len(word_ids) + word_ids
    while len(positions):
        order = np.argsort(keys, kind="stable")
        positions, keys = positions[order], keys[order]
        matches_previous = np.diff(keys, prepend=-1) == 0
        gaps = np.diff(positions, prepend=0)
        in_window = matches_previous & (gaps <= ngram_size)
        yield ngram_size, (positions - gaps)[in_window], gaps[in_window]

        is_repeated = matches_previous | np.append(matches_previous[1:], False)
        ranks = np.zeros(len(word_ids) + ngram_size, np.int64)
        positions = positions[is_repeated]
        ranks[positions] = np.cumsum(~matches_previous)[is_repeated]
        positions = positions[ranks[positions + ngram_size] > 0]
        keys = ranks[positions] * (len(word_ids) + 1) + ranks[positions + ngram_size]
        ngram_size *= 2


def _collapse_batch(
    texts: Sequence[bytes], min_words: int, min_repeats: int
) -> pa.StructArray:
    """Collapse the runs in a batch of texts. ``collapsed`` is null for texts without runs."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    word_offsets = np.searchsorted(starts, text_starts)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(word_offsets))

    runs = find_runs(
        _encode_words(data[in_word], ends - starts), text_ids, min_words, min_repeats
    )
    start, length, period = runs.T
    is_dropped_word = _coverage_mask(start + period, start + length, len(starts))
    is_dropped_byte = _coverage_mask(
        ends[start + period - 1], ends[start + length - 1], len(data)
    )
    collapsed = [None] * len(texts)
    for text_id in np.unique(text_ids[start]):
        text_slice = slice(text_starts[text_id], text_starts[text_id + 1] - 1)
        collapsed[text_id] = data[text_slice][~is_dropped_byte[text_slice]].tobytes()

    runs_per_text = pa.ListArray.from_arrays(
        np.searchsorted(start, word_offsets).astype(np.int32),
        pa.StructArray.from_arrays(
            [start - word_offsets[text_ids[start]], length, period], _RUN_FIELDS
        ),
    )
    counts = np.diff(word_offsets), np.bincount(
        text_ids[is_dropped_word], minlength=len(texts)
    )
    return pa.StructArray.from_arrays(
        [*counts, runs_per_text, pa.array(collapsed, pa.binary())], _RESULT_FIELDS
    )


def _encode_words(word_bytes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return words.dictionary_encode().indices.to_numpy()


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions in any [start, end) range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
