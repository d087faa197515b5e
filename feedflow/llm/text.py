"""Case folding, hashing and tokenization helpers for Spark columns and executor-side arrays."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_SPACE = ord(" ")
# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving other characters unchanged. Null is treated as empty."""
    # Fast path: lower() is much faster than translate() and equivalent for ASCII-only text.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.coalesce(lowered, F.lit(""))


def utf8(text: Column) -> Column:
    """Return ``text`` as UTF-8 bytes. Null is treated as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def digest(value: Column) -> Column:
    """Return the SHA-256 of ``value`` truncated to 16 bytes, for use as a comparison key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def digests_to_uint64_pairs(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert :func:`digest` values to a uint64 array of shape (n, 2)."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 hash to uint64 values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a uint64 hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def batch_by_bytes(
    texts: pa.Array, batch_bytes: int = 1 << 20
) -> Iterator[list[bytes]]:
    """Yield batches of about ``batch_bytes``, preserving order and never splitting a text.

    Empty input yields a single empty batch.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // batch_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts.slice(start, end - start).to_pylist()


def byte_to_char_offsets(
    text: bytes, offsets: Sequence[int] | np.ndarray
) -> np.ndarray:
    """Convert byte offsets in UTF-8 ``text`` to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    return np.asarray(offsets) - np.searchsorted(continuation_offsets, offsets)


@dataclass(frozen=True)
class TokenizedBatch:
    """Flattened words of a text batch. A word is a run of alphanumeric or non-ASCII characters."""

    folded: bytes
    """The normalized, lowercased texts, each followed by a space."""
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    """The index of the text that each word belongs to."""

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> TokenizedBatch:
        folded = b" ".join([*texts, b""]).translate(_NORMALIZATION_TABLE)
        bounds = np.flatnonzero(
            np.diff(np.frombuffer(folded, np.uint8) != _SPACE, prepend=False)
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        word_counts = np.diff(np.searchsorted(bounds[0::2], text_starts))
        text_ids = np.repeat(np.arange(len(texts)), word_counts)
        hashes = hash_words(folded.split())
        return cls(
            folded, text_starts[:-1], bounds[0::2], bounds[1::2], hashes, text_ids
        )

    @property
    def is_first(self) -> np.ndarray:
        """Boolean mask marking the first word of each text."""
        return np.diff(self.owners, prepend=-1) != 0


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)
