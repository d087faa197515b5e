"""A cuckoo filter of 64-bit hashes (Fan et al., 2014): approximate set membership with deletion."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_INITIAL_LOAD_FACTOR = 0.6


@dataclass(frozen=True)
class CuckooFilter:
    """Buckets of four 16-bit fingerprints (0 is empty). The false positive rate is 1 in 10,000."""

    buckets: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``hashes``, with spare capacity."""
        num_buckets = (
            1
            << int(
                len(hashes) / (_SLOTS_PER_BUCKET * _INITIAL_LOAD_FACTOR)
            ).bit_length()
        )
        while not (
            cuckoo_filter := cls(np.zeros((num_buckets, _SLOTS_PER_BUCKET), "<u2"))
        ).add(hashes):
            num_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means definitely absent; True, probably present."""
        fingerprints, bucket_ids = self._place(hashes)
        candidates = np.hstack(
            [
                self.buckets[bucket_ids],
                self.buckets[self._other(bucket_ids, fingerprints)],
            ]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Insert new keys. Return False if the filter is full, lost a key and must be rebuilt.

        Insertion is vectorised. In each round, one key per bucket takes a free slot or evicts an
        existing entry, and all unplaced keys move on to their alternate bucket.
        """
        rng, (fingerprints, bucket_ids) = np.random.default_rng(0), self._place(hashes)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                return True
            target_buckets, key_indices = np.unique(bucket_ids, return_index=True)
            is_free = self.buckets[target_buckets] == 0
            random_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(target_buckets))
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), random_slots)
            evicted = self.buckets[target_buckets, slots]
            self.buckets[target_buckets, slots], fingerprints[key_indices] = (
                fingerprints[key_indices],
                evicted,
            )
            fingerprints, bucket_ids = (
                fingerprints[fingerprints > 0],
                self._other(bucket_ids, fingerprints)[fingerprints > 0],
            )
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Remove previously added keys. Removing any other key may delete a colliding entry."""
        for fingerprint, bucket_id in zip(
            *(array.tolist() for array in self._place(hashes))
        ):
            if not self._clear(bucket_id, fingerprint):
                self._clear(self._other(bucket_id, fingerprint), fingerprint)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 48) % 0xFFFF + 1, hashes & (len(self.buckets) - 1)

    def _other(self, bucket_id, fingerprint):
        return (bucket_id ^ (fingerprint * 0x5BD1E995 >> 8)) & (len(self.buckets) - 1)

    def _clear(self, bucket_id: int, fingerprint: int) -> bool:
        slots = self.buckets[bucket_id].tolist()
        if fingerprint in slots:
            self.buckets[bucket_id, slots.index(fingerprint)] = 0
        return fingerprint in slots
