"""A cuckoo filter over 64-bit hashes (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

It has no false negatives and a false positive rate of about one in ten thousand. Unlike a Bloom
filter, it supports deletion.
"""

from __future__ import annotations

from random import Random

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500
EMPTY = 0


class FilterFullError(Exception):
    """No slot could be freed. The filter has lost an entry and must be rebuilt with more slots."""


class CuckooFilter:
    """Buckets of 16-bit fingerprints. Each has two candidate buckets, derivable from each other."""

    def __init__(self, slots: bytes):
        self._buckets = np.frombuffer(slots, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        self._mask = len(self._buckets) - 1

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from the hashes with a load factor of at most 50%."""
        slots = max(SLOTS_PER_BUCKET, 2 << len(hashes).bit_length())
        while True:
            cuckoo_filter = cls(bytes(2 * slots))
            try:
                cuckoo_filter.add(hashes)
                return cuckoo_filter
            except FilterFullError:
                slots *= 2

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash may be in the filter."""
        fingerprints, primary, alternate = self._places(hashes)
        candidates = np.hstack([self._buckets[primary], self._buckets[alternate]])
        return (candidates == fingerprints[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Insert hashes, evicting existing fingerprints to their alternate buckets as needed."""
        rng = Random(0)
        for fingerprint, primary, alternate in zip(*self._places(hashes)):
            if not (
                self._swap(primary, EMPTY, fingerprint)
                or self._swap(alternate, EMPTY, fingerprint)
            ):
                self._force(primary, fingerprint, rng)

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes, each of which must have been added previously."""
        for fingerprint, primary, alternate in zip(*self._places(hashes)):
            if not (
                self._swap(primary, fingerprint, EMPTY)
                or self._swap(alternate, fingerprint, EMPTY)
            ):
                raise KeyError("the filter does not hold a hash that is to be removed")

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fingerprints = (hashes >> 40) % 0xFFFF + 1
        primary = hashes & self._mask
        return fingerprints, primary, self._other(primary, fingerprints)

    def _other(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * 0x5BD1E995)) & self._mask

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._buckets[bucket].tolist()
        if old in fingerprints:
            self._buckets[bucket, fingerprints.index(old)] = new
        return old in fingerprints

    def _force(self, bucket: int, fingerprint: int, rng: Random) -> None:
        for _ in range(MAX_EVICTIONS):
            slot = bucket, rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self._buckets[slot] = int(self._buckets[slot]), fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._swap(bucket, EMPTY, fingerprint):
                return
        raise FilterFullError
