"""A vectorised cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) that operates on arrays of keys."""

from __future__ import annotations

import numpy as np

_SLOTS_PER_BUCKET = 4
_TARGET_LOAD = 0.85
_MAX_KICKS = 500


class CuckooFilter:
    """An approximate set of uniformly hashed 64-bit keys, stored as 16-bit fingerprints.

    The false positive rate is at most 1 in 8,000. Only delete keys that were inserted; deleting any other key
    could remove a colliding key's fingerprint.
    """

    def __init__(self, data: bytes) -> None:
        self._buckets = np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter just large enough to hold the distinct ``keys``."""
        num_buckets = (
            1 << int(len(keys) / _SLOTS_PER_BUCKET / _TARGET_LOAD).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
        ).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._locate(keys)
        return self._holds(buckets, fingerprints) | self._holds(
            self._other(buckets, fingerprints), fingerprints
        )

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if the filter overflowed, in which case it has lost entries and must be rebuilt."""
        buckets, fingerprints = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            # One fingerprint per bucket takes a free slot or evicts an entry; the rest try their alternate bucket.
            unique_buckets, first_indices = np.unique(buckets, return_index=True)
            is_free = self._buckets[unique_buckets] == 0
            eviction_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(unique_buckets))
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            fingerprints[first_indices], self._buckets[unique_buckets, slots] = (
                self._buckets[unique_buckets, slots],
                fingerprints[first_indices],
            )
            buckets = self._other(buckets, fingerprints)[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        buckets, fingerprints = self._locate(keys)
        while len(fingerprints):
            buckets = np.where(
                self._holds(buckets, fingerprints),
                buckets,
                self._other(buckets, fingerprints),
            )
            if not self._holds(buckets, fingerprints).all():
                raise KeyError("a key to delete is not in the filter")
            unique_buckets, first_indices = np.unique(buckets, return_index=True)
            self._buckets[
                unique_buckets,
                (
                    self._buckets[unique_buckets] == fingerprints[first_indices, None]
                ).argmax(axis=1),
            ] = 0
            buckets = np.delete(buckets, first_indices)
            fingerprints = np.delete(fingerprints, first_indices)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's primary bucket and fingerprint. Fingerprints are never 0, which marks a free slot."""
        return keys & (len(self._buckets) - 1), np.maximum(keys >> 48 & 0xFFFF, 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints * 0x9E3779B97F >> 12)) & (
            len(self._buckets) - 1
        )

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self._buckets[buckets] == fingerprints[:, None]).any(axis=1)
