"""A cuckoo filter (Fan et al., 2014): a compact probabilistic set of 64-bit keys with deletion."""

from __future__ import annotations

import numpy as np

from troycast.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500
# Maximum load factor of a new filter, leaving headroom for later insertions.
INITIAL_LOAD_FACTOR = 0.7


class CuckooFilter:
    """Stores a 16-bit fingerprint of each key in one of two candidate buckets.

    There are no false negatives, and the false positive rate is about 1 in 10,000.
    """

    def __init__(self, data: bytes) -> None:
        self._buckets = np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """Build the smallest filter that fits the distinct ``keys`` within the load factor."""
        num_buckets = (
            1 << int(len(keys) / (SLOTS_PER_BUCKET * INITIAL_LOAD_FACTOR)).bit_length()
        )
        while not (new_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))).insert(
            keys
        ):
            num_buckets *= 2
        return new_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter in the format the constructor accepts."""
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be in the set."""
        fingerprints, first, second = self._places(keys)
        matches = (
            np.hstack([self._buckets[first], self._buckets[second]])
            == fingerprints[:, None]
        )
        return matches.any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if the filter overflowed, lost a key and must be rebuilt."""
        return all(self._settle(*entry) for entry in zip(*self._places(keys)))

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys. Each must have been inserted, or a colliding key could be removed."""
        for fingerprint, first, second in zip(*self._places(keys)):
            if not (
                self._swap(first, fingerprint, 0) or self._swap(second, fingerprint, 0)
            ):
                raise KeyError("the filter does not hold a key that is to be deleted")

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = mix64(keys.astype(np.uint64))
        fingerprints = np.maximum(hashes >> 48, 1)
        first = hashes % len(self._buckets)
        return fingerprints, first, self._other_bucket(first, fingerprints)

    def _other_bucket(
        self, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return (buckets ^ mix64(fingerprints)) % len(self._buckets)

    def _settle(self, fingerprint: int, first: int, second: int) -> bool:
        """Insert a fingerprint, evicting entries to their alternate buckets if no slot is free."""
        if self._swap(first, 0, fingerprint) or self._swap(second, 0, fingerprint):
            return True
        bucket = first
        for slot in np.random.default_rng(fingerprint).integers(
            SLOTS_PER_BUCKET, size=MAX_EVICTIONS
        ):
            fingerprint, self._buckets[bucket, slot] = (
                self._buckets[bucket, slot],
                fingerprint,
            )
            (bucket,) = self._other_bucket(bucket, np.array([fingerprint], np.uint64))
            if self._swap(bucket, 0, fingerprint):
                return True
        return False

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if int(old) in slots:
            self._buckets[bucket, slots.index(int(old))] = new
        return int(old) in slots
