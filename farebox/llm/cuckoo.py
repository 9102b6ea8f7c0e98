"""A cuckoo filter: a compact set of keys that can also forget them.

Every key is a 64-bit hash.  It has two possible buckets of four slots and is stored as a 16-bit
fingerprint in one of them.  A key that was inserted is always found; another key is found by
mistake about once in 8,000 times.
"""

from __future__ import annotations

import random

import numpy as np

SLOTS = 4
KICKS = 500


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


class CuckooFilter:
    def __init__(self, buckets: int):
        """``buckets`` must be a power of two."""
        self.table = np.zeros((buckets, SLOTS), dtype=np.uint16)

    @classmethod
    def for_keys(cls, expected: int) -> CuckooFilter:
        """An empty filter with room for ``expected`` keys at four fifths of its slots."""
        return cls(1 << max(1, int(np.ceil(np.log2(max(1, expected) / (0.8 * SLOTS))))))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        own = cls(len(data) // (2 * SLOTS))
        own.table[:] = np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS)
        return own

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = _mix(np.asarray(keys, dtype=np.uint64))
        prints = (mixed >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
        first = mixed & np.uint64(len(self.table) - 1)
        return prints.astype(np.uint16), first.astype(np.int64), self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """The second bucket of a fingerprint; of the second bucket, the first."""
        return ((bucket.astype(np.uint64) ^ _mix(prints.astype(np.uint64))) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False if the filter is too full to hold them all."""
        for mark, a, b in zip(*self._places(keys), strict=True):
            for bucket in (a, b):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
            else:
                if not self._push(mark, b):
                    return False
        return True

    def _push(self, mark: np.uint16, bucket: int) -> bool:
        """Put a fingerprint into a full bucket by moving others to their second bucket."""
        draw = random.Random(int(mark))
        for _ in range(KICKS):
            slot = draw.randrange(SLOTS)
            mark, self.table[bucket, slot] = self.table[bucket, slot].copy(), mark
            bucket = int(self._other(np.array([bucket]), np.array([mark]))[0])
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Forget keys that were inserted; each call removes one copy of a key."""
        for mark, a, b in zip(*self._places(keys), strict=True):
            for bucket in (a, b):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, a, b = self._places(keys)
        return ((self.table[a] == marks[:, None]) | (self.table[b] == marks[:, None])).any(axis=1)
