"""A cuckoo filter over 128-bit keys: a set that answers "maybe" or "no", and that keys can leave again.

Each key has a 16-bit mark and two buckets of four slots, either of which may hold the mark. The second bucket
follows from the first and the mark, so marks can move without their keys. Members are never denied.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
_MAX_MOVES = 500


def _buckets(h1: np.ndarray, h2: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mask = np.uint64(size - 1)
    mark = (h2.astype(np.int64).view(np.uint64) >> np.uint64(48)) | np.uint64(1)
    first = h1.astype(np.int64).view(np.uint64) & mask
    return mark, first, first ^ _step(mark, mask)


def _step(mark, mask):
    return (mark * np.uint64(0x5BD1E995)) & mask


class CuckooFilter:
    """`slots` is a (buckets, 4) array of marks, 0 for a free slot; the number of buckets is a power of two."""

    def __init__(self, buckets: int = 4, slots: np.ndarray | None = None):
        self.slots = np.zeros((buckets, SLOTS), dtype=np.uint16) if slots is None else slots

    @classmethod
    def holding(cls, h1: np.ndarray, h2: np.ndarray) -> CuckooFilter:
        """A filter of all the given distinct keys, as small as they allow."""
        buckets = 4
        while buckets * SLOTS * 0.9 < len(h1):
            buckets *= 2
        while True:
            made = cls(buckets)
            if made.insert(h1, h2):
                return made
            buckets *= 2

    def insert(self, h1: np.ndarray, h2: np.ndarray) -> bool:
        """Add keys; False if the filter is too full, which leaves it unusable."""
        size = len(self.slots)
        mask = size - 1
        for mark, at, other in zip(*(x.tolist() for x in _buckets(h1, h2, size)), strict=True):
            for bucket in (at, other):
                free = np.flatnonzero(self.slots[bucket] == 0)
                if len(free):
                    self.slots[bucket, free[0]] = mark
                    break
            else:
                bucket = other
                for move in range(_MAX_MOVES):
                    slot = (mark + move) % SLOTS
                    mark, self.slots[bucket, slot] = int(self.slots[bucket, slot]), mark
                    bucket ^= (mark * 0x5BD1E995) & mask
                    free = np.flatnonzero(self.slots[bucket] == 0)
                    if len(free):
                        self.slots[bucket, free[0]] = mark
                        break
                else:
                    return False
        return True

    def delete(self, h1: np.ndarray, h2: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for mark, at, other in zip(*(x.tolist() for x in _buckets(h1, h2, len(self.slots))), strict=True):
            for bucket in (at, other):
                found = np.flatnonzero(self.slots[bucket] == mark)
                if len(found):
                    self.slots[bucket, found[0]] = 0
                    break

    def may_hold(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        mark, first, second = _buckets(h1, h2, len(self.slots))
        mark = mark.astype(np.uint16)[:, None]
        return ((self.slots[first.astype(np.int64)] == mark) | (self.slots[second.astype(np.int64)] == mark)).any(axis=1)

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(slots=np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())
