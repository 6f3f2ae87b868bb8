"""Order MinHash: sketches of a text that two texts share the more often, the fewer edits lie between them.

The text is the sequence of its runs of five words (shingles), each labelled with how often it occurred before, so
every labelled shingle is unique. One sketch takes the few labelled shingles with the smallest hashes under its own
hash function and keeps them in the order of the text. Texts agree on a sketch only if they share these shingles and
have them in the same order.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

from omoplift.llm.word_arrays import mix, word_hashes

WORDS = 5
SKETCHES = 32
# Shingles per sketch, and for short texts, of which so many might not be shared.
SAMPLED, SAMPLED_SHORT = 5, 1
# Texts with up to this many shingles count as short. Those from 4/5 of it have sketches of both kinds, so that two
# texts of 0.8 or more similarity always have one kind in common.
SHORT = 20
# Hashes held at once.
_TABLE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def labelled_shingles(text: str | None) -> np.ndarray:
    """Hashes of the runs of five words in order, each with its number of earlier occurrences.

    A text of one to four words is one shingle; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    length = min(WORDS, len(words))
    runs = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for i in range(length):
        runs = mix(runs * _STEP + words[i:i + len(runs)])
    order = np.argsort(runs, kind="stable")
    same = runs[order]
    first = np.flatnonzero(np.concatenate(([True], same[1:] != same[:-1])))
    earlier = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
    labels = np.empty(len(runs), dtype=np.uint64)
    labels[order] = earlier.astype(np.uint64)
    return np.where(labels > 0, mix(runs + labels * _STEP), runs)


def sketches(shingles: np.ndarray) -> np.ndarray:
    """Sketch hashes of a text: one per hash function and kind, none without shingles."""
    kinds = [SAMPLED] * (len(shingles) >= SHORT * 4 // 5) + [SAMPLED_SHORT] * (len(shingles) <= SHORT)
    if not len(shingles):
        return np.zeros(0, dtype=np.uint64)
    folded = shingles ^ (shingles >> np.uint64(32))
    out = []
    # Few hash functions at a time for long texts, to bound the table of hashes.
    together = max(1, min(SKETCHES, _TABLE // len(shingles)))
    for first in range(0, SKETCHES, together):
        seeds = _SEEDS[first:first + together]
        hashes = folded * seeds[:, None]
        hashes ^= hashes >> np.uint64(29)
        for sampled in kinds:
            chosen = np.sort(np.argpartition(hashes, sampled - 1, axis=1)[:, :sampled], axis=1)
            value = np.full(len(seeds), sampled, dtype=np.uint64) + seeds
            for shingle in shingles[chosen].T:
                value = mix(value * _STEP + shingle)
            out.append(value)
    return np.concatenate(out)


def aligned_similarity(one: np.ndarray, other: np.ndarray, least: float) -> float:
    """Labelled shingles that two texts share in the same order, over all they have; 0.0 if less than `least`.

    The alignment is the longest chain of shared shingles that rises in both texts. It is banded: a chain that reaches
    `least` cannot leave the diagonal further than the shingles it may skip.
    """
    total = len(one) + len(other)
    if not len(one) or not len(other):
        return float(total == 0)
    needed = least * total / (1 + least)
    if min(len(one), len(other)) < needed - 1e-9:
        return 0.0
    _, here, there = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    band = np.abs(here - there) <= total - 2 * needed + 1e-9
    here, there = here[band], there[band]
    if len(here) < needed - 1e-9:
        return 0.0
    chain = longest_rise(there[np.argsort(here)])
    similarity = chain / (total - chain)
    return similarity if similarity >= least - 1e-9 else 0.0


def longest_rise(places: np.ndarray) -> int:
    """Length of the longest rising subsequence of distinct numbers."""
    if len(places) < 2 or (places[1:] > places[:-1]).all():
        return len(places)
    ends: list[int] = []
    for place in places.tolist():
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)
