"""Words of a text as arrays of 64-bit hashes, computed for a whole text at once.

A word is a run of characters other than space and the control characters 9 to 13; A-Z count as a-z. Each byte
value has a random 64-bit number, the numbers of a word are weighted by powers of an odd constant, and the sums
are read off a running total, so the cost does not depend on how many words there are.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Bytes hashed at once; longer texts are cut at white space. It bounds the working arrays, not the text.
_CHUNK = 1 << 18


def _powers(base: int) -> np.ndarray:
    out = np.full(_CHUNK + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _INVERSE_POWER = _powers(_BASE), _powers(_INVERSE)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are white space."""
    return _IS_SPACE[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a well-known avalanche hash)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _short(data: np.ndarray, first: int | None = None) -> np.ndarray:
    space = _IS_SPACE[data]
    inside = np.concatenate(([False], ~space, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if first:
        ends = np.minimum(ends, starts + first)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _POWER[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _INVERSE_POWER[starts])


def _long_word(data: np.ndarray) -> np.ndarray:
    """Hash of one word longer than a chunk: the hash of its pieces' hashes."""
    pieces = [_short(data[i:i + _CHUNK]) for i in range(0, len(data), _CHUNK)]
    value = np.zeros(1, dtype=np.uint64)
    for piece in pieces:
        value = mix(value * np.uint64(_BASE) + piece)
    return value


def word_hashes(text: str | None, first: int | None = None) -> np.ndarray:
    """The 64-bit hashes of the words of `text`, in order; none for a null or blank text.

    With `first`, only so many bytes at the beginning of each word count.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    if len(data) <= _CHUNK:
        return _short(data, first) if len(data) else np.zeros(0, dtype=np.uint64)
    cuts = np.flatnonzero(_IS_SPACE[data])
    out, start = [], 0
    while start < len(data):
        end = start + _CHUNK
        if end < len(data):
            at = np.searchsorted(cuts, end, side="right") - 1
            if at < 0 or cuts[at] < start:  # no white space within the chunk: one very long word
                after = np.searchsorted(cuts, end)
                end = int(cuts[after]) if after < len(cuts) else len(data)
                out.append(_short(data[start:start + first]) if first else _long_word(data[start:end]))
                start = end
                continue
            end = int(cuts[at]) + 1
        out.append(_short(data[start:end], first))
        start = end
    return np.concatenate(out)
