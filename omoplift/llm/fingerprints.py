"""Fingerprints of documents as homomorphic multiset hashes of their paragraphs.

A paragraph (a line) hashes to a wide vector, and a document's fingerprint is the sum of its paragraphs' vectors
modulo 2^32 in every lane. The order of paragraphs does not matter, and a paragraph can be added to or taken from a
fingerprint without the rest of the document.

The vector has two parts. The first lanes are random bits of the whole paragraph, so fingerprints are equal only for
equal multisets of paragraphs. The others are themselves a sum over the paragraph: each short stretch of text that
starts at a word adds 1 or -1 to one lane. Inner products of those lanes estimate how much text two documents share,
down to parts of a paragraph.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omoplift.llm.tables import prepare
from omoplift.llm.word_arrays import is_space, mix

EXACT_LANES = 32
LIKENESS_LANES = 256
# Bytes of each stretch, about two or three words.
STRETCH = 16


def fingerprint(text: str | None) -> np.ndarray:
    """The sum of the vectors of the lines of `text`, as unsigned 32-bit lanes; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    exact = np.zeros(EXACT_LANES, dtype=np.uint32)
    for paragraph in data.split(b"\n"):
        exact += np.frombuffer(hashlib.shake_128(paragraph).digest(4 * EXACT_LANES), dtype="<u4")
    # Zeros after every paragraph keep its last stretches from reaching into the next one.
    padded = data.replace(b"\n", bytes(STRETCH) + b"\n") + bytes(STRETCH)
    characters = np.frombuffer(padded, dtype=np.uint8)[:len(padded) - STRETCH]
    word = ~is_space(characters) & (characters > 0)
    word[1:] &= ~word[:-1]
    starts = np.flatnonzero(word)
    eight = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))
    hashes = mix(mix(eight[starts]) + eight[starts + 8])
    signs = np.where(hashes >> np.uint64(63), 1.0, -1.0)
    shared = np.bincount((hashes % np.uint64(LIKENESS_LANES)).astype(np.int64), weights=signs, minlength=LIKENESS_LANES)
    return np.concatenate((exact, shared.astype(np.int64).astype(np.uint32)))


def add(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The fingerprint of the paragraphs of both."""
    return one + other


def remove(whole: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The fingerprint of what is left of `whole` without the paragraphs of `part`."""
    return whole - part


def to_text(lanes: np.ndarray) -> str:
    return base64.b64encode(lanes.astype("<u4").tobytes()).decode("ascii")


def from_text(value: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(value), dtype="<u4")


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of text that two documents have in common, out of what either holds, from 0 to 1."""
    if np.array_equal(one, other):
        return 1.0
    a, b = (x[EXACT_LANES:].view(np.int32).astype(np.float64) for x in (one, other))
    common = a @ b
    either = a @ a + b @ b - common
    return float(min(1.0, max(0.0, common / either))) if either > 0 else 0.0


def add_fingerprint(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """Add `out_col`: the fingerprint of each whole text as base64. A column of that name is replaced."""
    prepare(docs.sparkSession)

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([to_text(fingerprint(t)) for t in texts], dtype=object)

    return docs.withColumn(out_col, of(F.col(text_col).cast("string")))


def add_likeness(docs: DataFrame, one_col: str, other_col: str, out_col: str) -> DataFrame:
    """Add `out_col`: the likeness of two fingerprint columns; null where either is null."""

    @F.pandas_udf("double")
    def of(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([None if a is None or b is None else likeness(from_text(a), from_text(b))
                          for a, b in zip(ones, others, strict=True)], dtype="float64")

    return docs.withColumn(out_col, of(F.col(one_col), F.col(other_col)))
