"""Patients registered under two ids, found by probabilistic record linkage.

Two records of one patient agree on each field with some probability, two of different patients with another. These are
fitted to all pairs of the table by expectation maximisation. The pairs are never formed for it: what counts is how many
agree on exactly which fields, and that follows from the sizes of the groups that share values.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("family_name", "first_name", "ddn", "sexe", "postcode")


@cache
def _accents() -> tuple[str, str]:
    """Characters that are one letter with marks, and their letters; then the marks alone, which have none."""
    marked, plain, marks = [], [], []
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.combining(char):
            marks.append(char)
        elif unicodedata.decomposition(char):
            letters = [c for c in unicodedata.normalize("NFD", char) if not unicodedata.combining(c)]
            if len(letters) == 1 and letters != [char]:
                marked.append(char)
                plain += letters
    return "".join(marked + marks), "".join(plain)


def comparable(column: Column) -> Column:
    """A text without edge white space, case and accents; null if nothing is left."""
    trimmed = F.regexp_replace(column.cast("string"), r"(?U)^\s+|\s+$", "")
    marked, plain = _accents()
    return F.nullif(F.lower(F.translate(trimmed, marked, plain)), F.lit(""))


def agreement_counts(records: DataFrame, fields: tuple[str, ...] = FIELDS) -> np.ndarray:
    """For each set of fields, as bits of the index, how many pairs agree on these and no others."""
    known = reduce(Column.__and__, [(F.grouping(f) == 1) | F.col(f).isNotNull() for f in fields])
    left_out = sum(F.grouping(f).cast("int") * (1 << i) for i, f in enumerate(fields))
    groups = (records.cube(*fields).agg(F.count(F.lit(1)).alias("n"), known.alias("known"), left_out.alias("left_out"))
              .filter("known and n > 1").groupBy("left_out").agg(F.sum(F.expr("n * (n - 1) div 2")).alias("pairs")))
    everything = (1 << len(fields)) - 1
    pairs = [0] * (everything + 1)
    for row in groups.collect():
        pairs[everything - row["left_out"]] = row["pairs"]
    # From pairs that agree on at least these fields to those that agree on no others.
    for bit in range(len(fields)):
        for agreed in range(everything + 1):
            if not agreed >> bit & 1:
                pairs[agreed] -= pairs[agreed | 1 << bit]
    return np.array(pairs, dtype=np.float64)


def match_probabilities(counts: np.ndarray, records: int, steps: int = 100_000) -> np.ndarray:
    """For each set of agreeing fields the fitted probability that a pair is one patient."""
    agrees = np.arange(len(counts))[:, None] >> np.arange(len(counts).bit_length() - 1) & 1
    total = counts.sum()
    if not total:
        return np.zeros(len(counts))
    p, same, other = 1 / records, np.full(agrees.shape[1], 0.9), counts @ agrees / total
    chance = lambda rate: np.where(agrees, rate, 1 - rate).prod(axis=1)
    probability = np.zeros(len(counts))
    for _ in range(steps):
        one, two = p * chance(same), (1 - p) * chance(other)
        updated = np.divide(one, one + two, out=np.zeros_like(one), where=one + two > 0)
        matched, rest = counts * updated, counts * (1 - updated)
        p = matched.sum() / total
        same = matched @ agrees / matched.sum() if matched.sum() else same
        other = rest @ agrees / rest.sum() if rest.sum() else other
        done = np.abs(updated - probability).max() < 1e-13
        probability = updated
        if done:
            break
    return probability


def patients_under_two_ids(identities: DataFrame, least: float = 0.9) -> DataFrame:
    """Pairs of ids that belong to one patient with a probability of `least` or more: idpat_1, idpat_2, match_probability.

    Pairs are looked for only among records that share all fields of a combination that is telling enough.
    """
    records = identities.select("idpat", *[
        (F.col(f) if f in ("ddn", "sexe") else comparable(F.col(f))).alias(f) for f in FIELDS]).checkpoint()
    probability = match_probabilities(agreement_counts(records), max(1, records.count()))
    telling = [i for i, p in enumerate(probability) if p >= least]
    smallest = [i for i in telling if not any(j != i and j & i == j for j in telling)]
    if smallest == [0]:
        raise ValueError("the fields do not tell patients apart")
    other = records.select([F.col(c).alias(f"other_{c}") for c in records.columns])
    agrees = [F.coalesce(F.col(f) == F.col(f"other_{f}"), F.lit(False)) for f in FIELDS]
    agreed = sum(a.cast("int") * (1 << i) for i, a in enumerate(agrees))
    found = records.sparkSession.createDataFrame([], "idpat_1 string, idpat_2 string, match_probability double")
    for fields in smallest:
        shared = reduce(Column.__and__, [F.col(f) == F.col(f"other_{f}") for i, f in enumerate(FIELDS) if fields >> i & 1])
        pairs = records.join(other, shared & (F.col("idpat") < F.col("other_idpat")))
        found = found.unionByName(pairs.select(
            F.col("idpat").alias("idpat_1"), F.col("other_idpat").alias("idpat_2"),
            F.get(F.array(*map(F.lit, probability.tolist())), agreed).alias("match_probability")))
    return found.filter(F.col("match_probability") >= least).distinct()
