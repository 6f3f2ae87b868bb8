"""Scoring texts with a smoothed n-gram model held as a weighted backoff automaton.

Words and n-grams are 64-bit hashes. Every context seen in training is a state; an arc for each word seen after it
carries log10((c(context word) + K p(word | shorter context)) / (c(context) + K)), and a failure arc of weight
log10(K / (c(context) + K)) leads to the state of the shorter context, down to the root. The root gives a word
(c - D) / N and all unknown words together D V / N, with D estimated from how many words occur once and twice
(absolute discounting), so the chances of all words add up to 1. A text is read once from left to right: each word
takes its arc, or failure arcs until one fits, and the weights add up.

The automaton of a large corpus fits no single machine. Documents are dealt into blocks of bounded size, and each
block gathers only the counts of n-grams that occur in it. A block sends its sorted distinct n-grams, packed into one
array per owner; owners add up the counts over all blocks and answer each block with an array in the same order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omoplift.llm.tables import prepare, text_or_empty
from omoplift.llm.word_arrays import mix, word_hashes

START, END = np.uint64(0x51A27), np.uint64(0xE0F)
# Characters of text per block, on average, which bounds the memory of a task.
BLOCK_CHARACTERS = 20_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Totals:
    """Training figures that every score needs: tokens, distinct tokens, and tokens that occur once and twice."""

    tokens: int
    distinct: int
    once: int
    twice: int

    @property
    def discount(self) -> float:
        return self.once / (self.once + 2 * self.twice) if self.once and self.twice else 0.5


def tokens_of(text: str | None) -> np.ndarray:
    """Hashes of the words of a text and of its end."""
    return np.append(word_hashes(text), END)


def ngrams_of(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 1, ..., order the hash of the n-gram that ends at each token; before the text stand start marks."""
    padded = np.concatenate((np.full(order - 1, START), tokens))
    out, key = [], np.zeros(len(tokens), dtype=np.uint64)
    for n in range(1, order + 1):
        first = order - n
        key = mix(key * _STEP + padded[first:first + len(tokens)] + np.uint64(n))
        out.append(key)
    return out


def _block_keys(texts, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Per n, the n-gram hashes of all texts one after another; and where each text starts."""
    each = [ngrams_of(tokens_of(t), order) for t in texts]
    sizes = np.array([len(keys[0]) for keys in each], dtype=np.int64)
    return [np.concatenate([keys[n] for keys in each]) for n in range(order)], np.cumsum(sizes) - sizes


def count_ngrams(blocks: DataFrame, order: int, owners: int) -> DataFrame:
    """Counts over all training documents for the n-grams of each block: block, owner, n, counts, and owners' figures.

    `blocks` has block, text and training. `counts` follows the block's distinct n-grams of that owner in ascending
    order. Rows with block -1 carry an owner's share of the training totals.
    """

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rows, (by_n, starts) = [], _block_keys(group["text"], order)
        weights = np.repeat(group["training"].to_numpy(dtype=bool), np.diff(np.append(starts, len(by_n[0]))))
        for n, keys in enumerate(by_n, 1):
            distinct, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place, weights=weights, minlength=len(distinct)).astype(np.int64)
            cuts = np.searchsorted(distinct, _owner_bounds(owners))
            for owner, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if b > a:
                    rows.append((key[0], owner, n, _pack_keys(distinct[a:b]), _pack_counts(counts[a:b])))
        return pd.DataFrame(rows, columns=["block", "owner", "n", "ngrams", "counts"])

    def add_up(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpack_keys(x) for x in group["ngrams"]]
        counts = np.concatenate([_unpack_counts(x, len(k)) for x, k in zip(group["counts"], keys, strict=True)])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, weights=counts, minlength=len(distinct)).astype("<i8")
        answers = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
        rows = [(block, key[0], key[1], _pack_counts(a), 0, 0, 0, 0)
                for block, a in zip(group["block"], answers, strict=True)]
        if key[1] == 1:
            rows.append((-1, key[0], 1, b"", int(total.sum()), int((total > 0).sum()), int((total == 1).sum()),
                         int((total == 2).sum())))
        return pd.DataFrame(rows, columns=["block", "owner", "n", "counts", "tokens", "distinct", "once", "twice"])

    packed = blocks.groupBy("block").applyInPandas(pack, "block int, owner int, n int, ngrams binary, counts binary")
    return packed.groupBy("owner", "n").applyInPandas(
        add_up, "block int, owner int, n int, counts binary, tokens long, distinct long, once long, twice long")


def _owner_bounds(owners: int) -> np.ndarray:
    return np.array([(i << 64) // owners for i in range(owners)] + [2**64 - 1], dtype=np.uint64)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Steps between ascending keys, all their first bytes, then all second ones and so on. The steps' high bytes are
    mostly zero, which the compression of shuffles makes use of."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_keys(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()
    return np.cumsum(steps, dtype=np.uint64)


def _pack_counts(counts: np.ndarray) -> bytes:
    """Most counts are small: one byte each, and 255 for those that follow at the end in eight."""
    large = counts >= 255
    return np.where(large, 255, counts).astype(np.uint8).tobytes() + counts[large].astype("<i8").tobytes()


def _unpack_counts(data: bytes, size: int) -> np.ndarray:
    counts = np.frombuffer(data, dtype=np.uint8, count=size).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, dtype="<i8", offset=size)
    return counts


class Automaton:
    """The part of the backoff automaton that one block of texts can reach.

    `arcs` has the weight of reading the last word of each n-gram of the full order: that of its own arc if training had
    the word after this context, else of the failure arcs down to a state that has one, and of the arc there. `path` says
    which of them each token of the block takes.
    """

    def __init__(self, by_n: list[np.ndarray], counts_of, totals: Totals, starts: np.ndarray, training_texts: int,
                 backoff: float):
        self.starts = starts
        arcs, shorter, seen_before = np.zeros(0), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for n, keys in enumerate(by_n, 1):
            distinct, place = np.unique(keys, return_inverse=True)
            counts = counts_of(n, distinct)
            # Any place where an n-gram occurs tells its context and the n-gram without its first word.
            example = np.empty(len(distinct), dtype=np.int64)
            example[place] = np.arange(len(place))
            if n == 1:
                self.known = counts[place]
                arcs = np.log10(self._root(counts, totals))
            else:
                context = seen_before[example]
                lower = arcs[shorter[example]]
                failure = np.log10(backoff / (context + backoff))
                followed = np.where(context > 0, counts, 0)
                arcs = np.where(followed > 0, np.log10((followed + backoff * 10.0**lower) / (context + backoff)), failure + lower)
            shorter = place
            # The context of the next longer n-gram at each token is the n-gram that ended one token before.
            seen_before = np.empty(len(place), dtype=np.int64)
            seen_before[1:] = counts[place[:-1]]
            seen_before[starts] = training_texts
        self.arcs, self.path = arcs, shorter

    @staticmethod
    def _root(counts: np.ndarray, t: Totals) -> np.ndarray:
        """The chance of each word without context; all unknown words share one."""
        if not t.tokens:
            return np.ones(len(counts))
        return np.where(counts > 0, (counts - t.discount) / t.tokens, t.discount * t.distinct / t.tokens)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over the tokens of each text, of which each has at least its end."""
        return np.add.reduceat(values, self.starts)

    def read(self) -> np.ndarray:
        """log10 of the chance of each text: the weights along its path from left to right, added up."""
        return self.sum_by_text(self.arcs[self.path])


def score_texts(docs: DataFrame, training: Column, order: int = 2, backoff: float = 200.0, text_col: str = "text",
                id_col: str = "doc_id") -> DataFrame:
    """Every document's id and scores under the model of the documents for which `training` holds.

    Columns: `id_col`, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score and score.
    `base_score` is that of single words with 0.1 added to each count; `score` is the automaton's. A null text is
    empty and has its end as only token. Without training documents every token is unknown and `score` is 0.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"), F.coalesce(training, F.lit(False))
                       .alias("training"))
    size = docs.agg(F.sum(F.length("text")).alias("characters"), F.count_if("training").alias("starts")).first()
    count = 1 + (size["characters"] or 0) // BLOCK_CHARACTERS
    block = F.pmod(F.xxhash64(id_col, "text"), F.lit(count)).cast("int")
    blocks = docs.withColumn("block", block)
    answers = count_ngrams(blocks.select("block", "text", "training"), order, count).checkpoint()
    figures = answers.filter("block = -1").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (
        "tokens", "distinct", "once", "twice")]).first()
    totals, starts = Totals(**figures.asDict()), size["starts"] or 0

    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        by_n, begins = _block_keys(texts["text"], order)
        packed = {(n, owner): data for n, owner, data in zip(answers["n"], answers["owner"], answers["counts"], strict=True)}

        def counts_of(n: int, distinct: np.ndarray) -> np.ndarray:
            cuts = np.searchsorted(distinct, _owner_bounds(count))
            return np.concatenate([_unpack_counts(packed[n, owner], b - a) for owner, (a, b) in enumerate(
                zip(cuts[:-1], cuts[1:], strict=True)) if b > a])

        model = Automaton(by_n, counts_of, totals, begins, starts, backoff)
        base = totals.tokens + 0.1 * (totals.distinct + 1)
        out = pd.DataFrame({"n_tokens": np.diff(np.append(begins, len(model.known))),
                            "n_known": model.sum_by_text((model.known > 0).astype(np.int64)),
                            "base_score": model.sum_by_text(np.log10((model.known + 0.1) / base)), "score": model.read()})
        out.insert(0, id_col, texts[id_col].to_numpy())
        out.insert(1, "held_out", ~texts["training"].to_numpy(dtype=bool))
        out.insert(4, "train_tokens", totals.tokens)
        return out

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
    return blocks.groupBy("block").cogroup(answers.filter("block >= 0").groupBy("block")).applyInPandas(score, schema)
