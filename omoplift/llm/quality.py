"""Quality of documents by hierarchical empirical Bayes.

A logistic model reads each document: shares of kinds of characters, repetition, and words and beginnings of words that
labelled documents mark as signs of good or bad text. Beginnings stand for words whose endings vary. Its evidence is added up per site and per part of a site. A site's share of good
documents is shrunk toward the global share, and a part's toward its site's, the more so the fewer documents there
are; how strongly follows from how much sites differ at all. The odds of a document are then moved by how its part
compares with the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omoplift.llm.tables import prepare, text_or_empty
from omoplift.llm.word_arrays import is_space, word_hashes
from omoplift.operators import bounded_broadcast

# Labelled documents that the logistic model is fitted on at most, taken by a hash of their id.
TRAINING_ROWS = 8000
_WORD_SLOTS = 1 << 20
# Bytes that make up the beginning of a word.
_BEGINNING = 5
# Documents whose slots a fit looks at together. All of them at once would take many times the memory of the sample.
_FIT_ROWS = 500
# Signs taken up in the first step of a fit; each further step takes up to twice as many.
_FIRST_SIGNS = 40
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"|<>[]{}\\/=_~^", b"%$&#*@+", b"\n"]
_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.int64)
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _i


def text_figures(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Figures of a whole text, most of them shares, the slots of its distinct words and beginnings of words, and the
    slots' values: 1 for a word, the root of its share among all words for a beginning."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    words = word_hashes(text)
    size, count = max(1, len(data)), max(1, len(words))
    # Counted in pieces, so that a very long text needs no large array of class numbers.
    classes = sum((np.bincount(_CLASS_OF[data[i:i + (1 << 20)]], minlength=len(_CLASSES) + 1)
                   for i in range(0, len(data), 1 << 20)), np.zeros(len(_CLASSES) + 1))
    shares = np.sqrt(classes[:-1] / size)
    distinct, times = np.unique(words, return_counts=True)
    repeated = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0
    spaces = np.count_nonzero(is_space(data)) / size
    figures = [np.log1p(len(words)), len(distinct) / count, times.max(initial=0) / count, repeated, np.sqrt(spaces),
               min(30.0, size / count) / 10, float(len(words) == 0)]
    held = np.unique(distinct % np.uint64(_WORD_SLOTS))
    begun, times = np.unique(word_hashes(text, _BEGINNING) % np.uint64(_WORD_SLOTS), return_counts=True)
    slots = np.concatenate((held, begun + np.uint64(_WORD_SLOTS))).astype(np.int64)
    return np.concatenate((shares, figures)), slots, np.concatenate((np.ones(len(held)), np.sqrt(times / count)))


def _in_parts(slots: list[np.ndarray], values: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row number, slot and value of everything that the documents hold, some documents at a time."""
    for start in range(0, len(slots), _FIT_ROWS):
        some = slots[start:start + _FIT_ROWS]
        yield (np.repeat(np.arange(start, start + len(some)), [len(s) for s in some]), np.concatenate(some),
               np.concatenate(values[start:start + _FIT_ROWS]))


def _evidence(weight: np.ndarray, square: np.ndarray, good: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Per slot, minus the log of a bound on the chance that its documents are good as often as they are.

    `weight` and `square` add up the slot's values and their squares, `good` and `expected` the values times what the
    documents are and times what the model makes of them. The bound holds for any number of documents (Chernoff's).
    """
    share, chance = (np.clip(x / np.maximum(weight, 1e-12), 1e-9, 1 - 1e-9) for x in (good, expected))
    apart = share * np.log(share / chance) + (1 - share) * np.log((1 - share) / (1 - chance))
    return weight ** 2 / np.maximum(square, 1e-12) * apart


@dataclass(frozen=True)
class TextModel:
    """Logistic model over text figures and signs: telling words and beginnings of words."""

    mean: np.ndarray
    scale: np.ndarray
    signs: np.ndarray
    sign_scale: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, figures: np.ndarray, slots: list[np.ndarray], values: list[np.ndarray], good: np.ndarray,
            penalty: float = 2.0, sign_penalty: float = 0.1) -> TextModel:
        """Maximum likelihood with a quadratic penalty. Needs at least one row of each kind to learn from; otherwise the
        model knows only the share of good rows.

        Signs are taken up step by step. A slot becomes one when what the model does not explain yet about its documents
        is less likely than one in the number of slots that three or more documents hold, so the bar follows from the labels at hand.
        """
        rate = (good.sum() + 1) / (len(good) + 2)
        none = np.zeros(0)
        if good.all() or not good.any():
            return cls(np.zeros(1), np.ones(1), none.astype(np.int64), none, none, float(np.log(rate / (1 - rate))))
        filled = np.zeros(2 * _WORD_SLOTS, dtype=bool)
        for _, slot, _ in _in_parts(slots, values):
            filled[slot] = True
        filled = np.flatnonzero(filled)

        def total(share) -> np.ndarray:
            """Sum of share(row, value) for every filled slot."""
            sums = np.zeros(2 * _WORD_SLOTS)
            for row, slot, value in _in_parts(slots, values):
                np.add.at(sums, slot, share(row, value))
            return sums[filled]

        weight, square = total(lambda row, value: value), total(lambda row, value: value ** 2)
        good_weight = total(lambda row, value: value * good[row])
        scale = np.sqrt(square / total(lambda row, value: np.ones(len(value))))
        bar = np.log(max(1, np.count_nonzero((weight > 0) & (weight ** 2 >= 3 * square))))
        model = cls(figures.mean(axis=0), figures.std(axis=0) + 1e-6, none.astype(np.int64), none, none, 0.0)
        chance, step = np.full(len(good), good.mean()), _FIRST_SIGNS
        while True:
            evidence = _evidence(weight, square, good_weight, total(lambda row, value: value * chance[row]))
            evidence[np.searchsorted(filled, model.signs)] = 0
            new = np.argsort(-evidence)[:step]
            new = new[evidence[new] > bar]
            if len(model.weights) and not len(new):
                return model
            signs = np.union1d(model.signs, filled[new])
            model = replace(model, signs=signs, sign_scale=scale[np.searchsorted(filled, signs)])
            x = np.column_stack((np.ones(len(good)), model._inputs(figures, slots, values)))
            ridge = np.full(x.shape[1], penalty)
            ridge[0], ridge[x.shape[1] - len(signs):] = 1e-6, sign_penalty
            weights = _logistic_weights(x, good, ridge)
            model = replace(model, weights=weights[1:], intercept=float(weights[0]))
            chance, step = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))), 2 * step

    def _inputs(self, figures: np.ndarray, slots: list[np.ndarray], values: list[np.ndarray]) -> np.ndarray:
        z = np.clip((figures - self.mean) / self.scale, -8, 8)
        held = np.zeros((len(slots), len(self.signs)))
        if len(self.signs):
            for row, slot, value in _in_parts(slots, values):
                place = np.minimum(np.searchsorted(self.signs, slot), len(self.signs) - 1)
                known = self.signs[place] == slot
                held[row[known], place[known]] = value[known]
            held /= self.sign_scale
        return np.column_stack((z, np.maximum(0, np.abs(z) - 2), held))

    def log_odds(self, texts) -> np.ndarray:
        if not len(self.weights) or not len(texts):
            return np.full(len(texts), self.intercept)
        figures, slots, values = zip(*map(text_figures, texts), strict=True)
        return self._inputs(np.array(figures), list(slots), list(values)) @ self.weights + self.intercept


def _logistic_weights(x: np.ndarray, good: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Weights of the columns of `x` under a quadratic penalty of `ridge` each, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + np.diag(ridge), x.T @ (good - chance) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_text_model(docs: DataFrame, labels: DataFrame, good: Column, max_rows: int = TRAINING_ROWS,
                   text_col: str = "text", id_col: str = "doc_id") -> TextModel:
    """Fit on up to `max_rows` labelled documents. `good` is a condition on `labels`; null counts as not good.

    An id labelled more than once is good only if all its labels are. Where documents repeat an id, at most twice
    `max_rows` of them are used. One task fits the model on this bounded sample, and only its weights come back.
    """
    ids = labels.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("__id")).agg(
        F.min(F.coalesce(good, F.lit(False))).alias("__good"))
    chosen = F.broadcast(ids.orderBy(F.xxhash64("__id"), "__id").limit(max_rows))
    labelled = docs.select(F.col(id_col).alias("__id"), text_or_empty(text_col).alias("text")).join(chosen, "__id")

    def figures(batches):
        for batch in batches:
            rows = [text_figures(t) for t in batch["text"]]
            yield pd.DataFrame({"good": batch["__good"], "figures": [r[0] for r in rows], "slots": [r[1] for r in rows],
                                "values": [r[2] for r in rows]})

    def fitted(batches):
        if held := [batch for batch in batches if len(batch)]:
            rows = pd.concat(held)
            model = TextModel.fit(np.array(rows["figures"].tolist()), list(rows["slots"]), list(rows["values"]),
                                  rows["good"].to_numpy(dtype=bool))
            yield pd.DataFrame([vars(model)])

    sample = labelled.select("text", "__good").mapInPandas(
        figures, "good boolean, figures array<double>, slots array<long>, values array<double>").limit(2 * max_rows)
    model = sample.mapInPandas(fitted, "mean array<double>, scale array<double>, signs array<long>, "
                                       "sign_scale array<double>, weights array<double>, intercept double").collect()
    if not model:
        return TextModel.fit(np.zeros((0, len(text_figures("")[0]))), [], [], np.zeros(0, dtype=bool))
    *arrays, intercept = model[0]
    mean, scale, signs, sign_scale, weights = map(np.array, arrays)
    return TextModel(mean, scale, signs.astype(np.int64), sign_scale, weights, intercept)


def _pull(groups: DataFrame, rate: str, size: str, toward: float) -> float:
    """Documents' worth of weight for the level above: large when groups hardly differ beyond chance."""
    even = toward * (1 - toward)
    spread = groups.agg((F.sum(F.col(size) * F.pow(F.col(rate) - toward, F.lit(2))) / F.sum(size)).alias("v"),
                        (F.count(F.lit(1)) * even / F.sum(size)).alias("chance")).first()
    between = max((spread["v"] or 0.0) - (spread["chance"] or 0.0), 1e-6)
    return min(1e5, max(1.0, even / between - 1))


def site_shares(scored: DataFrame, chance: str, site: Column, part: Column) -> DataFrame:
    """site, part, site_share, part_share and global_share of good documents, from the evidence of all documents."""
    parts = scored.groupBy(site.alias("site"), part.alias("part")).agg(
        F.sum(chance).alias("good"), F.count(F.lit(1)).cast("double").alias("n")).checkpoint()
    total = parts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = (total["good"] or 0.5) / (total["n"] or 1.0)
    overall = min(1 - 1e-6, max(1e-6, overall))
    sites = parts.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    k_site = _pull(sites.withColumn("rate", F.col("site_good") / F.col("site_n")), "rate", "site_n", overall)
    k_part = _pull(parts.withColumn("rate", F.col("good") / F.col("n")), "rate", "n", overall)
    sites = sites.select(F.col("site").alias("s"), ((F.col("site_good") + k_site * overall) / (F.col("site_n") + k_site))
                         .alias("site_share"))
    return parts.join(sites, F.col("site").eqNullSafe(F.col("s"))).select(
        "site", "part", "site_share", ((F.col("good") + k_part * F.col("site_share")) / (F.col("n") + k_part))
        .alias("part_share"), F.lit(overall).alias("global_share"))


def classify(docs: DataFrame, model: TextModel, site_col: str = "source", part_col: str = "lang",
             threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """Add text_chance (from the text alone), site_share, part_share, quality (the posterior) and accepted.

    Every document stays and gets a result; a null text is empty, and null sites or parts are groups of their own.
    Columns already named like the added ones are replaced.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf("double")
    def log_odds(texts: pd.Series) -> pd.Series:
        return pd.Series(model.log_odds(texts.tolist()), dtype="float64")

    added = ("text_chance", "site_share", "part_share", "quality", "accepted")
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    odds = lambda share: F.log(share / (1 - share))
    scored = docs.drop(*added).withColumn("__odds", log_odds(F.col(text_col).cast("string")))
    shares = site_shares(scored.select(site_col, part_col, chance(F.col("__odds")).alias("__chance")), "__chance",
                         F.col(site_col), F.col(part_col)).checkpoint()
    shares = bounded_broadcast(shares.select([F.col(c).alias(f"__{c}") for c in shares.columns]))
    joined = scored.join(shares, F.col(site_col).eqNullSafe(F.col("__site")) & F.col(part_col).eqNullSafe(F.col("__part")))
    quality = chance(F.col("__odds") + odds(F.col("__part_share")) - odds(F.col("__global_share")))
    return (joined.withColumns({"text_chance": chance(F.col("__odds")), "site_share": F.col("__site_share"),
                                "part_share": F.col("__part_share"), "quality": quality})
            .withColumn("accepted", F.col("quality") >= threshold)
            .drop("__odds", *[f"__{c}" for c in ("site", "part", "site_share", "part_share", "global_share")]))
