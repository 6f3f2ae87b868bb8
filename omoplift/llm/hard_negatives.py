"""Hard negatives for contrastive training: rows of another label that score close to, but below, an anchor's positives.

Vectors are dealt into blocks with an inverted multi-index each. Two codebooks, one per half of the components, divide a
block into cells. The best score that a cell can hold is the sum of two half-scores, each with the radius around its
codebook entry. A heap yields the cells by falling bound, and the search stops once no cell left can change what has been
found for any window of scores. Results are exact, whatever the codebooks.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omoplift.llm.tables import WorkTables, prepare

BLOCK_VECTORS = 32_768
BLOCK_ANCHORS = 4_096
# Entries per half; a block has the square of it in cells.
ENTRIES = 16
# Rows that are scored together at least, before the windows are looked at again.
STEP_ROWS = 2_048
# Components count as whole numbers of this part.
SCALE = 256


def _codebook(points: np.ndarray, entries: int, rounds: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries by k-means, the entry of each point, and the largest distance of an entry's points."""
    centres = points[np.random.default_rng(3).choice(len(points), min(entries, len(points)), replace=False)]
    for _ in range(rounds):
        near = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        used = np.bincount(near, minlength=len(centres))
        sums = np.column_stack([np.bincount(near, weights=column, minlength=len(centres)) for column in points.T])
        centres = np.where(used[:, None] > 0, sums / np.maximum(used, 1)[:, None], centres)
    near = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    radii = np.zeros(len(centres))
    np.maximum.at(radii, near, np.sqrt(((points - centres[near])**2).sum(axis=1)))
    return centres, near, radii


class MultiIndex:
    """Rows of a block by cell, with the ids and labels that come with them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, entries: int = ENTRIES):
        self.middle = points.shape[1] // 2
        halves = [_codebook(half, entries) for half in (points[:, :self.middle], points[:, self.middle:])]
        self.books = [(centres, radii) for centres, _, radii in halves]
        cells = halves[0][1] * len(halves[1][0]) + halves[1][1]
        order = np.lexsort((ids, cells))
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        self.bounds = np.searchsorted(cells[order], np.arange(len(halves[0][0]) * len(halves[1][0]) + 1))

    def cells(self, query: np.ndarray):
        """Cells by falling bound on their scores, each with that bound."""
        sides = []
        for (centres, radii), half in zip(self.books, (query[:self.middle], query[self.middle:]), strict=True):
            bound = centres @ half + radii * np.linalg.norm(half)
            order = np.argsort(-bound, kind="stable")
            sides.append((order.tolist(), bound[order].tolist()))
        (first, high), (second, wide) = sides
        heap = [(-high[0] - wide[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            # The slack covers rounding of the bound; scores are whole numbers.
            yield first[i] * len(second) + second[j], -bound + 1e-6 * (1 + abs(bound))
            if j + 1 < len(second):
                heapq.heappush(heap, (-high[i] - wide[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-high[i + 1] - wide[0], i + 1, 0))

    def best(self, query: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple]:
        """For each window (low, high) the ids and scores of the `k` best allowed rows within it, ties by smaller id."""
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0)) for _ in windows]
        waiting, pending = [], 0
        open_windows = set(range(len(windows)))

        def take_in(bound: float) -> None:
            """Score the waiting rows, and close the windows that rows scoring at most `bound` cannot change."""
            rows = np.concatenate(waiting)
            rows = rows[allowed[rows]]
            scores = self.points[rows] @ query
            for at in tuple(open_windows):
                low, high = windows[at]
                fits = (scores >= low) & (scores <= high)
                if len(found[at][0]) == k:
                    fits &= scores >= found[at][1][-1]
                if fits.any():
                    ids = np.concatenate((found[at][0], self.ids[rows[fits]]))
                    values = np.concatenate((found[at][1], scores[fits]))
                    top = np.lexsort((ids, -values))[:k]
                    found[at] = ids[top], values[top]
                if bound < low or len(found[at][0]) == k and found[at][1][-1] > bound:
                    open_windows.discard(at)

        for cell, bound in self.cells(query):
            if pending >= STEP_ROWS:
                take_in(bound)
                waiting, pending = [], 0
                if not open_windows:
                    return found
            waiting.append(np.arange(self.bounds[cell], self.bounds[cell + 1]))
            pending += len(waiting[-1])
        take_in(-np.inf)
        return found


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, k: int) -> DataFrame:
    """For each anchor and window of all blocks: anchor_id, window, other_id, score, the `k` best of each block.

    `anchors` has id, label, numbers and windows, an array of (window, low, high).
    """
    count = -(-anchors.count() // BLOCK_ANCHORS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    held = rows.select(place(blocks).alias("block"), every(count).alias("part"), "id", "label", "numbers")
    asked = anchors.select(every(blocks).alias("block"), place(count).alias("part"), "id", "label", "numbers", "windows")

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(asked):
            index = MultiIndex(held["id"].to_numpy(), held["label"].to_numpy(), np.stack(held["numbers"].to_numpy()).astype(np.float64))
            for anchor, label, numbers, windows in zip(asked["id"], asked["label"], asked["numbers"], asked["windows"], strict=True):
                same = index.labels == label
                allowed = same & (index.ids != anchor) if same_label else ~same
                best = index.best(np.asarray(numbers, dtype=np.float64), allowed, [(w["low"], w["high"]) for w in windows], k)
                for window, (ids, scores) in zip(windows, best, strict=True):
                    out.append(pd.DataFrame({"anchor_id": anchor, "window": window["window"], "other_id": ids,
                                             "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "window": [], "other_id": [], "score": []})

    found = held.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(
        search, "anchor_id long, window long, other_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                        high: int = 90, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding") -> DataFrame:
    """For each anchor and positive the best rows of other labels that score `low` to `high` percent of the positive.

    Columns: anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score. A score is the inner
    product with the anchor, of components counted as floor(256 x); higher scores come first, ties by smaller id. An
    anchor's positives are its best other rows of the same label. Rows without id or label take no part, nor do vectors
    that are null, hold null, infinite or undefined components, or differ in length from the most common one (the longer
    of two as common). A row repeated under one id counts once. Positives that score 0 or less have hardly any window, so
    mostly no negatives.
    """
    spark = vectors.sparkSession
    prepare(spark)
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 1)
    work = WorkTables(spark, "hard-negatives")
    rows = work.put("rows", vectors.filter(known & finite).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
        F.transform(numbers, lambda x: F.floor(x * SCALE).cast("long")).alias("numbers"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")).dropDuplicates(["id"]))
    most = rows.groupBy(F.size("numbers").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if most is None:
        return spark.createDataFrame([], result)
    rows = rows.filter(F.size("numbers") == most["width"])
    blocks = -(-most["count"] // BLOCK_VECTORS)
    anchors = rows.filter("asks").drop("asks")
    window = lambda name, low, high: F.struct(name.alias("window"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    anywhere = F.array(window(F.lit(0).cast("long"), F.lit(float("-inf")), F.lit(float("inf"))))
    near = work.put("positives", _search(rows, anchors.withColumn("windows", anywhere), blocks, True, positives).select(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # The least and the greatest whole score with low * positive <= 100 * score <= high * positive.
    least, most_allowed = -F.floor(-low * F.col("positive_score") / 100), F.floor(high * F.col("positive_score") / 100)
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(F.col("positive_id"), least, most_allowed)).alias("windows"))
    found = _search(rows, work.put("anchors", anchors.join(wanted, "id")), blocks, False, negatives)
    return found.withColumnRenamed("window", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
