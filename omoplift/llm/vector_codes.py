"""Short codes for vectors: each of a few parts is replaced by the number of the nearest entry in its codebook.

Codebooks are refined by Lloyd's rounds on whole numbers, over all vectors. A round compares two trees: one over the parts
of a block of vectors, one over the entries. Bounds on the distance between two nodes rule out entries for all parts of a
node at once. A node left with one entry is assigned whole, by sums that the tree has at hand; the parts of leaves with
several entries left are compared one by one, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omoplift.llm.tables import WorkTables, prepare
from omoplift.operators.joins import bounded_broadcast

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Points per leaf of the tree over parts, at most.
LEAF = 32
# Whole numbers up to this size have squared distances and sums that double precision holds exactly.
LARGEST = 1 << 22


def tree_bounds(size: int, leaf: int) -> list[np.ndarray]:
    """Where the runs of each level of a balanced tree over `size` points begin and end, from the root down."""
    bounds = [np.array([0, size])]
    while np.diff(bounds[-1]).max() > leaf:
        ends = bounds[-1]
        bounds.append(np.unique(np.concatenate((ends, ends[:-1] + np.diff(ends) // 2))))
    return bounds


class Tree:
    """Boxes and sums of the nodes of a balanced tree, cut at medians of the component in which a node is widest."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.bounds = tree_bounds(len(points), leaf)
        self.order = np.arange(len(points))
        for ends in self.bounds[:-1]:
            for a, b in pairwise(ends):
                if b - a > 1:
                    part = points[self.order[a:b]]
                    widest = np.argmax(part.max(axis=0) - part.min(axis=0))
                    self.order[a:b] = self.order[a:b][np.argpartition(part[:, widest], (b - a) // 2)]
        self.points = points[self.order]
        self.low = [np.minimum.reduceat(self.points, b[:-1]) for b in self.bounds]
        self.high = [np.maximum.reduceat(self.points, b[:-1]) for b in self.bounds]
        self.sums = [np.add.reduceat(self.points, b[:-1]) for b in self.bounds]

    def parents(self, level: int) -> np.ndarray:
        """For each node of a level, its parent in the level above."""
        return np.searchsorted(self.bounds[level - 1], self.bounds[level][:-1], side="right") - 1


def _rule_out(tree: Tree, level: int, nodes: np.ndarray, groups: Tree, depth: int, possible: np.ndarray) -> None:
    """Clear the pairs of `possible` whose boxes are further apart than the node surely is from another group's entries."""
    node, group = np.nonzero(possible)
    low, high = tree.low[level][nodes][node], tree.high[level][nodes][node]
    first, last = groups.low[depth][group], groups.high[depth][group]
    nearest = np.maximum(0, np.maximum(first - high, low - last))
    furthest = np.maximum(high - first, last - low)
    reach = np.minimum.reduceat((furthest**2).sum(axis=1), np.searchsorted(node, np.arange(len(nodes))))
    out = (nearest**2).sum(axis=1) > reach[node]
    possible[node[out], group[out]] = False


def assign(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (the first of equally near ones), and per entry the sum and number of its points.

    Both hold whole numbers in double precision. The trees are descended together, a level of each at a time.
    """
    tree, groups = Tree(points, LEAF), Tree(entries, 1)
    chosen = np.empty(len(points), dtype=np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), dtype=np.int64)
    nodes, possible, level, depth = np.array([0]), np.ones((1, 1), dtype=bool), 0, 0
    while len(nodes):
        _rule_out(tree, level, nodes, groups, depth, possible)
        bounds, single = tree.bounds[level], depth == len(groups.bounds) - 1
        if single:
            sole = possible.sum(axis=1) == 1
            for node, entry in zip(nodes[sole], groups.order[possible[sole].argmax(axis=1)], strict=True):
                chosen[tree.order[bounds[node]:bounds[node + 1]]] = entry
                sums[entry] += tree.sums[level][node]
                counts[entry] += bounds[node + 1] - bounds[node]
            nodes, possible = nodes[~sole], possible[~sole]
        if single and level == len(tree.bounds) - 1:
            break
        if not single:
            depth += 1
            possible = possible[:, groups.parents(depth)]
        if level < len(tree.bounds) - 1:
            level += 1
            parents = tree.parents(level)
            children = np.flatnonzero(np.isin(parents, nodes))
            nodes, possible = children, possible[np.searchsorted(nodes, parents[children])]
    for node, left in zip(nodes, possible, strict=True):
        run = slice(tree.bounds[-1][node], tree.bounds[-1][node + 1])
        numbers = np.sort(groups.order[left])
        near = entries[numbers]
        best = numbers[((near**2).sum(axis=1) - 2 * tree.points[run] @ near.T).argmin(axis=1)]
        chosen[tree.order[run]] = best
        np.add.at(sums, best, tree.points[run])
        counts += np.bincount(best, minlength=len(entries))
    return chosen, sums, counts


def _parts_of(numbers: pd.Series, codebooks: np.ndarray) -> np.ndarray:
    """Vectors as part, vector, component."""
    return np.stack(numbers.to_numpy()).astype(np.float64).reshape(len(numbers), len(codebooks), -1).transpose(1, 0, 2)


def _refined(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean, rounded down, of the parts nearest to it."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(codebooks.shape), np.zeros(codebooks.shape[:2])
        for batch in batches:
            if len(batch):
                for part, points in enumerate(_parts_of(batch["numbers"], codebooks)):
                    _, own_sums, own_counts = assign(points, codebooks[part])
                    sums[part] += own_sums
                    counts[part] += own_counts
        part, entry = np.nonzero(counts)
        totals = np.column_stack((counts[part, entry], sums[part, entry])).astype(np.int64)
        width = totals.shape[1]
        yield pd.DataFrame({"part": np.repeat(part, width), "entry": np.repeat(entry, width),
                            "place": np.tile(np.arange(width), len(part)), "total": totals.ravel()})

    # As many rows as the codebooks have numbers.
    totals = (rows.select("numbers").mapInPandas(add_up, "part int, entry int, place int, total long")
              .groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).toPandas())
    table = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
    table[totals["part"], totals["entry"], totals["place"]] = totals["total"]
    counts, sums = table[:, :, :1], table[:, :, 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(np.float64)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The vectors with their code and error, and the codebooks as part, entry, component.

    Components count as floor(scale * x). `code` has two hex digits per part, and `error` is the squared distance from
    the entries it stands for. The codebooks start from the vectors with the smallest ids, as many as there are entries.
    Left out are vectors that are null, hold null, infinite or undefined components, or differ in length from the most
    common one (the longer of two as common). Other columns stay, but for columns named code and error. The length must
    be a multiple of `parts`, and scaled components at most LARGEST.
    """
    spark = vectors.sparkSession
    prepare(spark)
    if not 1 <= entries <= 256:
        raise ValueError("two hex digits stand for 1 to 256 entries")
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(numbers, lambda x: F.floor(x * scale).cast("double"))
    kept = vectors.drop("code", "error").filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    widths = kept.groupBy(F.size(vector_col).alias("width")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.array_max(F.transform(whole, F.abs))).alias("largest"))
    most = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if most is None:
        return kept.select("*", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0))
    if most["width"] % parts or most["largest"] > LARGEST:
        raise ValueError(f"vectors of length {most['width']} and components up to {most['largest']} cannot be coded")
    work = WorkTables(spark, "vector-codes")
    rows = work.put("rows", kept.filter(F.size(vector_col) == most["width"]).withColumn("numbers", whole.cast("array<int>")))
    first = rows.select(id_col, "numbers").orderBy(F.col(id_col).asc_nulls_last(), "numbers").limit(entries).collect()
    codebooks = _parts_of(pd.Series([r["numbers"] for r in first]), np.empty(parts))
    for _ in range(rounds):
        codebooks = _refined(rows, codebooks)

    @F.pandas_udf("code string, error long")
    def coded(numbers: pd.Series) -> pd.DataFrame:
        codes, error = np.empty((len(numbers), parts), dtype=np.uint8), np.zeros(len(numbers))
        for part, points in enumerate(_parts_of(numbers, codebooks) if len(numbers) else []):
            chosen, _, _ = assign(points, codebooks[part])
            codes[:, part] = chosen
            error += ((points - codebooks[part][chosen])**2).sum(axis=1)
        return pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": error.astype(np.int64)})

    return rows.withColumn("__coded", coded("numbers")).select(*kept.columns, "__coded.*"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers by part, entry and component, as decimal text joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def with_group_error(coded: DataFrame, group_col: str, out_col: str) -> DataFrame:
    """Add `out_col`: the error summed over all vectors of the same group; those without one are a group, too."""
    totals = coded.groupBy(F.col(group_col).alias("__group")).agg(F.sum("error").alias(out_col))
    return coded.join(bounded_broadcast(totals), F.col(group_col).eqNullSafe(F.col("__group"))).drop("__group")
