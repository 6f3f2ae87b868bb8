"""Approximate nearest neighbours by largest inner product, with a forest of hash prefixes.

Each tree gives every vector a long string of bits, the sides of random hyperplanes it lies on, and keeps the vectors
sorted by it. A query descends every tree to the vectors that share its longest prefix. All trees then ascend
together, one bit shorter at a time, until enough different candidates have come up; these are ranked by their exact
inner products.

Vectors are dealt into blocks of a fixed size with a forest each, and every block of queries meets every block of
vectors. The share of a block that is looked at is the same for any number of vectors, and so is the recall.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omoplift.llm.tables import prepare


BLOCK_VECTORS = 8192
BLOCK_QUERIES = 16384
TREES = 96
BITS = 32
# Share of a block's vectors that come up as candidates before the trees stop ascending.
CANDIDATE_SHARE = 0.4


class PrefixForest:
    """Sorted arrays of hash strings over the rows of `vectors`, whose lengths may differ up to `longest`.

    Vectors get one more coordinate that brings them all to the same length, so that the largest inner product with a
    query is also the smallest angle.
    """

    def __init__(self, vectors: np.ndarray, longest: float, trees: int = TREES, seed: int = 7):
        rest = np.sqrt(np.maximum(0.0, 1.0 - np.einsum("ij,ij->i", vectors / longest, vectors / longest)))
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * BITS))
        codes = self._codes(np.column_stack((vectors / longest, rest)))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, points: np.ndarray) -> np.ndarray:
        """One hash string per tree and point, as a number."""
        bits = (points @ self.planes > 0).reshape(len(points), -1, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query the rows that share the longest prefixes with it, `wanted` or more if there are as many."""
        length = np.linalg.norm(queries, axis=1, keepdims=True)
        codes = self._codes(np.column_stack((queries / length, np.zeros(len(queries)))))
        trees, size = self.order.shape
        # Per number of dropped bits: where the prefix's rows begin and end in every tree.
        begins = np.empty((BITS + 1, trees, len(queries)), dtype=np.int32)
        ends = np.empty_like(begins)
        for dropped in range(BITS + 1):
            low = (codes >> dropped) << dropped
            for tree in range(trees):
                begins[dropped, tree] = np.searchsorted(self.codes[tree], low[tree])
                ends[dropped, tree] = np.searchsorted(self.codes[tree], low[tree] + (1 << dropped))
        reached = (ends - begins).sum(axis=1) >= min(wanted, size)
        first = reached.argmax(axis=0)
        for query, dropped in enumerate(first):
            found = np.zeros(size, dtype=bool)
            while True:
                for tree in range(trees):
                    found[self.order[tree, begins[dropped, tree, query]:ends[dropped, tree, query]]] = True
                if dropped == BITS or np.count_nonzero(found) >= wanted:
                    break
                dropped += 1
            yield np.flatnonzero(found)


def _nearest(forest: PrefixForest, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
             k: int, share: float) -> pd.DataFrame:
    wanted = max(4 * k, int(np.ceil(share * len(ids))))
    parts = (queries[i:i + 1024] for i in range(0, len(queries), 1024))
    candidates = chain.from_iterable(forest.candidates(part, wanted) for part in parts)
    out = []
    for query_id, query, rows in zip(query_ids, queries, candidates, strict=True):
        rows = rows[ids[rows] != query_id]
        scores = np.einsum("ij,j->i", vectors[rows], query)
        if len(rows) > k:
            # Ties with the k-th score stay until ids decide.
            kept = scores >= np.partition(scores, len(scores) - k)[-k]
            rows, scores = rows[kept], scores[kept]
        best = np.lexsort((ids[rows], -scores))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", share: float = CANDIDATE_SHARE) -> DataFrame:
    """The `k` nearest other vectors found for each query: query_id, rank from 1, vec_id and score.

    Nearness is the inner product in double precision, and ties go to the smaller id. Queries are the rows for which
    `is_query` holds; all rows are candidates, but not for their own id. Rows without an id, and vectors that are null,
    zero or hold null, infinite or undefined components, take no part. Rows repeated under one id count once, and
    vectors must have one length: those that differ from the most common one (the longer of two as common) take no part.
    """
    prepare(vectors.sparkSession)
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = (vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), numbers.alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("asks"))
            .withColumn("norm", norm).filter("norm > 0"))
    sizes = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.max("norm").alias("longest"),
                                                              F.count_if("asks").alias("asked"))
    size = sizes.orderBy(F.desc("n"), F.desc("width")).first()
    out = "query_id long, vec_id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks, query_blocks = -(-size["n"] // BLOCK_VECTORS), max(1, -(-size["asked"] // BLOCK_QUERIES))
    longest = size["longest"]
    rows = rows.filter(F.size("vector") == size["width"])
    place = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    held = rows.select(place(blocks).alias("block"), every(query_blocks).alias("query_block"), "id", "vector")
    asked = rows.filter("asks").select(every(blocks).alias("block"), place(query_blocks).alias("query_block"), "id", "vector")

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        held, asked = held.drop_duplicates("id"), asked.drop_duplicates("id")
        if not len(held) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        points = np.stack(held["vector"].to_numpy())
        forest = PrefixForest(points, longest)
        return _nearest(forest, held["id"].to_numpy(), points, asked["id"].to_numpy(),
                        np.stack(asked["vector"].to_numpy()), k, share)

    found = held.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block")).applyInPandas(search, out)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
