"""Vector codes, hard negatives and shards against brute force, on rows made up for these tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from omoplift.llm import hard_negatives, shard_tree, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string, size int"


def vectors(spark, count: int, seed: int = 1):
    """Clustered vectors with ties, a large group of copies and odd rows; returns the table and what counts of it."""
    r = np.random.default_rng(seed)
    points = (r.standard_normal((12, 16))[r.integers(0, 12, count)] + 0.3 * r.standard_normal((count, 16))).astype(np.float32)
    points[: count // 3] = points[0]
    rows = [(i, p.tolist(), None if i % 11 == 0 else int(i % 3), "clash", 1) for i, p in enumerate(points)]
    odd = [(count, None, 1, "", 1), (count + 1, [None] * 16, 1, "", 1), (count + 2, [float("nan")] * 16, 1, "", 1),
           (count + 3, [float("inf")] * 16, 1, "", 1), (count + 4, [1.0], 1, "", 1), (count + 5, [], None, "", 1)]
    return spark.createDataFrame(rows + odd, VECTORS).repartition(3), points.astype(np.float64)


@pytest.mark.parametrize("count", [3, 180, 2000])
def test_codes_equal_plain_rounds(spark, count):
    table, points = vectors(spark, count)
    whole = np.floor(points * 1024).astype(np.int64).reshape(count, 4, 4)
    books = whole[:256].transpose(1, 0, 2).copy()
    nearest = lambda part: ((whole[:, part, None] - books[part])**2).sum(axis=2)
    for _ in range(4):
        for part in range(4):
            near = nearest(part).argmin(axis=1)
            for entry in np.unique(near):
                own = whole[near == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    want = {i: ("".join(f"{nearest(p)[i].argmin():02x}" for p in range(4)), int(sum(nearest(p)[i].min() for p in range(4))))
            for i in range(0, count, 1 + count // 200)}
    coded, found = vector_codes.compress(table)
    assert np.array_equal(found, books)
    rows = {r["vec_id"]: r for r in vector_codes.with_group_error(coded, "label", "all").collect()}
    assert sorted(rows) == list(range(count)) and {i: (rows[i]["code"], rows[i]["error"]) for i in want} == want
    sums = Counter()
    for r in rows.values():
        sums[r["label"]] += r["error"]
    assert all(r["all"] == sums[r["label"]] and r["size"] == 1 for r in rows.values())


def test_codes_of_no_vectors(spark):
    coded, books = vector_codes.compress(vectors(spark, 5)[0].filter("embedding is null"))
    assert coded.count() == 0 and books.size == 0 and vector_codes.codebooks_digest(books)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 400)
    monkeypatch.setattr(hard_negatives, "STEP_ROWS", 32)
    table, points = vectors(spark, 1000)
    whole = np.floor(points * 256).astype(np.int64)
    known = [i for i in range(1000) if i % 11]
    want = set()
    for anchor in (i for i in known if i % 50 == 1):
        scores = whole @ whole[anchor]
        order = sorted(known, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if i % 3 == anchor % 3 and i != anchor][:5]:
            fits = [i for i in order if i % 3 != anchor % 3 and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            want |= {(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(fits[:10], 1)}
    out = hard_negatives.mine_hard_negatives(table.unionByName(table.limit(40)), F.col("vec_id") % 50 == 1).collect()
    assert len(out) == len(want) > 100 and {tuple(r) for r in out} == want
    assert hard_negatives.mine_hard_negatives(table.filter("label is null"), F.lit(True)).count() == 0


def shards_of(docs, **limits):
    key = [F.col("doc_id"), F.col("lang")]
    dimensions = [shard_tree.text_coordinate(F.col("source")), F.length("lang"), F.log2("bytes")]
    return shard_tree.assign_shards(docs, F.col("bytes"), dimensions, key, **limits)


def test_shards_are_even_gapless_and_close_in_metadata(spark):
    r = np.random.default_rng(2)
    rows = [(i, "hot" if i % 3 == 0 else f"s{r.integers(0, 40):02}" if i % 17 else None, "en", int(r.integers(1, 200)), "clash")
            for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, bytes long, shard string")
    out = shards_of(docs, shards=24).collect()
    assert sorted((r["doc_id"], r["source"], r["size"]) for r in out if r["source"]) == sorted((i, s, n) for i, s, _, n, _ in rows if s)
    size, slots, sources = Counter(), defaultdict(list), defaultdict(set)
    for row in out:
        size[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        sources[row["shard"]].add(row["source"])
    assert sorted(size) == list(range(24)) and max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / 24
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # A random deal would put all 42 sources into each shard.
    assert np.mean([len(s) for s in sources.values()]) < 21
    again = shards_of(docs.repartition(5), shards=24)
    assert {(r["doc_id"], r["shard"]) for r in again.collect()} == {(r["doc_id"], r["shard"]) for r in out}
    assert shards_of(docs, target_bytes=100_000).select("shard").distinct().count() == -(-sum(x[3] for x in rows) // 100_000)


def test_shards_of_few_odd_and_no_documents(spark):
    docs = spark.createDataFrame([(None, None, None, None)] * 2 + [(1, "", "", 10**9), (2, "a", "x", 0)],
                                 "doc_id long, source string, lang string, bytes long")
    out = shards_of(docs, shards=5).collect()
    assert len(out) == 4 and all(0 <= r["shard"] < 5 for r in out) and sum(r["size"] for r in out) == 10**9
    assert shards_of(docs.limit(0), shards=5).count() == 0
