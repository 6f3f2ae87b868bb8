"""Shards of nearly equal bytes whose documents lie close together in their metadata, by a k-d tree.

The tree starts with all documents and as many shards as the target bytes ask for. A node with several shards is cut
along the metadata dimension in which its documents spread widest, at the weighted median: the place that leaves each
side the bytes of its shards. All nodes of a level are cut together. Only sums per node and bin are brought together, so
the work is spread over tasks however the documents are distributed.

Documents with the same value in a dimension follow each other by a hash of their key there, so a source that holds a
third of all documents is cut like any other range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omoplift.llm.tables import WorkTables, prepare
from omoplift.operators import assign_ids

# Bits of a place along a dimension: those of the value, then those of the hash that parts equal values.
VALUE_BITS, HASH_BITS = 38, 24
# Each pass over the documents divides the range that holds a median into 2^BIN_BITS bins.
BIN_BITS = 12
# Share of a shard's bytes by which a cut may miss its median before another pass looks closer.
SLACK = 0.0005


def text_coordinate(column: Column) -> Column:
    """A number that orders texts as their first six bytes do; null stays null."""
    first = F.substring(F.encode(column.cast("string"), "UTF-8"), 1, 6)
    return F.conv(F.rpad(F.hex(first), 12, "0"), 16, 10).cast("double")


@dataclass
class _Search:
    """The range of places that holds a node's median: it starts at `low` and is cut into bins of 2^`shift` places."""

    node: int
    shards: int
    dimension: int
    low: int
    shift: int
    wanted: float
    before: int = 0
    cut: int | None = None

    @property
    def left_shards(self) -> int:
        return self.shards // 2

    def narrow(self, at: int, before: int, inside: int, slack: float) -> None:
        """Go on within bin `at`, which has `inside` bytes and `before` bytes ahead of it, or settle for one of its ends."""
        self.low += at << self.shift
        self.before = before
        if self.shift == 0 or inside <= slack:
            nearer_end = self.wanted - before > before + inside - self.wanted
            self.cut = self.low + (nearer_end << self.shift)
        self.shift = max(0, self.shift - BIN_BITS)


def _places(rows: DataFrame, dimensions: int) -> DataFrame:
    """Turn `values` into `places`: whole numbers that keep the order of each dimension and fill the same range."""
    value = lambda i: F.get("values", F.lit(i))
    ends = rows.agg(*[f(value(i)) for i in range(dimensions) for f in (F.min, F.max)]).first()
    places = []
    for i in range(dimensions):
        low, high = ends[2 * i], ends[2 * i + 1]
        # A null value stands before all others.
        share = F.lit(0.0) if low is None or low == high else (value(i) - low) / (high - low)
        place = F.coalesce(F.floor(share * (2**VALUE_BITS - 2)) + 1, F.lit(0)).cast("long")
        places.append(F.shiftleft(place, HASH_BITS) + F.pmod(F.xxhash64(F.lit(i), "tie"), F.lit(2**HASH_BITS)))
    return rows.withColumn("places", F.array(*places)).drop("values", "tie")


def _medians(rows: DataFrame, nodes: dict[int, int], dimensions: int, slack: float) -> list[_Search]:
    """The cut of every node of `nodes` (first shard: number of shards) that has more than one shard."""
    spark = rows.sparkSession
    place = lambda i: F.get("places", F.lit(i))
    spread = rows.groupBy("shard").agg(F.sum("size").alias("bytes"), *[
        f(place(i)).alias(f"{f.__name__}{i}") for i in range(dimensions) for f in (F.min, F.max)]).collect()
    searches = []
    for node in spread:
        if nodes[node["shard"]] > 1:
            widest = max(range(dimensions), key=lambda i: node[f"max{i}"] - node[f"min{i}"])
            low, width = node[f"min{widest}"], node[f"max{widest}"] - node[f"min{widest}"] + 1
            search = _Search(node["shard"], nodes[node["shard"]], widest, low, max(0, width.bit_length() - BIN_BITS), 0.0)
            search.wanted = node["bytes"] * search.left_shards / search.shards
            searches.append(search)
    in_order = Window.partitionBy("shard").orderBy("bin")
    while going := {s.node: s for s in searches if s.cut is None}:
        # One row per node, and at most 2^(BIN_BITS + 1) bins of each: bounded by the number of shards.
        ranges = F.broadcast(spark.createDataFrame(
            [(s.node, s.dimension, s.low, s.shift, float(s.wanted), s.before) for s in going.values()],
            "shard int, dimension int, low long, shift int, wanted double, before long"))
        at = F.get("places", F.col("dimension")) - F.col("low")
        bins = (rows.join(ranges, "shard").withColumn("bin", F.expr("shiftright(places[dimension] - low, shift)"))
                .filter((at >= 0) & (F.col("bin") < 2 ** (BIN_BITS + 1)))
                .groupBy("shard", "bin", "wanted", "before").agg(F.sum("size").alias("inside")))
        reached = F.col("before") + F.sum("inside").over(in_order)
        crossed = (bins.withColumn("reached", reached).filter("reached >= wanted").groupBy("shard")
                   .agg(F.min(F.struct("bin", "reached", "inside")).alias("b")).select("shard", "b.*").collect())
        for found in crossed:
            going[found["shard"]].narrow(found["bin"], found["reached"] - found["inside"], found["inside"], slack)
    return searches


def assign_shards(docs: DataFrame, size: Column, dimensions: list[Column], key: list[Column], shards: int | None = None,
                  target_bytes: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` of every document (all by default), with its size, its shard from 0, and its slot there.

    Give the number of shards, or `target_bytes` for as many as all bytes need. `dimensions` are numbers; equal values,
    nulls among them, are parted by `key`, and only documents equal in that stay together. Slots run from 0 without gaps,
    in the order of the first dimension. A null size counts as 0. Existing columns size, shard and slot are replaced.
    Without documents the result is empty; there may be fewer documents than shards, which then stay empty.
    """
    spark = docs.sparkSession
    prepare(spark)
    work = WorkTables(spark, "shards")
    keep = [c for c in keep or docs.columns if c not in ("size", "shard", "slot")]
    kept = F.struct(*[F.col(c) for c in keep]).alias("kept")
    rows = work.put("rows", docs.select(kept, F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.lit(0).alias("shard"),
                                        F.array(*[d.cast("double") for d in dimensions]).alias("values"),
                                        F.xxhash64(*key).alias("tie")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    if shards is None:
        if not target_bytes:
            raise ValueError("give the number of shards or their target bytes")
        shards = max(1, -(-total // target_bytes))
    rows = work.put("rows", _places(rows, len(dimensions)))
    nodes = {0: shards}
    while max(nodes.values()) > 1:
        cuts = _medians(rows, nodes, len(dimensions), SLACK * total / shards)
        if not cuts:
            break
        nodes = {k: n for k, n in nodes.items() if n == 1}
        for s in cuts:
            nodes |= {s.node: s.left_shards, s.node + s.left_shards: s.shards - s.left_shards}
        table = F.broadcast(spark.createDataFrame([(s.node, s.dimension, s.cut, s.left_shards) for s in cuts],
                                                  "shard int, dimension int, cut long, step int"))
        beyond = F.get("places", F.col("dimension")) >= F.col("cut")
        rows = work.put("rows", rows.join(table, "shard", "left").select(
            "kept", "size", "places", (F.col("shard") + F.when(beyond, F.col("step")).otherwise(0)).alias("shard")))
    numbered = assign_ids(rows.withColumn("place", F.get("places", F.lit(0))).drop("places"), "slot",
                          [F.col("shard").asc(), F.col("place").asc()], -1)
    firsts = numbered.groupBy("shard").agg(F.min("slot").alias("first"))
    work.drop("rows")
    return numbered.join(F.broadcast(firsts), "shard").select(
        "kept.*", "size", "shard", (F.col("slot") - F.col("first")).alias("slot"))
