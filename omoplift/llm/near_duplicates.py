"""Classes of near-duplicate documents: Order MinHash finds candidates, banded alignment confirms them.

Every distinct text puts its sketches into buckets. A bucket may hold a large group of copies, so its texts are not
compared with each other but with one of them, the hub: the text that meets most others over all buckets, which for a
set of edited copies is the original. Texts that a link joins to others leave their buckets, so that a large group is
gone through once. Among the texts that still stand alone every bucket takes its next hub, until a round over all of them
finds no new link. What is left then are pairs of texts of different classes that no hub stands for. Bitmaps of their
shingles, and the number of shingles that no other text has, bound how similar two of them can be; the pairs that these
bounds allow are compared one by one, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omoplift.llm.order_minhash import aligned_similarity, labelled_shingles, sketches
from omoplift.llm.tables import WorkTables, prepare, text_or_empty
from omoplift.operators.joins import bounded_broadcast

SIMILARITY = 0.8
# 64-bit words of the bitmap that marks which shingles a text has.
MARKS = 32


def connected(links: DataFrame, work: WorkTables) -> DataFrame:
    """node and label for every end of the links (a, b); label is the smallest node that links lead to.

    Each step takes the smallest label among neighbours, then that label's own label, which halves long chains. The
    result is the table "labels" of `work`.
    """
    both = work.put("both", links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = work.put("labels", both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other")).select(
        "node", F.least("node", "other").alias("label")))
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("near"))
        nearer = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("near"))
        ahead = labels.select(F.col("node").alias("near"), F.col("label").alias("ahead"))
        nearer = work.put("labels", nearer.join(ahead, "near").select(
            "node", "label", F.least("near", "ahead").alias("next")))
        labels = nearer.select("node", F.col("next").alias("label"))
        if nearer.filter("next < label").isEmpty():
            work.drop("both")
            return labels


def _node(text_col: str):
    """A text's number among distinct texts: its 64-bit hash."""
    return F.xxhash64(text_or_empty(text_col))


def shared_buckets(docs: DataFrame, work: WorkTables, text_col: str = "text") -> DataFrame:
    """bucket, node and popularity for the distinct texts that share a sketch with another.

    `popularity` adds up how many texts there are in all buckets of a text.
    """

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("node")
            rows = [sketches(labelled_shingles(text)).view("int64") for text in batch["text"]]
            out = pd.DataFrame({"node": batch["node"], "bucket": rows}).explode("bucket").dropna()
            yield out.astype("int64")

    keys = (docs.select(_node(text_col).alias("node"), text_or_empty(text_col).alias("text"))
            .mapInPandas(sketched, "node long, bucket long").repartition("bucket").distinct())
    sizes = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = work.put("buckets", keys.join(sizes, "bucket"))
    popular = shared.groupBy("node").agg(F.sum("size").alias("popularity"))
    return work.put("buckets", shared.drop("size").join(popular, "node"))


def _marks(shingles: np.ndarray) -> np.ndarray:
    """Bitmap in which every shingle sets one bit."""
    bits = np.zeros(MARKS * 64, dtype=bool)
    bits[shingles % np.uint64(MARKS * 64)] = True
    return np.packbits(bits).view("int64")


def _shingle_table(docs: DataFrame, nodes: DataFrame, text_col: str) -> DataFrame:
    """node, its labelled shingles and their bitmap, for the given nodes.

    Copies of a text are dropped where they are read, before they are shuffled.
    """

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles = [labelled_shingles(t) for t in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "shingles": [s.view("int64") for s in shingles],
                                "marks": [_marks(s) for s in shingles]})

    texts = docs.select(_node(text_col).alias("node"), text_or_empty(text_col).alias("text"))
    return texts.join(bounded_broadcast(nodes), "node", "left_semi").dropDuplicates(["node"]).mapInPandas(shingled, "node long, shingles array<long>, marks array<long>")


def _with_labels(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    return buckets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def _unmet_pairs(buckets: DataFrame, labels: DataFrame, texts: DataFrame, similarity: float, work: WorkTables) -> DataFrame:
    """Pairs hub, node of texts that share a bucket but no class and may reach `similarity`.

    Two texts have at most as many shingles in common as either of them has in common with any text looked at here, and
    a text lacks at least one shingle of the other for every bit that is set in the other's bitmap only.
    """
    member = _with_labels(buckets, labels)
    mixed = member.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    member = work.put("members", member.join(mixed, "bucket", "left_semi").select("bucket", "node", "label"))
    texts = texts.join(member.select("node").distinct(), "node", "left_semi")
    lone = (texts.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
            .agg(F.count(F.lit(1)).alias("texts"), F.min("node").alias("node")).filter("texts = 1")
            .groupBy("node").agg(F.count(F.lit(1)).alias("lone")))
    sizes = texts.select("node", "marks", F.size("shingles").alias("size")).join(lone, "node", "left").select(
        "node", "marks", "size", (F.col("size") - F.coalesce("lone", F.lit(0))).alias("common"))
    # The slack covers rounding only.
    able = work.put("members", member.join(sizes.filter(F.col("common") >= similarity * F.col("size") - 1e-6), "node"))
    other = able.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("node", "label", "marks", "size", "common")])
    needed = (F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-6
    only = lambda one, two: sum(F.bit_count(F.get(one, F.lit(i)).bitwiseAND(F.bitwise_not(F.get(two, F.lit(i)))))
                                for i in range(MARKS))
    return (able.join(other, "bucket").filter(F.col("label") < F.col("other_label"))
            .filter(F.least("common", "other_common") >= needed)
            .filter(F.col("size") - only("marks", "other_marks") >= needed)
            .filter(F.col("other_size") - only("other_marks", "marks") >= needed)
            .select(F.col("other_node").alias("hub"), "node").distinct())


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY, text_col: str = "text") -> DataFrame:
    """node and label for the distinct texts that have near-duplicates; texts of one class share a label."""
    spark = docs.sparkSession
    prepare(spark)
    work = WorkTables(spark, "near-duplicates")
    buckets = shared_buckets(docs, work, text_col)
    texts = work.put("texts", _shingle_table(docs, buckets.select("node").distinct(), text_col))
    shingles = texts.select("node", "shingles")

    @F.pandas_udf("double")
    def aligned(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([aligned_similarity(a.view("uint64"), b.view("uint64"), similarity)
                          for a, b in zip(ones, others, strict=True)], dtype="float64")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs hub, node that are similar enough, as links a, b."""
        pairs = bounded_broadcast(work.put("pairs", pairs))
        return work.put("found", shingles.join(pairs, "node").withColumnRenamed("shingles", "one")
                        .join(shingles.withColumnRenamed("node", "hub"), "hub")
                        .filter(aligned("one", "shingles") > 0).select(F.col("hub").alias("a"), F.col("node").alias("b")))

    def joined(labels: DataFrame, found: DataFrame) -> DataFrame:
        """The classes after new links: a text's label stands for all the links found before."""
        return connected(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(found), work)

    def met(waiting: DataFrame, name: str) -> DataFrame:
        """bucket, node, popularity and hub for all texts but the hubs themselves."""
        hubs = waiting.groupBy("bucket").agg(F.max(F.struct("popularity", "node")).alias("hub"))
        return work.put(name, waiting.join(hubs.select("bucket", F.col("hub.node").alias("hub")), "bucket").filter("node != hub"))

    labels = spark.createDataFrame([], "node long, label long")
    buckets = waiting = met(buckets, "buckets")
    while True:
        found = linked(waiting.select("hub", "node").distinct())
        if found.isEmpty():
            break
        labels = joined(labels, found)
        waiting = met(waiting.drop("hub").join(labels, "node", "left_anti"), "waiting")
    found = linked(_unmet_pairs(buckets, labels, texts, similarity, work))
    if not found.isEmpty():
        labels = joined(labels, found)
    work.drop("buckets", "texts", "waiting", "members", "pairs", "found")
    return labels


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, text_col: str = "text",
                           id_col: str = "doc_id") -> DataFrame:
    """`id_col`, class_id and kept for every document.

    Documents are in one class if links of `similarity` or more lead from one to the other; `class_id` is the smallest
    id in it, and `kept` marks that document. Similarity is the share of five-word shingles in common, in the same
    order, out of all that either text has. Equal texts are in one class, and so are all without any text. If the
    kept id stands on several rows with the same text, all of them are marked.
    """
    labels = similar_texts(docs, similarity, text_col)
    rows = docs.select(F.col(id_col).alias("id"), _node(text_col).alias("node"))
    known = rows.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = known.groupBy("label").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "node")).alias("first"))
    return known.join(first, "label").select(
        F.col("id").alias(id_col), F.col("first.id").alias("class_id"),
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("node") == F.col("first.node"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, text_col: str = "text",
                         id_col: str = "doc_id") -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id, with all its columns."""
    labels = similar_texts(docs, similarity, text_col)
    rows = docs.select(F.col(id_col).alias("id"), _node(text_col).alias("node")).join(labels, "node", "left")
    first = rows.groupBy(F.coalesce("label", "node").alias("label")).agg(
        F.min(F.struct(F.col("id").isNull().alias("none"), "id", "node")).alias("first"))
    chosen = first.select(F.col("first.id").alias("__id"), F.col("first.node").alias("__node"))
    numbered = docs.withColumn("__text", _node(text_col))
    kept = numbered.join(chosen, (F.col("__text") == F.col("__node")) & F.col(id_col).eqNullSafe(F.col("__id")), "left_semi")
    return kept.dropDuplicates(["__text", id_col]).drop("__text")
