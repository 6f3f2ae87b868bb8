"""Removal of lines that many documents share, kept up to date as documents come and go.

The index has two parts. An exact table counts, for every line key, the documents that hold it. A cuckoo filter
per shard of the key space holds the keys that reach the limit. New documents raise the counts and deleted ones
lower them; keys that cross the limit enter or leave their shard's filter, so deleting what was inserted restores
the index. To clean documents, their lines are first asked of the filters, which turn most away; the rest are
checked against the exact table.

A line's key is the line without white space at both ends and with A-Z as a-z, as a 128-bit hash. Blank lines have
no key and always stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omoplift.llm.cuckoo import CuckooFilter
from omoplift.llm.tables import prepare, row_key, text_or_empty

WHITE = b" \t\n\x0b\x0c\r"
# Copies of each filter and each frequent key; the lines of a key are dealt over them, so one found in a large share
# of all documents spreads over as many tasks.
SALTS = 16
# Frequent keys that a shard's filter is planned for.
SHARD_KEYS = 50_000

_LINES = "k1 long, k2 long, position int, h1 long, h2 long"


def keyed_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per line that has a key: the document's k1 and k2, the line's position from 0, and its key h1, h2."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, positions, keys = [], [], []
            for row, text in enumerate(batch["text"]):
                for position, line in enumerate(text.encode("utf-8", "surrogatepass").split(b"\n")):
                    if key := line.strip(WHITE).lower():
                        rows.append(row)
                        positions.append(position)
                        keys.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(keys), dtype="<i8").reshape(-1, 2)
            yield pd.DataFrame({"k1": batch["k1"].to_numpy()[rows], "k2": batch["k2"].to_numpy()[rows],
                                "position": np.array(positions, dtype=np.int32), "h1": halves[:, 0],
                                "h2": halves[:, 1]})

    return docs.select(*row_key(id_col, text_col), text_or_empty(text_col).alias("text")).mapInPandas(hashed, _LINES)


def count_documents(lines: DataFrame, change: int = 1) -> DataFrame:
    """For each line key the number of documents that hold it, times `change` (-1 for documents to delete).

    Rows equal in id and text are one document. Counts are combined before they are shuffled, so a line found
    everywhere costs no more than any other.
    """
    held = lines.select("h1", "h2", "k1", "k2").distinct()
    return held.groupBy("h1", "h2").agg((F.count(F.lit(1)) * F.lit(change)).alias("documents"))


@dataclass
class LineIndex:
    """`counts` (h1, h2, documents) and `filters` (shard, slots) for keys found in `min_documents` or more."""

    counts: DataFrame
    filters: DataFrame
    min_documents: int
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, min_documents: int = 10, shards: int = 16) -> LineIndex:
        return cls(spark.createDataFrame([], "h1 long, h2 long, documents long"),
                   spark.createDataFrame([], "shard int, slots binary"), min_documents, shards)

    @classmethod
    def of(cls, lines: DataFrame, min_documents: int = 10) -> LineIndex:
        """The index of one first set of documents, with as many shards as its frequent keys need."""
        spark = lines.sparkSession
        prepare(spark)
        counts = count_documents(lines).checkpoint()
        frequent = counts.filter(F.col("documents") >= min_documents)
        index = cls.empty(spark, min_documents, 16 + frequent.count() // SHARD_KEYS)
        return index._changed(counts, frequent.withColumn("enters", F.lit(True)))

    def insert(self, lines: DataFrame) -> LineIndex:
        """The index after documents, given by their keyed lines, are added."""
        return self._updated(count_documents(lines))

    def delete(self, lines: DataFrame) -> LineIndex:
        """The index after documents that it holds, given by their keyed lines, are removed."""
        return self._updated(count_documents(lines, -1))

    def _updated(self, changes: DataFrame) -> LineIndex:
        prepare(changes.sparkSession)
        before, after = F.coalesce("documents", F.lit(0)), F.coalesce("documents", F.lit(0)) + F.coalesce("change", F.lit(0))
        merged = (self.counts.join(changes.withColumnRenamed("documents", "change"), ["h1", "h2"], "full")
                  .select("h1", "h2", before.alias("before"), after.alias("documents")).checkpoint())
        was, now = F.col("before") >= self.min_documents, F.col("documents") >= self.min_documents
        crossed = merged.filter(was != now).select("h1", "h2", now.alias("enters"))
        return self._changed(merged.filter("documents > 0").drop("before"), crossed)

    def _shard(self):
        return F.pmod(F.col("h1"), F.lit(self.shards)).cast("int")

    def _changed(self, counts: DataFrame, crossed: DataFrame) -> LineIndex:
        """Apply to each shard's filter the keys that enter and leave it."""
        limit, shards = self.min_documents, self.shards

        def apply(key, old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
            enters = keys["enters"].to_numpy(dtype=bool)
            h1, h2 = keys["h1"].to_numpy(), keys["h2"].to_numpy()
            if len(old) == 0:
                made = CuckooFilter.holding(h1[enters], h2[enters])
            else:
                made = CuckooFilter.from_bytes(old["slots"].iloc[0])
                made.delete(h1[~enters], h2[~enters])
                if not made.insert(h1[enters], h2[enters]):
                    return pd.DataFrame({"shard": [key[0]], "slots": [None]})
            return pd.DataFrame({"shard": [key[0]], "slots": [made.to_bytes()]})

        changes = crossed.select(self._shard().alias("shard"), "h1", "h2", "enters")
        filters = (self.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
                   .applyInPandas(apply, "shard int, slots binary").checkpoint())
        full = filters.filter("slots is null").select("shard")
        if full.isEmpty():
            return LineIndex(counts, filters, limit, shards)
        # Shards that outgrew their filter get a new one from the exact table.
        keys = counts.filter(F.col("documents") >= limit).select(
            self._shard().alias("shard"), "h1", "h2", F.lit(True).alias("enters")).join(full, "shard", "left_semi")
        nothing = self.filters.limit(0)
        again = nothing.groupBy("shard").cogroup(keys.groupBy("shard")).applyInPandas(apply, "shard int, slots binary")
        return LineIndex(counts, filters.filter("slots is not null").unionByName(again).checkpoint(), limit, shards)

    def repeated(self, lines: DataFrame) -> DataFrame:
        """The rows of `lines` whose key is in `min_documents` or more documents of the index.

        Lines meet their shard's filter in a stream sorted so that the filter comes first: a task holds one filter and
        one batch of lines at a time, however many lines a key has.
        """
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
        asked = lines.select(self._shard().alias("shard"), F.pmod(F.xxhash64("k1", "position"), F.lit(SALTS)).cast("int")
                             .alias("salt"), "k1", "k2", "position", "h1", "h2", F.lit(None).cast("binary").alias("slots"))
        filters = self.filters.select("shard", salts, *[F.lit(0).cast(t).alias(c) for c, t in (
            ("k1", "long"), ("k2", "long"), ("position", "int"), ("h1", "long"), ("h2", "long"))], "slots")
        stream = (asked.unionByName(filters).repartition("shard", "salt")
                  .sortWithinPartitions("shard", "salt", F.col("slots").isNull()))

        def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            at, held = None, None
            for batch in batches:
                group = batch["shard"].to_numpy().astype(np.int64) * SALTS + batch["salt"].to_numpy()
                for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(group)) + 1):
                    rows = batch.iloc[part]
                    if len(rows) and group[part[0]] != at:
                        at, held = group[part[0]], None
                    if len(rows) and rows["slots"].iloc[0] is not None:
                        held, rows = CuckooFilter.from_bytes(rows["slots"].iloc[0]), rows.iloc[1:]
                    if held is not None and len(rows):
                        h1, h2 = rows["h1"].to_numpy(dtype=np.int64), rows["h2"].to_numpy(dtype=np.int64)
                        yield rows.loc[held.may_hold(h1, h2), ["salt", "k1", "k2", "position", "h1", "h2"]]

        maybe = stream.mapInPandas(probe, "salt int, " + _LINES)
        exact = self.counts.filter(F.col("documents") >= self.min_documents).select("h1", "h2", salts)
        return maybe.join(exact, ["h1", "h2", "salt"], "left_semi").select("k1", "k2", "position")


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, text_col: str = "text",
                        id_col: str = "doc_id") -> DataFrame:
    """Documents without the lines whose key is in `min_documents` or more of them.

    `text_col` holds the other lines, joined as they were; `n_lines` and `n_dropped` count lines before and dropped.
    A null or empty text is one blank line and becomes empty. All documents stay, in whatever order.
    """
    prepare(docs.sparkSession)
    lines = keyed_lines(docs, text_col, id_col).checkpoint()
    index = LineIndex.of(lines, min_documents)
    dropped = index.repeated(lines).groupBy("k1", "k2").agg(F.collect_set("position").alias("positions")).select(
        F.col("k1").alias("__k1"), F.col("k2").alias("__k2"), F.col("positions").alias("__dropped"))
    first, second = row_key(id_col, text_col)
    split = F.split(text_or_empty(text_col), "\n", -1)
    keep = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__dropped"))
    kept = F.when(F.col("__dropped").isNull(), text_or_empty(text_col)).otherwise(
        F.array_join(F.transform(keep, lambda at: F.get("__lines", at)), "\n"))
    joined = docs.drop("n_lines", "n_dropped").join(dropped, (first == F.col("__k1")) & (second == F.col("__k2")), "left")
    return (joined.withColumn("__lines", split).withColumn(text_col, kept)
            .withColumn("n_lines", F.size("__lines").cast("long"))
            .withColumn("n_dropped", F.when(F.col("__dropped").isNull(), 0).otherwise(F.size("__dropped")).cast("long"))
            .drop("__k1", "__k2", "__dropped", "__lines"))
