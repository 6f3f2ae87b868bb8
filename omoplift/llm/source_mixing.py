"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of all characters over its present share. Every document
draws how often it appears from a Poisson distribution with that mean, by inverting the distribution at a number
hashed from the document and a seed. The draws need no coordination between tasks, repeat exactly when a task is
run again, and give each source its target share on average. The copies are then put in one global random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omoplift.llm.tables import prepare


# The table of rates is sent to every task while it holds at most this many probabilities (8 bytes each).
BROADCAST_PROBABILITIES = 4_000_000


def _poisson_steps(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson distribution, as far as double precision tells them from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    log_factorial = lambda k: F.aggregate(F.sequence(F.lit(0), k), F.lit(0.0),
                                          lambda total, i: total + F.log(F.greatest(i, F.lit(1)).cast("double")))
    chance = lambda k: F.exp(k * F.log(rate) - rate - log_factorial(k))
    empty = F.struct(F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("steps"))
    add = lambda acc, k: F.struct((acc["total"] + chance(k)).alias("total"),
                                  F.concat(acc["steps"], F.array(acc["total"] + chance(k))).alias("steps"))
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(0), last), empty, add, lambda acc: acc["steps"])).otherwise(
        F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.5,
                     source_col: str = "source", text_col: str = "text") -> DataFrame:
    """One row per source: source, characters, target_share, rate.

    `weights` holds (source, weight); a source without a row has weight 0. Without `weights`, a source's weight is
    its characters to the power `smoothing`, which lifts small sources and damps large ones. A null source is a
    source of its own. Sources without any character keep rate 1, since repeating them adds no text.
    """
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(
        F.coalesce(F.sum(F.length(text_col)), F.lit(0)).cast("double").alias("characters"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("characters", F.lit(smoothing)))
    else:
        given = weights.select(F.col("source").cast("string").alias("__s"), F.col("weight").cast("double"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("__s")), "left").drop("__s").fillna(
            0.0, ["weight"])
    weighed = weighed.withColumn("weight", F.when(F.col("characters") > 0, F.col("weight")).otherwise(0.0))
    weighed = weighed.checkpoint()  # one row per source; the text is not read again for the totals
    total = weighed.agg(F.sum("weight").alias("w"), F.sum("characters").alias("c")).first()
    share = F.col("weight") / F.lit(total["w"]) if total["w"] else F.lit(0.0)
    return weighed.select(
        "source", "characters", share.alias("target_share"),
        F.when(F.col("characters") == 0, 1.0).otherwise(share * F.lit(total["c"] or 0.0) / F.col("characters"))
        .alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.5, seed: int = 1,
                source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                copy_col: str = "copy") -> DataFrame:
    """Documents repeated to the target weights, in a global random order, with `copy_col` = 1, 2, ... per document.

    The expected number of characters stays that of the input. Rows equal in id and text draw the same count. A
    column already named `copy_col` is replaced. An empty table gives an empty result.
    """
    rates = (repetition_rates(docs, weights, smoothing, source_col, text_col)
             .select(F.col("source").alias("__source"), _poisson_steps(F.col("rate")).alias("__steps")).checkpoint())
    held = rates.agg(F.sum(F.size("__steps")).alias("n")).first()["n"] or 0
    rates = F.broadcast(rates) if held <= BROADCAST_PROBABILITIES else rates
    row = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    uniform = F.shiftrightunsigned(row, 11) * F.lit(2.0 ** -53)
    drawn = (docs.drop(copy_col).join(rates, F.col(source_col).cast("string").eqNullSafe(F.col("__source")))
             .withColumn("__row", row).withColumn("__uniform", uniform)
             .withColumn("__count", F.size(F.filter("__steps", lambda step: step <= F.col("__uniform")))))
    copies = (drawn.filter(F.col("__count") > 0)
              .withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col("__count")))))
    shuffled = copies.orderBy(F.xxhash64(F.lit(seed), F.col("__row"), F.col(copy_col)))
    return shuffled.drop("__source", "__steps", "__row", "__uniform", "__count")
