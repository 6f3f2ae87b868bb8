"""Consecutive ids in a fixed order, computed in parallel.

A global `row_number()` window runs on a single task and `monotonically_increasing_id()` has gaps that depend on
partitioning. Instead the rows are computed once and range-partitioned on the order key and sorted within each range, the result is
stored with each row's range and position so that neither can move, the rows of each range are counted, and each row's id is
base + (rows in earlier ranges) + (its position in its range). The only data that meets in one place is one
count per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omoplift.schemas import LOCAL_CONCEPT_FLOOR
from omoplift.session import range_count, store_rows

_PART = "__range"
_SEQ = "__seq"


def id_base(df: DataFrame, id_col: str, floor: int = 0, local_only: bool = False) -> int:
    """Largest existing id, or `floor` when there is none; with `local_only`, only ids at or above the local floor.

    This scalar is the only value the loads bring back to the driver.
    """
    source = df.filter(F.col(id_col) >= F.lit(LOCAL_CONCEPT_FLOOR)) if local_only else df
    value = source.agg(F.max(id_col).alias("m")).collect()[0]["m"]
    return floor if value is None else int(value)


def concept_id_base(concept: DataFrame) -> int:
    """Next free local id: largest local concept id + 1, or the local floor when there is none."""
    value = concept.filter(F.col("concept_id") >= F.lit(LOCAL_CONCEPT_FLOOR)).agg(
        F.max("concept_id").alias("m")).collect()[0]["m"]
    return LOCAL_CONCEPT_FLOOR if value is None else int(value) + 1


def assign_ids(df: DataFrame, id_col: str, order: list[Column], base: int,
               num_partitions: int | None = None) -> DataFrame:
    """Add `id_col` = base + 1, base + 2, ... following `order` (sort orders, e.g. asc_nulls_last).

    Rows equal in every order column get adjacent ids in no particular order; ids do not depend on the number
    of input partitions.
    """
    # Counting, sampling the ranges and the shuffle all read the rows; without this each would compute them anew.
    stored = store_rows(df)
    n = num_partitions or range_count(stored)
    ranged = stored.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = store_rows(ranged.withColumn(_PART, F.spark_partition_id()).withColumn(_SEQ, F.monotonically_increasing_id()))
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per range: bounded by the number of partitions, so the window and the broadcast are small.
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    position = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(
        id_col, (F.lit(base).cast("long") + F.col("__offset") + position + F.lit(1)).cast("long"))
    return numbered.drop(_PART, _SEQ, "__offset")
