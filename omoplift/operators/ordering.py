"""First row per key and previous row per key, written so that a hot key never lands whole in one task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from omoplift.session import range_count, store_rows


@dataclass(frozen=True)
class By:
    """One sort key: column name, direction and null placement."""

    column: str
    ascending: bool = True
    nulls_last: bool = True


def _sortable(df: DataFrame, key: By) -> list[Column]:
    """Struct fields whose ascending order equals the key's order."""
    col = F.col(key.column)
    # false < true: the flag puts nulls after (or before) every value.
    flag = col.isNull() if key.nulls_last else col.isNotNull()
    if key.ascending:
        value = col
    else:
        data_type = df.schema[key.column].dataType
        if isinstance(data_type, DateType):
            value = -F.unix_date(col)
        elif isinstance(data_type, (TimestampType, TimestampNTZType)):
            value = -F.unix_micros(col.cast("timestamp"))
        else:
            value = -col
    return [flag, value]


@dataclass(frozen=True)
class Pick:
    """Columns to take from the first row in `order`, renamed with `prefix`."""

    order: tuple
    values: tuple
    prefix: str = ""


def _best(df: DataFrame, pick: Pick, name: str) -> Column:
    fields = []
    for i, key in enumerate(pick.order):
        flag, value = _sortable(df, key)
        fields += [flag.alias(f"f{i}"), value.alias(f"v{i}")]
    fields += [F.col(v).alias(f"p_{v}") for v in pick.values]
    return F.min(F.struct(*fields)).alias(name)


def first_by_many(df: DataFrame, keys: list[str], picks: list[Pick]) -> DataFrame:
    """For each key and each pick, the pick's `values` from the row that comes first in the pick's order.

    Written as a `min` over a struct rather than a ranking window, so it is an ordinary aggregate: partial
    results are combined before the shuffle and a key with millions of rows costs no more than any other.
    Several picks share one aggregation. Rows tied on every order column resolve to the smallest values.
    """
    aggs = [_best(df, pick, f"__best{i}") for i, pick in enumerate(picks)]
    grouped = df.groupBy(*keys).agg(*aggs)
    outs = []
    for i, pick in enumerate(picks):
        outs += [F.col(f"__best{i}.p_{v}").alias(pick.prefix + v) for v in pick.values]
    return grouped.select(*keys, *outs)


def first_by(df: DataFrame, keys: list[str], order: list[By], values: list[str], prefix: str = "") -> DataFrame:
    """For each key, the `values` of the row that comes first in `order` (see `first_by_many`)."""
    return first_by_many(df, keys, [Pick(tuple(order), tuple(values), prefix)])


def link_previous(df: DataFrame, group_col: str, date_col: str, id_col: str, out_col: str) -> DataFrame:
    """Add `out_col`: the `id_col` of the row just before in the same group, ordered by date (nulls last) then id.

    Rows with a null group get null and are not chained together. The keyed rows are range-partitioned on
    (group, date, id) and stored, so a group holding a large share of all rows, however its dates fall
    (one day, or no date at all), spreads over consecutive ranges. The previous row is found within each
    (range, group) piece; the first row of a piece takes the last row of the same group's nearest earlier piece,
    found on a summary with one row per piece, which holds at most one row per range for any group.
    """
    # Written once: counting, sampling the ranges and the shuffle all read it.
    base = store_rows(df.drop(out_col))
    keyed = base.filter(F.col(group_col).isNotNull())
    in_order = [F.col(date_col).asc_nulls_last(), F.col(id_col).asc()]
    ranged = store_rows(keyed.repartitionByRange(range_count(keyed), F.col(group_col).asc(), *in_order)
                        .withColumn("__range", F.spark_partition_id()))
    piece = Window.partitionBy("__range", group_col).orderBy(*in_order)
    linked = ranged.withColumn("__prev", F.lag(id_col).over(piece))
    # Last row of each piece in the same order: null dates after all dates, then the largest id.
    last = F.max(F.struct(F.col(date_col).isNull(), F.col(date_col), F.col(id_col)))
    pieces = ranged.groupBy("__range", group_col).agg(last[id_col].alias("__last"))
    along_group = Window.partitionBy(group_col).orderBy("__range")
    carried = pieces.select(F.col("__range").alias("__cr"), F.col(group_col).alias("__cg"),
                            F.lag("__last").over(along_group).alias("__carried"))
    cond = (F.col("__range") == F.col("__cr")) & (F.col(group_col) == F.col("__cg"))
    joined = linked.join(carried, cond, "left")
    result = joined.withColumn(out_col, F.coalesce(F.col("__prev"), F.col("__carried")).cast("long"))
    result = result.drop("__range", "__prev", "__cr", "__cg", "__carried")
    unkeyed = base.filter(F.col(group_col).isNull()).withColumn(out_col, F.lit(None).cast("long"))
    return result.unionByName(unkeyed)
