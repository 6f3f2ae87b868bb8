"""Join helpers: anti joins for incremental loads and broadcasts guarded by a row-count check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups and dictionaries at or below this many rows are shipped to every task instead of shuffling the fact
# side. Above it the join falls back to a shuffle join that AQE may still convert or split for skew.
BROADCAST_ROW_LIMIT = 2_000_000

# Share of a table's rows from which a join key is kept out of the shuffle.
HOT_SHARE = 0.001
# Smaller tables are not searched for such keys: adaptive execution splits their partitions well enough.
HOT_FROM_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast only after checking that it holds at most `max_rows` rows.

    The check counts the rows (one cheap job over a small lookup); a larger frame is returned unmarked.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def new_rows(incoming: DataFrame, existing: DataFrame, keys: list[tuple[str, str]] | list[str]) -> DataFrame:
    """Rows of `incoming` whose key matches no row of `existing`; null keys never match, so they stay new.

    `keys` are column names shared by both sides, or (incoming column, existing column) pairs.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in keys]
    right = existing.select([F.col(r).alias(f"__k{i}") for i, (_, r) in enumerate(pairs)])
    cond = None
    for i, (left, _) in enumerate(pairs):
        term = incoming[left] == right[f"__k{i}"]
        cond = term if cond is None else cond & term
    return incoming.join(right, cond, "left_anti")


def join_hot_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner join of a large `left`, of which a few keys may hold a large share of the rows.

    A shuffle join sends all rows of a key to one task. Every key with at least HOT_SHARE of the left rows is found first
    (with some rarer ones, which does no harm), and its rows stay where they are and meet a broadcast of its few right
    rows. All other keys are shuffled.
    """
    if left.limit(HOT_FROM_ROWS).count() < HOT_FROM_ROWS:
        return left.join(right, F.col(left_key) == F.col(right_key))
    found = left.filter(F.col(left_key).isNotNull()).stat.freqItems([left_key], HOT_SHARE).first()[0]
    if not found:
        return left.join(right, F.col(left_key) == F.col(right_key))
    rows, matches = F.col(left_key).isin(found), F.col(right_key).isin(found)
    cold = left.filter(~rows).join(right.filter(~matches), F.col(left_key) == F.col(right_key))
    return cold.unionByName(left.filter(rows).join(bounded_broadcast(right.filter(matches)), F.col(left_key) == F.col(right_key)))


def split_null_key_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                        right_cols: list[str]) -> DataFrame:
    """Left join that routes null-keyed left rows around the shuffle.

    A left outer shuffle join sends every null key to the same task; those rows can never match, so they are
    given null right columns directly and stacked with the joined non-null rows.
    """
    right_sel = right.select(F.col(right_key).alias("__rk"), *right_cols)
    matched = left.filter(F.col(left_key).isNotNull()).join(right_sel, F.col(left_key) == F.col("__rk"), "left")
    matched = matched.drop("__rk")
    nulls = left.filter(F.col(left_key).isNull())
    for name in right_cols:
        nulls = nulls.withColumn(name, F.lit(None).cast(right.schema[name].dataType))
    return matched.unionByName(nulls)
