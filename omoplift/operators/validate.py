"""Key checks that must pass before a load writes anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LoadValidationError(ValueError):
    """Raised before writing when a load's input breaks a key rule."""


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row per key value that is null or held by more than one row: key_value, n_rows.

    A grouped count; partial counts are combined before the shuffle, so a hot value is cheap.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
        F.col(key).cast("string").alias("key_value"), "n_rows")


def require_unique_key(df: DataFrame, key: str, what: str) -> None:
    """Raise when `key` is null or repeated in `df`."""
    bad = key_violations(df, key).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['key_value']!r} x{r['n_rows']}" for r in bad)
        raise LoadValidationError(f"{what}: null or repeated {key}: {shown}")


def require_single_row_per_code(lookup: DataFrame, code_col: str, what: str) -> None:
    """Raise when a lookup maps one code more than once (the load would repeat a row)."""
    bad = (lookup.filter(F.col(code_col).isNotNull()).groupBy(code_col).count()
           .filter(F.col("count") > 1).limit(5).collect())
    if bad:
        raise LoadValidationError(f"{what}: ambiguous lookup for codes {[r[code_col] for r in bad]}")
