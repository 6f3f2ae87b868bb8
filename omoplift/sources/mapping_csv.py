"""Mapping sheets kept as CSV files: local code to target concept id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omoplift.schemas import SOURCE_SCHEMAS
from omoplift.sources.fs import Store

SHEET_COLUMNS = [f.name for f in SOURCE_SCHEMAS["mapping_sheet"].fields]


def read_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 mapping sheet with a header row, finding columns by their cleaned header names.

    Every cell is read as text, exactly as in the file; `clean_mapping_sheet` cleans and types it.
    A missing file raises; a sheet with no rows gives an empty frame.
    """
    if not Store(spark).exists(path):
        raise FileNotFoundError(path)
    raw = (spark.read.option("header", True).option("encoding", "UTF-8")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("inferSchema", False).csv(path))
    by_clean_name = {}
    for name in raw.columns:
        cleaned = name.strip().strip('"')
        by_clean_name.setdefault(cleaned, name)
    missing = [c for c in SHEET_COLUMNS if c not in by_clean_name]
    if missing:
        raise ValueError(f"mapping sheet {path} lacks columns {missing}")
    return raw.select([F.col(f"`{by_clean_name[c]}`").cast("string").alias(c) for c in SHEET_COLUMNS])
