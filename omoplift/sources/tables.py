"""The hospital source tables, read lazily with their declared column types."""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from omoplift.schemas import DEFAULT_EXCLUDED_STAYS, EXCLUDED_STAYS_SCHEMA, SOURCE_SCHEMAS


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types, in schema order.

    A missing column raises, so a wrong extract fails before anything is written.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Sources:
    """All inputs of one run: clinical sources, dictionaries, preloaded terminology and the mapping sheet."""

    rss: DataFrame
    rum: DataFrame
    diag: DataFrame
    dict_mode_ent: DataFrame
    dict_mode_sor: DataFrame
    lab_demands: DataFrame
    lab_results: DataFrame
    dict_lab_units: DataFrame
    dict_lab_concepts: DataFrame
    vocab_concept: DataFrame
    vocab_concept_relationship: DataFrame
    mapping_sheet: DataFrame
    excluded_stays: DataFrame
    # Where each table was read from, when it came from files; lets the store attach the
    # preloaded terminology without copying it.
    paths: dict = field(default_factory=dict)

    def with_excluded(self, excluded: DataFrame) -> "Sources":
        return replace(self, excluded_stays=conform(excluded, EXCLUDED_STAYS_SCHEMA))

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        paths = {k: v for k, v in self.paths.items() if k != name}
        return replace(self, **{name: conform(df, SOURCE_SCHEMAS[name])}, paths=paths)


def default_excluded(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_EXCLUDED_STAYS, EXCLUDED_STAYS_SCHEMA)


def read_sources(spark: SparkSession, folder: str, excluded: DataFrame | None = None) -> Sources:
    """Read every source table `<folder>/<name>.parquet` with its declared types."""
    frames = {}
    paths = {}
    for name, schema in SOURCE_SCHEMAS.items():
        path = os.path.join(folder, f"{name}.parquet")
        frames[name] = conform(spark.read.parquet(path), schema)
        paths[name] = path
    if excluded is None:
        excluded = default_excluded(spark)
    return Sources(**frames, excluded_stays=conform(excluded, EXCLUDED_STAYS_SCHEMA), paths=paths)


def read_jdbc_source(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 20_000,
) -> DataFrame:
    """Read a source table or `(SELECT ...) AS q` query over JDBC, split on a numeric column when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return conform(reader.load(), schema)
