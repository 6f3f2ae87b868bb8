"""Readers and small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omoplift.session import ensure_checkpoint_dir, scratch_path
from omoplift.sources.fs import Store

# Bytes of a batch of rows handed to Python. Texts differ so much in length that a number of rows bounds no memory.
BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> None:
    """Set the checkpoint folder if it is not set yet, and keep batches for Python within BATCH_BYTES."""
    ensure_checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder, through Spark's own reader, so any store Spark knows will do."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(*columns: str) -> list[Column]:
    """Two 64-bit hashes over the given columns that stand for a row in joins.

    Rows equal in all of them share a key. A null and an empty value of one column hash alike only if the other
    columns differ in nothing either, which is harmless where the joined value depends on these columns alone.
    """
    return [F.xxhash64(F.lit(11), *[F.col(c) for c in columns]).alias("k1"),
            F.xxhash64(F.lit(97), *[F.col(c) for c in reversed(columns)]).alias("k2")]


class WorkTables:
    """Tables that a job writes between its steps, in a folder of its own under the shared checkpoint folder.

    A table is read back from its files, so neither the plan nor Spark's guess of the size grows from step to step, and
    a lost executor costs no more than the step at hand. Writing a table again deletes its earlier version.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.store = spark, scratch_path(spark, name), Store(spark)
        self.versions, self.paths = 0, {}

    def put(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` as table `name`, which they may be computed from, and return them as stored."""
        self.versions += 1
        path = f"{self.root}/{name}-{self.versions}"
        rows.write.parquet(path)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables of this job that nothing reads any more."""
        for name in names:
            if name in self.paths:
                self.store.delete_folder(self.paths.pop(name))
