"""Spark session defaults and the shared scratch folder.

Every load cuts its lineage by writing tables or checkpoints into the folder the cluster names in
`spark.checkpoint.dir`. A local session with no such folder gets a fresh temporary one; a cluster session
without it is an error, because a machine-local folder would vanish with the executor that wrote it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from omoplift.sources.fs import Store

# Settings that keep the plans adaptive and skew-aware at any scale.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoint files go once no DataFrame reads them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "omoplift", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a temporary one only for a local session without one.

    The folder comes back as Spark qualifies it (file:, hdfs:, s3a:, ...), so it names the same place on the
    driver and on every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="omoplift-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/{prefix}-{uuid.uuid4().hex[:12]}"
    store = Store(spark)
    if store.exists(path):
        raise RuntimeError(f"scratch folder {path} already exists")
    store.mkdirs(path)
    return path


# Numbers that rise from row to row, such as ids, take hardly any room in this form.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}


def store_rows(df: DataFrame) -> DataFrame:
    """The rows of `df`, computed once and kept as Parquet in a new folder under the shared checkpoint folder.

    Cuts the lineage like a checkpoint, but compresses the columns, and later readers load only those they need.
    """
    path = f"{scratch_path(df.sparkSession, 'rows')}/rows.parquet"
    df.write.options(**COMPACT).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# Bytes of Parquet input for every partition that a shuffle starts with.
SHUFFLE_INPUT_BYTES = 8 << 20


def spread_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Let shuffles start with more partitions for a large input, so that what one task reads and sorts does not grow with it.

    Adaptive execution merges those that turn out small. A larger number set before stays.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    wanted = -(-input_bytes // SHUFFLE_INPUT_BYTES)
    if wanted > int(spark.conf.get(name, None) or shuffle_partitions(spark)):
        spark.conf.set(name, str(wanted))


# Bytes of Parquet that a task reads at most. The tables compress so well that Spark's usual 128 MB hold some ten million
# rows, and a task that shuffles so many has to spill them all.
SPLIT_BYTES = 16 << 20


def limit_splits(spark: SparkSession) -> None:
    """Let tasks read at most SPLIT_BYTES of a file at once. A smaller size set before stays."""
    name = "spark.sql.files.maxPartitionBytes"
    number, unit = re.match(r"(\d+)\s*([kmgtp]?)", spark.conf.get(name).strip().lower()).groups()
    if int(number) << 10 * " kmgtp".index(unit or " ") > SPLIT_BYTES:
        spark.conf.set(name, str(SPLIT_BYTES))


# Rows per range of an explicit range partitioning, which adaptive execution does not split or merge. A task sorts so many
# rows of a clinical table in about 100 MB.
RANGE_ROWS = 500_000


def range_count(df: DataFrame) -> int:
    """Number of ranges for partitioning `df` by range: the shuffle partition setting, or more for a large input,
    so that each range holds about RANGE_ROWS rows. The rows are counted: the optimizer's guess for the size of a
    join can be off by any factor."""
    return max(shuffle_partitions(df.sparkSession), int(-(-df.count() // RANGE_ROWS)))
