"""Measurements loaded continuously from lab results read as a stream.

Each micro-batch of results goes through the same plan as the batch load, against fixed orders, dictionaries,
visits and lookups, and is appended to the measurement table. The append records the stream's own name, which is
kept beside its checkpoint, with the batch id. A batch replayed after a restart is not written twice, and a new
stream writes all its batches whatever the table took in before. Spark's checkpoint keeps the source offsets, so no
row is lost. Rows are never dropped for arriving late: there is no watermark and no time window.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omoplift.operators import assign_ids, id_base
from omoplift.plans import clinical
from omoplift.schemas import SOURCE_SCHEMAS
from omoplift.session import store_rows
from omoplift.sources.fs import Store
from omoplift.sources.tables import Sources, conform
from omoplift.sources.warehouse import Warehouse


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The name given to a stream when it first used this checkpoint folder."""
    store, path = Store(spark), f"{checkpoint.rstrip('/')}/stream-name"
    if not store.exists(path):
        store.mkdirs(checkpoint)
        store.create_text(path, uuid.uuid4().hex)
    return store.read_text(path)


def _stream_path(spark: SparkSession, path: str) -> str:
    """A folder streams every file that lands in it; a single file is turned into a pattern matching only itself,
    because the file source watches folders or patterns."""
    if Store(spark).is_file(path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return f"{folder}/{name[:-1]}[{name[-1]}]"
    return path


def read_lab_results_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lab result files as a stream, oldest file first, with their declared types."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["lab_results"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(_stream_path(spark, path)), SOURCE_SCHEMAS["lab_results"])


def stream_measurements(stream: DataFrame, warehouse: Warehouse, sources: Sources, checkpoint: str,
                        available_now: bool = True):
    """Start the streaming load; returns the running query.

    With `available_now` the query processes everything present and then stops.
    """
    name = stream_name(warehouse.spark, checkpoint)
    visit, test_lookup, unit_lookup = clinical.measurement_inputs(warehouse)
    # Orders and visits are fixed, so they meet once for all batches.
    order_visits = store_rows(clinical.orders_with_visits(sources.lab_demands, visit))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        token = f"stream-{name}-batch-{batch_id}"
        if token in warehouse.tokens("measurement"):
            return
        rows = clinical.measurement_rows(batch, order_visits, sources.dict_lab_units, sources.dict_lab_concepts,
                                         test_lookup, unit_lookup)
        order = [F.col(c).asc_nulls_last() for c in rows.columns]
        last_id = id_base(warehouse.table("measurement"), "measurement_id")
        numbered = assign_ids(rows, "measurement_id", order, last_id)
        warehouse.append_once("measurement", numbered, token)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
