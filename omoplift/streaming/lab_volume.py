"""Running daily result counts and mean value per lab test over lab results read as a stream.

The aggregate keeps one state row per (day, test) in Spark's checkpointed state store. There is no watermark, so
a late row still updates its own day however late it arrives; the state stays small because it grows with
days times tests, not with rows. Each micro-batch replaces the published table with the full current aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from omoplift.sources.warehouse import Warehouse

DAILY_VOLUME = StructType.fromJson({"type": "struct", "fields": [
    {"name": "day", "type": "date", "nullable": True, "metadata": {}},
    {"name": "concept_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "n_results", "type": "long", "nullable": True, "metadata": {}},
    {"name": "mean_value", "type": "double", "nullable": True, "metadata": {}},
]})
TABLE = "lab_daily_volume"


def daily_volume(results: DataFrame) -> DataFrame:
    """Results per (day, test): row count and mean of non-null, non-NaN values. Works on a stream or a table."""
    dated = results.filter(F.col("date_result").isNotNull() & F.col("concept_id").isNotNull())
    clean_value = F.when(~F.isnan(F.col("value")), F.col("value"))
    return dated.groupBy(F.to_date("date_result").alias("day"), "concept_id").agg(
        F.count(F.lit(1)).alias("n_results"), F.avg(clean_value).alias("mean_value"))


def stream_daily_volume(stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True):
    """Start the running aggregate, publishing the whole result to the `lab_daily_volume` table each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.overwrite(TABLE, batch)

    writer = (daily_volume(stream).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
