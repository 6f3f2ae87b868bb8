"""Alerts on lab values that rise or fall sharply within a week, kept right while results keep arriving.

A late result can raise, change or withdraw alerts of newer ones. Each micro-batch therefore looks again at the weeks that
its results touch, and appends to `lab_alert_changes` only what differs from the alerts recorded so far. The alerts that
hold now are those raised and not withdrawn since (`current_alerts`). A replayed batch finds no differences, so a restart
neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omoplift.operators import join_hot_keys
from omoplift.session import store_rows
from omoplift.sources.warehouse import Warehouse
from omoplift.streaming.measurements import stream_name

SERIES = ["idpat", "concept_id", "unit_id"]
WEEK = 7 * 86_400_000_000  # microseconds
FACTOR = 1.5


def _moment(date: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone."""
    seconds = F.unix_date(date.cast("date")) * F.lit(86_400).cast("long") + F.hour(date) * 3600 + F.minute(date) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), date) * 1_000_000).cast("long")


def _week() -> Column:
    return F.floor(_moment(F.col("date_result")) / WEEK)


def patient_values(results: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct positive, finite values with their patient, test, unit and time; results lacking one of these are left out."""
    patients = orders.select(F.col("id").alias("order_id"), F.regexp_replace("idpat", r"(?U)^\s+|\s+$", "").alias("idpat")).distinct()
    usable = results.filter((F.col("value") > 0) & (F.col("value") < float("inf")))
    return join_hot_keys(usable, patients, "demand_id", "order_id").select(*SERIES, "date_result", "value").dropna().distinct()


def find_alerts(values: DataFrame, weeks: DataFrame | None = None) -> DataFrame:
    """Alerts of distinct values against the lowest and highest value of the seven days before, or only those of `weeks`.

    Each value is laid beside those of its own week and of the next. So a group holds two weeks of one patient's test,
    however long the patient is followed. The seven days before a value are the earlier part of its own week and the last
    part of the week before. Both are running extremes, one forwards and one backwards in time, so that a week with very
    many values takes one pass each way.
    """
    beside = values.select("*", _moment(F.col("date_result")).alias("moment")).select(
        "*", F.floor(F.col("moment") / WEEK).alias("own")).select("*", F.explode(F.array(F.col("own"), F.col("own") + 1)).alias("week"))
    if weeks is not None:
        beside = beside.join(weeks, [*SERIES, "week"], "left_semi")
    is_own = F.col("own") == F.col("week")
    beside = beside.select("*", F.when(is_own, F.col("moment")).otherwise(F.col("moment") + WEEK).alias("at"),
                           F.when(is_own, F.col("value")).alias("this_week"), F.when(~is_own, F.col("value")).alias("last_week"))
    group = Window.partitionBy(*SERIES, "week")
    earlier = group.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = group.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = beside.select("*", *[pick(extreme("this_week").over(earlier), extreme("last_week").over(within)).alias(name)
                                for name, pick, extreme in (("low", F.least, F.min), ("high", F.greatest, F.max))]).filter("own = week")
    kinds = F.array(
        F.when(F.col("value") >= FACTOR * F.col("low"), F.struct(F.lit("rising").alias("alert"), F.col("low").alias("reference_value"))),
        F.when(FACTOR * F.col("value") <= F.col("high"), F.struct(F.lit("falling").alias("alert"), F.col("high").alias("reference_value"))))
    return seen.select(*SERIES, "date_result", "value", F.inline(F.array_compact(kinds))).distinct()


def _near(fresh: DataFrame) -> Column:
    """Whether a date can share a week or the next with one of `fresh`: two weeks on either side of all of them.

    Written with constants, so that the parts of a stored table without such dates are not read.
    """
    first, last = fresh.agg(F.min("date_result").cast("string"), F.max("date_result").cast("string")).first()
    moved = lambda text, sign: F.lit(text).cast("timestamp_ntz") + F.expr(f"interval {sign}14 days")
    return F.col("date_result").between(moved(first, "-"), moved(last, ""))


def current_alerts(changes: DataFrame) -> DataFrame:
    """The alerts that hold after all recorded changes."""
    alert = [c for c in changes.columns if c != "change"]
    return changes.groupBy(*alert).agg(F.sum("change").alias("held")).filter("held > 0").select(alert)


def stream_lab_alerts(stream: DataFrame, orders: DataFrame, store: Warehouse, checkpoint: str, available_now: bool = True):
    """Start raising and correcting alerts in `store` (a Warehouse with ALERT_SCHEMAS); returns the running query.

    Results may come in any order and however late: all values are kept in `lab_values`.
    """
    name = stream_name(store.spark, checkpoint)

    def changed_alerts(fresh: DataFrame) -> DataFrame:
        weeks = store_rows(fresh.select(*SERIES, F.explode(F.array(_week(), _week() + 1)).alias("week")).distinct())
        near = _near(fresh)
        wanted = find_alerts(store.table("lab_values").filter(near).distinct(), weeks)
        held = (current_alerts(store.table("lab_alert_changes").filter(near)).withColumn("week", _week())
                .join(weeks, [*SERIES, "week"], "left_semi").select(wanted.columns))
        both = wanted.withColumn("change", F.lit(1)).unionByName(held.withColumn("change", F.lit(-1)))
        return both.groupBy(*wanted.columns).agg(F.sum("change").cast("int").alias("change")).filter("change != 0")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        token = f"stream-{name}-batch-{batch_id}"
        if token in store.tokens("lab_alert_changes"):
            return
        fresh = store_rows(patient_values(batch, orders))
        alone = not store.parts("lab_values")
        store.append_once("lab_values", fresh, token)
        changes = find_alerts(fresh).withColumn("change", F.lit(1)) if alone else changed_alerts(fresh)
        store.append_once("lab_alert_changes", changes, token)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
