"""How steps behave as their input grows: rows kept compressed, frequent keys spread, old results not read again.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from omoplift import jobs
from omoplift.operators import assign_ids, join_hot_keys, link_previous
from omoplift.plans import extracts, research
from omoplift.schemas import ALERT_SCHEMAS, SOURCE_SCHEMAS
from omoplift.session import ensure_checkpoint_dir, limit_splits, range_count, store_rows
from omoplift.sources.warehouse import Warehouse


def _bytes_kept(spark) -> int:
    root = ensure_checkpoint_dir(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)


@pytest.fixture
def shuffled(spark):
    """Joins by shuffle whatever the size, with all their partitions."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _largest_share(rows) -> float:
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_numbering_keeps_few_bytes_a_row(spark):
    rows = spark.range(100_000).select("id", *[F.lit("the same text").alias(f"text_{i}") for i in range(10)])
    before = _bytes_kept(spark)
    assert assign_ids(rows, "number", [F.col("id").desc()], 0).filter("id + number = 100000").count() == 100_000
    assert _bytes_kept(spark) - before < 40 * 100_000


def test_shuffles_start_with_more_partitions_for_larger_sources(spark, tmp_path, monkeypatch):
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    started = lambda: int(re.search(r"hashpartitioning\(sej#\d+, (\d+)\)", jobs.sources(spark, str(tmp_path)).rss.groupBy("sej")
                                    .count()._jdf.queryExecution().executedPlan().toString())[1])
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before, few = spark.conf.get(setting, None), started()
    size = sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file() and not f.name.endswith(".crc"))
    monkeypatch.setattr("omoplift.session.SHUFFLE_INPUT_BYTES", size // (few + 50))
    try:
        assert started() >= few + 50
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def test_a_task_reads_no_more_than_it_shuffles_in_memory(spark, tmp_path):
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    settings = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.minPartitionNum")
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        jobs.sources(spark, str(tmp_path))
        # 40 MB in one file.
        rows = store_rows(spark.range(5_000_000, numPartitions=1).select(F.rand(1).alias("value")))
        assert rows.rdd.getNumPartitions() >= 3
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
        limit_splits(spark)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_stored_rows_and_tables_are_compact(spark, scratch):
    rows = spark.range(1_000_000).selectExpr("id", "id div 7 as grp").coalesce(1)
    before = _bytes_kept(spark)
    assert store_rows(rows).filter("grp = id div 7").count() == 1_000_000
    assert _bytes_kept(spark) - before < 2_000_000
    schema = StructType.fromDDL("id long, grp long")
    Warehouse(spark, f"{scratch}/compact", schemas={"numbers": schema}).overwrite("numbers", rows)
    kept = sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(f"{scratch}/compact") for f in files)
    assert kept < 5_000_000


def test_a_range_holds_no_more_rows_than_a_task_sorts_in_memory(spark):
    assert range_count(spark.range(10_000_000)) >= 20


def test_linking_keeps_few_bytes_a_row(spark):
    rows = spark.range(100_000).select("id", F.lit(1).alias("grp"), F.col("id").alias("day"),
                                       *[F.lit("the same text").alias(f"text_{i}") for i in range(10)])
    before = _bytes_kept(spark)
    assert link_previous(rows, "grp", "day", "id", "last").filter("last = id - 1").count() == 99_999
    assert _bytes_kept(spark) - before < 40 * 100_000


def test_an_order_with_most_results_is_spread(spark, shuffled):
    results = spark.range(160_000).repartition(8).select(
        F.when(F.col("id") % 10 < 8, 7).when(F.col("id") % 100 != 9, F.col("id") % 500).cast("long").alias("demand_id"),
        F.lit(1).cast("long").alias("concept_id"), F.lit(1).cast("long").alias("unit_id"),
        F.lit(None).cast("timestamp_ntz").alias("date_result"), F.col("id").cast("double").alias("value"), F.lit("").alias("verbatim"))
    orders = spark.createDataFrame([(i, f"P{i}", f"S{i}") for i in [*range(400), 7]], "id long, idpat string, sej string")
    units = spark.createDataFrame([(1, "g")], "id long, unit_name string")
    tests = spark.createDataFrame([(1, "iron", 1.0, 2.0)], "id long, concept_name string, norm_lower double, norm_upper double")
    found = extracts.lab_results_extract(orders, results, units, tests)
    want = {r["demand_id"]: r["count"] for r in results.groupBy("demand_id").count().collect()}
    got = {r["sej"]: r["count"] for r in found.groupBy("sej").count().collect()}
    assert got == {f"S{i}": n * (2 if i == 7 else 1) for i, n in want.items() if i is not None and i < 400}
    assert _largest_share(found) < 0.3


def test_a_join_without_rows_or_matches_is_empty(spark):
    left, right = spark.createDataFrame([(1,), (None,)], "a long"), spark.createDataFrame([(2,)], "b long")
    assert join_hot_keys(left, right, "a", "b").count() == 0
    assert join_hot_keys(left.limit(0), right, "a", "b").columns == ["a", "b"]


def test_results_present_at_first_come_in_one_batch(spark, scratch, monkeypatch):
    folder, stores = f"{scratch}/many-files", []
    day = datetime(2021, 3, 1)
    results = [(1, 1, 1, day + timedelta(i), float(1 + i % 3), "") for i in range(60)]
    for name, rows, files in (("lab_results", results[:50], 5), ("lab_results_update", results[50:], 1)):
        spark.createDataFrame(rows, SOURCE_SCHEMAS["lab_results"]).repartition(files).write.parquet(f"{folder}/{name}.parquet")
    for name, schema in SOURCE_SCHEMAS.items():
        if name != "lab_results":
            rows = [(1, "P", "S")] if name == "lab_demands" else []
            spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    original = jobs.scratch_path
    monkeypatch.setattr(jobs, "scratch_path", lambda *a: stores.append(original(*a)) or stores[-1])
    assert jobs.lab_change_alerts(spark, folder).count() > 50
    assert len(Warehouse(spark, stores[0], schemas=ALERT_SCHEMAS).tokens("lab_alert_changes")) == 2


def test_new_ids_are_computed_once_for_all_rows_of_a_visit(spark):
    person = spark.createDataFrame([(1,), (2,)], "person_id long")
    facts = spark.createDataFrame([(1, 2), (1, 2), (1, None), (2, None), (None, 1), (3, 4)], "person_id long, visit_occurrence_id long")
    found = research.with_new_ids(facts, person, "one")
    assert "sha2" not in found._jdf.queryExecution().toString()
    ids = found.select("person_id", "visit_occurrence_id", "visit_id", research.new_id(F.col("person_id"), "one", "person").alias("want"),
                       "subject_id", research.new_id(F.col("visit_occurrence_id"), "one", "visit_occurrence").alias("visit")).collect()
    assert sorted((r[0], r[1] or 0) for r in ids) == [(1, 0), (1, 2), (1, 2), (2, 0)]
    assert all(r["want"] == r["subject_id"] and r["visit"] == r["visit_id"] for r in ids)
