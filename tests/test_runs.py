"""Runs whose result SQL cannot state alone, checked against batch runs over the same tables.

The streamed loads must end with the batch load's rows, however the results arrive and across a restart; a full
run stopped partway and rerun must reach the tables of one uninterrupted run; an incremental visit load must append
exactly the stays that are missing.
"""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from omoplift import jobs
from omoplift.plans import clinical, pipeline
from omoplift.schemas import TARGET_TABLES
from omoplift.session import scratch_path
from omoplift.streaming.lab_volume import DAILY_VOLUME, daily_volume, stream_daily_volume
from omoplift.streaming.lab_volume import TABLE as VOLUME_TABLE
from omoplift.streaming.measurements import read_lab_results_stream, stream_measurements
from omoplift.sources.warehouse import Warehouse
from tests.compare import _norm
from tests.conftest import table_dir

FOLDER = "sf0.01"


def bag(df, columns=None):
    frame = df.select(*(columns or df.columns))
    return Counter(tuple(_norm(v) for v in row) for row in frame.collect())


def split_lab_results(spark, folder: str) -> tuple[str, str]:
    """Lab results cut into two files by result date: the later half first, then the earlier half and the rows
    without a date, so the second file holds rows dated before the ones already streamed."""
    results = spark.read.parquet(os.path.join(folder, "lab_results.parquet"))
    moment = F.unix_micros(F.col("date_result").cast("timestamp"))
    median = results.select(F.percentile_approx(moment, 0.5)).first()[0]
    later = F.coalesce(moment > F.lit(median), F.lit(False))
    files = []
    for part, cond in (("later", later), ("earlier", ~later)):
        out = tempfile.mkdtemp(prefix=f"omoplift-lab-{part}-")
        results.filter(cond).coalesce(1).write.parquet(os.path.join(out, "data"))
        files.append(glob.glob(os.path.join(out, "data", "*.parquet"))[0])
    return files[0], files[1]


def test_measurement_stream_ends_with_batch_rows(spark):
    folder = table_dir(FOLDER)
    streamed = jobs.measurement_stream_load(spark, folder)
    batch = jobs.load_measurement(spark, folder)
    assert streamed.columns == batch.columns
    body = [c for c in batch.columns if c != "measurement_id"]
    assert bag(streamed, body) == bag(batch, body)
    assert streamed.select("measurement_id").distinct().count() == streamed.count()


def test_measurement_stream_restart_neither_loses_nor_repeats(spark):
    folder = table_dir(FOLDER)
    base, _ = jobs.loaded_target(spark, folder)
    target = jobs.new_target(spark)
    target.share_from(base, jobs.TERMINOLOGY_TABLES + ["person", "visit_occurrence"])
    s = jobs.sources(spark, folder)
    first_file, second_file = split_lab_results(spark, folder)
    landing = tempfile.mkdtemp(prefix="omoplift-lab-landing-")
    checkpoint = scratch_path(spark, "measurement-stream-test")

    shutil.copy(first_file, os.path.join(landing, "a.parquet"))
    stream_measurements(read_lab_results_stream(spark, landing), target, s, checkpoint).awaitTermination()
    first = target.row_count("measurement")
    # Restart over the same input: nothing new arrives, nothing is written twice.
    stream_measurements(read_lab_results_stream(spark, landing), target, s, checkpoint).awaitTermination()
    assert target.row_count("measurement") == first

    shutil.copy(second_file, os.path.join(landing, "b.parquet"))
    stream_measurements(read_lab_results_stream(spark, landing), target, s, checkpoint).awaitTermination()
    batch = jobs.load_measurement(spark, folder)
    body = [c for c in batch.columns if c != "measurement_id"]
    result = target.table("measurement")
    assert 0 < first < result.count()
    assert bag(result, body) == bag(batch, body)
    assert result.select("measurement_id").distinct().count() == result.count()


def test_lab_volume_stream_equals_table_aggregate(spark):
    folder = table_dir(FOLDER)
    first_file, second_file = split_lab_results(spark, folder)
    landing = tempfile.mkdtemp(prefix="omoplift-lab-landing-")
    target = Warehouse(spark, scratch_path(spark, "lab-volume-test"), schemas={VOLUME_TABLE: DAILY_VOLUME})
    checkpoint = scratch_path(spark, "lab-volume-stream-test")
    for name, path in (("a.parquet", first_file), ("b.parquet", second_file)):
        shutil.copy(path, os.path.join(landing, name))
        stream_daily_volume(read_lab_results_stream(spark, landing), target, checkpoint).awaitTermination()
    whole = daily_volume(jobs.sources(spark, folder).lab_results)
    assert bag(target.table(VOLUME_TABLE)) == bag(whole)


@pytest.mark.parametrize("stop_after", [1, 3, 5])
def test_rerun_after_stop_reaches_uninterrupted_tables(spark, stop_after):
    folder = table_dir(FOLDER)
    s = jobs.sources(spark, folder)
    stopped = jobs.new_target(spark)
    pipeline.run_pipeline(s, stopped, steps=pipeline.ALL_STEPS[:stop_after])
    pipeline.run_pipeline(s, stopped)
    whole, _ = jobs.loaded_target(spark, folder)
    for name in TARGET_TABLES:
        assert bag(stopped.table(name)) == bag(whole.table(name)), name


def test_restart_job_counts_equal_full_reload(spark):
    folder = table_dir(FOLDER)
    assert bag(jobs.restart_after_stop(spark, folder)) == bag(jobs.omop_full_reload(spark, folder))


def test_skip_existing_visit_load_appends_nothing_after_full_run(spark):
    folder = table_dir(FOLDER)
    assert jobs.visit_append_skip_existing(spark, folder).count() == 0


def test_skip_existing_visit_load_appends_only_missing_stays(spark):
    folder = table_dir(FOLDER)
    base, _ = jobs.loaded_target(spark, folder)
    full = base.table("visit_occurrence")
    half = full.count() // 2
    target = jobs.new_target(spark)
    target.share_from(base, jobs.TERMINOLOGY_TABLES + ["person"])
    # Keep the first half of the visits by id, which is the first half by (patient, stay).
    target.overwrite("visit_occurrence", full.filter(F.col("visit_occurrence_id") <= half))
    appended = clinical.load_visit_occurrence(target, jobs.sources(spark, folder), skip_existing=True)
    assert bag(appended) == bag(full.filter(F.col("visit_occurrence_id") > half))
    assert bag(target.table("visit_occurrence")) == bag(full)


def test_new_stream_fills_emptied_table_and_adds_to_a_loaded_one(spark):
    folder = table_dir("sf0.001")
    base, _ = jobs.loaded_target(spark, folder)
    target = Warehouse(spark, scratch_path(spark, "streamed-twice"))
    target.share_from(base, [name for name in TARGET_TABLES if name != "measurement"])
    sources = jobs.sources(spark, folder)

    def stream_all() -> int:
        stream = read_lab_results_stream(spark, sources.paths["lab_results"])
        stream_measurements(stream, target, sources, scratch_path(spark, "stream")).awaitTermination()
        return target.row_count("measurement")

    rows = stream_all()
    assert rows > 0
    target.empty("measurement")
    assert stream_all() == rows
    assert stream_all() == 2 * rows
    assert target.table("measurement").select("measurement_id").distinct().count() == 2 * rows
