"""Late segments and recoded stays brought into a loaded target. The small hospital's rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from omoplift import jobs
from omoplift.operators import LoadValidationError
from omoplift.plans import clinical, pipeline, updates
from omoplift.schemas import DERIVED_SCHEMAS, EXCLUDED_STAYS_SCHEMA, SOURCE_SCHEMAS, VALID_END
from omoplift.sources import Warehouse, read_sources
from omoplift.sources.tables import Sources
from tests.conftest import table_dir
from tests.test_loads import HOSPITAL, day

JANUARY, FEBRUARY, MARCH = (dt.date(2026, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def small(spark) -> tuple[Sources, Warehouse]:
    frames = {name: spark.createDataFrame(HOSPITAL[name], schema) for name, schema in SOURCE_SCHEMAS.items()}
    sources = Sources(**frames, excluded_stays=spark.createDataFrame([("P1", "S5")], EXCLUDED_STAYS_SCHEMA))
    target = jobs.new_target(spark)
    pipeline.run_pipeline(sources, target)
    return sources, target


def copy_of(spark, target: Warehouse) -> Warehouse:
    own = jobs.new_target(spark)
    own.share_from(target)
    return own


def rows(df, *columns) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_late_segments_change_persons_and_keep_their_history(spark, small, scratch):
    sources, loaded = small
    target, store = copy_of(spark, loaded), Warehouse(spark, f"{scratch}/history", schemas=DERIVED_SCHEMAS)
    segment = lambda patient, start, sex: (patient, "S9", start, start, sex, "U1", "8", "8", "HC")
    late = spark.createDataFrame([segment("P1", dt.date(2019, 1, 1), 2), segment("P2", day("12-01"), 1),
                                  segment("P9", day("01-01"), 3), segment("P3", day("01-01"), 1)] * 2, SOURCE_SCHEMAS["rum"])
    versions = lambda df: rows(df, "person_id", "person_source_value", "gender_concept_id", "gender_source_value",
                               "valid_start_date", "valid_end_date")
    want = [(1, "P1", 8507, "GENDER:M", JANUARY, dt.date(2026, 1, 31)), (1, "P1", 8532, "GENDER:F", FEBRUARY, VALID_END),
            (2, "P2", 8532, "GENDER:F", JANUARY, VALID_END), (3, "P3", 8507, "GENDER:M", FEBRUARY, VALID_END),
            (4, "P9", 0, "none", FEBRUARY, VALID_END)]
    for _ in range(2):
        history = updates.person_history(target, store, sources, late, JANUARY, FEBRUARY)
        assert versions(history.fillna("none", ["gender_source_value"])) == want
    assert rows(target.table("person"), "person_id", "gender_concept_id") == [(1, 8532), (2, 8532), (3, 8507), (4, 0)]
    assert target.table("visit_occurrence").count() == 4
    # A later change on one day twice leaves one version from that day.
    for concept in (7, 9):
        person = target.table("person").withColumn("gender_concept_id", F.when(F.col("person_id") == 2, concept).otherwise(
            F.col("gender_concept_id"))).filter("person_id != 4")
        store.overwrite("person_history", updates.record_versions(store.table("person_history"), person, MARCH))
    assert [r for r in versions(store.table("person_history")) if r[0] == 2] == [
        (2, "P2", 9, "GENDER:F", MARCH, VALID_END), (2, "P2", 8532, "GENDER:F", JANUARY, dt.date(2026, 2, 28))]
    assert rows(store.table("person_history").filter("person_id = 4"), "valid_end_date") == [(dt.date(2026, 2, 28),)]
    with pytest.raises(LoadValidationError):
        updates.update_persons(target, sources, spark.createDataFrame([segment(None, day("01-01"), 1)], SOURCE_SCHEMAS["rum"]))


def test_recoded_stays_change_only_their_facts(spark, small):
    sources, loaded = small
    target = copy_of(spark, loaded)
    sent = [("S1", "DP", "wrong", day("02-01")), ("S1", "DP", "K358", day("03-01")), ("S1", "DP", "K358", day("03-01")),
            ("S1", "DAS", "N100", day("03-01")), ("S3", "DP", "Z511", None), (None, "DP", "K358", day("03-01")),
            ("S2", None, None, day("01-01"))]
    recoded = spark.createDataFrame([("P", *r) for r in sent], "idpat string, sej string, rsstypediagnostic string, diag string, sent_on date")
    changes = updates.apply_recoded_diagnoses(target, sources, recoded)
    # S1 keeps fact 2, loses X999, and gains a repeated K358 and a code new to the terminology; S3 stays as it is.
    assert rows(changes, *changes.columns) == [
        ("condition_occurrence", "added", 3, 1, 0, "N100"), ("condition_occurrence", "added", 4, 1, 440001, "K358"),
        ("condition_occurrence", "deleted", 1, 1, 0, "X999")]
    assert rows(target.table("condition_occurrence"), "condition_occurrence_id", "condition_source_value") == [
        (2, "K358"), (3, "N100"), (4, "K358")]
    codes = target.table("concept").filter("vocabulary_id = 'LV_CIM10'")
    assert codes.filter("concept_code = 'N100'").count() == 1 and codes.filter("concept_code = 'wrong'").count() == 0
    assert updates.apply_recoded_diagnoses(target, sources, recoded).count() == 0
    assert updates.apply_recoded_diagnoses(target, sources, recoded.limit(0)).count() == 0


def test_recoded_stays_equal_a_reload_over_the_corrected_diagnoses(spark):
    folder = table_dir("sf0.001")
    target, sources = copy_of(spark, jobs.loaded_target(spark, folder)[0]), read_sources(spark, folder)
    before = {t: target.table(t) for t in ("condition_occurrence", "procedure_occurrence")}
    recoded = spark.read.parquet(f"{folder}/diag_update.parquet")
    changes = updates.apply_recoded_diagnoses(target, sources, recoded)
    known = recoded.filter("sej is not null").toPandas()
    order = known["sent_on"].map(lambda d: dt.date.min if d is None else d)
    latest = known[order == order.groupby(known["sej"]).transform("max")].drop(columns="sent_on")
    corrected = (sources.diag.join(recoded.select("sej"), "sej", "left_anti").select(sources.diag.columns)
                 .unionByName(spark.createDataFrame(latest.astype(object).where(latest.notna(), None), sources.diag.schema)))
    for table, load in (("condition_occurrence", clinical.load_condition_occurrence),
                        ("procedure_occurrence", clinical.load_procedure_occurrence)):
        held = target.table(table)
        fresh = load(copy_of(spark, target), sources.with_table("diag", corrected), reload=True)
        as_counter = lambda df: Counter(tuple(r) for r in df.drop(f"{table}_id").collect())
        assert as_counter(held) == as_counter(fresh)
        changed = changes.filter(F.col("table_name") == table)
        deleted = changed.filter("change = 'deleted'").select(F.col("fact_id").alias(f"{table}_id"))
        kept = before[table].join(deleted, f"{table}_id", "left_anti")
        assert kept.exceptAll(held.select(kept.columns)).count() == 0
        assert held.count() == kept.count() + changed.filter("change = 'added'").count()
    assert changes.filter("change = 'added'").count() > 0
