"""Tables derived from loaded tables, against expected rows written by hand. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from omoplift import jobs
from omoplift.plans import derived
from omoplift.schemas import DERIVED_SCHEMAS, SOURCE_SCHEMAS
from omoplift.sources.tables import conform
from tests.conftest import table_dir


def day(text: str | None) -> date | None:
    return None if text is None else date.fromisoformat(f"2020-{text}")


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_condition_eras_bridge_thirty_days_and_no_more(spark):
    found = [(1, 7, "01-01", "01-20"), (1, 7, "01-05", "01-06"), (1, 7, "02-19", None), (1, 7, "03-21", "03-01"),
             (1, 7, "03-21", "03-01"), (1, 7, "04-21", "04-22"), (1, 8, None, "01-02"), (2, 7, "01-01", "01-01"),
             (1, 0, "01-01", "01-01"), (None, 7, "01-01", "01-01"), (2, 7, None, None)]
    table = spark.createDataFrame([(p, c, day(a), day(b)) for p, c, a, b in found],
                                  "person_id long, condition_concept_id long, condition_start_date date, condition_end_date date")
    eras = conform(derived.condition_eras(table), DERIVED_SCHEMAS["condition_era"])
    # 20 January to 19 February is 30 days, 19 February to 21 March 31 days, as is 21 March to 21 April.
    assert rows(eras) == [(1, 1, 7, day("01-01"), day("02-19"), 3), (2, 1, 7, day("03-21"), day("03-21"), 2),
                          (3, 1, 7, day("04-21"), day("04-22"), 1), (4, 1, 8, day("01-02"), day("01-02"), 1),
                          (5, 2, 7, day("01-01"), day("01-01"), 1)]
    assert derived.condition_eras(table.limit(0)).count() == 0


def test_observation_periods_leave_out_dates_before_birth(spark):
    person = spark.createDataFrame([(1, datetime(2020, 1, 5)), (2, None), (3, None)],
                                   "person_id long, birth_datetime timestamp_ntz")
    visit = spark.createDataFrame([(1, day("01-01"), day("01-09")), (2, day("01-01"), None), (None, day("01-01"), None)],
                                  "person_id long, visit_start_date date, visit_end_date date")
    none = spark.createDataFrame([], "person_id long, condition_start_date date, condition_end_date date")
    procedure = spark.createDataFrame([(1, day("01-05"))], "person_id long, procedure_date date")
    measurement = spark.createDataFrame([(2, day("03-01"))] * 2, "person_id long, measurement_date date")
    out = conform(derived.observation_periods(person, visit, none, procedure, measurement),
                  DERIVED_SCHEMAS["observation_period"])
    assert rows(out) == [(1, 1, day("01-05"), day("01-09"), 32818), (2, 2, day("01-01"), day("03-01"), 32818)]


def test_visit_details_follow_each_other_within_a_visit(spark):
    visit = spark.createDataFrame([(1, 10, "S1"), (2, 20, "S2"), (3, 30, "S3")],
                                  "visit_occurrence_id long, person_id long, visit_source_value string")
    segments = [("x", "S2", None, None, 1, "U1", "8", "8", "HC"), ("x", "S2", day("01-02"), None, 1, "U2", "8", "8", "HC"),
                ("x", "S1", day("01-03"), None, 1, "U3", "8", "8", "HC"), ("x", None, day("01-03"), None, 1, "U3", "8", "8", "HC"),
                ("x", "S9", day("01-03"), None, 1, "U3", "8", "8", "HC"), ("x", "S2", None, None, 1, "U1", "8", "8", "HC")]
    out = conform(derived.visit_details(spark.createDataFrame(segments, SOURCE_SCHEMAS["rum"]), visit),
                  DERIVED_SCHEMAS["visit_detail"])
    assert rows(out.select("visit_detail_id", "visit_occurrence_id", "person_id", "visit_detail_source_value",
                           "preceding_visit_detail_id")) == [
        (1, 1, 10, "U3", None), (2, 2, 20, "U2", None), (3, 2, 20, "U1", 2), (4, 2, 20, "U1", 3)]


def test_late_segments_change_genders_of_loaded_persons_only(spark):
    segment = lambda patient, at, sex: (patient, "S", day(at), None, sex, "U", "8", "8", "HC")
    rum = spark.createDataFrame([segment("a", "02-01", 1), segment("b", "02-01", 1)], SOURCE_SCHEMAS["rum"])
    late = spark.createDataFrame([segment("a", "01-01", 2), segment("b", "03-01", 2), segment("new", "01-01", 2)],
                                 SOURCE_SCHEMAS["rum"])
    person = spark.createDataFrame([(1, "a", 8507), (2, "b", 8507)],
                                   "person_id long, person_source_value string, gender_concept_id long")
    codes = {r["idpat"]: r["sexe"] for r in derived.patient_sex(late).collect()}
    lookup = spark.createDataFrame([(codes["a"], 8532)], "source_concept_code string, target_concept_id long")
    out = rows(derived.outdated_genders(person, rum, late, lookup))
    assert [(r[0], r[1], r[3], r[4], r[5]) for r in out] == [(1, "a", codes["a"], 8507, 8532)]
    assert derived.outdated_genders(person, rum, late.limit(0), lookup).count() == 0


def test_derived_tables_of_a_full_load_keep_their_laws(spark):
    folder = table_dir("sf0.001")
    target = jobs.loaded_target(spark, folder)[0]
    eras = jobs.build_condition_eras(spark, folder)
    counted = target.table("condition_occurrence").filter(
        "person_id is not null and condition_concept_id != 0 and coalesce(condition_start_date, condition_end_date) is not null")
    assert eras.agg({"condition_occurrence_count": "sum"}).first()[0] == counted.count()
    periods = jobs.build_observation_periods(spark, folder)
    assert periods.filter("observation_period_start_date > observation_period_end_date").count() == 0
    assert 0 < periods.count() == periods.select("person_id").distinct().count()
    details = jobs.load_visit_detail(spark, folder)
    visits = details.select("visit_occurrence_id").distinct().count()
    assert details.filter("preceding_visit_detail_id is null").count() == visits > 0
    assert jobs.incremental_person_gender_update(spark, folder).count() > 0
