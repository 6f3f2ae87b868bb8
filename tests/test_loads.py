"""Every load against rows written by hand, over one small hospital made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from omoplift import jobs
from omoplift.operators import LoadValidationError
from omoplift.plans import clinical, pipeline
from omoplift.plans import terminology as term
from omoplift.schemas import EXCLUDED_STAYS_SCHEMA, SOURCE_SCHEMAS, VALID_END, VALID_START
from omoplift.sources import read_mapping_csv
from omoplift.sources.tables import Sources

# Local concept ids count up from here.
L = 2_000_000_000


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2020-{text}")


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2020-{text}")


def standard(concept_id, name, domain, code, vocabulary="Standard", kind="S"):
    return concept_id, name, domain, vocabulary, domain, kind, code, VALID_START, VALID_END, None


def edge(one, two, kind="Maps to"):
    return one, two, kind, VALID_START, VALID_END, None


HOSPITAL = {
    "rss": [("P1", "S1", day("01-05"), day("01-01"), dt.date(1950, 3, 2)),  # reversed dates
            ("P1", "S2", day("02-01"), day("02-03"), dt.date(1951, 1, 1)),
            ("P2", "S3", day("01-10"), day("01-12"), None),
            ("P3", "S4", day("01-10"), day("01-12"), dt.date(1960, 1, 1)),  # no unit segment
            ("P1", "S5", day("01-01"), day("01-01"), None)],  # excluded
    "rum": [("P1", "S1", day("01-01"), day("01-05"), 1, "U1", "8", "8", "HC"),
            ("P1", "S2", day("02-01"), day("02-03"), 2, "U2", "8", "9", "HP"),
            ("P2", "S3", day("01-10"), day("01-12"), 2, "U1", "8", "8", "HC"),
            ("P2", "S3", day("01-11"), day("01-12"), 2, "U1", "8", "8", None)],
    "diag": [("P1", "S1", "DP", "K358"), ("P1", "S1", "DAS", "X999"), ("P2", "S3", "DP", "Z511"),
             ("P3", "S4", "DP", "K358"), ("P1", "S2", "unknown", "K358")],
    "dict_mode_ent": [("8", "Domicile")],
    "dict_mode_sor": [("9", "Décès"), ("8", "Domicile")],
    "lab_demands": [(10, "P1", "S1"), (11, "P2", None)],
    "lab_results": [(10, 1, 5, at("01-02T08:00"), 1.5, "1.5"), (11, 2, 5, at("01-03T23:59"), 2.0, "2"),
                    (99, 1, 5, at("01-02T08:00"), 1.0, "no such order"), (10, 3, 5, at("01-02T08:00"), 1.0, "no such test")],
    "dict_lab_units": [(5, "g/L")],
    "dict_lab_concepts": [(1, "Glucose", 0.7, 1.1), (2, "Sodium", None, None)],
    "vocab_concept": [standard(8507, "MALE", "Gender", "M"), standard(8532, "FEMALE", "Gender", "F"),
                      standard(32902, "Primary diagnosis", "Condition Status", "p"),
                      standard(3000963, "Glucose in blood", "Measurement", "g"), standard(8713, "gram per litre", "Unit", "g/L"),
                      standard(440001, "Appendicitis", "Condition", "a"), standard(4000001, "Chemotherapy", "Procedure", "c"),
                      standard(45001, "Appendicite", "Condition", "K35.8", "CIM10", None),
                      standard(45002, "Chimiothérapie", "Condition", "Z51.1", "CIM10", None)],
    "vocab_concept_relationship": [edge(45001, 440001), edge(45002, 4000001)],
    "mapping_sheet": [("GENDER:M", "LV_GENDER", "8507", "Gender"), (' "GENDER:F" ', "LV_GENDER", "8532", "Gender"),
                      ("DP", "LV_DIAGNOSTIC_TYPE", "32902", "Condition Status"), ("1", "LV_MEASUREMENT", "3000963", "LOINC"),
                      ("g/L", "LV_UNITS", "8713", "UCUM"), ("absent", "LV_UNITS", "8713", "UCUM")],
}
# Codes in the order of their ids, one id being skipped before every descriptor and every vocabulary's codes.
LOCAL_IDS = {
    "LV_GENDER": 1, "GENDER:F": 3, "GENDER:I": 4, "GENDER:M": 5, "LV_VISIT_FROM": 7, "LV_VISIT_TO": 9, "from 8": 11,
    "to 8": 13, "to 9": 14, "LV_DIAGNOSTIC_TYPE": 16, "DAD": 18, "DAS": 19, "DP": 20, "DR": 21, "LV_CIM10": 23,
    "K358": 25, "X999": 26, "Z511": 27, "LV_MEASUREMENT": 29, "1": 31, "2": 32, "LV_UNITS": 34, "g/L": 36,
}


@pytest.fixture(scope="module")
def hospital(spark) -> Sources:
    frames = {name: spark.createDataFrame(HOSPITAL[name], schema) for name, schema in SOURCE_SCHEMAS.items()}
    return Sources(**frames, excluded_stays=spark.createDataFrame([("P1", "S5")], EXCLUDED_STAYS_SCHEMA))


@pytest.fixture(scope="module")
def loaded(spark, hospital):
    target = jobs.new_target(spark)
    pipeline.run_pipeline(hospital, target)
    return target


def rows(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda r: r[0])


def local_concepts(target) -> list[tuple]:
    prefix = (F.when(F.col("vocabulary_id") == "LV_VISIT_FROM", "from ").when(F.col("vocabulary_id") == "LV_VISIT_TO", "to ")
              .otherwise(""))
    return rows(target.table("concept").filter(F.col("concept_id") >= L), "concept_id", F.concat(prefix, "concept_code"))


def test_local_concepts_have_their_ids(loaded):
    assert local_concepts(loaded) == [(L + i, code) for code, i in LOCAL_IDS.items()]


def test_one_pass_numbering_equals_one_load_after_another(spark, hospital, loaded):
    target = jobs.new_target(spark)
    for step in term.TERMINOLOGY_STEPS[:6]:
        term.run_terminology(target, hospital, [step])
    assert local_concepts(target) == local_concepts(loaded)[:9]


def test_persons(loaded):
    assert rows(loaded.table("person"), "person_id", "person_source_value", "gender_concept_id", "year_of_birth",
                "month_of_birth", "day_of_birth", "gender_source_value", "gender_source_concept_id") == [
        (1, "P1", 8507, 1950, 3, 2, "GENDER:M", L + 5), (2, "P2", 8532, None, None, None, "GENDER:F", L + 3)]


def test_visits(loaded):
    assert rows(loaded.table("visit_occurrence"), "visit_occurrence_id", "person_id", "visit_source_value", "visit_start_date",
                "visit_end_date", "admitted_from_source_value", "discharged_to_source_value",
                "preceding_visit_occurrence_id") == [
        (1, 1, "S1", day("01-01"), day("01-05"), "8", "8", None), (2, 1, "S2", day("02-01"), day("02-03"), "8", "9", 1),
        (3, 2, "S3", day("01-10"), day("01-12"), "8", "8", None), (4, None, "S4", day("01-10"), day("01-12"), None, None, None)]


def test_conditions_and_procedures(loaded):
    assert rows(loaded.table("condition_occurrence"), "condition_occurrence_id", "person_id", "condition_concept_id",
                "condition_start_date", "condition_end_date", "condition_status_concept_id", "visit_occurrence_id",
                "condition_source_value", "condition_source_concept_id") == [
        (1, 1, 0, day("01-01"), day("01-05"), None, 1, "X999", L + 26),
        (2, 1, 440001, day("01-01"), day("01-05"), 32902, 1, "K358", L + 25)]
    assert rows(loaded.table("procedure_occurrence"), "procedure_occurrence_id", "person_id", "procedure_concept_id",
                "procedure_date", "visit_occurrence_id", "procedure_source_value", "procedure_source_concept_id") == [
        (1, 2, 4000001, day("01-10"), 3, "Z511", L + 27)]


def test_measurements(loaded):
    assert rows(loaded.table("measurement"), "measurement_id", "person_id", "measurement_concept_id", "measurement_date",
                "value_as_number", "unit_concept_id", "range_low", "range_high", "visit_occurrence_id",
                "measurement_source_value", "measurement_source_concept_id", "unit_source_concept_id", "value_source_value") == [
        (1, 1, 3000963, day("01-02"), 1.5, 8713, 0.7, 1.1, 1, "Glucose", L + 31, L + 36, "1.5"),
        (2, None, 0, day("01-03"), 2.0, 8713, None, None, None, "Sodium", L + 32, L + 36, "2")]


def test_own_vocabulary_from_a_query_and_a_csv_sheet(spark, hospital, loaded, tmp_path):
    def kinds(s: Sources):
        code = F.col("ummodehospitalisation")
        return s.rum.select(code.alias("source_code"), F.concat(F.lit("label_"), code).alias("source_label")).distinct()

    own = term.LocalVocabulary("LV_HOSPITALISATION", "hospitalisation", "Visit", "Hospitalisation", kinds, True)
    target = jobs.new_target(spark)
    target.share_from(loaded)
    sheet = tmp_path / "sheet.csv"
    header = "vocabulary_id,source_concept,target_vocabulary_id,target_concept_id\n"
    with pytest.raises(FileNotFoundError):
        read_mapping_csv(spark, str(sheet))
    sheet.write_text(header + "LV_HOSPITALISATION,HC,Visit,ninety\n", encoding="utf-8")
    with pytest.raises(LoadValidationError):
        term.load_own_vocabulary(target, hospital, own, read_mapping_csv(spark, str(sheet)))
    assert local_concepts(target) == local_concepts(loaded)
    sheet = tmp_path / "right.csv"
    sheet.write_text(header + "LV_HOSPITALISATION, HC ,Visit,9201\n", encoding="utf-8")
    want = [(L + 40, "HC", "label_HC", "Visit", "Hospitalisation", 9201), (L + 41, "HP", "label_HP", "Visit", "Hospitalisation", None)]
    for _ in range(2):
        out = term.load_own_vocabulary(target, hospital, own, read_mapping_csv(spark, str(sheet)))
        assert rows(out, *out.columns) == want
        assert target.row_count("concept") == loaded.row_count("concept") + 3
        assert target.row_count("vocabulary") == 8
        assert target.row_count("concept_relationship") == loaded.row_count("concept_relationship") + 2


def test_replaced_parts_go_unless_another_store_lists_them(spark, hospital, loaded):
    target, other = jobs.new_target(spark), jobs.new_target(spark)
    target.share_from(loaded, jobs.TERMINOLOGY_TABLES)
    on_disk = lambda: sum(name.startswith("part-") for name, _ in target.store.listing(f"{target.root}/person"))
    for _ in range(3):
        pipeline.run_pipeline(hospital, target, steps=["person"])
        target.remove_replaced_parts()
        assert on_disk() == 1
    other.share_from(target)
    target.empty("person")
    target.remove_replaced_parts(sharing=[other])
    assert other.row_count("person") == 2
    target.remove_replaced_parts()
    assert on_disk() == 0 and loaded.row_count("concept") > 0


def test_hot_lab_order_is_split_over_tasks(spark):
    """A third of the results belong to one order: the join with the orders must not leave them to one task."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    results = spark.range(0, 60_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("demand_id"), F.lit(1).cast("long").alias("concept_id"),
        F.lit(5).cast("long").alias("unit_id"), F.lit(at("01-02T08:00")).cast("timestamp_ntz").alias("date_result"),
        F.rand(1).alias("value"), F.col("id").cast("string").alias("verbatim"))
    orders = spark.range(0, 60_000, 1, 8).select("id", F.lit("P1").alias("idpat"), F.col("id").cast("string").alias("sej"))
    visit = spark.range(0, 60_000, 1, 8).select(F.col("id").cast("string").alias("visit_source_value"),
                                                F.col("id").alias("visit_occurrence_id"), F.lit(1).alias("person_id"))
    units = spark.createDataFrame([(5, "g/L")], SOURCE_SCHEMAS["dict_lab_units"])
    tests = spark.createDataFrame([(1, "Glucose", 0.7, 1.1)], SOURCE_SCHEMAS["dict_lab_concepts"])
    lookup = spark.createDataFrame([], "source_concept_code string, source_concept_id long, target_concept_id long")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        out = clinical.measurement_rows(results, clinical.orders_with_visits(orders, visit), units, tests, lookup, lookup).select("value_source_value")
        assert len(out.collect()) == 60_000
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in plan
