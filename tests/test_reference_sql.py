"""Each query with reference SQL returns the same rows as DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from omoplift import jobs
from omoplift.operators import LoadValidationError
from omoplift.plans.sql import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import table_dir

SQL = reference_sql()

# On the odd tables the person load must refuse a null patient id, so these queries fail there by design.
NEEDS_PATIENT_IDS = {
    "load_person", "persons_by_gender_decade", "load_visit_occurrence", "visit_predecessors", "visits_by_month",
    "length_of_stay_by_admission_mode", "readmissions_30d", "deaths_by_month", "orphan_lab_results",
    "person_daily_reload", "terminology_then_person", "visit_overlaps",
}
# The odd mapping sheet holds a row with a null target id, which the sheet cleaning must refuse; every query that
# needs the mapped terminology fails with it.
NEEDS_CLEAN_SHEET = {
    "clean_mapping_sheet", "resolved_mappings", "gender_mappings", "diagnostic_type_mappings", "unit_mappings",
    "measurement_mappings", "mapping_relationships", "terminology_full_load", "gender_terminology_load",
    "visit_from_concepts", "visit_to_concepts", "diagnostic_type_concepts", "cim10_concepts", "measurement_concepts",
    "unit_concepts", "gender_lookup", "condition_status_lookup", "lab_test_lookup", "lab_unit_lookup",
    "visit_mode_lookup", "cim10_crosswalk", "load_condition_occurrence", "load_procedure_occurrence",
    "load_measurement", "condition_prevalence", "procedure_prevalence", "mapping_coverage",
    "measurements_out_of_range", "unmapped_diagnosis_codes", "unmapped_lab_codes", "person_timeline",
    "fact_integrity_report", "load_report", "diagnosis_drop_report", "visit_with_mode_concepts", "omop_full_reload",
    "omop_append_rerun",
}
FAILS_ON_ODD = NEEDS_PATIENT_IDS | NEEDS_CLEAN_SHEET


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name):
    folder = table_dir("sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, SQL[name])


@pytest.mark.parametrize("name", sorted(set(SQL) - FAILS_ON_ODD))
def test_matches_reference_sql_on_odd_rows(spark, name):
    folder = table_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, SQL[name])


@pytest.mark.parametrize("name", sorted(FAILS_ON_ODD & set(SQL)))
def test_refuses_bad_keys_on_odd_rows(spark, name):
    with pytest.raises(LoadValidationError):
        getattr(jobs, name)(spark, table_dir("odd")).collect()
