"""Runnable jobs: each takes a Spark session and the folder holding the source tables, and returns a DataFrame.

Jobs that write build their target tables in a new folder under the session's shared checkpoint folder. Jobs that
only read loaded tables share one full load per session and source folder: table parts are never modified, so a
job that changes tables starts from a new target that points at the same parts.
"""

from __future__ import annotations

import threading
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from omoplift.plans import (clinical, derived, extracts, hierarchy, identities, matching, pathways, pipeline, reports, research,
                            studies, suggestions, updates)
from omoplift.plans import terminology as term
from omoplift.schemas import ALERT_SCHEMAS, DERIVED_SCHEMAS, EXPORT_SCHEMAS, SOURCE_SCHEMAS, TARGET_TABLES
from omoplift.session import ensure_checkpoint_dir, limit_splits, scratch_path, spread_shuffles
from omoplift.sources.fs import Store
from omoplift.sources.tables import Sources, conform, read_sources
from omoplift.sources.warehouse import Warehouse
from omoplift.streaming.lab_alerts import current_alerts, stream_lab_alerts
from omoplift.streaming.lab_volume import DAILY_VOLUME, stream_daily_volume
from omoplift.streaming.lab_volume import TABLE as VOLUME_TABLE
from omoplift.streaming.measurements import read_lab_results_stream, stream_measurements

_LOCK = threading.Lock()
_LOADED: dict[tuple, tuple[Warehouse, pipeline.PipelineRun]] = {}
_TERMINOLOGY: dict[tuple, Warehouse] = {}

TERMINOLOGY_TABLES = ["vocabulary", "concept", "source_to_concept_map", "concept_relationship"]


def _key(spark: SparkSession, source_dir: str) -> tuple:
    """Identifies a session and a version of the source folder: names and modification times of its files."""
    stamps = tuple(Store(spark).listing(source_dir))
    return spark.sparkContext.applicationId, source_dir.rstrip("/"), stamps


def new_target(spark: SparkSession) -> Warehouse:
    """An empty target in a new folder under the shared checkpoint folder."""
    return Warehouse(spark, scratch_path(spark, "omop-target"))


def sources(spark: SparkSession, source_dir: str) -> Sources:
    """All source tables of a folder. The session's shuffles are fitted to their size, and what a task reads is limited."""
    read, store = read_sources(spark, source_dir), Store(spark)
    spread_shuffles(spark, sum(store.size(path) for path in read.paths.values()))
    limit_splits(spark)
    return read


def loaded_target(spark: SparkSession, source_dir: str) -> tuple[Warehouse, pipeline.PipelineRun]:
    """The target after one full reload of these sources, built once per session."""
    key = _key(spark, source_dir)
    with _LOCK:
        if key not in _LOADED:
            target = new_target(spark)
            run = pipeline.run_pipeline(sources(spark, source_dir), target)
            _LOADED[key] = (target, run)
        return _LOADED[key]


def terminology_target(spark: SparkSession, source_dir: str) -> Warehouse:
    """A target holding the terminology after the full terminology load (shared, read only)."""
    key = _key(spark, source_dir)
    with _LOCK:
        if key in _LOADED:
            return _LOADED[key][0]
        if key not in _TERMINOLOGY:
            target = new_target(spark)
            term.run_terminology(target, sources(spark, source_dir))
            _TERMINOLOGY[key] = target
        return _TERMINOLOGY[key]


def _copy_of(spark: SparkSession, base: Warehouse, tables: list[str]) -> Warehouse:
    target = new_target(spark)
    target.share_from(base, tables)
    return target


# ------------------------------------------------------------------ extracts


def patients_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return extracts.patients(s.rum, s.rss)


def birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.birth_dates(sources(spark, source_dir).rss)


def stay_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return extracts.stay_bounds(s.rss, s.excluded_stays)


def segment_first_last(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.segment_first_last(sources(spark, source_dir).rum)


def visits_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return extracts.visits_extract(extracts.stay_bounds(s.rss, s.excluded_stays), extracts.segment_first_last(s.rum))


def diagnoses_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return extracts.diagnoses_extract(extracts.stay_bounds(s.rss, s.excluded_stays), s.rum, s.diag)


def lab_results_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return extracts.lab_results_extract(s.lab_demands, s.lab_results, s.dict_lab_units, s.dict_lab_concepts)


def concept_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts.concept_sources(sources(spark, source_dir))


def staging_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    visits = extracts.visits_extract(extracts.stay_bounds(s.rss, s.excluded_stays), extracts.segment_first_last(s.rum))
    return reports.staging_key_violations(extracts.patients(s.rum, s.rss), visits)


# ------------------------------------------------------------------ terminology


def _terminology_step(spark: SparkSession, source_dir: str, kind: str, vocabulary_id: str) -> DataFrame:
    """Run the full terminology load on a fresh target up to the given step; return what that step appended."""
    target = new_target(spark)
    steps = term.steps_through(kind, vocabulary_id)
    appended = term.run_terminology(target, sources(spark, source_dir), steps)
    return term.step_rows(appended, kind, vocabulary_id)


def register_vocabularies(spark: SparkSession, source_dir: str) -> DataFrame:
    target = new_target(spark)
    term.init_target(target, sources(spark, source_dir))
    _, vocabulary = term.register_vocabularies(target)
    return vocabulary


def gender_concepts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _terminology_step(spark, source_dir, "concepts", "LV_GENDER")


def visit_from_concepts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _terminology_step(spark, source_dir, "concepts", "LV_VISIT_FROM")


def visit_to_concepts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _terminology_step(spark, source_dir, "concepts", "LV_VISIT_TO")


def diagnostic_type_concepts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _terminology_step(spark, source_dir, "concepts", "LV_DIAGNOSTIC_TYPE")


def cim10_concepts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _terminology_step(spark, source_dir, "concepts", "LV_CIM10")


def measurement_concepts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _terminology_step(spark, source_dir, "concepts", "LV_MEASUREMENT")


def unit_concepts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _terminology_step(spark, source_dir, "concepts", "LV_UNITS")


def gender_mappings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _terminology_step(spark, source_dir, "mappings", "LV_GENDER")


def diagnostic_type_mappings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _terminology_step(spark, source_dir, "mappings", "LV_DIAGNOSTIC_TYPE")


def measurement_mappings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _terminology_step(spark, source_dir, "mappings", "LV_MEASUREMENT")


def unit_mappings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _terminology_step(spark, source_dir, "mappings", "LV_UNITS")


def clean_mapping_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    return term.clean_mapping_sheet(sources(spark, source_dir).mapping_sheet)


def resolved_mappings(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    target = terminology_target(spark, source_dir)
    return term.resolved_mappings(term.clean_mapping_sheet(s.mapping_sheet), target.table("concept"))


def mapping_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    target = new_target(spark)
    return term.run_terminology(target, sources(spark, source_dir))["concept_relationship"]


def terminology_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    target = new_target(spark)
    return term.run_terminology(target, sources(spark, source_dir))["concept"]


def gender_terminology_load(spark: SparkSession, source_dir: str) -> DataFrame:
    target = new_target(spark)
    return term.run_terminology(target, sources(spark, source_dir), term.GENDER_STEPS)["concept"]


def _lookup_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    target = terminology_target(spark, source_dir)
    return target.table("concept"), target.table("concept_relationship")


def gender_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return term.gender_lookup(*_lookup_inputs(spark, source_dir))


def condition_status_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return term.condition_status_lookup(*_lookup_inputs(spark, source_dir))


def lab_test_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return term.lab_test_lookup(*_lookup_inputs(spark, source_dir))


def lab_unit_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return term.lab_unit_lookup(*_lookup_inputs(spark, source_dir))


def visit_mode_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return term.visit_mode_lookup(*_lookup_inputs(spark, source_dir))


def cim10_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    return term.cim10_crosswalk(*_lookup_inputs(spark, source_dir))


# ------------------------------------------------------------------ clinical loads


def load_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person rows appended to a target holding only the terminology."""
    target = _copy_of(spark, terminology_target(spark, source_dir), TERMINOLOGY_TABLES)
    return clinical.load_person(target, sources(spark, source_dir))


def load_visit_occurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    base, _ = loaded_target(spark, source_dir)
    target = _copy_of(spark, base, TERMINOLOGY_TABLES + ["person"])
    return clinical.load_visit_occurrence(target, sources(spark, source_dir), reload=True)


def visit_with_mode_concepts(spark: SparkSession, source_dir: str) -> DataFrame:
    base, _ = loaded_target(spark, source_dir)
    target = _copy_of(spark, base, TERMINOLOGY_TABLES + ["person"])
    return clinical.load_visit_occurrence(target, sources(spark, source_dir), reload=True, resolve_modes=True)


def visit_append_skip_existing(spark: SparkSession, source_dir: str) -> DataFrame:
    base, _ = loaded_target(spark, source_dir)
    target = _copy_of(spark, base, TARGET_TABLES)
    return clinical.load_visit_occurrence(target, sources(spark, source_dir), skip_existing=True)


def visit_predecessors(spark: SparkSession, source_dir: str) -> DataFrame:
    base, _ = loaded_target(spark, source_dir)
    return base.table("visit_occurrence").select(
        "visit_occurrence_id", "person_id", "visit_start_date", "preceding_visit_occurrence_id")


def _fact_load(spark: SparkSession, source_dir: str, load) -> DataFrame:
    base, _ = loaded_target(spark, source_dir)
    target = _copy_of(spark, base, TERMINOLOGY_TABLES + ["person", "visit_occurrence"])
    return load(target, sources(spark, source_dir), reload=True)


def load_condition_occurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_load(spark, source_dir, clinical.load_condition_occurrence)


def load_procedure_occurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_load(spark, source_dir, clinical.load_procedure_occurrence)


def load_measurement(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_load(spark, source_dir, clinical.load_measurement)


# ------------------------------------------------------------------ whole runs


def omop_full_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full run on a fresh target; row count of every table afterwards.

    The target becomes the session's loaded target for these sources, so reports that follow reuse it.
    """
    key = _key(spark, source_dir)
    target = new_target(spark)
    run = pipeline.run_pipeline(sources(spark, source_dir), target)
    with _LOCK:
        _LOADED.setdefault(key, (target, run))
    return pipeline.row_counts(target)


def omop_append_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """A second full run without reload over a target that holds one full run."""
    base, _ = loaded_target(spark, source_dir)
    target = _copy_of(spark, base, TARGET_TABLES)
    pipeline.run_pipeline(sources(spark, source_dir), target, truncate=False)
    return pipeline.row_counts(target)


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    _, run = loaded_target(spark, source_dir)
    return pipeline.load_report(run, spark)


def person_daily_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    base, _ = loaded_target(spark, source_dir)
    target = _copy_of(spark, base, TARGET_TABLES)
    pipeline.run_pipeline(sources(spark, source_dir), target, steps=("person",), truncate=True)
    return target.table("person")


def terminology_then_person(spark: SparkSession, source_dir: str) -> DataFrame:
    target = new_target(spark)
    pipeline.run_pipeline(sources(spark, source_dir), target, steps=("terminology", "person"), truncate=True,
                          terminology_steps=term.GENDER_STEPS)
    return target.table("person")


def restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """A run stopped after the visit load, then rerun from the start; row counts afterwards."""
    s = sources(spark, source_dir)
    target = new_target(spark)
    pipeline.run_pipeline(s, target, steps=pipeline.ALL_STEPS[:3])
    pipeline.run_pipeline(s, target)
    return pipeline.row_counts(target)


# ------------------------------------------------------------------ reports over the loaded tables


def _tables(spark: SparkSession, source_dir: str) -> Warehouse:
    return loaded_target(spark, source_dir)[0]


def persons_by_gender_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.persons_by_gender_decade(_tables(spark, source_dir).table("person"))


def visits_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.visits_by_month(_tables(spark, source_dir).table("visit_occurrence"))


def length_of_stay_by_admission_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.length_of_stay_by_admission_mode(_tables(spark, source_dir).table("visit_occurrence"))


def readmissions_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.readmissions_30d(_tables(spark, source_dir).table("visit_occurrence"))


def visit_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits starting before the same person's preceding visit ends, after one full reload."""
    return reports.visit_overlaps(_tables(spark, source_dir).table("visit_occurrence"))


def lab_unit_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab dictionary units spelled several ways, with the results recorded under each spelling."""
    s = sources(spark, source_dir)
    return reports.lab_unit_spellings(s.lab_results, s.dict_lab_units)


def deaths_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.deaths_by_month(_tables(spark, source_dir).table("visit_occurrence"))


def condition_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.condition_prevalence(_tables(spark, source_dir).table("condition_occurrence"))


def procedure_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.procedure_prevalence(_tables(spark, source_dir).table("procedure_occurrence"))


def person_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.person_timeline(t.table("person"), t.table("visit_occurrence"), t.table("condition_occurrence"),
                                   t.table("measurement"))


def unmapped_diagnosis_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    walk = term.cim10_crosswalk(t.table("concept"), t.table("concept_relationship"), detail=True)
    return reports.unmapped_diagnosis_codes(t.table("condition_occurrence"), walk)


def unmapped_lab_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unmapped_lab_codes(_tables(spark, source_dir).table("measurement"))


def measurements_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.measurements_out_of_range(_tables(spark, source_dir).table("measurement"))


def orphan_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    per_stay = reports.lab_results_per_stay(s.lab_results, s.lab_demands, s.dict_lab_units, s.dict_lab_concepts)
    return reports.orphan_lab_results(per_stay, _tables(spark, source_dir).table("visit_occurrence"))


def mapping_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    concept, rel = _lookup_inputs(spark, source_dir)
    return reports.mapping_coverage(concept, rel, term.cim10_crosswalk(concept, rel))


def fact_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.fact_integrity_report(t.table("person"), t.table("visit_occurrence"),
                                         t.table("condition_occurrence"), t.table("procedure_occurrence"),
                                         t.table("measurement"))


def diagnosis_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    t = _tables(spark, source_dir)
    concept, rel = t.table("concept"), t.table("concept_relationship")
    return reports.diagnosis_drop_report(
        s.diag, extracts.stay_bounds(s.rss, s.excluded_stays), s.rum, term.cim10_crosswalk(concept, rel),
        term.condition_status_lookup(concept, rel), t.table("visit_occurrence"))


# ------------------------------------------------------------------ tables derived from the loaded tables


def _write_derived(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    return Warehouse(spark, scratch_path(spark, table), schemas=DERIVED_SCHEMAS).overwrite(table, rows)


def build_observation_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the observation_period table: the span over which each person has any clinical record."""
    t = _tables(spark, source_dir)
    rows = derived.observation_periods(t.table("person"), t.table("visit_occurrence"), t.table("condition_occurrence"),
                                       t.table("procedure_occurrence"), t.table("measurement"))
    return _write_derived(spark, "observation_period", rows)


def build_condition_eras(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the condition_era table: spans in which a person keeps having the same condition."""
    condition = _tables(spark, source_dir).table("condition_occurrence")
    return _write_derived(spark, "condition_era", derived.condition_eras(condition))


def load_visit_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the visit_detail table: the unit segments of every loaded visit."""
    visit = _tables(spark, source_dir).table("visit_occurrence")
    return _write_derived(spark, "visit_detail", derived.visit_details(sources(spark, source_dir).rum, visit))


def condition_counts_with_descendants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the concept_ancestor table; conditions and persons per concept together with all more specific ones."""
    s = sources(spark, source_dir)
    ancestors = _write_derived(spark, "concept_ancestor",
                               hierarchy.concept_ancestors(s.vocab_concept, s.vocab_concept_relationship))
    return hierarchy.condition_counts(_tables(spark, source_dir).table("condition_occurrence"), ancestors, s.vocab_concept)


def _update(spark: SparkSession, source_dir: str, name: str, like: str, more: str = "") -> DataFrame:
    """A table of rows that reached the source after the last load, typed like the table they add to."""
    schema = StructType(SOURCE_SCHEMAS[like].fields + StructType.fromDDL(more).fields) if more else SOURCE_SCHEMAS[like]
    return conform(spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet"), schema)


def incremental_person_gender_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons whose sex code changed with the segments that arrived after the person load."""
    late = _update(spark, source_dir, "rum_update", "rum")
    return derived.outdated_genders(load_person(spark, source_dir), sources(spark, source_dir).rum, late,
                                    gender_lookup(spark, source_dir))


def person_history(spark: SparkSession, source_dir: str, loaded_on: date = date(2026, 1, 1),
                   updated_on: date = date(2026, 2, 1)) -> DataFrame:
    """Persons updated from the segments that arrived after the load, with their earlier versions."""
    target = _copy_of(spark, terminology_target(spark, source_dir), TERMINOLOGY_TABLES)
    s = sources(spark, source_dir)
    clinical.load_person(target, s, reload=True)
    store = Warehouse(spark, scratch_path(spark, "person-history"), schemas=DERIVED_SCHEMAS)
    return updates.person_history(target, store, s, _update(spark, source_dir, "rum_update", "rum"), loaded_on, updated_on)


def apply_recoded_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conditions and procedures removed and added by the stays that were coded anew after the load."""
    target = _copy_of(spark, loaded_target(spark, source_dir)[0], TARGET_TABLES)
    return updates.apply_recoded_diagnoses(target, sources(spark, source_dir),
                                           _update(spark, source_dir, "diag_update", "diag", "sent_on date"))


# ------------------------------------------------------------------ studies


def complications_after_procedures(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return studies.complications_after_procedures(t.table("procedure_occurrence"), t.table("condition_occurrence"))


def survival_after_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return studies.survival_after_diagnosis(t.table("condition_occurrence"), t.table("visit_occurrence"))


def lab_reference_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return studies.lab_reference_ranges(t.table("measurement"), t.table("person"))


def bed_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return studies.bed_occupancy(sources(spark, source_dir).rum)


def patients_under_two_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return identities.patients_under_two_ids(spark.read.parquet(f"{source_dir.rstrip('/')}/patient_identity.parquet"))


def common_care_pathways(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return pathways.common_care_pathways(sources(spark, source_dir).rum)


def matched_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return matching.matched_controls(t.table("person"), t.table("visit_occurrence"), t.table("condition_occurrence"),
                                     t.table("procedure_occurrence"))


def research_export(spark: SparkSession, source_dir: str, secret: str = "replace by a secret of your own") -> DataFrame:
    """Visits of the research export. Pass a secret of your own: whoever knows it can undo the new ids and dates."""
    store = Warehouse(spark, scratch_path(spark, "research-export"), schemas=EXPORT_SCHEMAS)
    return research.research_export(_tables(spark, source_dir), store, secret)


def suggest_mappings(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    s = sources(spark, source_dir)
    candidates = s.vocab_concept.filter("standard_concept = 'S' and domain_id in ('Condition', 'Procedure')")
    return suggestions.suggest_mappings(suggestions.unmapped_codes(s.vocab_concept, s.vocab_concept_relationship), candidates)


# ------------------------------------------------------------------ reports over the sources


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return reports.source_quality_report(s.rss, s.rum, s.diag, s.lab_results, s.lab_demands, s.dict_lab_units,
                                         s.dict_lab_concepts)


def patient_sex_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return reports.patient_sex_conflicts(s.rum, extracts.patients(s.rum, s.rss))


def birth_date_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.birth_date_conflicts(sources(spark, source_dir).rss)


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    tables = {"rss": s.rss, "rum": s.rum, "diag": s.diag, "lab_demands": s.lab_demands,
              "lab_results": s.lab_results}
    return reports.duplicate_source_rows(tables)


def diagnosis_type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.diagnosis_type_distribution(sources(spark, source_dir).diag)


def unit_activity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unit_activity_by_month(sources(spark, source_dir).rum)


def stays_without_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return reports.stays_without_segment(extracts.stay_bounds(s.rss, s.excluded_stays), s.rum, s.diag)


def lab_result_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = sources(spark, source_dir)
    return reports.lab_result_drop_report(s.lab_results, s.lab_demands, s.dict_lab_units, s.dict_lab_concepts)


# ------------------------------------------------------------------ streams


def measurement_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab results streamed into the measurement table of a target holding terminology, persons and visits."""
    base, _ = loaded_target(spark, source_dir)
    target = _copy_of(spark, base, TERMINOLOGY_TABLES + ["person", "visit_occurrence"])
    s = sources(spark, source_dir)
    stream = read_lab_results_stream(spark, s.paths["lab_results"])
    query = stream_measurements(stream, target, s, scratch_path(spark, "measurement-stream"))
    query.awaitTermination()
    return target.table("measurement")


def lab_volume_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily result counts and mean value per test, kept up to date over lab results read as a stream."""
    s = sources(spark, source_dir)
    target = Warehouse(spark, scratch_path(spark, "lab-volume"), schemas={VOLUME_TABLE: DAILY_VOLUME})
    stream = read_lab_results_stream(spark, s.paths["lab_results"])
    query = stream_daily_volume(stream, target, scratch_path(spark, "lab-volume-stream"))
    query.awaitTermination()
    return target.table(VOLUME_TABLE)


def lab_change_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts on sharp changes of lab values after the results, and those that reached the source later, were streamed."""
    store = Warehouse(spark, scratch_path(spark, "lab-alerts"), schemas=ALERT_SCHEMAS)
    folder = source_dir.rstrip("/")
    # All results that are there at first come in one batch, and the later ones after them.
    first = len(spark.read.parquet(f"{folder}/lab_results.parquet").inputFiles())
    stream = read_lab_results_stream(spark, f"{folder}/{{lab_results,lab_results_update}}.parquet", max_files_per_trigger=first)
    query = stream_lab_alerts(stream, sources(spark, source_dir).lab_demands, store, scratch_path(spark, "lab-alerts-stream"))
    query.awaitTermination()
    return current_alerts(store.table("lab_alert_changes"))
