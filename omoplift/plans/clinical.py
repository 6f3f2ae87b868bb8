"""The clinical loads: person, visit_occurrence, condition_occurrence, procedure_occurrence and measurement.

Each load builds its rows from the sources and the current target tables, checks its keys before writing, and
either appends or reloads. Row ids are consecutive from the table's largest id (0 on reload) in a fixed order,
so a rerun on the same input gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omoplift.functions import asc_last, null_of
from omoplift.operators import (
    assign_ids,
    bounded_broadcast,
    id_base,
    join_hot_keys,
    link_previous,
    new_rows,
    require_single_row_per_code,
    require_unique_key,
    split_null_key_join,
)
from omoplift.plans import extracts
from omoplift.plans import terminology as term
from omoplift.schemas import (
    CONDITION_OCCURRENCE,
    INPATIENT_VISIT,
    MEASUREMENT,
    PERSON,
    PROCEDURE_OCCURRENCE,
    TYPE_FROM_EHR,
    VISIT_FROM_EHR,
    VISIT_OCCURRENCE,
)
from omoplift.session import store_rows
from omoplift.sources.tables import Sources
from omoplift.sources.warehouse import Warehouse


def _write(warehouse: Warehouse, table: str, rows: DataFrame, reload: bool) -> DataFrame:
    return warehouse.reload(table, rows) if reload else warehouse.append(table, rows)


def _ordered_by_all(schema_fields, id_col: str) -> list:
    """Sort orders over every output column but the id, in table order, nulls last."""
    return asc_last(*[f.name for f in schema_fields if f.name != id_col])


# ------------------------------------------------------------------ person


def person_rows(patients: DataFrame, existing_person: DataFrame, lookup: DataFrame, base: int) -> DataFrame:
    """Person rows for patients not in `existing_person`, numbered from `base` by idpat."""
    fresh = new_rows(patients, existing_person.select("person_source_value"), [("idpat", "person_source_value")])
    numbered = assign_ids(fresh, "person_id", asc_last("idpat"), base)
    gender = bounded_broadcast(lookup.select(
        F.col("source_concept_code").alias("__code"), F.col("source_concept_id").alias("__source_id"),
        F.col("target_concept_id").alias("__target_id")))
    joined = numbered.join(gender, numbered["sexe"] == gender["__code"], "left")
    return joined.select(
        "person_id",
        F.coalesce(F.col("__target_id"), F.lit(0)).cast("long").alias("gender_concept_id"),
        F.year("ddn").alias("year_of_birth"),
        F.month("ddn").alias("month_of_birth"),
        F.dayofmonth("ddn").alias("day_of_birth"),
        F.col("ddn").cast("timestamp_ntz").alias("birth_datetime"),
        F.lit(0).cast("long").alias("race_concept_id"),
        F.lit(0).cast("long").alias("ethnicity_concept_id"),
        null_of("long").alias("location_id"),
        null_of("long").alias("provider_id"),
        null_of("long").alias("care_site_id"),
        F.col("idpat").alias("person_source_value"),
        F.col("__code").alias("gender_source_value"),
        F.col("__source_id").alias("gender_source_concept_id"),
        null_of("string").alias("race_source_value"),
        null_of("long").alias("race_source_concept_id"),
        null_of("string").alias("ethnicity_source_value"),
        null_of("long").alias("ethnicity_source_concept_id"),
    )


def load_person(warehouse: Warehouse, sources: Sources, reload: bool = False) -> DataFrame:
    """One person per patient found in the unit segments and not loaded yet; returns the rows appended.

    Fails before writing on a null or repeated patient id or on a code mapped to two gender concepts. A reload
    replaces the table, restarts ids at 1 and empties visits and facts.
    """
    pts = extracts.patients(sources.rum, sources.rss)
    require_unique_key(pts, "idpat", "person load")
    lookup = term.gender_lookup(warehouse.table("concept"), warehouse.table("concept_relationship"))
    require_single_row_per_code(lookup, "source_concept_code", "person load")
    existing = warehouse.spark.createDataFrame([], PERSON) if reload else warehouse.table("person")
    base = 0 if reload else id_base(existing, "person_id")
    rows = person_rows(pts, existing, lookup, base)
    return _write(warehouse, "person", rows, reload)


# ------------------------------------------------------------------ visit_occurrence


def visit_rows(visits: DataFrame, person: DataFrame, base: int,
               mode_lookups: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Visit rows numbered from `base` by (idpat, sej), without the preceding-visit link."""
    people = person.select(F.col("person_source_value").alias("__idpat"), "person_id")
    with_person = visits.join(people, visits["idpat"] == people["__idpat"], "left")
    numbered = assign_ids(with_person, "visit_occurrence_id", asc_last("idpat", "sej"), base)
    admitted = null_of("long")
    discharged = null_of("long")
    if mode_lookups is not None:
        from_lk, to_lk = (bounded_broadcast(lk.select(F.col("source_concept_code").alias(f"__{n}_code"),
                                                      F.col("target_concept_id").alias(f"__{n}_target")))
                          for n, lk in zip(("from", "to"), mode_lookups))
        numbered = (numbered.join(from_lk, numbered["mode_entree"] == from_lk["__from_code"], "left")
                    .join(to_lk, numbered["mode_sortie"] == to_lk["__to_code"], "left"))
        admitted = F.col("__from_target")
        discharged = F.col("__to_target")
    return numbered.select(
        "visit_occurrence_id",
        "person_id",
        F.lit(INPATIENT_VISIT).cast("long").alias("visit_concept_id"),
        F.col("stay_start").alias("visit_start_date"),
        null_of("timestamp_ntz").alias("visit_start_datetime"),
        F.col("stay_end").alias("visit_end_date"),
        null_of("timestamp_ntz").alias("visit_end_datetime"),
        F.lit(VISIT_FROM_EHR).cast("long").alias("visit_type_concept_id"),
        null_of("long").alias("provider_id"),
        null_of("long").alias("care_site_id"),
        F.col("sej").alias("visit_source_value"),
        null_of("long").alias("visit_source_concept_id"),
        admitted.cast("long").alias("admitted_from_concept_id"),
        F.col("mode_entree").alias("admitted_from_source_value"),
        discharged.cast("long").alias("discharged_to_concept_id"),
        F.col("mode_sortie").alias("discharged_to_source_value"),
        null_of("long").alias("preceding_visit_occurrence_id"),
    )


def with_predecessors(visits: DataFrame) -> DataFrame:
    """Recompute preceding_visit_occurrence_id over a whole visit table (see `link_previous`)."""
    linked = link_previous(visits, "person_id", "visit_start_date", "visit_occurrence_id",
                           "preceding_visit_occurrence_id")
    return linked.select([f.name for f in VISIT_OCCURRENCE.fields])


def load_visit_occurrence(warehouse: Warehouse, sources: Sources, reload: bool = False,
                          skip_existing: bool = False, resolve_modes: bool = False,
                          bounds: DataFrame | None = None) -> DataFrame:
    """One inpatient visit per stay, linked to its person and previous visit; returns the rows appended.

    Fails before writing on a null or repeated stay id. Without reload every stay is appended again unless
    `skip_existing`, which appends only stays not loaded yet. Predecessors are recomputed for the whole table,
    which is then written as a new version. `resolve_modes` also fills the admission and discharge concept ids.
    `bounds` are the stay bounds, if the caller has them already.
    """
    if bounds is None:
        bounds = extracts.stay_bounds(sources.rss, sources.excluded_stays)
    # Written once, for the key check and the load.
    visits = store_rows(extracts.visits_extract(bounds, extracts.segment_first_last(sources.rum)))
    require_unique_key(visits, "sej", "visit load")
    lookups = None
    if resolve_modes:
        both = term.visit_mode_lookup(warehouse.table("concept"), warehouse.table("concept_relationship"))
        lookups = tuple(both.filter(F.col("source_domain") == d).drop("source_domain")
                        for d in ("Visit from", "Visit to"))
        for lk, what in zip(lookups, ("admission mode", "discharge mode")):
            require_single_row_per_code(lk, "source_concept_code", f"visit load ({what})")
    existing = (warehouse.spark.createDataFrame([], VISIT_OCCURRENCE) if reload
                else warehouse.table("visit_occurrence"))
    if skip_existing:
        visits = new_rows(visits, existing.select("visit_source_value"), [("sej", "visit_source_value")])
    base = 0 if reload else id_base(existing, "visit_occurrence_id")
    fresh = visit_rows(visits, warehouse.table("person"), base, lookups)
    whole = with_predecessors(existing.unionByName(fresh))
    # Old visits get new links too, so the whole table is written as a new version either way.
    written = warehouse.reload("visit_occurrence", whole) if reload else warehouse.overwrite("visit_occurrence", whole)
    return written.filter(F.col("visit_occurrence_id") > F.lit(base))


# ------------------------------------------------------------------ conditions and procedures


def diagnoses_with_visits(sources: Sources, visit: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Diagnoses of loaded visits, the input of both the condition and the procedure load."""
    if bounds is None:
        bounds = extracts.stay_bounds(sources.rss, sources.excluded_stays)
    diagnoses = extracts.diagnoses_extract(bounds, sources.rum, sources.diag)
    visits = visit.select(F.col("visit_source_value").alias("sej"), "visit_occurrence_id", "person_id")
    return diagnoses.join(visits, "sej")


def condition_rows(diagnoses: DataFrame, crosswalk: DataFrame, status: DataFrame) -> DataFrame:
    """Conditions from diagnoses joined to their visits: codes mapping to a Condition or to nothing."""
    walk = bounded_broadcast(crosswalk.filter(
        F.col("target_concept_id").isNull() | (F.col("target_domain_id") == "Condition")).select(
        F.col("source_concept_code").alias("__code"), F.col("source_concept_id").alias("__local_id"),
        F.col("target_concept_id").alias("__target")))
    stat = bounded_broadcast(status.select(F.col("source_concept_code").alias("__type"),
                                           F.col("target_concept_id").alias("__status")))
    joined = (diagnoses.join(walk, diagnoses["diag"] == walk["__code"])
              .join(stat, diagnoses["rsstypediagnostic"] == stat["__type"]))
    return joined.select(
        "person_id",
        F.coalesce(F.col("__target"), F.lit(0)).cast("long").alias("condition_concept_id"),
        F.col("stay_start").alias("condition_start_date"),
        F.col("stay_end").alias("condition_end_date"),
        F.lit(TYPE_FROM_EHR).cast("long").alias("condition_type_concept_id"),
        F.col("__status").cast("long").alias("condition_status_concept_id"),
        null_of("long").alias("provider_id"),
        "visit_occurrence_id",
        null_of("long").alias("visit_detail_id"),
        F.col("diag").alias("condition_source_value"),
        F.col("__local_id").alias("condition_source_concept_id"),
        F.col("rsstypediagnostic").alias("condition_status_source_value"),
    )


def procedure_rows(diagnoses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Procedures from diagnoses joined to their visits: codes mapping to a standard Procedure, dated at stay start."""
    walk = bounded_broadcast(crosswalk.filter(
        F.col("target_concept_id").isNotNull() & (F.col("target_domain_id") == "Procedure")).select(
        F.col("source_concept_code").alias("__code"), F.col("source_concept_id").alias("__local_id"),
        F.col("target_concept_id").alias("__target")))
    joined = diagnoses.join(walk, diagnoses["diag"] == walk["__code"])
    return joined.select(
        "person_id",
        F.col("__target").cast("long").alias("procedure_concept_id"),
        F.col("stay_start").alias("procedure_date"),
        F.lit(TYPE_FROM_EHR).cast("long").alias("procedure_type_concept_id"),
        "visit_occurrence_id",
        null_of("long").alias("visit_detail_id"),
        F.col("diag").alias("procedure_source_value"),
        F.col("__local_id").alias("procedure_source_concept_id"),
    )


def _fact_base(warehouse: Warehouse, table: str, id_col: str, reload: bool) -> int:
    return 0 if reload else id_base(warehouse.table(table), id_col)


def load_condition_occurrence(warehouse: Warehouse, sources: Sources, reload: bool = False,
                              diagnoses: DataFrame | None = None) -> DataFrame:
    """Conditions for every diagnosis of a loaded visit; returns the rows appended. Never deduplicated."""
    concept, rel = warehouse.table("concept"), warehouse.table("concept_relationship")
    if diagnoses is None:
        diagnoses = diagnoses_with_visits(sources, warehouse.table("visit_occurrence"))
    rows = condition_rows(diagnoses, term.cim10_crosswalk(concept, rel), term.condition_status_lookup(concept, rel))
    base = _fact_base(warehouse, "condition_occurrence", "condition_occurrence_id", reload)
    numbered = assign_ids(rows, "condition_occurrence_id",
                          _ordered_by_all(CONDITION_OCCURRENCE.fields, "condition_occurrence_id"), base)
    return _write(warehouse, "condition_occurrence", numbered, reload)


def load_procedure_occurrence(warehouse: Warehouse, sources: Sources, reload: bool = False,
                              diagnoses: DataFrame | None = None) -> DataFrame:
    """Procedures for every diagnosis of a loaded visit whose code maps to a Procedure; returns rows appended."""
    concept, rel = warehouse.table("concept"), warehouse.table("concept_relationship")
    if diagnoses is None:
        diagnoses = diagnoses_with_visits(sources, warehouse.table("visit_occurrence"))
    rows = procedure_rows(diagnoses, term.cim10_crosswalk(concept, rel))
    base = _fact_base(warehouse, "procedure_occurrence", "procedure_occurrence_id", reload)
    numbered = assign_ids(rows, "procedure_occurrence_id",
                          _ordered_by_all(PROCEDURE_OCCURRENCE.fields, "procedure_occurrence_id"), base)
    return _write(warehouse, "procedure_occurrence", numbered, reload)


# ------------------------------------------------------------------ measurement


def orders_with_visits(demands: DataFrame, visit: DataFrame) -> DataFrame:
    """Lab orders with the visit and person of their stay: one row per order and visit.

    Orders with no stay id skip the join instead of piling into one task.
    """
    visits = visit.select("visit_source_value", "visit_occurrence_id", "person_id")
    return split_null_key_join(demands.select(F.col("id").alias("__demand"), "sej"), visits,
                               "sej", "visit_source_value", ["visit_occurrence_id", "person_id"])


def measurement_rows(results: DataFrame, order_visits: DataFrame, units: DataFrame, tests: DataFrame,
                     test_lookup: DataFrame, unit_lookup: DataFrame) -> DataFrame:
    """Measurements from lab results with their visit, test and unit concepts, without ids.

    Orders come matched to their visits (see `orders_with_visits`), so the large result table is shuffled once, on its
    order id, and an order with very many results stays spread over tasks.
    """
    unit = bounded_broadcast(units.select(F.col("id").alias("__unit_id"), "unit_name"))
    test = bounded_broadcast(tests.select(F.col("id").alias("__test_id"), F.col("concept_name").alias("__test_name"),
                                          "norm_lower", "norm_upper"))
    test_lk = bounded_broadcast(test_lookup.select(
        F.col("source_concept_code").alias("__test_code"), F.col("source_concept_id").alias("__test_local"),
        F.col("target_concept_id").alias("__test_target")))
    unit_lk = bounded_broadcast(unit_lookup.select(
        F.col("source_concept_code").alias("__unit_code"), F.col("source_concept_id").alias("__unit_local"),
        F.col("target_concept_id").alias("__unit_target")))
    with_visits = join_hot_keys(results, order_visits, "demand_id", "__demand")
    joined = (with_visits.join(unit, F.col("unit_id") == unit["__unit_id"])
              .join(test, F.col("concept_id") == test["__test_id"])
              .join(test_lk, F.col("concept_id").cast("string") == test_lk["__test_code"], "left")
              .join(unit_lk, F.col("unit_name") == unit_lk["__unit_code"], "left"))
    return joined.select(
        "person_id",
        F.coalesce(F.col("__test_target"), F.lit(0)).cast("long").alias("measurement_concept_id"),
        F.to_date("date_result").alias("measurement_date"),
        F.lit(TYPE_FROM_EHR).cast("long").alias("measurement_type_concept_id"),
        F.col("value").alias("value_as_number"),
        F.coalesce(F.col("__unit_target"), F.lit(0)).cast("long").alias("unit_concept_id"),
        F.col("norm_lower").alias("range_low"),
        F.col("norm_upper").alias("range_high"),
        "visit_occurrence_id",
        F.col("__test_name").alias("measurement_source_value"),
        F.col("__test_local").alias("measurement_source_concept_id"),
        F.col("unit_name").alias("unit_source_value"),
        F.col("__unit_local").alias("unit_source_concept_id"),
        F.col("verbatim").alias("value_source_value"),
    )


def measurement_inputs(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    concept, rel = warehouse.table("concept"), warehouse.table("concept_relationship")
    return (warehouse.table("visit_occurrence"), term.lab_test_lookup(concept, rel),
            term.lab_unit_lookup(concept, rel))


def load_measurement(warehouse: Warehouse, sources: Sources, reload: bool = False) -> DataFrame:
    """Measurements for every lab result with a known order, test and unit; returns the rows appended."""
    visit, test_lookup, unit_lookup = measurement_inputs(warehouse)
    order_visits = store_rows(orders_with_visits(sources.lab_demands, visit))
    rows = measurement_rows(sources.lab_results, order_visits, sources.dict_lab_units, sources.dict_lab_concepts,
                            test_lookup, unit_lookup)
    base = _fact_base(warehouse, "measurement", "measurement_id", reload)
    numbered = assign_ids(rows, "measurement_id", _ordered_by_all(MEASUREMENT.fields, "measurement_id"), base)
    return _write(warehouse, "measurement", numbered, reload)
