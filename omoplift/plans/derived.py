"""Tables derived from a loaded target: observation periods, condition eras, visit details and outdated genders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omoplift.functions import asc_last, null_of
from omoplift.operators import assign_ids, bounded_broadcast
from omoplift.plans.extracts import patient_sex
from omoplift.schemas import INPATIENT_VISIT, VISIT_FROM_EHR

ERA_GAP_DAYS = 30


def observation_periods(person: DataFrame, visit: DataFrame, condition: DataFrame, procedure: DataFrame,
                        measurement: DataFrame) -> DataFrame:
    """The span over which each person has any clinical record, numbered by person_id.

    Dates before the person's birth are placeholders and do not count; without a birth date all do. Each table is
    reduced to one row per person and date before it meets the persons, however many results a day has.
    """
    dated = [(visit, "visit_start_date"), (visit, "visit_end_date"), (condition, "condition_start_date"),
             (condition, "condition_end_date"), (procedure, "procedure_date"), (measurement, "measurement_date")]
    days = reduce(DataFrame.unionByName, [
        table.select("person_id", F.col(column).cast("date").alias("day")).dropna().distinct() for table, column in dated])
    born = person.select("person_id", F.col("birth_datetime").cast("date").alias("born"))
    spans = (days.join(born, "person_id", "left").filter(F.col("born").isNull() | (F.col("day") >= F.col("born")))
             .groupBy("person_id").agg(F.min("day").alias("observation_period_start_date"),
                                       F.max("day").alias("observation_period_end_date")))
    return assign_ids(spans, "observation_period_id", asc_last("person_id"), 0).withColumn(
        "period_type_concept_id", F.lit(VISIT_FROM_EHR).cast("long"))


def condition_eras(condition: DataFrame, gap_days: int = ERA_GAP_DAYS) -> DataFrame:
    """Spans in which a person keeps having the same condition, with gaps of at most `gap_days`.

    Conditions without person, date or concept are left out. A missing date takes the other's value, and an end before
    the start counts as the start. Conditions that start on one day are added up first, so the window over a person's
    condition holds at most one row a day.
    """
    start = F.coalesce("condition_start_date", "condition_end_date")
    end = F.greatest(start, F.coalesce("condition_end_date", start))
    known = condition.filter(F.col("person_id").isNotNull() & (F.col("condition_concept_id") != 0) & start.isNotNull())
    key = ["person_id", "condition_concept_id"]
    days = known.groupBy(*key, start.alias("day")).agg(F.max(end).alias("until"), F.count(F.lit(1)).alias("conditions"))
    in_order = Window.partitionBy(*key).orderBy("day")
    reached = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.datediff("day", "reached") <= gap_days, 0).otherwise(1)
    eras = (days.withColumn("reached", reached).withColumn("era", F.sum(opens).over(in_order))
            .groupBy(*key, "era").agg(F.min("day").alias("condition_era_start_date"),
                                      F.max("until").alias("condition_era_end_date"),
                                      F.sum("conditions").alias("condition_occurrence_count")).drop("era"))
    return assign_ids(eras, "condition_era_id", asc_last(*key, "condition_era_start_date"), 0)


def visit_details(rum: DataFrame, visit: DataFrame) -> DataFrame:
    """One row per unit segment of a loaded visit, linked to the segment before it.

    Segments belong to the visit of their stay id, whatever patient they name; those of other stays are left out.
    """
    visits = visit.select("visit_occurrence_id", "person_id", F.col("visit_source_value").alias("sej"))
    segments = rum.join(visits, "sej").select(
        "person_id", "visit_occurrence_id",
        F.col("rumdentree").alias("visit_detail_start_date"), F.col("rumdsortie").alias("visit_detail_end_date"),
        F.col("um").alias("visit_detail_source_value"), F.col("rummodeentree").alias("admitted_from_source_value"),
        F.col("rummodesortie").alias("discharged_to_source_value"))
    order = asc_last("visit_occurrence_id", "visit_detail_start_date", "visit_detail_end_date",
                     "visit_detail_source_value", "admitted_from_source_value", "discharged_to_source_value")
    numbered = assign_ids(segments, "visit_detail_id", order, 0)
    # The ids of a visit follow each other, so only its first has none before it.
    first = numbered.groupBy("visit_occurrence_id").agg(F.min("visit_detail_id").alias("first_id"))
    before = F.when(F.col("visit_detail_id") > F.col("first_id"), F.col("visit_detail_id") - 1)
    return numbered.join(first, "visit_occurrence_id").withColumns({
        "preceding_visit_detail_id": before, "visit_detail_concept_id": F.lit(INPATIENT_VISIT).cast("long"),
        "visit_detail_type_concept_id": F.lit(VISIT_FROM_EHR).cast("long"),
        **{name: null_of("timestamp_ntz") for name in ("visit_detail_start_datetime", "visit_detail_end_datetime")},
        **{name: null_of("long") for name in (
            "provider_id", "care_site_id", "visit_detail_source_concept_id", "admitted_from_concept_id",
            "discharged_to_concept_id", "parent_visit_detail_id")}})


def outdated_genders(person: DataFrame, rum: DataFrame, late: DataFrame, lookup: DataFrame) -> DataFrame:
    """Persons whose sex code differs once the segments in `late` are added to those they were loaded from.

    Only patients with late segments can differ, so the others are left out before any grouping.
    """
    known = rum.join(late.select("idpat").distinct(), "idpat", "left_semi")
    loaded = patient_sex(known).withColumnRenamed("sexe", "loaded_sexe")
    current = patient_sex(known.unionByName(late)).withColumnRenamed("sexe", "current_sexe")
    changed = loaded.join(current, "idpat").filter(~F.col("loaded_sexe").eqNullSafe(F.col("current_sexe")))
    persons = person.select("person_id", F.col("person_source_value").alias("idpat"),
                            F.col("gender_concept_id").alias("loaded_gender_concept_id"))
    targets = bounded_broadcast(lookup.select(F.col("source_concept_code").alias("current_sexe"), "target_concept_id"))
    return changed.join(persons, "idpat").join(targets, "current_sexe", "left").select(
        "person_id", "idpat", "loaded_sexe", "current_sexe", "loaded_gender_concept_id",
        F.coalesce("target_concept_id", F.lit(0)).cast("long").alias("current_gender_concept_id"))
