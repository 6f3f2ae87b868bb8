"""Extracts: the hospital sources shaped into patients, stays, segments, diagnoses and lab results.

Each function takes and returns DataFrames and adds no ordering; the loads number rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omoplift.functions import decode_sex, repair_interval
from omoplift.operators import By, Pick, bounded_broadcast, first_by, first_by_many, join_hot_keys
from omoplift.sources.tables import Sources


def birth_dates(rss: DataFrame) -> DataFrame:
    """Earliest non-null birth date per patient over every stay summary; a null idpat forms its own group."""
    return rss.groupBy("idpat").agg(F.min("ddn").alias("ddn"))


def patient_sex(rum: DataFrame) -> DataFrame:
    """Sex code of each patient's first unit segment.

    A segment's date is the earlier non-null of its two dates; segments with neither come last, and ties go to
    the smallest sex code.
    """
    segments = rum.select("idpat", F.least("rumdentree", "rumdsortie").alias("__date"), "rumsexe")
    first = first_by(segments, ["idpat"], [By("__date"), By("rumsexe")], ["rumsexe"])
    return first.select("idpat", decode_sex("rumsexe").alias("sexe"))


def patients(rum: DataFrame, rss: DataFrame) -> DataFrame:
    """One row per patient found in the unit segments: sex of the first segment and earliest birth date.

    Patients present only in the stay summaries are not included.
    """
    return patient_sex(rum).join(birth_dates(rss), "idpat", "left").select("idpat", "sexe", "ddn")


def stay_bounds(rss: DataFrame, excluded: DataFrame) -> DataFrame:
    """Start and end of each (idpat, sej) stay after exclusions, with reversed dates swapped.

    Rows with a null key and the excluded pairs are dropped. The result is hash-partitioned on `sej`, the key of
    every later join, so the grouping and those joins share one shuffle.
    """
    keyed = rss.filter(F.col("idpat").isNotNull() & F.col("sej").isNotNull())
    kept = keyed.join(bounded_broadcast(excluded.select("idpat", "sej")), ["idpat", "sej"], "left_anti")
    start, end = repair_interval("rssdentree", "rssdsortie")
    repaired = kept.select("idpat", "sej", start.alias("__start"), end.alias("__end"))
    return (repaired.repartition("sej").groupBy("idpat", "sej")
            .agg(F.min("__start").alias("stay_start"), F.max("__end").alias("stay_end")))


def segment_first_last(rum: DataFrame) -> DataFrame:
    """First and last unit segment of each stay id; a null sej forms its own group.

    First: entry date ascending (nulls last), then um, entry mode and hospitalisation mode. Last: entry date
    descending (nulls first), then exit mode. One aggregation computes both.
    """
    first = Pick((By("rumdentree"), By("um"), By("rummodeentree"), By("ummodehospitalisation")),
                 ("um", "rummodeentree", "ummodehospitalisation"), "first_")
    last = Pick((By("rumdentree", ascending=False, nulls_last=False), By("rummodesortie")),
                ("rummodesortie",), "last_")
    picked = first_by_many(rum, ["sej"], [first, last])
    return picked.select(
        "sej",
        F.col("first_um").alias("first_um"),
        F.col("first_rummodeentree").alias("first_mode_entree"),
        F.col("first_ummodehospitalisation").alias("first_mode_hospitalisation"),
        F.col("last_rummodesortie").alias("last_mode_sortie"),
    )


def visits_extract(bounds: DataFrame, segments: DataFrame) -> DataFrame:
    """Stay bounds with entry unit and modes of the first segment and exit mode of the last, matched on sej.

    Stays with no segment keep null modes; stays found only in the segments are not included.
    """
    seg = segments.filter(F.col("sej").isNotNull())
    joined = bounds.join(seg, "sej", "left")
    return joined.select(
        "idpat", "sej", "stay_start", "stay_end",
        F.col("first_um").alias("um_entree"),
        F.col("first_mode_entree").alias("mode_entree"),
        F.col("last_mode_sortie").alias("mode_sortie"),
        F.col("first_mode_hospitalisation").alias("um_mode_hospitalisation"),
    )


def diagnoses_extract(bounds: DataFrame, rum: DataFrame, diag: DataFrame) -> DataFrame:
    """Every diagnosis of a stay that has at least one unit segment, with the stay's dates.

    Matching is on sej alone; the diagnosis row's own idpat is ignored and repeated rows stay repeated.
    """
    with_segment = bounds.join(rum.select("sej").filter(F.col("sej").isNotNull()), "sej", "left_semi")
    diagnoses = diag.select("sej", "diag", "rsstypediagnostic")
    return with_segment.join(diagnoses, "sej").select(
        "idpat", "sej", "stay_start", "stay_end", "diag", "rsstypediagnostic")


def lab_results_extract(demands: DataFrame, results: DataFrame, units: DataFrame, tests: DataFrame) -> DataFrame:
    """Lab results with their order's patient and stay, unit name, test name and normal range.

    All inner joins: a null or unknown order, unit or test drops the result; repeated rows multiply.
    """
    unit = bounded_broadcast(units.select(F.col("id").alias("__unit_id"), "unit_name"))
    test = bounded_broadcast(tests.select(F.col("id").alias("__test_id"), F.col("concept_name").alias("source_concept_name"),
                                          "norm_lower", "norm_upper"))
    order = demands.select(F.col("id").alias("__demand_id"), "idpat", "sej")
    joined = (join_hot_keys(results, order, "demand_id", "__demand_id")
              .join(unit, F.col("unit_id") == unit["__unit_id"])
              .join(test, F.col("concept_id") == test["__test_id"]))
    return joined.select(
        "idpat", "sej", "date_result", "value", "unit_name", "norm_lower", "norm_upper", "source_concept_name",
        "verbatim", F.col("concept_id").alias("source_concept_code"))


def concept_sources(sources: Sources) -> DataFrame:
    """The raw (code, label, vocabulary) rows offered to the seven local concept loads, before deduplication."""
    from omoplift.plans.terminology import LOCAL_VOCABULARIES

    frames = [vocab.source_rows(sources) for vocab in LOCAL_VOCABULARIES]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
