"""Reports over the sources and the loaded OMOP tables: volumes, data quality, mapping backlog and drops.

Every report is a grouped aggregate. Large inputs are counted per key before they are joined to anything, so a
key holding a large share of the rows (one lab order, one patient, one unit) is collapsed by the partial
aggregation that Spark runs before the shuffle, and joins only see one row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omoplift.functions import month_start, unit_spelling_key
from omoplift.operators import bounded_broadcast, key_violations
from omoplift.plans.terminology import DIAGNOSTIC_TYPE_CODES, LOCAL_VOCABULARIES
from omoplift.schemas import DEATH_DISCHARGE_MODE, LOCAL_CONCEPT_FLOOR, MAPS_TO

ACCEPTED_TYPES = [code for code, _ in DIAGNOSTIC_TYPE_CODES]


def _count(cond: Column) -> Column:
    """Number of rows where `cond` is true (null counts as false)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _with_all(spark: SparkSession, keys: list[tuple], schema: str, counts: DataFrame, on: list[str],
              fill: dict) -> DataFrame:
    """Left-join `counts` onto a literal list of every expected key so that empty groups show zeros."""
    expected = spark.createDataFrame(keys, schema)
    cond = None
    for name in on:
        term = expected[name].eqNullSafe(counts[name])
        cond = term if cond is None else cond & term
    joined = expected.join(counts, cond, "left")
    cols = [expected[name] for name in on]
    cols += [F.coalesce(counts[c], F.lit(v)).cast("long").alias(c) for c, v in fill.items()]
    return joined.select(*cols)


# ------------------------------------------------------------------ volumes over the loaded tables


def persons_by_gender_decade(person: DataFrame) -> DataFrame:
    decade = (F.col("year_of_birth") - F.pmod(F.col("year_of_birth"), F.lit(10))).cast("int")
    return person.groupBy("gender_concept_id", decade.alias("birth_decade")).agg(
        F.count(F.lit(1)).alias("n_persons"))


def visits_by_month(visit: DataFrame) -> DataFrame:
    return visit.groupBy(month_start("visit_start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.countDistinct("person_id").alias("n_persons"))


def length_of_stay_by_admission_mode(visit: DataFrame) -> DataFrame:
    both = visit.filter(F.col("visit_start_date").isNotNull() & F.col("visit_end_date").isNotNull())
    los = F.datediff("visit_end_date", "visit_start_date")
    return both.withColumn("__los", los).groupBy("admitted_from_source_value").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.avg("__los").cast("double").alias("mean_los"),
        F.max("__los").cast("int").alias("max_los"),
        _count(F.col("__los") == 0).alias("n_same_day"))


def _with_preceding_end(visit: DataFrame) -> DataFrame:
    """Visits that have a preceding visit and a start date, with the preceding visit's end date (`__prev_end`).

    The join is on the preceding visit's id, which is unique, so no key is hot however many visits a person has.
    """
    cur = visit.filter(F.col("preceding_visit_occurrence_id").isNotNull() & F.col("visit_start_date").isNotNull())
    prev = visit.filter(F.col("visit_end_date").isNotNull()).select(
        F.col("visit_occurrence_id").alias("__prev_id"), F.col("visit_end_date").alias("__prev_end"))
    return cur.join(prev, cur["preceding_visit_occurrence_id"] == prev["__prev_id"])


def readmissions_30d(visit: DataFrame) -> DataFrame:
    """Visits starting 0 to 30 days after the end of the same person's preceding visit."""
    joined = _with_preceding_end(visit)
    gap = F.datediff("visit_start_date", "__prev_end")
    return joined.withColumn("days_since_discharge", gap.cast("int")).filter(
        (F.col("days_since_discharge") >= 0) & (F.col("days_since_discharge") <= 30)).select(
        "visit_occurrence_id", "person_id", "preceding_visit_occurrence_id", "days_since_discharge")


def visit_overlaps(visit: DataFrame) -> DataFrame:
    """Visits that start before the same person's preceding visit has ended, by how many days they overlap.

    These are the stays the readmission count leaves out: a transfer recorded as two stays, or two stays whose
    dates were entered wrongly. A visit starting on the day the previous one ends does not overlap.
    """
    joined = _with_preceding_end(visit)
    overlap = F.datediff("__prev_end", "visit_start_date").cast("int")
    return joined.withColumn("overlap_days", overlap).filter(F.col("overlap_days") > 0).select(
        "visit_occurrence_id", "person_id", "visit_start_date", "preceding_visit_occurrence_id",
        F.col("__prev_end").alias("preceding_visit_end_date"), "overlap_days")


def deaths_by_month(visit: DataFrame) -> DataFrame:
    deaths = visit.filter(F.col("discharged_to_source_value") == DEATH_DISCHARGE_MODE)
    return deaths.groupBy(month_start("visit_end_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_deaths"), F.countDistinct("person_id").alias("n_persons"))


def _prevalence(facts: DataFrame, concept_col: str, count_name: str) -> DataFrame:
    return facts.groupBy(concept_col).agg(
        F.count(F.lit(1)).alias(count_name),
        F.countDistinct("person_id").alias("n_persons"),
        F.countDistinct("visit_occurrence_id").alias("n_visits"))


def condition_prevalence(condition: DataFrame) -> DataFrame:
    return _prevalence(condition, "condition_concept_id", "n_conditions")


def procedure_prevalence(procedure: DataFrame) -> DataFrame:
    return _prevalence(procedure, "procedure_concept_id", "n_procedures")


def person_timeline(person: DataFrame, visit: DataFrame, condition: DataFrame, measurement: DataFrame) -> DataFrame:
    """Per person: visits, first start, last end, conditions and measurements; each table counted per person first."""
    visits = visit.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_visits"), F.min("visit_start_date").alias("first_visit_start"),
        F.max("visit_end_date").alias("last_visit_end"))
    conditions = condition.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_conditions"))
    measurements = measurement.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_measurements"))
    people = person.select("person_id")
    joined = (people.join(visits, "person_id", "left").join(conditions, "person_id", "left")
              .join(measurements, "person_id", "left"))
    return joined.select(
        "person_id",
        F.coalesce("n_visits", F.lit(0)).cast("long").alias("n_visits"),
        "first_visit_start", "last_visit_end",
        F.coalesce("n_conditions", F.lit(0)).cast("long").alias("n_conditions"),
        F.coalesce("n_measurements", F.lit(0)).cast("long").alias("n_measurements"))


# ------------------------------------------------------------------ mapping backlog


def crosswalk_reason(crosswalk_detail: DataFrame) -> Column:
    """Why a crosswalk row has no standard target."""
    return (F.when(F.col("cim10_concept_id").isNull(), F.lit("no_cim10"))
            .when(F.col("edge_target_id").isNull(), F.lit("no_edge"))
            .otherwise(F.lit("no_standard_target")))


def unmapped_diagnosis_codes(condition: DataFrame, crosswalk_detail: DataFrame) -> DataFrame:
    """Conditions loaded with concept 0, per code and reason.

    A code gives one condition per crosswalk row without a target, so each code's count of concept-0 conditions is
    shared out over its target-less crosswalk rows, per reason.
    """
    zero = condition.filter(F.col("condition_concept_id") == 0).groupBy("condition_source_value").agg(
        F.count(F.lit(1)).alias("__n"))
    untargeted = crosswalk_detail.filter(F.col("target_concept_id").isNull())
    per_reason = untargeted.groupBy("source_concept_code", crosswalk_reason(untargeted).alias("reason")).agg(
        F.count(F.lit(1)).alias("__k"))
    per_code = untargeted.groupBy(F.col("source_concept_code").alias("__code")).agg(F.count(F.lit(1)).alias("__total"))
    shares = per_reason.join(per_code, per_reason["source_concept_code"] == per_code["__code"])
    joined = zero.join(shares, zero["condition_source_value"] == shares["source_concept_code"])
    return joined.select(
        "condition_source_value", "reason",
        (F.col("__n") * F.col("__k") / F.col("__total")).cast("long").alias("n_conditions"))


def unmapped_lab_codes(measurement: DataFrame) -> DataFrame:
    tests = measurement.filter(F.col("measurement_concept_id") == 0).select(
        F.lit("test").alias("kind"), F.col("measurement_source_value").alias("source_value"))
    units = measurement.filter(F.col("unit_concept_id") == 0).select(
        F.lit("unit").alias("kind"), F.col("unit_source_value").alias("source_value"))
    return tests.unionByName(units).groupBy("kind", "source_value").agg(F.count(F.lit(1)).alias("n_measurements"))


def measurements_out_of_range(measurement: DataFrame) -> DataFrame:
    value = F.col("value_as_number")
    with_range = (value.isNotNull() & ~F.isnan(value) & F.col("range_low").isNotNull()
                  & F.col("range_high").isNotNull())
    return measurement.groupBy("measurement_source_value").agg(
        _count(with_range).alias("n_with_range"),
        _count(with_range & (value < F.col("range_low"))).alias("n_low"),
        _count(with_range & (value > F.col("range_high"))).alias("n_high"))


def mapping_coverage(concept: DataFrame, relationship: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Share of local concepts per local vocabulary with at least one standard target."""
    spark = concept.sparkSession
    local = concept.filter(F.col("concept_id") >= F.lit(LOCAL_CONCEPT_FLOOR)).select(
        "concept_id", "vocabulary_id", "concept_code")
    standard = concept.filter(F.col("standard_concept") == "S").select(F.col("concept_id").alias("__target"))
    edges = relationship.filter(F.col("relationship_id") == MAPS_TO).select(
        F.col("concept_id_1").alias("__from"), F.col("concept_id_2").alias("__to"))
    mapped_ids = edges.join(standard, edges["__to"] == standard["__target"], "left_semi").select("__from").distinct()
    flagged = local.join(mapped_ids, local["concept_id"] == mapped_ids["__from"], "left").select(
        "concept_id", "vocabulary_id", "concept_code", F.col("__from").isNotNull().alias("__mapped"))
    cim10_mapped = (crosswalk.filter(F.col("target_concept_id").isNotNull())
                    .select(F.col("source_concept_id").alias("__cid")).distinct())
    flagged = flagged.join(cim10_mapped, flagged["concept_id"] == cim10_mapped["__cid"], "left").withColumn(
        "__ok", F.when(F.col("vocabulary_id") == "LV_CIM10", F.col("__cid").isNotNull()).otherwise(F.col("__mapped")))
    counts = flagged.groupBy("vocabulary_id").agg(
        F.count(F.lit(1)).alias("n_concepts"), _count(F.col("__ok")).alias("n_mapped"))
    keys = [(v.vocabulary_id,) for v in LOCAL_VOCABULARIES]
    full = _with_all(spark, keys, "vocabulary_id string", counts, ["vocabulary_id"], {"n_concepts": 0, "n_mapped": 0})
    share = F.when(F.col("n_concepts") == 0, F.lit(0.0)).otherwise(F.col("n_mapped") / F.col("n_concepts"))
    return full.withColumn("share", share.cast("double"))


# ------------------------------------------------------------------ integrity and quality


def fact_integrity_report(person: DataFrame, visit: DataFrame, condition: DataFrame, procedure: DataFrame,
                          measurement: DataFrame) -> DataFrame:
    """Rows whose person or visit is null or points nowhere, per table and check, zeros included."""
    spark = person.sparkSession
    person_ids = person.select(F.col("person_id").alias("__pid")).distinct()
    visit_ids = visit.select(F.col("visit_occurrence_id").alias("__vid")).distinct()
    parts = []
    tables = [("visit_occurrence", visit, False), ("condition_occurrence", condition, True),
              ("procedure_occurrence", procedure, True), ("measurement", measurement, True)]
    for name, facts, has_visit in tables:
        by_person = facts.groupBy("person_id").agg(F.count(F.lit(1)).alias("__n"))
        checked = by_person.join(person_ids, by_person["person_id"] == person_ids["__pid"], "left")
        parts.append(checked.select(F.lit(name).alias("table_name"),
                                    F.when(F.col("person_id").isNull(), "null_person")
                                    .when(F.col("__pid").isNull(), "dangling_person").alias("check"), "__n"))
        if has_visit:
            by_visit = facts.groupBy("visit_occurrence_id").agg(F.count(F.lit(1)).alias("__n"))
            checked = by_visit.join(visit_ids, by_visit["visit_occurrence_id"] == visit_ids["__vid"], "left")
            parts.append(checked.select(F.lit(name).alias("table_name"),
                                        F.when(F.col("visit_occurrence_id").isNull(), "null_visit")
                                        .when(F.col("__vid").isNull(), "dangling_visit").alias("check"), "__n"))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    counts = stacked.filter(F.col("check").isNotNull()).groupBy("table_name", "check").agg(
        F.sum("__n").alias("n_rows"))
    keys = []
    for name, _, has_visit in tables:
        keys += [(name, "null_person"), (name, "dangling_person")]
        if has_visit:
            keys += [(name, "null_visit"), (name, "dangling_visit")]
    return _with_all(spark, keys, "table_name string, check string", counts, ["table_name", "check"],
                     {"n_rows": 0})


def _lab_result_keys(results: DataFrame, units: DataFrame, tests: DataFrame) -> DataFrame:
    """Lab results counted per (order, test status, unit status, null value); dictionaries are broadcast."""
    unit_ids = bounded_broadcast(units.select(F.col("id").alias("__unit")).distinct())
    test_ids = bounded_broadcast(tests.select(F.col("id").alias("__test")).distinct())
    flagged = (results.join(test_ids, results["concept_id"] == test_ids["__test"], "left")
               .join(unit_ids, results["unit_id"] == unit_ids["__unit"], "left"))
    test_state = (F.when(F.col("concept_id").isNull(), "null").when(F.col("__test").isNull(), "unknown")
                  .otherwise("ok"))
    unit_state = (F.when(F.col("unit_id").isNull(), "null").when(F.col("__unit").isNull(), "unknown")
                  .otherwise("ok"))
    null_value = F.col("value").isNull() | F.isnan(F.col("value"))
    return flagged.groupBy("demand_id", test_state.alias("test_state"), unit_state.alias("unit_state")).agg(
        F.count(F.lit(1)).alias("__n"), _count(null_value).alias("__null_values"))


def _order_multiplicity(demands: DataFrame) -> DataFrame:
    return demands.groupBy(F.col("id").alias("__order")).agg(F.count(F.lit(1)).alias("__copies"))


def source_quality_report(rss: DataFrame, rum: DataFrame, diag: DataFrame, results: DataFrame,
                          demands: DataFrame, units: DataFrame, tests: DataFrame) -> DataFrame:
    spark = rss.sparkSession
    rss_counts = rss.agg(
        _count(F.col("rssdentree") > F.col("rssdsortie")).alias("reversed_dates"),
        _count(F.col("rssdentree").isNull()).alias("null_entry"),
        _count(F.col("rssdsortie").isNull()).alias("null_exit"),
        _count(F.col("idpat").isNull() | F.col("sej").isNull()).alias("null_key"))
    rum_counts = rum.agg(
        _count(F.col("rumdentree").isNull()).alias("null_entry"),
        _count(F.col("rumdsortie").isNull()).alias("null_exit"),
        _count(~F.coalesce(F.col("rumsexe").isin(1, 2, 3), F.lit(False))).alias("unknown_sex"))
    diag_counts = diag.agg(
        _count(~F.coalesce(F.col("rsstypediagnostic").isin(*ACCEPTED_TYPES), F.lit(False))).alias("unknown_type"),
        _count(F.col("diag").isNull()).alias("null_code"))
    keyed = _lab_result_keys(results, units, tests)
    orders = _order_multiplicity(demands)
    with_orders = keyed.join(orders, keyed["demand_id"] == orders["__order"], "left")
    lab_counts = with_orders.agg(
        F.sum(F.when(F.col("__order").isNull(), F.col("__n")).otherwise(0)).cast("long").alias("unknown_demand"),
        F.sum(F.when(F.col("test_state") != "ok", F.col("__n")).otherwise(0)).cast("long").alias("unknown_test"),
        F.sum(F.when(F.col("unit_state") != "ok", F.col("__n")).otherwise(0)).cast("long").alias("unknown_unit"),
        F.sum("__null_values").cast("long").alias("null_value"))

    def melt(df: DataFrame, table: str, issues: list[str]) -> DataFrame:
        stack = ", ".join(f"'{i}', `{i}`" for i in issues)
        return df.select(F.lit(table).alias("table_name"),
                         F.expr(f"stack({len(issues)}, {stack}) as (issue, n_rows)"))

    out = (melt(rss_counts, "rss", ["reversed_dates", "null_entry", "null_exit", "null_key"])
           .unionByName(melt(rum_counts, "rum", ["null_entry", "null_exit", "unknown_sex"]))
           .unionByName(melt(diag_counts, "diag", ["unknown_type", "null_code"]))
           .unionByName(melt(lab_counts, "lab_results",
                             ["unknown_demand", "unknown_test", "unknown_unit", "null_value"])))
    return out.select("table_name", "issue", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))


def patient_sex_conflicts(rum: DataFrame, patients: DataFrame) -> DataFrame:
    codes = rum.filter(F.col("rumsexe").isNotNull()).groupBy("idpat").agg(
        F.countDistinct("rumsexe").alias("n_codes")).filter(F.col("n_codes") >= 2)
    chosen = patients.select(F.col("idpat").alias("__idpat"), F.col("sexe").alias("chosen_sexe"))
    joined = codes.join(chosen, codes["idpat"].eqNullSafe(chosen["__idpat"]), "left")
    return joined.select("idpat", F.col("n_codes").cast("long"), "chosen_sexe")


def birth_date_conflicts(rss: DataFrame) -> DataFrame:
    known = rss.filter(F.col("idpat").isNotNull() & F.col("ddn").isNotNull())
    return known.groupBy("idpat").agg(
        F.countDistinct("ddn").alias("n_dates"), F.min("ddn").alias("min_ddn"), F.max("ddn").alias("max_ddn")
    ).filter(F.col("n_dates") >= 2)


def duplicate_source_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeats per table (nulls equal nulls, NaN equals NaN).

    Rows are told apart by 128 bits of hashes over their values and over which of them are null, so no text is shuffled.
    """
    parts = []
    for name, df in tables.items():
        # A hash skips nulls, so it would not tell in which column one stands.
        nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
        counts = df.groupBy(F.xxhash64(F.lit(1), nulls, *df.columns), F.xxhash64(F.lit(2), nulls, *reversed(df.columns))).agg(
            F.count(F.lit(1)).alias("n"))
        parts.append(counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
                     .select(F.lit(name).alias("table_name"), "n_rows", "n_distinct"))
    return reduce(DataFrame.unionByName, parts).withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))


def diagnosis_type_distribution(diag: DataFrame) -> DataFrame:
    return diag.groupBy("rsstypediagnostic").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("sej").alias("n_stays")).withColumn(
        "accepted", F.coalesce(F.col("rsstypediagnostic").isin(*ACCEPTED_TYPES), F.lit(False)))


def unit_activity_by_month(rum: DataFrame) -> DataFrame:
    kept = rum.filter(F.col("um").isNotNull() & F.col("rumdentree").isNotNull())
    return kept.groupBy("um", month_start("rumdentree").alias("month")).agg(
        F.count(F.lit(1)).alias("n_segments"), F.countDistinct("sej").alias("n_stays"),
        F.countDistinct("idpat").alias("n_patients"))


def staging_key_violations(patients: DataFrame, visits: DataFrame) -> DataFrame:
    person = key_violations(patients, "idpat").select(F.lit("person").alias("stage"), "key_value", "n_rows")
    visit = key_violations(visits, "sej").select(F.lit("visit").alias("stage"), "key_value", "n_rows")
    return person.unionByName(visit)


# ------------------------------------------------------------------ where rows go


def stays_without_segment(bounds: DataFrame, rum: DataFrame, diag: DataFrame) -> DataFrame:
    lonely = bounds.join(rum.select("sej").filter(F.col("sej").isNotNull()), "sej", "left_anti")
    per_stay = diag.filter(F.col("sej").isNotNull()).groupBy("sej").agg(F.count(F.lit(1)).alias("__n"))
    joined = lonely.join(per_stay, "sej", "left")
    return joined.select("idpat", "sej", "stay_start", "stay_end",
                         F.coalesce("__n", F.lit(0)).cast("long").alias("n_diagnoses"))


DIAGNOSIS_REASONS = ["no_stay", "no_segment", "null_code", "loaded", "unknown_type", "other_domain"]


def diagnosis_drop_report(diag: DataFrame, bounds: DataFrame, rum: DataFrame, crosswalk: DataFrame,
                          accepted_types: DataFrame, visit: DataFrame) -> DataFrame:
    """Where each diagnosis row ends up, first reason that applies; all six reasons present.

    Diagnoses are counted per (stay, code, type) first; the stay, segment and code checks then join one row each.
    """
    spark = diag.sparkSession
    per_key = diag.groupBy("sej", "diag", "rsstypediagnostic").agg(F.count(F.lit(1)).alias("__n"))
    stays = bounds.select(F.col("sej").alias("__stay")).distinct()
    segments = rum.select(F.col("sej").alias("__seg")).filter(F.col("__seg").isNotNull()).distinct()
    visits = visit.select(F.col("visit_source_value").alias("__visit")).distinct()
    codes = crosswalk.groupBy(F.col("source_concept_code").alias("__code")).agg(
        F.max(F.col("target_concept_id").isNull() | (F.col("target_domain_id") == "Condition")).alias("__cond"),
        F.max(F.col("target_concept_id").isNotNull() & (F.col("target_domain_id") == "Procedure")).alias("__proc"))
    types = bounded_broadcast(accepted_types.select(F.col("source_concept_code").alias("__type")).distinct())
    joined = (per_key.join(stays, per_key["sej"] == stays["__stay"], "left")
              .join(segments, per_key["sej"] == segments["__seg"], "left")
              .join(visits, per_key["sej"] == visits["__visit"], "left")
              .join(bounded_broadcast(codes), per_key["diag"] == codes["__code"], "left")
              .join(types, per_key["rsstypediagnostic"] == types["__type"], "left"))
    known_type = F.col("__type").isNotNull()
    has_visit = F.col("__visit").isNotNull()
    loaded = has_visit & ((F.coalesce(F.col("__cond"), F.lit(False)) & known_type)
                          | F.coalesce(F.col("__proc"), F.lit(False)))
    reason = (F.when(F.col("sej").isNull() | F.col("__stay").isNull(), "no_stay")
              .when(F.col("__seg").isNull(), "no_segment")
              .when(F.col("diag").isNull(), "null_code")
              .when(loaded, "loaded")
              .when(~known_type, "unknown_type")
              .otherwise("other_domain"))
    counts = joined.groupBy(reason.alias("reason")).agg(F.sum("__n").alias("n_rows"))
    return _with_all(spark, [(r,) for r in DIAGNOSIS_REASONS], "reason string", counts, ["reason"], {"n_rows": 0})


LAB_REASONS = ["null_demand", "unknown_demand", "null_test", "unknown_test", "null_unit", "unknown_unit", "loaded"]


def lab_result_drop_report(results: DataFrame, demands: DataFrame, units: DataFrame, tests: DataFrame) -> DataFrame:
    """Where each lab result ends up, first reason that applies; all seven reasons present.

    Results are counted per (order, test status, unit status) before meeting the orders, so the order holding a
    large share of all results costs one row per map task.
    """
    spark = results.sparkSession
    keyed = _lab_result_keys(results, units, tests)
    orders = _order_multiplicity(demands)
    joined = keyed.join(orders, keyed["demand_id"] == orders["__order"], "left")
    reason = (F.when(F.col("demand_id").isNull(), "null_demand")
              .when(F.col("__order").isNull(), "unknown_demand")
              .when(F.col("test_state") == "null", "null_test")
              .when(F.col("test_state") == "unknown", "unknown_test")
              .when(F.col("unit_state") == "null", "null_unit")
              .when(F.col("unit_state") == "unknown", "unknown_unit")
              .otherwise("loaded"))
    made = F.when(reason == "loaded", F.col("__n") * F.col("__copies")).otherwise(F.lit(0))
    counts = joined.groupBy(reason.alias("reason")).agg(
        F.sum("__n").alias("n_rows"), F.sum(made).alias("n_measurements"))
    return _with_all(spark, [(r,) for r in LAB_REASONS], "reason string", counts, ["reason"],
                     {"n_rows": 0, "n_measurements": 0})


def lab_unit_spellings(results: DataFrame, units: DataFrame) -> DataFrame:
    """Unit names of the lab dictionary that spell one unit several ways, with the results recorded under each.

    Names are grouped by `unit_spelling_key` (edge white space, case, micro sign). Only groups with at least two
    distinct names are returned, one row per name: the dictionary rows holding it and the lab results pointing
    at those rows. The unit mapping sheet needs one row per name, so this is its to-do list. Results are counted
    per unit id before the join, so the join and everything after it see one row per dictionary entry.
    """
    per_unit = results.filter(F.col("unit_id").isNotNull()).groupBy(F.col("unit_id").alias("__unit")).agg(
        F.count(F.lit(1)).alias("__n"))
    names = units.filter(F.col("unit_name").isNotNull()).select(
        F.col("id").alias("__unit"), "unit_name", unit_spelling_key("unit_name").alias("unit_key"))
    counted = names.join(per_unit, "__unit", "left").groupBy("unit_key", "unit_name").agg(
        F.count(F.lit(1)).alias("n_units"), F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("n_results"))
    spellings = counted.groupBy("unit_key").agg(F.count(F.lit(1)).alias("__names"))
    return counted.join(spellings.filter(F.col("__names") > 1), "unit_key").select(
        "unit_key", "unit_name", "n_units", "n_results")


def lab_results_per_stay(results: DataFrame, demands: DataFrame, units: DataFrame, tests: DataFrame) -> DataFrame:
    """Number of extracted lab results per order stay id (the stay id may be null), counted before joining."""
    keyed = _lab_result_keys(results, units, tests).filter(
        (F.col("test_state") == "ok") & (F.col("unit_state") == "ok"))
    per_order = keyed.groupBy("demand_id").agg(F.sum("__n").alias("__n"))
    order_rows = demands.select(F.col("id").alias("__order"), "sej")
    joined = per_order.join(order_rows, per_order["demand_id"] == order_rows["__order"])
    return joined.groupBy("sej").agg(F.sum("__n").alias("n_results"))


def orphan_lab_results(results_per_stay: DataFrame, visit: DataFrame) -> DataFrame:
    """Extracted lab results whose stay id matches no visit, split by null or unmatched stay id."""
    spark = visit.sparkSession
    visits = visit.select(F.col("visit_source_value").alias("__visit")).distinct()
    orphans = results_per_stay.join(visits, results_per_stay["sej"] == visits["__visit"], "left_anti")
    reason = F.when(F.col("sej").isNull(), "null_sej").otherwise("unmatched_sej")
    counts = orphans.groupBy(reason.alias("reason")).agg(
        F.sum("n_results").alias("n_results"), F.countDistinct("sej").alias("n_stay_ids"))
    return _with_all(spark, [("null_sej",), ("unmatched_sej",)], "reason string", counts, ["reason"],
                     {"n_results": 0, "n_stay_ids": 0})
