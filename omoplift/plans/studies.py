"""Questions that clinical researchers and bed managers ask of the loaded tables and the unit segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omoplift.functions import month_start

# Days after an intervention within which a new condition counts as following it.
COMPLICATION_DAYS = 30
DEATH = "9"


def first_conditions(condition: DataFrame) -> DataFrame:
    """The first day on which each person has each condition; unmapped conditions and unknown persons are left out."""
    known = condition.filter(F.col("person_id").isNotNull() & (F.col("condition_concept_id") != 0)
                             & F.col("condition_start_date").isNotNull())
    return known.groupBy("person_id", "condition_concept_id").agg(F.min("condition_start_date").alias("onset"))


def complications_after_procedures(procedure: DataFrame, condition: DataFrame, days: int = COMPLICATION_DAYS) -> DataFrame:
    """How often each procedure is followed, 1 to `days` days later, by a condition new to the person.

    An intervention is a person, procedure and date, however often it is recorded. Dates are cut into bins of `days` days;
    an intervention looks into the two bins that its window can touch, so the join never pairs all dates of a person.
    """
    keys = ["person_id", "procedure_concept_id", "procedure_date"]
    interventions = procedure.select(*keys).dropna().distinct()
    bin_of = lambda date: F.floor(F.unix_date(date) / days)
    first_day = F.date_add("procedure_date", 1)
    looking = interventions.withColumn("bin", F.explode(F.array(bin_of(first_day), bin_of(first_day) + 1)))
    onsets = first_conditions(condition).withColumn("bin", bin_of(F.col("onset")))
    followed = (looking.join(onsets, ["person_id", "bin"])
                .filter(F.col("onset").between(first_day, F.date_add("procedure_date", days))))
    pair = ["procedure_concept_id", "condition_concept_id"]
    counts = (followed.groupBy(*pair, "person_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*pair).agg(F.sum("n").alias("n_followed"), F.count(F.lit(1)).alias("n_persons")))
    totals = interventions.groupBy("procedure_concept_id").agg(F.count(F.lit(1)).alias("n_interventions"))
    return counts.join(totals, "procedure_concept_id").select(
        *pair, "n_interventions", "n_followed", "n_persons", (F.col("n_followed") / F.col("n_interventions")).alias("share"))


def bed_occupancy(rum: DataFrame) -> DataFrame:
    """Occupied beds per medical unit and month: patient nights, mean occupancy, and the peak with its first date.

    Reversed dates are swapped. A stay takes one bed per unit and night however many of its segments cover it, so these are
    merged first. Beds taken and given up are then added up per unit and day, which leaves at most one row a day for the
    running total, whatever the size of a unit.
    """
    start, end = F.least("rumdentree", "rumdsortie"), F.greatest("rumdentree", "rumdsortie")
    segments = (rum.dropna(subset=["sej", "um", "rumdentree", "rumdsortie"]).select("um", "sej", start.alias("start"), end.alias("end"))
                .filter("start < end").distinct())
    in_order = Window.partitionBy("um", "sej").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (segments.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
             .withColumn("span", F.sum("opens").over(in_order))
             .groupBy("um", "sej", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    moves = spans.select("um", F.inline(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("beds")),
                                                F.struct(F.col("end").alias("day"), F.lit(-1).alias("beds")))))
    by_day = Window.partitionBy("um").orderBy("day")
    runs = (moves.groupBy("um", "day").agg(F.sum("beds").alias("change"))
            .select("um", "day", F.sum("change").over(by_day).alias("beds"), F.lead("day").over(by_day).alias("until"))
            .filter("beds > 0"))
    months = runs.withColumn("month", F.explode(F.sequence(month_start("day"), month_start(F.date_sub("until", 1)),
                                                           F.expr("interval 1 month"))))
    first, after = F.greatest("day", "month"), F.least("until", F.add_months("month", 1))
    busiest = F.max(F.struct("beds", (-F.unix_date(first)).alias("earlier")))
    return (months.groupBy("um", "month").agg(F.sum(F.col("beds") * F.datediff(after, first)).alias("n_nights"), busiest.alias("peak"))
            .select("um", "month", "n_nights", (F.col("n_nights") / F.day(F.last_day("month"))).alias("mean_occupancy"),
                    F.col("peak.beds").alias("peak_occupancy"), F.date_from_unix_date(-F.col("peak.earlier")).alias("peak_date")))


def survival_after_diagnosis(condition: DataFrame, visit: DataFrame) -> DataFrame:
    """Kaplan-Meier curve per condition from its first diagnosis, one row per day on which someone died.

    Follow-up ends with the first discharge by death on or after the diagnosis, or alive with the person's last known day
    in hospital. Cases are counted per condition and day before they are put in order.
    """
    ends = visit.select("person_id", "visit_end_date", (F.col("discharged_to_source_value") == DEATH).alias("died")).dropna(
        subset=["person_id", "visit_end_date"])
    last = ends.groupBy("person_id").agg(F.max("visit_end_date").alias("last"))
    deaths = ends.filter("died").select("person_id", F.col("visit_end_date").alias("death")).distinct()
    cases = first_conditions(condition)
    case = ["person_id", "condition_concept_id", "onset"]
    died = cases.join(deaths, "person_id").filter("death >= onset").groupBy(*case).agg(F.min("death").alias("death"))
    followed = (cases.join(last, "person_id").join(died, case, "left")
                .withColumn("day", F.datediff(F.coalesce("death", "last"), "onset")).filter("day >= 0"))
    days = followed.groupBy("condition_concept_id", "day").agg(F.count(F.lit(1)).alias("n"), F.count("death").alias("n_deaths"))
    by_day = Window.partitionBy("condition_concept_id").orderBy("day")
    later = Window.partitionBy("condition_concept_id").orderBy(F.desc("day"))
    fatal = days.withColumn("n_at_risk", F.sum("n").over(later)).filter("n_deaths > 0")
    return fatal.select("condition_concept_id", "day", "n_at_risk", "n_deaths",
                        F.product(1 - F.col("n_deaths") / F.col("n_at_risk")).over(by_day).alias("survival"))


def lab_reference_ranges(measurement: DataFrame, person: DataFrame, least_results: int = 120) -> DataFrame:
    """The span of the middle 95 % of a lab test's results, per unit, gender and ten years of age.

    Percentiles come from sketches that are merged, off by at most 0.01 % of a group's results, so no group is sorted whole.
    """
    born = person.select("person_id", "gender_concept_id", F.col("birth_datetime").cast("date").alias("born")).dropna(
        subset=["person_id", "born"])
    value = F.col("value_as_number")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
    number = lambda date: F.year(date) * 10000 + F.month(date) * 100 + F.day(date)
    age = F.floor((number("measurement_date") - number("born")) / 10000)
    aged = (measurement.filter(finite).join(born, "person_id").filter("measurement_date >= born")
            .withColumn("age_from", (F.floor(age / 10) * 10).cast("int")))
    return (aged.groupBy("measurement_source_value", "unit_source_value", "gender_concept_id", "age_from")
            .agg(F.count(F.lit(1)).alias("n_results"), F.percentile_approx(value, [0.025, 0.975], 10_000).alias("range"))
            .filter(F.col("n_results") >= least_results)
            .select("measurement_source_value", "unit_source_value", "gender_concept_id", "age_from", "n_results",
                    F.col("range")[0].alias("range_low"), F.col("range")[1].alias("range_high")))
