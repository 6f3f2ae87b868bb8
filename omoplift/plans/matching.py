"""Control groups: patients who had a procedure at their first visit, each matched with a comparable one who had none."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omoplift.operators import By, assign_ids, first_by

MEASURES = ["age", "start_year", "length", "n_conditions"]
PAIRS = "treated_person_id bigint, control_person_id bigint, treated_score double, control_score double"


def first_visit_profiles(person: DataFrame, visit: DataFrame, condition: DataFrame, procedure: DataFrame) -> DataFrame:
    """Each person at the first visit: age in days, start year, length in days, condition rows, gender, and whether treated.

    Persons for whom one of these is unknown are left out.
    """
    first = first_by(visit.filter("person_id is not null"), ["person_id"], [By("visit_start_date"), By("visit_occurrence_id")],
                     ["visit_occurrence_id", "visit_start_date", "visit_end_date"])
    coded = condition.groupBy("visit_occurrence_id").agg(F.count(F.lit(1)).alias("n_conditions"))
    treated = procedure.select("visit_occurrence_id", F.lit(1.0).alias("treated")).distinct()
    return (first.join(person.select("person_id", "birth_datetime", "gender_concept_id"), "person_id")
            .join(coded, "visit_occurrence_id", "left").join(treated, "visit_occurrence_id", "left")
            .select("person_id", F.datediff("visit_start_date", F.col("birth_datetime").cast("date")).alias("age"),
                    F.year("visit_start_date").alias("start_year"), F.datediff("visit_end_date", "visit_start_date").alias("length"),
                    F.coalesce("n_conditions", F.lit(0)).alias("n_conditions"), F.col("gender_concept_id").cast("string").alias("gender"),
                    F.coalesce("treated", F.lit(0.0)).alias("treated")).dropna())


def treatment_chances(profiles: DataFrame) -> DataFrame:
    """The chance of being treated by logistic regression: person_id, treated, score.

    The fit minimises the summed log loss plus half the sum of the squared coefficients of the standardised measures.
    """
    steps = Pipeline(stages=[
        StringIndexer(inputCol="gender", outputCol="gender_index", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="gender_index", outputCol="genders", dropLast=False),
        VectorAssembler(inputCols=[*MEASURES, "genders"], outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        # Spark divides the log loss by the number of rows, so the penalty is divided as well.
        LogisticRegression(labelCol="treated", regParam=1 / profiles.count(), standardization=False, tol=1e-12, maxIter=1000)])
    return steps.fit(profiles).transform(profiles).select("person_id", "treated", vector_to_array("probability")[1].alias("score"))


def _placed(people: DataFrame, cell: Column, edge: Column, name: str) -> DataFrame:
    """People numbered within their cell from its edge outwards. There are about as many cells as widths in 1."""
    in_cell = people.withColumn("cell", cell).withColumn("distance", F.abs(F.col("score") - edge))
    numbered = assign_ids(in_cell, "number", [F.col(c).asc() for c in ("cell", "distance", "person_id")], 0)
    start = numbered.groupBy("cell").agg(F.min("number").alias("start"))
    return numbered.join(F.broadcast(start), "cell").select(
        "cell", (F.col("number") - F.col("start")).alias("place"), F.col("person_id").alias(f"{name}_person_id"),
        F.col("score").alias(f"{name}_score"))


def match_scores(treated: DataFrame, control: DataFrame, width: float = 0.01) -> DataFrame:
    """Pairs of a treated and a control person whose scores differ by at most `width`; nobody is in two pairs.

    No treated person stays alone while a fitting control is free. Scores are cut into bands of one width. First people of
    one band are paired by their place in it, which leaves only treated persons or only controls in a band. Then neighbouring
    bands are paired from their common edge outwards: distances grow with the place, so those left over are too far apart.
    Joins are on band and place, so a band may hold any share of all persons.
    """
    band = F.floor(F.col("score") / width)
    pairs = treated.sparkSession.createDataFrame([], PAIRS)
    for cell, edge in [(band, F.col("cell") * width), (F.floor(band / 2), (2 * F.col("cell") + 1) * width),
                       (F.floor((band + 1) / 2), 2 * F.col("cell") * width)]:
        found = (_placed(treated, cell, edge, "treated").join(_placed(control, cell, edge, "control"), ["cell", "place"])
                 .filter(F.abs(F.col("treated_score") - F.col("control_score")) <= width).select(pairs.columns).checkpoint())
        pairs = pairs.unionByName(found)
        treated = treated.join(found.select(F.col("treated_person_id").alias("person_id")), "person_id", "left_anti")
        control = control.join(found.select(F.col("control_person_id").alias("person_id")), "person_id", "left_anti")
    return pairs


def matched_controls(person: DataFrame, visit: DataFrame, condition: DataFrame, procedure: DataFrame, width: float = 0.01) -> DataFrame:
    """Treated persons and their controls with both scores; empty where all persons or none were treated."""
    profiles = first_visit_profiles(person, visit, condition, procedure).checkpoint()
    if profiles.select("treated").distinct().count() < 2:
        return profiles.sparkSession.createDataFrame([], PAIRS)
    scores = treatment_chances(profiles).checkpoint()
    people = lambda treated: scores.filter(F.col("treated") == treated).select("person_id", "score")
    return match_scores(people(1.0), people(0.0), width)
