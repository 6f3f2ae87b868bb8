"""Persons that turned out to be one patient, merged in a loaded target together with their visits and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omoplift.operators import bounded_broadcast, split_null_key_join
from omoplift.plans.clinical import with_predecessors
from omoplift.schemas import UNKNOWN_DATE
from omoplift.sources.warehouse import Warehouse

FACTS = ("condition_occurrence", "procedure_occurrence", "measurement")
_GENDER = ("gender_concept_id", "gender_source_value", "gender_source_concept_id")
_BIRTH = ("year_of_birth", "month_of_birth", "day_of_birth", "birth_datetime")


def patient_groups(pairs: DataFrame) -> DataFrame:
    """The ids of linked pairs (idpat_1, idpat_2) with their group, named for its first id: idpat, patient.

    Only ids that are all linked with each other form a group. If A is linked with B and B with C, but A not with C, at
    least one link is wrong or missing, and `patient` is null for all three.

    Ids form such a group exactly if each is linked with the same ids, itself included. So it is enough to compare the two
    ends of every link, without following chains. The sets are compared by their size and 128 bits of hash, which keeps
    an id with very many links as cheap as any other.
    """
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("idpat_1").alias("idpat"), F.col("idpat_2").alias("other")),
        F.struct(F.col("idpat_2").alias("idpat"), F.col("idpat_1").alias("other")),
        F.struct(F.col("idpat_1").alias("idpat"), F.col("idpat_1").alias("other")),
        F.struct(F.col("idpat_2").alias("idpat"), F.col("idpat_2").alias("other")))).alias("end")).select("end.*").distinct()
    linked = ends.groupBy("idpat").agg(
        F.min("other").alias("first"), F.count(F.lit(1)).alias("ids"), F.bit_xor(F.xxhash64("other")).alias("hash_1"),
        F.bit_xor(F.xxhash64("other", F.lit(1))).alias("hash_2"))
    own = linked.select("idpat", F.struct("first", "ids", "hash_1", "hash_2").alias("own"))
    theirs = own.select(F.col("idpat").alias("other"), F.col("own").alias("theirs"))
    return ends.join(own, "idpat").join(theirs, "other").groupBy("idpat").agg(
        F.when(F.bool_and(F.col("own") == F.col("theirs")), F.min("own.first")).alias("patient"))


def merge_decisions(person: DataFrame, visits: DataFrame, pairs: DataFrame) -> DataFrame:
    """What to do with each person whose id is linked with others: person_source_value, person_id, kept_person_id,
    decision, visits.

    Of the persons of a group the one with the smallest id is "kept" and the others are "merged" into it. Persons whose
    links contradict each other are left for "review", with no kept person. `visits` counts a person's visits so far. A
    person who is the only one of its group is left out.
    """
    found = person.select("person_id", F.col("person_source_value").alias("idpat")).join(
        bounded_broadcast(patient_groups(pairs).checkpoint()), "idpat").checkpoint()
    kept = found.filter("patient is not null").groupBy("patient").agg(
        F.min("person_id").alias("kept_person_id"), F.count(F.lit(1)).alias("persons"))
    decision = (F.when(F.col("patient").isNull(), "review").when(F.col("person_id") == F.col("kept_person_id"), "kept")
                .otherwise("merged"))
    counts = visits.join(bounded_broadcast(found.select("person_id")), "person_id", "left_semi").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("visits"))
    return (found.join(kept, "patient", "left").filter("patient is null or persons > 1").join(counts, "person_id", "left")
            .select(F.col("idpat").alias("person_source_value"), "person_id", "kept_person_id", decision.alias("decision"),
                    F.coalesce("visits", F.lit(0)).alias("visits")))


def merged_persons(person: DataFrame, decisions: DataFrame) -> DataFrame:
    """The person table without the merged persons.

    What is unknown of a kept person, sex or birth date, comes from the first merged person of whom it is known.
    """
    groups = bounded_broadcast(decisions.filter("decision != 'review'").select("person_id", "kept_person_id"))
    known = {_GENDER: F.col("gender_concept_id") != 0,
             _BIRTH: F.col("birth_datetime").isNotNull() & (F.col("birth_datetime") != F.lit(UNKNOWN_DATE))}
    first_known = [F.min_by(F.struct(*fields), F.when(test, F.col("person_id"))).alias(f"__{fields[0]}")
                   for fields, test in known.items()]
    filled = person.join(groups, "person_id").groupBy(F.col("kept_person_id").alias("person_id")).agg(*first_known)
    gone = bounded_broadcast(decisions.filter("decision = 'merged'").select("person_id"))
    rows = person.join(gone, "person_id", "left_anti").join(bounded_broadcast(filled.checkpoint()), "person_id", "left")
    values = {c: F.when(F.col(f"__{fields[0]}").isNull(), F.col(c)).otherwise(F.col(f"__{fields[0]}.{c}"))
              for fields in known for c in fields}
    return rows.withColumns(values).select(person.columns)


def merge_patients(warehouse: Warehouse, pairs: DataFrame) -> DataFrame:
    """Merge persons whose ids belong to one patient, and return the decisions (see `merge_decisions`).

    `pairs` holds linked ids (idpat_1, idpat_2), as record linkage finds them; repeated pairs count once. Visits and facts
    move to the kept person, whose visits are chained anew; all others stay as they are. Persons are written last, so a
    stopped run can be repeated. Without anything to merge nothing is written. An append load adds the merged ids as
    persons again if the sources still hold them, so merge again after it: the same persons are kept.
    """
    person, visits = warehouse.table("person"), warehouse.table("visit_occurrence")
    decisions = merge_decisions(person, visits, pairs).checkpoint()
    moves = decisions.filter("decision = 'merged'").select("person_id", "kept_person_id")
    if moves.isEmpty():
        return decisions
    moves = bounded_broadcast(moves)

    def moved(rows: DataFrame) -> DataFrame:
        joined = split_null_key_join(rows, moves.withColumnRenamed("person_id", "old_id"), "person_id", "old_id",
                                     ["kept_person_id"])
        return joined.withColumn("person_id", F.coalesce("kept_person_id", "person_id")).select(rows.columns)

    for table in FACTS:
        warehouse.overwrite(table, moved(warehouse.table(table)))
    kept = bounded_broadcast(decisions.filter("decision = 'kept'").select("person_id"))
    now = moved(visits)
    warehouse.overwrite("visit_occurrence", now.join(kept, "person_id", "left_anti").select(visits.columns).unionByName(
        with_predecessors(now.join(kept, "person_id", "left_semi").select(visits.columns))))
    warehouse.overwrite("person", merged_persons(person, decisions))
    return decisions
