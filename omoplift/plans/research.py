"""The clinical tables for researchers, with nothing left in them that identifies a patient.

New ids come from a keyed permutation: every old id has exactly one new id, the same in each export with the same secret, and
without the secret neither the old id nor the order of ids can be told. All dates of a person move back by the same number of
days. Only the columns of EXPORT_SCHEMAS leave: no source ids, local codes or verbatim results. Rows are written in the order
of their new ids, since the order of the loaded tables would give the old ids away.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omoplift.operators import join_hot_keys
from omoplift.schemas import UNKNOWN_DATE
from omoplift.session import store_rows
from omoplift.sources.warehouse import Warehouse

HALF_BITS = 31
ROUNDS = 8


def _keyed_number(key: str, *parts: Column) -> Column:
    """A number of 60 bits that only the holder of the key can compute from the parts."""
    text = F.concat_ws(":", F.lit(key), *[part.cast("string") for part in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def _key(secret: str, purpose: str) -> str:
    """One key for each purpose, so that equal ids of two tables get unrelated new ids."""
    if not secret:
        raise ValueError("the export needs a secret text")
    return hashlib.sha256(f"{len(secret)}:{secret}:{purpose}".encode()).hexdigest()


def new_id(old: Column, secret: str, table: str) -> Column:
    """The new id of an old one from 0 to 2^62 - 1, by a Feistel network; others fail. Null stays null."""
    key, mask = _key(secret, table), (1 << HALF_BITS) - 1
    start = F.struct(F.shiftright(old, HALF_BITS).alias("left"), old.bitwiseAND(F.lit(mask)).alias("right"))
    turn = lambda halves, i: F.struct(
        halves["right"].alias("left"),
        halves["left"].bitwiseXOR(_keyed_number(key, i, halves["right"]).bitwiseAND(F.lit(mask))).alias("right"))
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                        lambda halves: F.shiftleft(halves["left"], HALF_BITS) + halves["right"])
    return (F.when(old.between(0, (1 << 2 * HALF_BITS) - 1), mixed)
            .when(old.isNotNull(), F.raise_error(F.lit("id outside the range of new ids")).cast("long")))


def days_back(person_id: Column, secret: str) -> Column:
    """The 1 to 365 days by which all dates of a person move."""
    return (_keyed_number(_key(secret, "dates"), person_id) % 365 + 1).cast("int")


def moved_date(date: Column, days: Column) -> Column:
    """The date moved back by so many days. The placeholder for unknown dates, which would show the move, becomes null."""
    day = date.cast("date")
    return F.when(day != F.lit(UNKNOWN_DATE), F.date_sub(day, days))


def with_new_ids(rows: DataFrame, person: DataFrame, secret: str) -> DataFrame:
    """The rows that have a person, with their subject_id, visit_id and days_back.

    These take many hashes, so they are computed once for each person and visit and not for each row.
    """
    rows = rows.filter(F.col("person_id").isNotNull()).withColumn("of", F.concat_ws(":", "person_id", "visit_occurrence_id"))
    pairs = rows.select("of", "person_id", "visit_occurrence_id").distinct().join(person.select("person_id"), "person_id", "left_semi")
    ids = store_rows(pairs.select(
        F.col("of").alias("pair"), new_id(F.col("person_id"), secret, "person").alias("subject_id"),
        new_id(F.col("visit_occurrence_id"), secret, "visit_occurrence").alias("visit_id"), days_back(F.col("person_id"), secret).alias("days_back")))
    return join_hot_keys(rows, ids, "of", "pair")


def research_export(warehouse: Warehouse, store: Warehouse, secret: str) -> DataFrame:
    """Write persons, visits, conditions, procedures and measurements to `store` (with EXPORT_SCHEMAS); returns the visits.

    Visits and facts without a person are left out.
    """
    person_id = F.col("person_id")
    moved = lambda name: moved_date(F.col(name), F.col("days_back"))
    person = warehouse.table("person")
    visits = with_new_ids(warehouse.table("visit_occurrence"), person, secret)
    exported = {
        "subjects": person.select(new_id(person_id, secret, "person").alias("subject_id"), "gender_concept_id",
                                  F.year(moved_date(F.col("birth_datetime"), days_back(person_id, secret))).alias("year_of_birth")),
        "visits": visits.join(person.select("person_id", "gender_concept_id", "birth_datetime"), "person_id").select(
            "subject_id", "visit_id", "gender_concept_id", F.year(moved("birth_datetime")).alias("year_of_birth"),
            moved("visit_start_date").alias("start_date"), moved("visit_end_date").alias("end_date")),
    }
    facts = {
        "conditions": ("condition_occurrence", ["condition_concept_id", "condition_status_concept_id",
                                                moved("condition_start_date").alias("start_date"), moved("condition_end_date").alias("end_date")]),
        "procedures": ("procedure_occurrence", ["procedure_concept_id", moved("procedure_date").alias("procedure_date")]),
        "measurements": ("measurement", ["measurement_concept_id", moved("measurement_date").alias("measurement_date"), "value_as_number",
                                         "unit_concept_id", "range_low", "range_high"]),
    }
    for name, (table, columns) in facts.items():
        exported[name] = with_new_ids(warehouse.table(table), person, secret).select("subject_id", "visit_id", *columns)
    # Sorting reads the rows twice, once to find the ranges.
    written = {name: store.overwrite(name, store_rows(rows).sort(*rows.columns)) for name, rows in exported.items()}
    return written["visits"]
