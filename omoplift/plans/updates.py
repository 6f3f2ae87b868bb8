"""Changes at the source brought into a loaded target without a full reload: late unit segments and recoded stays."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omoplift.functions import asc_last
from omoplift.operators import assign_ids, id_base, new_rows, require_unique_key
from omoplift.plans import clinical, extracts
from omoplift.plans import terminology as term
from omoplift.schemas import DERIVED_SCHEMAS, PERSON, VALID_END
from omoplift.sources.tables import Sources
from omoplift.sources.warehouse import Warehouse

_GENDER = ("gender_concept_id", "gender_source_value", "gender_source_concept_id")
_VERSIONED = ("person_source_value", "gender_concept_id", "gender_source_value", "birth_datetime")


# ------------------------------------------------------------------ persons and their history


def update_persons(warehouse: Warehouse, sources: Sources, late: DataFrame) -> DataFrame:
    """Bring the person table to what a load over `sources.rum` and the late segments together would give.

    Persons keep their ids, so visits and facts stay valid. Patients found only in the late segments become persons,
    numbered on from the largest id by idpat. Only patients with late segments are looked at. Fails before writing on a
    late segment without a patient id; a second run changes nothing. Returns the whole table.
    """
    touched = late.select("idpat").distinct()
    require_unique_key(touched, "idpat", "person update")
    segments = sources.rum.join(touched, "idpat", "left_semi").unionByName(late)
    lookup = term.gender_lookup(warehouse.table("concept"), warehouse.table("concept_relationship"))
    person = warehouse.table("person")
    nobody = warehouse.spark.createDataFrame([], PERSON)
    now = clinical.person_rows(extracts.patients(segments, sources.rss), nobody, lookup, 0).drop("person_id").checkpoint()
    gender = now.select("person_source_value", F.struct(*_GENDER).alias("now"))
    kept = person.join(gender, "person_source_value", "left").withColumns(
        {c: F.when(F.col("now").isNull(), F.col(c)).otherwise(F.col(f"now.{c}")) for c in _GENDER}).drop("now")
    fresh = assign_ids(new_rows(now, person, ["person_source_value"]), "person_id", asc_last("person_source_value"),
                       id_base(person, "person_id"))
    return warehouse.overwrite("person", kept.unionByName(fresh))


def record_versions(history: DataFrame, person: DataFrame, since: dt.date) -> DataFrame:
    """The history after the persons were found to be as in `person` on the date `since`.

    A person whose values differ from the version still valid gets a new one from that date, and the old one ends the day
    before. A version that began on the same date is replaced. New persons get their first version; versions of persons
    no longer there end. Recording the same persons again changes nothing.
    """
    now = person.select("person_id", F.struct(*_VERSIONED).alias("now"))
    current = F.col("valid_end_date") == F.lit(VALID_END)
    same = F.struct(*_VERSIONED).eqNullSafe(F.col("now"))
    met = history.join(now, "person_id", "left").withColumn("ends", current & ~same)
    kept = met.withColumn("valid_end_date", F.when(F.col("ends"), F.date_sub(F.lit(since), 1)).otherwise(F.col("valid_end_date")))
    unchanged = met.filter(current & same).select("person_id")
    added = now.join(unchanged, "person_id", "left_anti").select(
        "person_id", "now.*", F.lit(since).alias("valid_start_date"), F.lit(VALID_END).cast("date").alias("valid_end_date"))
    return kept.filter("valid_start_date <= valid_end_date").select(history.columns).unionByName(added)


def person_history(warehouse: Warehouse, store: Warehouse, sources: Sources, late: DataFrame, loaded_on: dt.date,
                   updated_on: dt.date) -> DataFrame:
    """Update the persons from late segments and keep their earlier versions in the store's person_history table.

    Persons without any history are taken as loaded on `loaded_on`.
    """
    table = "person_history"
    if store.parts(table) is None:
        nothing = warehouse.spark.createDataFrame([], DERIVED_SCHEMAS[table])
        store.overwrite(table, record_versions(nothing, warehouse.table("person"), loaded_on))
    person = update_persons(warehouse, sources, late)
    return store.overwrite(table, record_versions(store.table(table), person, updated_on))


# ------------------------------------------------------------------ recoded stays


def latest_codings(recoded: DataFrame) -> DataFrame:
    """The rows of each stay's latest sending; one without a date counts as the earliest. Repeated rows stay repeated."""
    known = recoded.filter(F.col("sej").isNotNull())
    latest = known.groupBy(F.col("sej").alias("__sej")).agg(F.max("sent_on").alias("__latest"))
    return known.join(latest, (F.col("sej") == F.col("__sej")) & F.col("sent_on").eqNullSafe(F.col("__latest"))).select(
        "idpat", "sej", "rsstypediagnostic", "diag")


def replace_facts(warehouse: Warehouse, table: str, wanted: DataFrame, visits: DataFrame) -> DataFrame:
    """Make the facts of the given visits equal `wanted` (rows without ids), and return what changed.

    Equal facts are matched copy by copy, so unchanged ones keep their ids, and of equal facts that become fewer the lowest
    ids stay. Added facts are numbered on from the table's largest id. Without any change nothing is written.
    """
    id_col, fields = f"{table}_id", warehouse.schema(table).fields
    values = [f.name for f in fields if f.name != id_col]
    held = warehouse.table(table)
    old = held.join(visits.select("visit_occurrence_id"), "visit_occurrence_id", "left_semi").select(id_col, *values)
    new = wanted.select(F.lit(None).cast("long").alias(id_col), *[F.col(f.name).cast(f.dataType) for f in fields if f.name != id_col])
    copy = F.row_number().over(Window.partitionBy(*values).orderBy(id_col))
    both = old.select("*", copy.alias("copy"), F.lit(False).alias("stays")).unionByName(
        new.select("*", copy.alias("copy"), F.lit(True).alias("stays")))
    changes = (both.groupBy(*values, "copy").agg(F.max(id_col).alias(id_col), F.max("stays").alias("stays"))
               .filter(F.col(id_col).isNull() | ~F.col("stays")).drop("copy").checkpoint())
    deleted = changes.filter(F.col(id_col).isNotNull()).drop("stays")
    added = assign_ids(changes.filter(F.col(id_col).isNull()).drop("stays", id_col), id_col, asc_last(*values),
                       id_base(held, id_col))
    if not changes.isEmpty():
        added = added.select(deleted.columns).checkpoint()
        warehouse.overwrite(table, held.join(deleted.select(id_col), id_col, "left_anti").unionByName(added))
    concept, source = (f"{table.removesuffix('_occurrence')}_{name}" for name in ("concept_id", "source_value"))
    return reduce(DataFrame.unionByName, [rows.select(
        F.lit(table).alias("table_name"), F.lit(change).alias("change"), F.col(id_col).alias("fact_id"), "visit_occurrence_id",
        F.col(concept).alias("concept_id"), F.col(source).alias("source_value"))
        for change, rows in (("deleted", deleted), ("added", added))])


def apply_recoded_diagnoses(warehouse: Warehouse, sources: Sources, recoded: DataFrame) -> DataFrame:
    """Bring stays that were coded anew into the loaded conditions and procedures; returns the facts removed and added.

    `recoded` has the columns of the diagnoses and `sent_on`. Each sending replaces all earlier diagnoses of its stay, and
    only the facts of these stays are compared. Codes not registered yet become local concepts first. Applying the same
    sendings again changes nothing.
    """
    codings = latest_codings(recoded).checkpoint()
    codes = sources.with_table("diag", codings)
    cim10 = term.VOCABULARIES_BY_ID["LV_CIM10"]
    warehouse.append("concept", term.new_local_concepts(warehouse.table("concept"), cim10.source_rows(codes), cim10))
    stays = recoded.select(F.col("sej").alias("visit_source_value")).distinct()
    visits = warehouse.table("visit_occurrence").join(stays, "visit_source_value", "left_semi").checkpoint()
    diagnoses = clinical.diagnoses_with_visits(codes, visits).checkpoint()
    concept, relationship = warehouse.table("concept"), warehouse.table("concept_relationship")
    crosswalk = term.cim10_crosswalk(concept, relationship)
    conditions = clinical.condition_rows(diagnoses, crosswalk, term.condition_status_lookup(concept, relationship))
    return replace_facts(warehouse, "condition_occurrence", conditions, visits).unionByName(
        replace_facts(warehouse, "procedure_occurrence", clinical.procedure_rows(diagnoses, crosswalk), visits))
