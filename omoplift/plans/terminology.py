"""Local terminology: vocabularies, local concepts, mapping sheets, and the lookups the clinical loads use.

Local codes (sex, admission and discharge modes, diagnosis types, diagnosis codes, lab tests, lab units) are
registered as concepts numbered from 2,000,000,000 upwards, then tied to standard concepts through a mapping
sheet. Every load here only appends rows that are not present yet, so running it twice adds nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from omoplift.functions import asc_last, clean_cell, is_integer_text, is_local_concept, strip_dots
from omoplift.operators import (
    LoadValidationError,
    assign_ids,
    concept_id_base,
    new_rows,
)
from omoplift.schemas import (
    CONCEPT_RELATIONSHIP,
    CONCEPT_SOURCE,
    DEFAULT_REVERSE_RELATIONSHIP,
    LOCAL_CONCEPT_FLOOR,
    MAPS_TO,
    VALID_END,
    VALID_START,
    SOURCE_TO_CONCEPT_MAP,
    VOCABULARY,
    VOCABULARY_DESCRIPTOR,
)
from omoplift.sources.mapping_csv import SHEET_COLUMNS
from omoplift.sources.tables import Sources
from omoplift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Local sex codes and their labels.
GENDER_CODES = [
    ("GENDER:M", "Sexe masculin"),
    ("GENDER:F", "Sexe féminin"),
    ("GENDER:I", "Sexe indéterminé"),
]
# Local diagnosis type codes and their labels: main, related, significant associated, documentary.
DIAGNOSTIC_TYPE_CODES = [
    ("DP", "Diagnostic primaire"),
    ("DR", "Diagnostic relié"),
    ("DAS", "Diagnostic associé significatif"),
    ("DAD", "Diagnostic associé documentaire"),
]
# Fields shared by every local vocabulary descriptor.
VOCABULARY_NAME_PREFIX = "Local vocabulary : "
VOCABULARY_REFERENCE = "Local vocabulary"
VOCABULARY_VERSION = "v1"
# Metadata concepts of the vocabularies are filed under this vocabulary id, domain and class.
METADATA_VOCABULARY = "None"
METADATA_DOMAIN = "Metadata"
METADATA_CLASS = "Vocabulary"
CIM10_PREFIX = "Local_CIM10_"
UNIT_PREFIX = "label_"
PUBLIC_CIM10 = "CIM10"


def _literal_rows(spark: SparkSession, rows: list[tuple[str, str]], vocabulary_id: str) -> DataFrame:
    return spark.createDataFrame([(c, l, vocabulary_id) for c, l in rows], CONCEPT_SOURCE)


def _rows(df: DataFrame, code, label, vocabulary_id: str) -> DataFrame:
    return df.select(code.cast("string").alias("source_code"), label.cast("string").alias("source_label"),
                     F.lit(vocabulary_id).alias("vocabulary_id"))


@dataclass(frozen=True)
class LocalVocabulary:
    """One local vocabulary: its id, descriptor name, concept domain and class, and where its codes come from."""

    vocabulary_id: str
    name_suffix: str
    domain_id: str
    concept_class_id: str
    rows: Callable[[Sources], DataFrame]
    mapped: bool

    @property
    def vocabulary_name(self) -> str:
        return VOCABULARY_NAME_PREFIX + self.name_suffix

    def source_rows(self, sources: Sources) -> DataFrame:
        return self.rows(sources)


def _gender_rows(s: Sources) -> DataFrame:
    return _literal_rows(s.rss.sparkSession, GENDER_CODES, "LV_GENDER")


def _visit_from_rows(s: Sources) -> DataFrame:
    return _rows(s.dict_mode_ent, F.col("code"), F.col("libelle"), "LV_VISIT_FROM")


def _visit_to_rows(s: Sources) -> DataFrame:
    return _rows(s.dict_mode_sor, F.col("code"), F.col("libelle"), "LV_VISIT_TO")


def _diagnostic_type_rows(s: Sources) -> DataFrame:
    return _literal_rows(s.rss.sparkSession, DIAGNOSTIC_TYPE_CODES, "LV_DIAGNOSTIC_TYPE")


def _cim10_rows(s: Sources) -> DataFrame:
    codes = s.diag.select("diag").distinct()
    return _rows(codes, F.col("diag"), F.concat_ws("", F.lit(CIM10_PREFIX), F.col("diag")), "LV_CIM10")


def _measurement_rows(s: Sources) -> DataFrame:
    return _rows(s.dict_lab_concepts, F.col("id").cast("string"), F.col("concept_name"), "LV_MEASUREMENT")


def _unit_rows(s: Sources) -> DataFrame:
    names = s.dict_lab_units.select("unit_name").distinct()
    return _rows(names, F.col("unit_name"), F.concat_ws("", F.lit(UNIT_PREFIX), F.col("unit_name")), "LV_UNITS")


# The seven local vocabularies, in descriptor order.
LOCAL_VOCABULARIES = [
    LocalVocabulary("LV_GENDER", "gender", "Gender", "Gender", _gender_rows, True),
    LocalVocabulary("LV_VISIT_FROM", "visit from", "Visit from", "Visit from", _visit_from_rows, False),
    LocalVocabulary("LV_VISIT_TO", "visit to", "Visit to", "Visit to", _visit_to_rows, False),
    LocalVocabulary("LV_DIAGNOSTIC_TYPE", "diagnostic type", "Diagnostic type", "Diagnostic type",
                    _diagnostic_type_rows, True),
    LocalVocabulary("LV_CIM10", "cim10", "Condition", "CIM 10 code", _cim10_rows, False),
    LocalVocabulary("LV_MEASUREMENT", "measurement", "Measurement", "Lab Test", _measurement_rows, True),
    LocalVocabulary("LV_UNITS", "units", "Unit", "Unit", _unit_rows, True),
]
VOCABULARIES_BY_ID = {v.vocabulary_id: v for v in LOCAL_VOCABULARIES}

# The full terminology load: each step is its own load, in this order.
TERMINOLOGY_STEPS: list[tuple[str, tuple[str, ...]]] = [
    ("vocabularies", ("LV_GENDER",)),
    ("concepts", ("LV_GENDER",)),
    ("mappings", ("LV_GENDER",)),
    ("vocabularies", ("LV_VISIT_FROM", "LV_VISIT_TO")),
    ("concepts", ("LV_VISIT_FROM",)),
    ("concepts", ("LV_VISIT_TO",)),
    ("vocabularies", ("LV_DIAGNOSTIC_TYPE",)),
    ("concepts", ("LV_DIAGNOSTIC_TYPE",)),
    ("mappings", ("LV_DIAGNOSTIC_TYPE",)),
    ("vocabularies", ("LV_CIM10",)),
    ("concepts", ("LV_CIM10",)),
    ("vocabularies", ("LV_MEASUREMENT",)),
    ("concepts", ("LV_MEASUREMENT",)),
    ("mappings", ("LV_MEASUREMENT",)),
    ("vocabularies", ("LV_UNITS",)),
    ("concepts", ("LV_UNITS",)),
    ("mappings", ("LV_UNITS",)),
]
# The gender-only terminology load.
GENDER_STEPS = TERMINOLOGY_STEPS[:3]


def _validity(df: DataFrame) -> DataFrame:
    return (df.withColumn("valid_start_date", F.lit(VALID_START))
            .withColumn("valid_end_date", F.lit(VALID_END))
            .withColumn("invalid_reason", F.lit(None).cast("string")))


# ------------------------------------------------------------------ vocabularies


def descriptors(spark: SparkSession, vocabularies: list[LocalVocabulary]) -> DataFrame:
    """Descriptor rows of the given local vocabularies, with their position."""
    rows = [(i, v.vocabulary_id, v.vocabulary_name, VOCABULARY_REFERENCE, VOCABULARY_VERSION)
            for i, v in enumerate(vocabularies)]
    schema = StructType([StructField("position", IntegerType())] + VOCABULARY_DESCRIPTOR.fields)
    return spark.createDataFrame(rows, schema)


def new_metadata_concepts(concept: DataFrame, descriptor_rows: DataFrame) -> DataFrame:
    """Metadata concepts for descriptors not registered yet, numbered as one load each in descriptor order.

    A descriptor is registered when some concept of vocabulary 'None' has its vocabulary id as code. Each load
    takes base = largest local id + 1 and uses base + 1, so consecutive new descriptors are two ids apart.
    """
    existing = concept.filter(F.col("vocabulary_id") == METADATA_VOCABULARY).select("concept_code")
    fresh = new_rows(descriptor_rows, existing, [("vocabulary_id", "concept_code")])
    base = concept_id_base(concept)
    # A few rows: the ranking window is over literal descriptors.
    rank = F.row_number().over(Window.orderBy("position"))
    numbered = fresh.withColumn("concept_id", (F.lit(base) + 2 * rank - 1).cast("long"))
    return _validity(numbered.select(
        "concept_id",
        F.col("vocabulary_name").alias("concept_name"),
        F.lit(METADATA_DOMAIN).alias("domain_id"),
        F.lit(METADATA_VOCABULARY).alias("vocabulary_id"),
        F.lit(METADATA_CLASS).alias("concept_class_id"),
        F.lit(None).cast("string").alias("standard_concept"),
        F.col("vocabulary_id").alias("concept_code"),
    ))


def vocabulary_rows(concept: DataFrame, vocabulary: DataFrame, descriptor_rows: DataFrame) -> DataFrame:
    """Vocabulary rows for descriptors that have none yet, pointing at their metadata concept."""
    missing = new_rows(descriptor_rows, vocabulary.select("vocabulary_id"), ["vocabulary_id"])
    meta = (concept.filter(F.col("vocabulary_id") == METADATA_VOCABULARY)
            .groupBy("concept_code").agg(F.min("concept_id").alias("vocabulary_concept_id")))
    joined = missing.join(meta, missing["vocabulary_id"] == meta["concept_code"], "left")
    return joined.select("vocabulary_id", "vocabulary_name", "vocabulary_reference", "vocabulary_version",
                         "vocabulary_concept_id")


def register_vocabularies(warehouse: Warehouse, vocabularies: list[LocalVocabulary] | None = None
                          ) -> tuple[DataFrame, DataFrame]:
    """Append metadata concepts and vocabulary rows for the given local vocabularies (all seven by default).

    Returns (metadata concepts appended, vocabulary rows appended).
    """
    desc = descriptors(warehouse.spark, LOCAL_VOCABULARIES if vocabularies is None else vocabularies)
    meta = warehouse.append("concept", new_metadata_concepts(warehouse.table("concept"), desc))
    rows = vocabulary_rows(warehouse.table("concept"), warehouse.table("vocabulary"), desc)
    return meta, warehouse.append("vocabulary", rows)


# ------------------------------------------------------------------ local concepts


def new_local_concepts(concept: DataFrame, source_rows: DataFrame, vocab: LocalVocabulary) -> DataFrame:
    """Concepts for codes of `vocab` not registered yet, numbered from the next free local id by code.

    Null codes are dropped and a code offered twice keeps its smallest label. Codes compare exactly.
    """
    codes = (source_rows.filter(F.col("source_code").isNotNull())
             .groupBy("source_code").agg(F.min("source_label").alias("source_label")))
    registered = concept.filter(F.col("vocabulary_id") == vocab.vocabulary_id).select("concept_code")
    fresh = new_rows(codes, registered, [("source_code", "concept_code")])
    numbered = assign_ids(fresh, "concept_id", asc_last("source_code"), concept_id_base(concept))
    return _validity(numbered.select(
        "concept_id",
        F.col("source_label").alias("concept_name"),
        F.lit(vocab.domain_id).alias("domain_id"),
        F.lit(vocab.vocabulary_id).alias("vocabulary_id"),
        F.lit(vocab.concept_class_id).alias("concept_class_id"),
        F.lit(None).cast("string").alias("standard_concept"),
        F.col("source_code").alias("concept_code"),
    ))


# ------------------------------------------------------------------ mapping sheets


def clean_mapping_sheet(sheet: DataFrame) -> DataFrame:
    """Clean every cell and type the target id; raise when any target is null, empty or not an integer."""
    cleaned = sheet.select([clean_cell(c).alias(c) for c in SHEET_COLUMNS])
    bad = cleaned.filter(~F.coalesce(is_integer_text("target_concept_id"), F.lit(False)))
    sample = bad.limit(3).collect()
    if sample:
        raise LoadValidationError(
            f"mapping sheet: malformed target_concept_id in {[r.asDict() for r in sample]}")
    return cleaned.withColumn("target_concept_id", F.col("target_concept_id").cast("long")).select(*SHEET_COLUMNS)


def resolved_mappings(clean_sheet: DataFrame, concept: DataFrame, warn: bool = True) -> DataFrame:
    """Attach to each sheet row the id of the local concept (same vocabulary, code = source_concept) it maps from.

    Rows with no such concept are dropped, with a warning; targets are not checked.
    """
    local = concept.filter(is_local_concept()).select(
        F.col("vocabulary_id").alias("__vocabulary"), F.col("concept_code").alias("__code"),
        F.col("concept_id").alias("source_concept_id"))
    cond = (clean_sheet["vocabulary_id"] == local["__vocabulary"]) & (clean_sheet["source_concept"] == local["__code"])
    if warn:
        for row in clean_sheet.join(local, cond, "left_anti").toLocalIterator():
            log.warning("mapping sheet row has no local concept: %s", row.asDict())
    joined = clean_sheet.join(local, cond, "inner")
    return joined.select(
        F.col("source_concept").alias("source_code"), "source_concept_id",
        F.col("vocabulary_id").alias("source_vocabulary_id"), "target_concept_id", "target_vocabulary_id")


def new_source_to_concept_rows(resolved: DataFrame, existing: DataFrame) -> DataFrame:
    """One mapping row per new (source_concept_id, target_concept_id); repeats keep the smallest values."""
    grouped = resolved.groupBy("source_concept_id", "target_concept_id").agg(
        F.min("source_code").alias("source_code"),
        F.min("source_vocabulary_id").alias("source_vocabulary_id"),
        F.min("target_vocabulary_id").alias("target_vocabulary_id"))
    fresh = new_rows(grouped, existing, ["source_concept_id", "target_concept_id"])
    return _validity(fresh.select(
        "source_code", "source_concept_id", "source_vocabulary_id",
        F.lit(None).cast("string").alias("source_code_description"),
        "target_concept_id", "target_vocabulary_id"))


def mapping_edges(resolved: DataFrame, reverse: str = DEFAULT_REVERSE_RELATIONSHIP) -> DataFrame:
    """Both directions of each distinct mapping: (source, target, 'Maps to') and (target, source, reverse)."""
    pairs = resolved.select("source_concept_id", "target_concept_id").distinct()
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("source_concept_id").alias("concept_id_1"), F.col("target_concept_id").alias("concept_id_2"),
                 F.lit(MAPS_TO).alias("relationship_id")),
        F.struct(F.col("target_concept_id").alias("concept_id_1"), F.col("source_concept_id").alias("concept_id_2"),
                 F.lit(reverse).alias("relationship_id")),
    )))
    return both.distinct()


def new_relationship_rows(resolved: DataFrame, existing: DataFrame,
                          reverse: str = DEFAULT_REVERSE_RELATIONSHIP) -> DataFrame:
    edges = mapping_edges(resolved, reverse)
    fresh = new_rows(edges, existing, ["concept_id_1", "concept_id_2", "relationship_id"])
    return _validity(fresh)


def load_mappings(warehouse: Warehouse, clean_sheet: DataFrame, vocabulary_id: str,
                  reverse: str = DEFAULT_REVERSE_RELATIONSHIP) -> tuple[DataFrame, DataFrame]:
    """Append the sheet rows of one vocabulary as mappings and as both relationship edges."""
    sheet = clean_sheet.filter(F.col("vocabulary_id") == vocabulary_id)
    resolved = resolved_mappings(sheet, warehouse.table("concept"))
    stcm = warehouse.append("source_to_concept_map",
                            new_source_to_concept_rows(resolved, warehouse.table("source_to_concept_map")))
    edges = warehouse.append("concept_relationship",
                             new_relationship_rows(resolved, warehouse.table("concept_relationship"), reverse))
    return stcm, edges


# ------------------------------------------------------------------ a caller's own vocabulary


def load_own_vocabulary(warehouse: Warehouse, sources: Sources, vocabulary: LocalVocabulary,
                        sheet: DataFrame | None = None) -> DataFrame:
    """Load a vocabulary of the caller's: its descriptor, the codes its `rows` give, and their targets in `sheet`.

    The sheet is checked before anything is written, and a second run adds nothing. Returns one row per code: its
    concept and its mapped target (the smallest of several), null without one.
    """
    clean = None if sheet is None else clean_mapping_sheet(sheet)
    register_vocabularies(warehouse, [vocabulary])
    warehouse.append("concept", new_local_concepts(warehouse.table("concept"), vocabulary.source_rows(sources), vocabulary))
    if clean is not None:
        load_mappings(warehouse, clean, vocabulary.vocabulary_id)
    codes = warehouse.table("concept").filter(is_local_concept() & (F.col("vocabulary_id") == vocabulary.vocabulary_id))
    targets = warehouse.table("source_to_concept_map").groupBy(F.col("source_concept_id").alias("concept_id")).agg(
        F.min("target_concept_id").alias("target_concept_id"))
    return codes.join(targets, "concept_id", "left").select(
        "concept_id", "concept_code", "concept_name", "domain_id", "concept_class_id", "target_concept_id")


# ------------------------------------------------------------------ whole loads


def init_target(warehouse: Warehouse, sources: Sources) -> None:
    """Give a fresh target its preloaded standard terminology (attached in place when read from files)."""
    for table, source in (("concept", "vocab_concept"), ("concept_relationship", "vocab_concept_relationship")):
        if warehouse.parts(table) is not None:
            continue
        path = sources.paths.get(source)
        if path:
            warehouse.attach(table, path)
        else:
            warehouse.append(table, getattr(sources, source))


def expand_loads(steps) -> list[tuple[str, str]]:
    """The concept-inserting loads of a step list, in order: one per descriptor and one per concept step."""
    loads = []
    for kind, ids in steps:
        if kind == "vocabularies":
            loads += [("descriptor", v) for v in ids]
        elif kind == "concepts":
            loads.append(("concepts", ids[0]))
        elif kind != "mappings":
            raise ValueError(f"unknown terminology step {kind}")
    return loads


def _candidates(concept: DataFrame, sources: Sources, loads: list[tuple[str, str]]) -> DataFrame:
    """Rows each load would insert, tagged with the load's position; decided against the starting concept table.

    Each load only inserts concepts of its own vocabulary (or the metadata concept of its own descriptor), so
    earlier loads of the same run never change what a later load finds new.
    """
    spark = concept.sparkSession
    cols = ["__load", "concept_code", "concept_name", "domain_id", "vocabulary_id", "concept_class_id"]
    frames = []
    desc = [(i, v) for i, (kind, v) in enumerate(loads) if kind == "descriptor"]
    if desc:
        rows = [(i, v, VOCABULARIES_BY_ID[v].vocabulary_name) for i, v in desc]
        wanted = spark.createDataFrame(rows, "__load int, vocabulary_id string, vocabulary_name string")
        existing = concept.filter(F.col("vocabulary_id") == METADATA_VOCABULARY).select("concept_code")
        fresh = new_rows(wanted, existing, [("vocabulary_id", "concept_code")])
        frames.append(fresh.select("__load", F.col("vocabulary_id").alias("concept_code"),
                                   F.col("vocabulary_name").alias("concept_name"),
                                   F.lit(METADATA_DOMAIN).alias("domain_id"),
                                   F.lit(METADATA_VOCABULARY).alias("vocabulary_id"),
                                   F.lit(METADATA_CLASS).alias("concept_class_id")))
    for i, (kind, v) in enumerate(loads):
        if kind != "concepts":
            continue
        vocab = VOCABULARIES_BY_ID[v]
        rows = vocab.source_rows(sources)
        codes = (rows.filter(F.col("source_code").isNotNull())
                 .groupBy("source_code").agg(F.min("source_label").alias("source_label")))
        registered = concept.filter(F.col("vocabulary_id") == vocab.vocabulary_id).select("concept_code")
        fresh = new_rows(codes, registered, [("source_code", "concept_code")])
        frames.append(fresh.select(F.lit(i).alias("__load"), F.col("source_code").alias("concept_code"),
                                   F.col("source_label").alias("concept_name"),
                                   F.lit(vocab.domain_id).alias("domain_id"),
                                   F.lit(vocab.vocabulary_id).alias("vocabulary_id"),
                                   F.lit(vocab.concept_class_id).alias("concept_class_id")))
    if not frames:
        return spark.createDataFrame([], ", ".join(f"{c} {'int' if c == '__load' else 'string'}" for c in cols))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select(*cols)


def number_loads(candidates: DataFrame, top_local_id: int) -> DataFrame:
    """Concept ids for a sequence of loads as if each ran alone after the previous one.

    Load k numbers its rows from (largest local id before it) + 2 in code order, so every load that inserts
    skips one id. With r the row's rank over (load, code) across all loads, its id is
    top_local_id + r + (number of non-empty loads up to and including its own).
    """
    numbered = assign_ids(candidates, "__rank", [F.col("__load").asc()] + asc_last("concept_code"), 0)
    counts = numbered.groupBy("__load").agg(F.count(F.lit(1)).alias("__n"))
    # One row per load (at most a few dozen): the window and the broadcast stay small.
    upto = Window.orderBy("__load").rowsBetween(Window.unboundedPreceding, 0)
    skips = counts.select("__load", F.count(F.lit(1)).over(upto).alias("__skips"))
    with_skips = numbered.join(F.broadcast(skips), "__load")
    return with_skips.withColumn(
        "concept_id", (F.lit(top_local_id) + F.col("__rank") + F.col("__skips")).cast("long")).drop("__rank", "__skips")


def _concept_rows(numbered: DataFrame) -> DataFrame:
    return _validity(numbered.select(
        "concept_id", "concept_name", "domain_id", "vocabulary_id", "concept_class_id",
        F.lit(None).cast("string").alias("standard_concept"), "concept_code"))


def run_terminology(warehouse: Warehouse, sources: Sources, steps=None,
                    reverse: str = DEFAULT_REVERSE_RELATIONSHIP, clean_sheet: DataFrame | None = None) -> dict:
    """Run terminology steps with the result of running them one by one, in order, as separate loads.

    New concepts of all steps are numbered in one pass that reproduces the per-load ids, then the four tables are
    appended once each: concepts, vocabulary rows, mappings and relationship edges. The mapping sheet is cleaned
    and checked first, so a malformed target fails the run before anything is written. A rerun adds nothing.
    Returns the appended frames per table.
    """
    steps = TERMINOLOGY_STEPS if steps is None else steps
    init_target(warehouse, sources)
    mapped = [ids[0] for kind, ids in steps if kind == "mappings"]
    if clean_sheet is None and mapped:
        clean_sheet = clean_mapping_sheet(sources.mapping_sheet)
    loads = expand_loads(steps)
    concept = warehouse.table("concept")
    top = concept_id_base(concept) - 1
    numbered = number_loads(_candidates(concept, sources, loads), top)
    new_concepts = warehouse.append("concept", _concept_rows(numbered))

    descriptor_ids = [v for kind, v in loads if kind == "descriptor"]
    vocab = warehouse.spark.createDataFrame([], VOCABULARY)
    if descriptor_ids:
        desc = descriptors(warehouse.spark, [v for v in LOCAL_VOCABULARIES if v.vocabulary_id in descriptor_ids])
        vocab = warehouse.append("vocabulary", vocabulary_rows(warehouse.table("concept"),
                                                               warehouse.table("vocabulary"), desc))
    stcm = warehouse.spark.createDataFrame([], SOURCE_TO_CONCEPT_MAP)
    edges = warehouse.spark.createDataFrame([], CONCEPT_RELATIONSHIP)
    if mapped:
        sheet = clean_sheet.filter(F.col("vocabulary_id").isin(mapped))
        resolved = resolved_mappings(sheet, warehouse.table("concept"))
        stcm = warehouse.append("source_to_concept_map",
                                new_source_to_concept_rows(resolved, warehouse.table("source_to_concept_map")))
        edges = warehouse.append("concept_relationship",
                                 new_relationship_rows(resolved, warehouse.table("concept_relationship"), reverse))
    return {"concept": new_concepts, "vocabulary": vocab, "source_to_concept_map": stcm,
            "concept_relationship": edges}


def step_rows(appended: dict, kind: str, vocabulary_id: str) -> DataFrame:
    """The rows one step of a run appended: a descriptor's metadata concept, a vocabulary's concepts or mappings."""
    if kind == "descriptor":
        return appended["concept"].filter((F.col("vocabulary_id") == METADATA_VOCABULARY)
                                          & (F.col("concept_code") == vocabulary_id))
    if kind == "concepts":
        return appended["concept"].filter(F.col("vocabulary_id") == vocabulary_id)
    if kind == "mappings":
        return appended["source_to_concept_map"].filter(F.col("source_vocabulary_id") == vocabulary_id)
    raise ValueError(kind)


def steps_through(kind: str, vocabulary_id: str) -> list:
    """The full-load steps up to and including the given one."""
    for i, (k, ids) in enumerate(TERMINOLOGY_STEPS):
        if k == kind and vocabulary_id in ids:
            return TERMINOLOGY_STEPS[: i + 1]
    raise ValueError(f"no {kind} step for {vocabulary_id}")


# ------------------------------------------------------------------ lookups


def _maps_to(relationship: DataFrame) -> DataFrame:
    return relationship.filter(F.col("relationship_id") == MAPS_TO).select("concept_id_1", "concept_id_2")


def strict_lookup(concept: DataFrame, relationship: DataFrame, target_domain: str) -> DataFrame:
    """Local codes (any vocabulary) with a 'Maps to' edge to a standard concept of `target_domain`.

    Codes without such an edge are absent.
    """
    local = concept.filter(is_local_concept()).select(
        F.col("concept_code").alias("source_concept_code"), F.col("concept_id").alias("source_concept_id"))
    targets = concept.filter((F.col("standard_concept") == "S") & (F.col("domain_id") == target_domain)).select(
        F.col("concept_id").alias("target_concept_id"))
    edges = _maps_to(relationship).filter(F.col("concept_id_1") >= F.lit(LOCAL_CONCEPT_FLOOR))
    joined = (local.join(edges, local["source_concept_id"] == edges["concept_id_1"])
              .join(targets, edges["concept_id_2"] == targets["target_concept_id"]))
    return joined.select("source_concept_code", "source_concept_id", "target_concept_id")


def lenient_lookup(concept: DataFrame, relationship: DataFrame, source_domain: str, target_domain: str) -> DataFrame:
    """Every local code of `source_domain`, once per 'Maps to' edge or once if it has none.

    The target is the edge's concept when it is standard and in `target_domain`, else null; the code is kept.
    """
    local = concept.filter(is_local_concept() & (F.col("domain_id") == source_domain)).select(
        F.col("concept_code").alias("source_concept_code"), F.col("concept_id").alias("source_concept_id"))
    edges = _maps_to(relationship).filter(F.col("concept_id_1") >= F.lit(LOCAL_CONCEPT_FLOOR))
    targets = concept.filter((F.col("standard_concept") == "S") & (F.col("domain_id") == target_domain)).select(
        F.col("concept_id").alias("target_concept_id"))
    joined = (local.join(edges, local["source_concept_id"] == edges["concept_id_1"], "left")
              .join(targets, edges["concept_id_2"] == targets["target_concept_id"], "left"))
    return joined.select("source_concept_code", "source_concept_id", "target_concept_id")


def gender_lookup(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    return strict_lookup(concept, relationship, "Gender")


def condition_status_lookup(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    return lenient_lookup(concept, relationship, "Diagnostic type", "Condition Status")


def lab_test_lookup(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    return lenient_lookup(concept, relationship, "Measurement", "Measurement")


def lab_unit_lookup(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    return lenient_lookup(concept, relationship, "Unit", "Unit")


def visit_mode_lookup(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Admission ('Visit from') and discharge ('Visit to') mode lookups to standard Visit concepts, stacked."""
    parts = [lenient_lookup(concept, relationship, domain, "Visit").select(F.lit(domain).alias("source_domain"), "*")
             for domain in ("Visit from", "Visit to")]
    return parts[0].unionByName(parts[1])


def cim10_crosswalk(concept: DataFrame, relationship: DataFrame, detail: bool = False) -> DataFrame:
    """Local diagnosis codes through public CIM10 concepts (dots removed) and their 'Maps to' edges.

    One row per (local code, CIM10 concept, edge); a code with no CIM10 concept or a concept with no edge gives
    one row with nulls. The target is kept only when standard. With `detail`, the raw edge target is kept as
    `edge_target_id`, which tells a missing edge from a non-standard target.
    """
    local = concept.filter(is_local_concept() & (F.col("vocabulary_id") == "LV_CIM10")).select(
        F.col("concept_code").alias("source_concept_code"), F.col("concept_id").alias("source_concept_id"))
    public = concept.filter(F.col("vocabulary_id") == PUBLIC_CIM10).select(
        F.col("concept_id").alias("cim10_concept_id"), strip_dots("concept_code").alias("__key"))
    edges = _maps_to(relationship).select(F.col("concept_id_1").alias("__from"),
                                          F.col("concept_id_2").alias("edge_target_id"))
    standard = concept.filter(F.col("standard_concept") == "S").select(
        F.col("concept_id").alias("target_concept_id"), F.col("domain_id").alias("target_domain_id"))
    joined = (local.join(public, local["source_concept_code"] == public["__key"], "left")
              .join(edges, F.col("cim10_concept_id") == F.col("__from"), "left")
              .join(standard, F.col("edge_target_id") == F.col("target_concept_id"), "left"))
    cols = ["source_concept_code", "source_concept_id", "cim10_concept_id", "target_concept_id", "target_domain_id"]
    if detail:
        cols.append("edge_target_id")
    return joined.select(*cols)
