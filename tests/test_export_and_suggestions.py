"""The research export and suggested mappings against their promises and brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date, datetime
from math import log, sqrt

import pytest
from pyspark.sql import functions as F

from omoplift.plans import research, suggestions
from omoplift.schemas import EXPORT_SCHEMAS
from omoplift.session import scratch_path
from omoplift.sources.warehouse import Warehouse


def test_new_ids_are_a_permutation_known_only_with_the_secret(spark):
    ids = spark.range(3000).select("id", *[research.new_id(F.col("id"), secret, table).alias(name) for name, secret, table in [
        ("a", "one", "person"), ("again", "one", "person"), ("other", "two", "person"), ("visit", "one", "visit")]]).collect()
    assert all(r["a"] == r["again"] and 0 <= r["a"] < 1 << 62 for r in ids)
    assert len({r["a"] for r in ids} | {r["other"] for r in ids} | {r["visit"] for r in ids}) == 9000
    rising = sum(x["a"] < y["a"] for x, y in zip(ids, ids[1:]))
    assert 1350 < rising < 1650
    odd = spark.createDataFrame([(None,), ((1 << 62) - 1,)], "id long").select(research.new_id(F.col("id"), "one", "person")).collect()
    assert odd[0][0] is None and odd[1][0] is not None
    with pytest.raises(Exception, match="outside the range"):
        spark.createDataFrame([(-1,)], "id long").select(research.new_id(F.col("id"), "one", "person")).collect()


def test_export_keeps_lengths_and_gaps_and_hides_the_rest(spark):
    target = Warehouse(spark, scratch_path(spark, "loaded"))

    def fill(table, rows):
        fields = target.schema(table).names
        target.append(table, spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], target.schema(table)))

    unknown = date(1900, 1, 1)
    fill("person", [{"person_id": p, "gender_concept_id": 8507, "birth_datetime": b, "person_source_value": f"IDP{p}"}
                    for p, b in [(1, datetime(1980, 6, 1)), (2, datetime(1900, 1, 1)), (3, None)]])
    fill("visit_occurrence", [{"visit_occurrence_id": v, "person_id": p, "visit_start_date": a, "visit_end_date": b} for v, p, a, b in [
        (1, 1, date(2020, 1, 1), date(2020, 1, 9)), (2, 1, date(2020, 3, 1), None), (3, 2, unknown, date(2020, 1, 1)), (4, None, unknown, unknown)]])
    fill("measurement", [{"measurement_id": 1, "person_id": 1, "visit_occurrence_id": 2, "measurement_date": date(2020, 3, 2), "value_as_number": 5.0,
                          "value_source_value": "5,0 Mme X"}, {"measurement_id": 2, "visit_occurrence_id": 4}])
    store = Warehouse(spark, scratch_path(spark, "export"), schemas=EXPORT_SCHEMAS)
    visits = research.research_export(target, store, "one").collect()
    known = spark.createDataFrame([(i,) for i in range(1, 5)], "id long").select(
        "id", research.new_id(F.col("id"), "one", "person").alias("p"), research.new_id(F.col("id"), "one", "visit_occurrence").alias("v")).collect()
    subject, visit = ({r["id"]: r[c] for r in known} for c in "pv")
    found = {r["visit_id"]: r for r in visits}
    assert set(found) == {visit[1], visit[2], visit[3]} and [r["visit_id"] for r in visits if r["subject_id"] == subject[2]] == [visit[3]]
    first, second, third = (found[visit[i]] for i in (1, 2, 3))
    assert (first["end_date"] - first["start_date"]).days == 8 and (second["start_date"] - first["start_date"]).days == 60
    assert 1 <= (date(2020, 1, 1) - first["start_date"]).days <= 365 and second["end_date"] is None
    assert third["start_date"] is None and third["year_of_birth"] is None and first["year_of_birth"] in (1979, 1980)
    result, = store.table("measurements").collect()
    assert result["visit_id"] == visit[2] and (result["measurement_date"] - second["start_date"]).days == 1
    assert store.table("subjects").count() == 3 and store.table("conditions").count() == 0
    with pytest.raises(ValueError):
        research.research_export(target, store, "")


def test_suggestions_equal_the_comparison_of_all_names(spark):
    r = random.Random(4)
    words = ["maladie", "de", "du", "Fièvre", "aiguë", "rein", "cœur", "type", "2", "os", *[f"mot{i}" for i in range(40)]]
    name = lambda: " ".join(r.choices(words, weights=[40, 60, 30, 8, 8, 5, 5, 9, 9, 4, *[1] * 40], k=r.randrange(1, 7)))
    names = {"sources": [(i, name().upper()) for i in range(90)] + [(90, None), (91, "--"), (92, "inconnu"), (93, "inconnu, rein")],
             "candidates": [(i, name()) for i in range(1000, 1300)] + [(1300, None), (1301, "")]}
    bags = {k: {i: set(re.findall(r"[^\W_]+", (n or "").lower())) for i, n in v} for k, v in names.items()}
    having = Counter(w for bag in bags["candidates"].values() for w in bag)
    square = lambda shared: sum(log(1 + len(names["candidates"]) / max(1, having[w])) ** 2 for w in shared)
    want = {}
    for s, bag in bags["sources"].items():
        scored = sorted((-round(square(bag & other) / sqrt(square(bag) * square(other)), 6), t) for t, other in bags["candidates"].items() if bag & other)
        want |= {(s, rank): (t, -score) for rank, (score, t) in enumerate(scored[:3], 1)}
    tables = [spark.createDataFrame(names[k], "concept_id long, concept_name string") for k in ("sources", "candidates")]
    found = {(r[0], r[1]): (r[2], r[3]) for r in suggestions.suggest_mappings(*tables).collect()}
    assert len(want) > 200 and found == want
    assert suggestions.suggest_mappings(tables[0], tables[1].limit(0)).count() == 0


def test_only_an_edge_to_a_standard_concept_maps_a_code(spark):
    concept = spark.createDataFrame([(1, "a", "CIM10", None), (2, "b", "CIM10", None), (3, "c", "CIM10", None), (4, "d", "SNOMED", "S"), (5, "e", "SNOMED", None)],
                                    "concept_id long, concept_name string, vocabulary_id string, standard_concept string")
    edges = spark.createDataFrame([(1, 4, "Maps to"), (2, 5, "Maps to"), (3, 4, "Is a")], "concept_id_1 long, concept_id_2 long, relationship_id string")
    assert sorted(r["concept_id"] for r in suggestions.unmapped_codes(concept, edges).collect()) == [2, 3]
