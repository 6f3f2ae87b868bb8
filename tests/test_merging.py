"""Persons under two ids merged in a loaded target. All persons and visits are made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from random import Random

from omoplift import jobs
from omoplift.plans import merging
from omoplift.schemas import TARGET_SCHEMAS

MALE, FEMALE = (8507, "GENDER:M", 5), (8532, "GENDER:F", 3)
UNKNOWN = (0, None, None)


def frame(spark, table: str, rows: list[dict]):
    names = TARGET_SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], TARGET_SCHEMAS[table])


def person(person_id: int, idpat: str | None, gender: tuple, born: dt.date | None) -> dict:
    row = {"person_id": person_id, "person_source_value": idpat}
    row |= dict(zip(("gender_concept_id", "gender_source_value", "gender_source_concept_id"), gender, strict=True))
    if born:
        row |= {"year_of_birth": born.year, "month_of_birth": born.month, "day_of_birth": born.day,
                "birth_datetime": dt.datetime(born.year, born.month, born.day)}
    return row


def pairs_of(spark, pairs: list[tuple]):
    return spark.createDataFrame(pairs, "idpat_1 string, idpat_2 string")


def test_groups_are_ids_all_linked_with_each_other(spark):
    random = Random(5)
    ids = [f"P{i:02}" for i in range(60)]
    pairs = [tuple(sorted(random.sample(ids, 2))) for _ in range(22)]
    pairs += [*combinations(["A", "B", "C", "D"], 2), *combinations(["E", "F", "G"], 2), ("G", "H"), ("A", "B")]
    groups = {i: {i} for pair in pairs for i in pair}
    for a, b in pairs:
        joined = groups[a] | groups[b]
        for i in joined:
            groups[i] = joined
    links = set(pairs)
    want = {i: min(group) if all(p in links for p in combinations(sorted(group), 2)) else None for i, group in groups.items()}
    assert {want["A"], want["E"]} == {"A", None}
    assert {r["idpat"]: r["patient"] for r in merging.patient_groups(pairs_of(spark, pairs)).collect()} == want


def test_visits_and_facts_move_to_the_kept_person(spark):
    target = jobs.new_target(spark)
    target.overwrite("person", frame(spark, "person", [
        person(1, "A", MALE, None), person(2, "B", FEMALE, dt.date(1950, 3, 2)), person(3, "C", MALE, dt.date(1960, 1, 1)),
        person(4, "D", MALE, dt.date(1960, 1, 1)), person(5, "E", MALE, dt.date(1960, 1, 1)), person(6, "F", UNKNOWN, None),
        person(7, "G", UNKNOWN, dt.date(1900, 1, 1)), person(8, "H", UNKNOWN, dt.date(1970, 5, 6)), person(9, "I", FEMALE, None),
        person(10, None, MALE, None)]))
    # Visit, person, day of January and previous visit.
    visits = [(11, 1, 5, None), (12, 2, 1, None), (13, 1, 20, 11), (14, 2, None, 12), (15, 3, 3, None), (16, None, 3, None),
              (17, 6, 3, 99)]
    target.overwrite("visit_occurrence", frame(spark, "visit_occurrence", [
        {"visit_occurrence_id": v, "person_id": p, "visit_start_date": day and dt.date(2020, 1, day),
         "preceding_visit_occurrence_id": previous} for v, p, day, previous in visits]))
    for table in merging.FACTS:
        target.overwrite(table, frame(spark, table, [{f"{table}_id": i, "person_id": p} for i, p in enumerate([2, 2, 9, 4, None])]))
    # C, D and E are not all linked with each other; X and Y are no persons.
    pairs = pairs_of(spark, [("A", "B"), ("A", "B"), ("C", "D"), ("D", "E"), ("F", "X"), ("X", "Y"), ("F", "Y"),
                             *combinations(["G", "H", "I", "Z"], 2)])
    decisions = {tuple(r) for r in merging.merge_patients(target, pairs).collect()}
    review = {("C", 3, None, "review", 1), ("D", 4, None, "review", 0), ("E", 5, None, "review", 0)}
    assert decisions == review | {("A", 1, 1, "kept", 2), ("B", 2, 1, "merged", 2), ("G", 7, 7, "kept", 0),
                                  ("H", 8, 7, "merged", 0), ("I", 9, 7, "merged", 0)}
    persons = {r["person_id"]: r for r in target.table("person").collect()}
    assert sorted(persons) == [1, 3, 4, 5, 6, 7, 10]
    values = lambda i: tuple(persons[i][c] for c in ("person_source_value", "gender_concept_id", "gender_source_value",
                                                     "year_of_birth", "birth_datetime"))
    assert values(1) == ("A", 8507, "GENDER:M", 1950, dt.datetime(1950, 3, 2))
    assert values(7) == ("G", 8532, "GENDER:F", 1970, dt.datetime(1970, 5, 6))
    assert values(6) == ("F", 0, None, None, None)
    got = target.table("visit_occurrence").select("visit_occurrence_id", "person_id", "preceding_visit_occurrence_id")
    assert {tuple(r) for r in got.collect()} == {(12, 1, None), (11, 1, 12), (13, 1, 11), (14, 1, 13), (15, 3, None),
                                                 (16, None, None), (17, 6, 99)}
    for table in merging.FACTS:
        assert {tuple(r) for r in target.table(table).select(f"{table}_id", "person_id").collect()} == {
            (0, 1), (1, 1), (2, 7), (3, 4), (4, None)}
    # Nothing is left to merge, so nothing is written again.
    parts = {table: target.parts(table) for table in ("person", "visit_occurrence", *merging.FACTS)}
    assert {tuple(r) for r in merging.merge_patients(target, pairs).collect()} == review
    assert parts == {table: target.parts(table) for table in parts}
