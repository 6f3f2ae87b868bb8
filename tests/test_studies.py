"""Studies over the loaded tables against rows written by hand or brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from math import prod

import pytest

from omoplift.plans import identities, studies
from omoplift.schemas import SOURCE_SCHEMAS


def day(number: int | None) -> date | None:
    return None if number is None else date(2020, 1, 1) + timedelta(number)


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def conditions(spark, found):
    return spark.createDataFrame([(p, c, day(d)) for p, c, d in found], "person_id long, condition_concept_id long, condition_start_date date")


def test_only_new_conditions_within_thirty_days_follow_a_procedure(spark):
    procedure = spark.createDataFrame([(p, c, day(d)) for p, c, d in [
        (1, 5, 10), (1, 5, 10), (1, 5, 39), (2, 5, 10), (3, 5, 0), (3, 6, 100), (None, 5, 1), (1, None, 1), (1, 5, None)]],
        "person_id long, procedure_concept_id long, procedure_date date")
    condition = conditions(spark, [(1, 7, 40), (1, 7, 41), (1, 8, 10), (1, 8, 12), (1, 0, 12), (2, 7, 41), (2, 9, 11), (2, 9, None),
                                   (3, 7, 30), (3, 9, 131), (None, 7, 12)])
    # Condition 7 comes 30 days after the first and 1 day after the second intervention of person 1; 31 days for person 2.
    assert rows(studies.complications_after_procedures(procedure, condition)) == [(5, 7, 4, 3, 2, 0.75), (5, 9, 4, 1, 1, 0.25)]
    assert studies.complications_after_procedures(procedure.limit(0), condition).count() == 0


def test_bed_occupancy_counts_nights_like_a_calendar(spark):
    r = random.Random(1)
    segments = [(r.choice(["U1", "U1", "U2", None]), f"S{r.randrange(40)}" if r.random() < 0.95 else None,
                 day(start := r.randrange(80)), day(start + r.randrange(-3, 40)) if r.random() < 0.95 else None) for _ in range(300)]
    beds = defaultdict(set)
    for um, sej, start, end in segments:
        if um and sej and end:
            for night in range((max(start, end) - min(start, end)).days):
                beds[um, min(start, end) + timedelta(night)].add(sej)
    months = defaultdict(dict)
    for (um, night), stays in beds.items():
        months[um, night.replace(day=1)][night] = len(stays)
    want = []
    for (um, month), nights in months.items():
        length, peak = ((month + timedelta(32)).replace(day=1) - month).days, max(nights.values())
        want.append((um, month, sum(nights.values()), sum(nights.values()) / length, peak, min(n for n in nights if nights[n] == peak)))
    table = spark.createDataFrame([("P", s, a, b, 1, u, "8", "8", "HC") for u, s, a, b in segments * 2], SOURCE_SCHEMAS["rum"])
    assert rows(studies.bed_occupancy(table)) == sorted(want)
    assert studies.bed_occupancy(table.limit(0)).count() == 0


def test_survival_counts_those_lost_to_follow_up_as_at_risk_until_then(spark):
    condition = conditions(spark, [(1, 7, 0), (1, 7, 5), (2, 7, 0), (3, 7, 0), (4, 7, 0), (5, 7, 50), (6, 7, 0), (None, 7, 0), (1, 0, 0), (4, 8, 10)])
    visit = spark.createDataFrame([(p, day(d), mode) for p, d, mode in [
        (1, 10, "9"), (1, 30, "9"), (2, 5, "8"), (3, 20, "9"), (3, 2, None), (4, 10, "9"), (5, 40, "9"), (6, 30, " 9"), (6, None, "9"), (None, 1, "9")]],
        "person_id long, visit_end_date date, discharged_to_source_value string")
    # Person 2 leaves after 5 days, person 5 has no day after the diagnosis, person 6 is last seen alive after 30.
    assert rows(studies.survival_after_diagnosis(condition, visit)) == [
        (7, 10, 4, 2, 0.5), (7, 20, 2, 1, 0.25), (8, 0, 1, 1, 0.0)]


def test_reference_ranges_by_age_reached_on_the_day(spark):
    person = spark.createDataFrame([(1, 8507, date(1980, 3, 1)), (2, 8532, None)], "person_id long, gender_concept_id long, birth_datetime date")
    result = lambda who, on, value: (who, on, value, "Glucose", "g/L")
    young = [result(1, date(2010, 2, 28), float(i)) for i in range(200)]
    older = [result(1, date(2010, 3, 1), 1000.0 + i) for i in range(120)]
    odd = [result(1, date(1979, 1, 1), 1.0), result(2, date(2010, 1, 1), 1.0), result(1, date(2010, 1, 1), float("nan")), result(1, None, 1.0)]
    table = spark.createDataFrame(young + older + odd, "person_id long, measurement_date date, value_as_number double, "
                                                       "measurement_source_value string, unit_source_value string")
    assert rows(studies.lab_reference_ranges(table, person)) == [
        ("Glucose", "g/L", 8507, 20, 200, 4.0, 194.0), ("Glucose", "g/L", 8507, 30, 120, 1002.0, 1116.0)]


def plain(text: str | None) -> str | None:
    letters = [c for c in unicodedata.normalize("NFD", (text or "").strip()) if not unicodedata.combining(c)]
    return "".join(letters).lower() or None


def test_linked_identities_equal_the_model_over_all_pairs(spark):
    r = random.Random(3)
    name = lambda: "".join(r.choices("abdeklmnorstu", k=6)).capitalize()
    records = []
    for i in range(260):
        person = [r.choice(["Durand", "Élan"]) if r.random() < 0.1 else name(), r.choice(["Zoé", "Noël", "Ana", name()]), day(r.randrange(9000)),
                  r.choice([1, 2]), f"{r.randrange(40):05}"]
        records.append((f"P{i:04}", *person))
        if i % 6 == 0:
            again = [f" {person[0].upper()}", "Zoe" if person[1] == "Zoé" else person[1], *person[2:]]
            again[r.choice([0, 2, 4])] = None
            records.append((f"Q{i:04}", *again))
    known = [(row[0], plain(row[1]), plain(row[2]), row[3], row[4], row[5]) for row in records]
    patterns = {(a[0], b[0]): tuple(x is not None and x == y for x, y in zip(a[1:], b[1:])) for a, b in combinations(sorted(known), 2)}
    counts = Counter(patterns.values())
    total, p, same = counts.total(), 1 / len(known), [0.9] * 5
    other = [sum(n for agrees, n in counts.items() if agrees[i]) / total for i in range(5)]
    chance = lambda agrees, rates: prod(rate if a else 1 - rate for a, rate in zip(agrees, rates))
    for _ in range(3000):
        match = {a: (one := p * chance(a, same)) / (one + (1 - p) * chance(a, other)) for a in counts}
        matched = sum(n * match[a] for a, n in counts.items())
        p = matched / total
        same = [sum(n * match[a] for a, n in counts.items() if a[i]) / matched for i in range(5)]
        other = [sum(n * (1 - match[a]) for a, n in counts.items() if a[i]) / (total - matched) for i in range(5)]
    want = {pair: match[agrees] for pair, agrees in patterns.items() if match[agrees] >= 0.9}
    table = spark.createDataFrame(records, "idpat string, family_name string, first_name string, ddn date, sexe int, postcode string")
    found = {(r["idpat_1"], r["idpat_2"]): r["match_probability"] for r in identities.patients_under_two_ids(table).collect()}
    assert len(want) > 30 and found == pytest.approx(want)
    assert identities.patients_under_two_ids(table.limit(0)).count() == identities.patients_under_two_ids(table.limit(1)).count() == 0
