"""Care pathways, matched controls and lab alerts against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from omoplift.plans import matching, pathways
from omoplift.schemas import ALERT_SCHEMAS, SOURCE_SCHEMAS
from omoplift.session import scratch_path
from omoplift.sources.warehouse import Warehouse
from omoplift.streaming.lab_alerts import current_alerts, stream_lab_alerts
from omoplift.streaming.measurements import read_lab_results_stream


def test_pathways_equal_all_subsequences_counted(spark):
    r = random.Random(5)
    segments = [(f"S{r.randrange(120)}" if r.random() < 0.97 else None, r.choice([None, *map(date.fromordinal, range(737000, 737006))]),
                 r.choice(["U1", "U1", "U2", "U3", "U4", "é", None])) for _ in range(500)]
    stays = {}
    for sej, day, um in segments:
        if sej and um:
            stays.setdefault(sej, set()).add((day is None, day or date.min, um))
    counts = {}
    for steps in stays.values():
        units = [um for *_, um in sorted(steps)]
        path = [um for i, um in enumerate(units) if i == 0 or um != units[i - 1]]
        follows = {found for n in range(2, len(path) + 1) for found in combinations(path, n)}
        for found in follows:
            if all(a != b for a, b in zip(found, found[1:])):
                counts[found] = counts.get(found, 0) + 1
    want = {" > ".join(p): (len(p), n, n / len(stays)) for p, n in counts.items() if n >= 5}
    rum = spark.createDataFrame([("P", s, d, d, 1, u, "8", "8", "HC") for s, d, u in segments * 2], SOURCE_SCHEMAS["rum"])
    assert {r[0]: tuple(r[1:]) for r in pathways.common_care_pathways(rum).collect()} == want
    assert max(n for n, *_ in want.values()) > 2
    assert pathways.common_care_pathways(rum.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [1.0, 0.05, 0.0])
def test_no_treated_person_stays_alone_while_a_control_fits(spark, spread):
    r = np.random.default_rng(7)
    scores = {"treated": 0.3 + spread * r.random(150) / 2, "control": 0.3 + spread * r.random(130) / 2}
    people = {k: spark.createDataFrame([(i, float(s)) for i, s in enumerate(v)], "person_id long, score double") for k, v in scores.items()}
    pairs = matching.match_scores(people["treated"], people["control"]).collect()
    taken = {p["treated_person_id"] for p in pairs}, {p["control_person_id"] for p in pairs}
    assert len(pairs) == len(taken[0]) == len(taken[1]) > 50
    for p in pairs:
        assert p["treated_score"] == scores["treated"][p["treated_person_id"]] and p["control_score"] == scores["control"][p["control_person_id"]]
        assert abs(p["treated_score"] - p["control_score"]) <= 0.01
    alone = [[s for i, s in enumerate(scores[k]) if i not in taken[j]] for j, k in enumerate(scores)]
    assert all(abs(a - b) > 0.01 for a in alone[0] for b in alone[1])


def test_chances_minimise_the_penalised_loss(spark):
    r = np.random.default_rng(2)
    n = 400
    measures = np.column_stack([r.integers(0, 30000, n), r.integers(2018, 2024, n), r.integers(0, 20, n), r.integers(0, 9, n)]).astype(float)
    gender = r.choice([8507, 8532, 0], n)
    treated = (r.random(n) < 1 / (1 + np.exp(1 - measures[:, 3] / 4))).astype(float)
    x = np.column_stack([measures, *[(gender == g).astype(float) for g in (0, 8507, 8532)]])
    x = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0, ddof=1), np.ones(n)])
    weights, penalty = np.zeros(x.shape[1]), np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - treated) + penalty @ weights)
    rows = [(i, *map(int, measures[i]), str(gender[i]), float(treated[i])) for i in range(n)]
    profiles = spark.createDataFrame(rows, "person_id long, age int, start_year int, length int, n_conditions int, gender string, treated double")
    found = {r["person_id"]: r["score"] for r in matching.treatment_chances(profiles).collect()}
    assert [found[i] for i in range(n)] == pytest.approx(list(1 / (1 + np.exp(-x @ weights))), abs=1e-6)


def test_profiles_take_the_first_visit(spark):
    born = datetime(2000, 1, 1)
    person = spark.createDataFrame([(1, born, 8507), (2, born, 8507), (3, None, 8507), (4, born, None), (5, born, 8532)],
                                   "person_id long, birth_datetime timestamp_ntz, gender_concept_id long")
    a, b = date(2020, 1, 1), date(2020, 1, 5)
    visit = spark.createDataFrame([(10, 1, b, b), (12, 1, a, b), (11, 1, a, a), (20, 2, None, a), (21, 2, b, b), (30, 3, a, a), (40, 4, a, a),
                                   (50, 5, a, None), (60, None, a, a)], "visit_occurrence_id long, person_id long, visit_start_date date, visit_end_date date")
    facts = lambda ids: spark.createDataFrame([(i,) for i in ids], "visit_occurrence_id long")
    condition, procedure = facts([11, 11, 12, None]), facts([21, 21, 10, None])
    found = sorted(tuple(r) for r in matching.first_visit_profiles(person, visit, condition, procedure).collect())
    assert found == [(1, 7305, 2020, 0, 2, "8507", 0.0), (2, 7309, 2020, 0, 0, "8507", 1.0)]
    assert matching.matched_controls(person, visit.limit(0), condition, procedure).count() == 0


def test_alerts_stay_right_when_results_arrive_late_and_the_stream_restarts(spark):
    r = random.Random(11)
    start, week = datetime(2021, 3, 25), timedelta(7)
    orders = [(i, r.choice(["A", "B ", None]), "S") for i in range(12)]
    results = [(r.randrange(13), r.choice([1, 1, None]), r.choice([1, 2]), start + r.choice([timedelta(hours=12 * r.randrange(80)), week, 2 * week]),
                r.choice([0.0, -1.0, None, float("nan"), float("inf"), *[1.0 + i / 4 for i in range(8)]]), "") for _ in range(600)]
    results += [(0, 1, 1, None, 2.0, ""), *results[:20]]
    orders[0] = (0, " A", "S")
    patient = {i: p.strip() for i, p, _ in orders if p}
    values = {(patient[o], t, u, at, v) for o, t, u, at, v, _ in results
              if o in patient and t and at and v is not None and 0 < v < float("inf")}
    want = set()
    for row in values:
        past = [v for *key, at, v in values if key == list(row[:3]) and row[3] - week <= at < row[3]]
        if past and row[4] >= 1.5 * min(past):
            want.add((*row, "rising", min(past)))
        if past and 1.5 * row[4] <= max(past):
            want.add((*row, "falling", max(past)))
    folder, checkpoint = scratch_path(spark, "lab-files"), scratch_path(spark, "alerts-stream")
    store = Warehouse(spark, scratch_path(spark, "alerts"), schemas=ALERT_SCHEMAS)
    demands = spark.createDataFrame([(i, p, s) for i, p, s in orders * 2], SOURCE_SCHEMAS["lab_demands"])
    ordered = sorted(results, key=lambda row: row[3] or start, reverse=True)
    for part in (ordered[:250], ordered[250:450], ordered[450:]):  # the newest results first, the stream stopped in between
        spark.createDataFrame(part, SOURCE_SCHEMAS["lab_results"]).coalesce(1).write.mode("append").parquet(folder)
        stream_lab_alerts(read_lab_results_stream(spark, folder), demands, store, checkpoint).awaitTermination()
    changes = store.table("lab_alert_changes")
    found = [tuple(row) for row in current_alerts(changes).collect()]
    assert len(want) > 20 and len(found) == len(set(found)) and set(found) == want
    assert changes.filter("change = -1").count() > 0
