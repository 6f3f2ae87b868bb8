"""Generic operators against brute-force versions, on rows built here with a hot key, ties and nulls.

One group holds more than a third of all rows, many on one day and many with no date, so the checks cover the
case that must not land whole in one task.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from omoplift.operators import By, assign_ids, first_by, link_previous


def _rows(seed: int = 7, n: int = 600) -> list[tuple]:
    rnd = random.Random(seed)
    day0 = dt.date(2020, 1, 1)
    rows = []
    for i in range(1, n + 1):
        roll = rnd.random()
        if roll < 0.4:
            group = 1                                   # the hot group
        elif roll < 0.45:
            group = None
        else:
            group = rnd.randint(2, 40)
        kind = rnd.random()
        if kind < 0.2:
            day = None
        elif kind < 0.5:
            day = day0                                  # many rows on one day
        else:
            day = day0 + dt.timedelta(days=rnd.randint(0, 400))
        rows.append((i * 3, group, day, rnd.choice(["a", "b", None])))
    rnd.shuffle(rows)
    return rows


SCHEMA = "id bigint, grp bigint, day date, tag string"


def _nulls_last(value):
    return (value is None, value if value is not None else 0)


def test_link_previous_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r["id"]: r["prev"] for r in link_previous(df, "grp", "day", "id", "prev").collect()}
    want = {}
    groups: dict = {}
    for row in rows:
        if row[1] is None:
            want[row[0]] = None
        else:
            groups.setdefault(row[1], []).append(row)
    for members in groups.values():
        members.sort(key=lambda r: (_nulls_last(r[2]), r[0]))
        for before, row in zip([None] + members[:-1], members):
            want[row[0]] = None if before is None else before[0]
    assert got == want


def test_link_previous_keeps_every_row_and_column(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    out = link_previous(df, "grp", "day", "id", "prev")
    assert out.columns == ["id", "grp", "day", "tag", "prev"]
    assert sorted(tuple(r)[:4] for r in out.collect()) == sorted(rows)


def test_assign_ids_consecutive_in_order(spark):
    rows = _rows(seed=3) + _rows(seed=3)[:50]            # repeated rows tie on every column
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    order = [F.col("grp").asc_nulls_last(), F.col("day").asc_nulls_last(), F.col("tag").asc_nulls_last()]
    out = assign_ids(df.drop("id"), "new_id", order, base=1000).collect()
    ids = sorted(r["new_id"] for r in out)
    assert ids == list(range(1001, 1001 + len(rows)))
    by_id = sorted(out, key=lambda r: r["new_id"])
    keys = [(_nulls_last(r["grp"]), _nulls_last(r["day"]), _nulls_last(r["tag"])) for r in by_id]
    assert keys == sorted(keys)
    assert Counter((r["grp"], r["day"], r["tag"]) for r in out) == Counter((g, d, t) for _, g, d, t in rows)


def test_first_by_matches_brute_force(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    order = [By("day", ascending=False, nulls_last=True), By("id")]
    got = {r["grp"]: (r["first_id"], r["first_tag"])
           for r in first_by(df, ["grp"], order, ["id", "tag"], prefix="first_").collect()}
    want = {}
    for row in rows:
        best = want.get(row[1])
        key = ((row[2] is None), -(row[2].toordinal() if row[2] else 0), row[0])
        if best is None or key < best[0]:
            want[row[1]] = (key, row)
    assert got == {g: (r[0], r[3]) for g, (_, r) in want.items()}


def test_range_count_follows_rows_and_many_ranges_stay_exact(spark, monkeypatch):
    from omoplift import session

    rows = [(i * 37 % 101, i) for i in range(101)]
    # A checkpointed join, whose size the optimizer can only guess as the product of both sides.
    df = spark.createDataFrame(rows, "k int, v int")
    df = df.join(df.select("v"), "v").checkpoint()
    assert session.range_count(df) == session.shuffle_partitions(spark)
    monkeypatch.setattr(session, "RANGE_ROWS", 2)
    assert session.range_count(df) == 51
    numbered = assign_ids(df, "id", [F.col("k").asc(), F.col("v").asc()], 10).collect()
    assert [r["id"] for r in sorted(numbered, key=lambda r: (r["k"], r["v"]))] == list(range(11, 112))


def test_ids_and_links_stay_exact_over_more_ranges_than_rows(spark, monkeypatch):
    from omoplift import session

    rows = _rows(seed=13, n=120)
    df = spark.createDataFrame(rows, SCHEMA)
    few = {r["id"]: r["prev"] for r in link_previous(df, "grp", "day", "id", "prev").collect()}
    # Most ranges are empty, and a group spans many of them.
    monkeypatch.setattr(session, "RANGE_ROWS", 0.5)
    assert session.range_count(df) == 2 * len(rows)
    out = assign_ids(df.drop("id"), "new_id", [F.col("grp").asc_nulls_last()], base=0).collect()
    assert sorted(r["new_id"] for r in out) == list(range(1, len(rows) + 1))
    assert few == {r["id"]: r["prev"] for r in link_previous(df, "grp", "day", "id", "prev").collect()}
