"""The concept hierarchy and the counts that follow it, on a small graph made up for the tests."""

from __future__ import annotations

from omoplift import jobs
from omoplift.plans import hierarchy
from tests.conftest import table_dir


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_ancestors_take_the_shortest_way_and_close_cycles(spark):
    concept = spark.createDataFrame([(i, f"c{i}") for i in range(1, 8)], "concept_id long, concept_name string")
    # 4 is a kind of 3 and 2, 3 of 2, 2 of 1; 5 and 6 are kinds of each other; 7 stands alone.
    edges = [(4, 3, "Is a"), (4, 2, "Is a"), (3, 2, "Is a"), (2, 1, "Is a"), (2, 1, "Is a"), (5, 6, "Is a"), (6, 5, "Is a"),
             (7, 1, "Maps to"), (None, 1, "Is a")]
    relationship = spark.createDataFrame(edges, "concept_id_1 long, concept_id_2 long, relationship_id string")
    found = hierarchy.concept_ancestors(concept, relationship)
    assert rows(found) == sorted([(i, i, 0) for i in range(1, 8)] + [
        (3, 4, 1), (2, 4, 1), (2, 3, 1), (1, 2, 1), (1, 3, 2), (1, 4, 2), (5, 6, 1), (6, 5, 1)])

    condition = spark.createDataFrame([(4, 1), (4, 1), (3, 1), (2, 2), (5, None), (0, 1), (None, 1), (99, 3)],
                                      "condition_concept_id long, person_id long")
    counts = hierarchy.condition_counts(condition, found, concept)
    assert rows(counts) == [(1, "c1", 4, 4, 2), (2, "c2", 3, 4, 2), (3, "c3", 2, 3, 1), (4, "c4", 1, 2, 1), (5, "c5", 2, 1, 0),
                            (6, "c6", 2, 1, 0), (99, None, 1, 1, 1)]
    assert hierarchy.condition_counts(condition.limit(0), found, concept).count() == 0
    assert hierarchy.concept_ancestors(concept.limit(0), relationship.limit(0)).count() == 0


def test_no_concept_has_lower_counts_than_one_below_it(spark):
    folder = table_dir("sf0.001")
    counts = {r["concept_id"]: r for r in jobs.condition_counts_with_descendants(spark, folder).collect()}
    edges = jobs.sources(spark, folder).vocab_concept_relationship.filter("relationship_id = 'Is a'").collect()
    below = [(counts[e["concept_id_2"]], counts[e["concept_id_1"]]) for e in edges if e["concept_id_1"] in counts]
    assert below
    assert all(up[n] >= down[n] for up, down in below for n in ("n_descendants", "n_conditions", "n_persons"))
