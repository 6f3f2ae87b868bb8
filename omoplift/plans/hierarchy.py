"""The concept hierarchy: which concepts are kinds of which others, and condition counts that follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omoplift.session import ensure_checkpoint_dir

# The relationship from a concept to a more general one.
IS_A = "Is a"


def concept_ancestors(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Every ancestor and descendant with the fewest 'Is a' edges between them; a concept is its own, at 0 edges.

    Each step goes one edge down from the pairs found last, so a pair is first met over its shortest way. Pairs met
    before are left out, which ends cycles: the concepts on one are each other's descendants.
    """
    ensure_checkpoint_dir(concept.sparkSession)
    edges = (relationship.filter(F.col("relationship_id") == IS_A)
             .select(F.col("concept_id_2").alias("parent"), F.col("concept_id_1").alias("child"))
             .dropna().distinct().checkpoint())
    concepts = concept.select("concept_id").union(edges.select("parent")).union(edges.select("child")).dropna().distinct()
    pair = ["ancestor_concept_id", "descendant_concept_id"]
    found = concepts.select(*[F.col("concept_id").alias(name) for name in pair],
                            F.lit(0).alias("min_levels_of_separation")).checkpoint()
    last, levels = found, 0
    while not last.isEmpty():
        levels += 1
        below = last.join(edges, F.col("descendant_concept_id") == F.col("parent")).select(
            "ancestor_concept_id", F.col("child").alias("descendant_concept_id")).distinct()
        last = below.join(found, pair, "left_anti").withColumn("min_levels_of_separation", F.lit(levels)).checkpoint()
        found = found.unionByName(last)
    return found


def condition_counts(condition: DataFrame, ancestors: DataFrame, concept: DataFrame) -> DataFrame:
    """Conditions and distinct persons per concept, together with all concepts below it.

    A condition counts once for each ancestor of its concept, however many ways lead there. Concepts without any
    condition are left out, and so is 0, which stands for no concept. Conditions are added up per concept and person
    before they meet the ancestors.
    """
    facts = condition.filter(F.col("condition_concept_id").isNotNull()).groupBy(
        F.col("condition_concept_id").alias("descendant_concept_id"), "person_id").agg(F.count(F.lit(1)).alias("conditions"))
    above = facts.join(ancestors, "descendant_concept_id", "left").select(
        F.coalesce("ancestor_concept_id", "descendant_concept_id").alias("concept_id"), "person_id", "conditions")
    counts = (above.filter(F.col("concept_id") != 0).groupBy("concept_id", "person_id").agg(F.sum("conditions").alias("conditions"))
              .groupBy("concept_id").agg(F.sum("conditions").alias("n_conditions"), F.count("person_id").alias("n_persons")))
    below = ancestors.groupBy(F.col("ancestor_concept_id").alias("concept_id")).agg(F.count(F.lit(1)).alias("n_descendants"))
    names = concept.groupBy("concept_id").agg(F.min("concept_name").alias("concept_name"))
    return counts.join(below, "concept_id", "left").join(names, "concept_id", "left").select(
        "concept_id", "concept_name", F.coalesce("n_descendants", F.lit(1)).cast("long").alias("n_descendants"),
        "n_conditions", "n_persons")
