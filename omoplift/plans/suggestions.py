"""Standard concepts suggested for diagnosis codes that have none, by likeness of their names, for the mapping team to review."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omoplift.operators import bounded_broadcast
from omoplift.schemas import MAPS_TO

DIGITS = 6  # of a similarity


def unmapped_codes(concept: DataFrame, relationship: DataFrame, vocabulary: str = "CIM10") -> DataFrame:
    """Concepts of the vocabulary without an edge to a standard concept: concept_id, concept_name."""
    standard = concept.filter("standard_concept = 'S'").select(F.col("concept_id").alias("concept_id_2"))
    mapped = relationship.filter(F.col("relationship_id") == MAPS_TO).join(standard, "concept_id_2", "left_semi")
    return (concept.filter(F.col("vocabulary_id") == vocabulary)
            .join(mapped.select(F.col("concept_id_1").alias("concept_id")), "concept_id", "left_anti").select("concept_id", "concept_name"))


def _words(names: DataFrame) -> DataFrame:
    found = F.regexp_extract_all(F.lower("concept_name"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return names.select("concept_id", F.explode(F.array_distinct(found)).alias("word"))


def _profiles(words: DataFrame, id_col: str) -> DataFrame:
    """Per name its words with their squared weights, the rarest first, and the length of the name's vector."""
    bag = F.sort_array(F.collect_list(F.struct("square", "word")), asc=False)
    return words.groupBy(F.col("concept_id").alias(id_col)).agg(
        bag.alias(f"{id_col}_words"), F.sqrt(F.sum("square")).alias(f"{id_col}_length"))


def suggest_mappings(sources: DataFrame, candidates: DataFrame, most: int = 3) -> DataFrame:
    """Up to `most` candidates with the most similar names for each source: source_concept_id, rank, target_concept_id, similarity.

    Both tables have concept_id and concept_name. Similarity is the cosine between names whose words weigh the more the fewer
    candidates have them. Candidates are first looked up by each source's rarest word. What they reach is a bar, and a
    candidate that shares only the commonest words can't pass it. So only the words needed to pass the bar are looked up
    next, and common words are seldom among them. The result is the same as from comparing all names.
    """
    total = candidates.count()
    words = _words(candidates)
    weights = words.groupBy("word").agg((F.log(1 + total / F.count(F.lit(1))) ** 2).alias("square")).checkpoint()
    unseen = log(1 + total) ** 2
    weigh = lambda found: found.join(bounded_broadcast(weights), "word", "left").fillna(unseen, "square")
    source, target = _profiles(weigh(_words(sources)), "source").checkpoint(), _profiles(weigh(words), "target").checkpoint()
    known = weights.select("word")
    # Words that no candidate has find nothing, but count for the length of the name.
    ordered = (source.select("source", "source_length", F.posexplode("source_words").alias("place", "entry"))
               .select("source", "source_length", "place", "entry.*").join(bounded_broadcast(known), "word", "left_semi"))
    by_rarity = Window.partitionBy("source").orderBy("place")
    rest = F.sum("square").over(by_rarity.rowsBetween(0, Window.unboundedFollowing))
    lookups = ordered.select("source", "word", F.row_number().over(by_rarity).alias("turn"),
                             (F.sqrt(rest) / F.col("source_length")).alias("reach")).checkpoint()
    index = target.select("target", F.explode("target_words.word").alias("word"))

    def compared(looked_up: DataFrame) -> DataFrame:
        pairs = looked_up.select("source", "word").join(index, "word").select("source", "target").distinct()
        shared = F.aggregate(F.array_intersect("source_words", "target_words"), F.lit(0.0), lambda total, w: total + w["square"])
        return pairs.join(source, "source").join(target, "target").select(
            "source", "target", F.round(shared / (F.col("source_length") * F.col("target_length")), DIGITS).alias("similarity"))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("source").orderBy(F.desc("similarity"), "target")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)

    first = best(compared(lookups.filter("turn = 1"))).drop("rank").checkpoint()
    bar = first.groupBy("source").agg(F.when(F.count(F.lit(1)) == most, F.min("similarity")).alias("bar"))
    # Rounding may lift a similarity to the bar, so a little less than the bar still counts.
    passes = F.col("reach") >= F.coalesce("bar", F.lit(0.0)) - 10.0 ** -DIGITS
    needed = lookups.filter("turn > 1").join(bar, "source", "left").filter(passes)
    return best(first.unionByName(compared(needed)).distinct()).select(
        F.col("source").alias("source_concept_id"), "rank", F.col("target").alias("target_concept_id"), "similarity")
