"""Sequences of medical units that many hospital stays pass through."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unit_paths(rum: DataFrame) -> DataFrame:
    """The units of each stay in the order of entry, one entry for segments that follow each other in one unit.

    Segments without a stay or unit are left out. Segments entered on one day go by unit, those without a date come last.
    """
    steps = rum.dropna(subset=["sej", "um"]).select("sej", F.struct(F.col("rumdentree").isNull(), "rumdentree", "um").alias("step"))
    units = F.transform(F.array_sort(F.collect_set("step")), lambda step: step["um"])
    moved = lambda unit, i: (i == 0) | (unit != F.get(F.col("units"), i - 1))
    return steps.groupBy("sej").agg(units.alias("units")).select("sej", F.filter("units", moved).alias("units"))


def common_care_pathways(rum: DataFrame, least_per_thousand: int = 1, least_stays: int = 5) -> DataFrame:
    """Pathways of two or more units that enough stays follow, with or without other units in between.

    Enough is `least_per_thousand` of all stays with a path, and `least_stays`. Returns pathway, n_units, n_stays and share.
    Only pathways that grow from frequent ones are counted, so long stays don't list all the pathways they contain.
    """
    paths = unit_paths(rum).select(F.transform("units", lambda unit: F.array(unit)).alias("sequence")).checkpoint()
    n_paths, longest = paths.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    least = max(least_stays, -(-n_paths * least_per_thousand // 1000))
    if n_paths < least:
        return paths.sparkSession.createDataFrame([], "pathway string, n_units int, n_stays bigint, share double")
    # Half a stay below the bar, so that rounding a share never moves it.
    search = PrefixSpan(minSupport=(least - 0.5) / n_paths, maxPatternLength=longest)
    found = search.findFrequentSequentialPatterns(paths).select(F.flatten("sequence").alias("units"), "freq")
    stands_still = F.exists(F.sequence(F.lit(1), F.size("units") - 1), lambda i: F.get("units", i) == F.get("units", i - 1))
    return found.filter(F.size("units") > 1).filter(~stands_still).select(
        F.array_join("units", " > ").alias("pathway"), F.size("units").alias("n_units"), F.col("freq").alias("n_stays"),
        (F.col("freq") / n_paths).alias("share"))
