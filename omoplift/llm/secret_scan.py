"""Secret scans over every version of every text, with a ledger of what has been scanned.

Texts are addressed by their SHA-256, so a blob that many paths or versions share is scanned once. The ledger lists
the (blob, rule, rule version) triples done so far and the findings. A scan takes only the triples that are missing,
so new blobs meet all rules and a changed rule meets all blobs, and the findings are joined back to every path.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omoplift.llm.tables import prepare, text_or_empty


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of `pattern` count when group `group` has `min_length` characters or more."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    version: int = 1


# Kinds of secrets, in the order in which findings at the same place are listed.
RULES = (
    Rule("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, 1),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)

_SPAN = "struct<kind:string,start:int,end:int>"


@dataclass
class Ledger:
    """`scanned` (blob, kind, version) and `findings` (blob, kind, version, spans)."""

    scanned: DataFrame
    findings: DataFrame


def blob_id(text_col: str = "text") -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(text_or_empty(text_col), 256)


def _spans(text: Column, rule: Rule) -> Column:
    """Places of the rule's findings, in characters from 0, `end` exclusive.

    The text between matches and the matches themselves alternate, so a running sum of their lengths gives places.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    groups = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    parts = F.zip_with(F.split(text, rule.pattern, -1), F.arrays_zip(matches.alias("whole"), groups.alias("group")),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match["whole"]).alias("size"),
                                                   F.length(match["group"]).alias("counted")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + part["gap"]
        end = begin + F.coalesce(part["size"], F.lit(0))
        span = F.array(F.struct(F.lit(rule.kind).alias("kind"), begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["counted"] >= rule.min_length, F.concat(done["found"], span))
                        .otherwise(done["found"]).alias("found"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(parts, start, step, lambda done: done["found"]))


def empty_ledger(spark: SparkSession) -> Ledger:
    return Ledger(spark.createDataFrame([], "blob string, kind string, version int"),
                  spark.createDataFrame([], f"blob string, kind string, version int, spans array<{_SPAN}>"))


def read_ledger(spark: SparkSession, folder: str) -> Ledger:
    """The ledger written to `folder`."""
    return Ledger(spark.read.parquet(f"{folder}/scanned"), spark.read.parquet(f"{folder}/findings"))


def write_ledger(ledger: Ledger, folder: str) -> None:
    """Write the ledger to a new folder; one that exists already is an error."""
    ledger.scanned.write.parquet(f"{folder}/scanned")
    ledger.findings.write.parquet(f"{folder}/findings")


def scan(texts: DataFrame, ledger: Ledger, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> Ledger:
    """The ledger after every blob of `texts` has met every rule; pairs it already lists are not scanned again.

    Texts are cut down to one per blob before they are shuffled, so a text with any number of copies moves and is
    scanned once.
    """
    prepare(texts.sparkSession)
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    blobs = texts.select(blob_id(text_col).alias("blob"), text_or_empty(text_col).alias("text")).dropDuplicates(["blob"])
    known = ledger.scanned.join(F.broadcast(texts.sparkSession.createDataFrame(
        [(r.kind, r.version) for r in rules], "kind string, version int")), ["kind", "version"], "left_semi")
    known = known.groupBy("blob").agg(F.collect_set("kind").alias("known"))
    new = lambda kind: F.col("known").isNull() | ~F.array_contains("known", kind)
    each = [F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                     F.when(new(r.kind), _spans(F.col("text"), r)).alias("spans"), new(r.kind).alias("new"))
            for r in rules]
    results = (blobs.join(known, "blob", "left").select("blob", F.explode(F.array(*each)).alias("r"))
               .select("blob", "r.*").filter("new").drop("new").checkpoint())
    found = results.filter(F.size("spans") > 0)
    return Ledger(ledger.scanned.unionByName(results.select("blob", "kind", "version")),
                  ledger.findings.unionByName(found))


def findings_by_document(docs: DataFrame, ledger: Ledger, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                         out_col: str = "secrets") -> DataFrame:
    """Documents with `out_col`: the findings of the current rules in their text, by start, then in the rules' order.

    Each finding has kind, start and end. Without findings the array is empty. All documents stay, equal ones too.
    """
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    current = F.lit(False)
    for rule in rules:
        current = current | ((F.col("kind") == rule.kind) & (F.col("version") == rule.version))
    ordered = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), rank[x["kind"]].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind")))),
        lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    by_blob = ledger.findings.filter(current).groupBy("blob").agg(
        ordered(F.flatten(F.collect_list("spans"))).alias("__found")).withColumnRenamed("blob", "__blob")
    joined = docs.drop(out_col).withColumn("__id", blob_id(text_col)).join(by_blob, F.col("__id") == F.col("__blob"), "left")
    return joined.withColumn(out_col, F.coalesce("__found", F.array().cast(f"array<{_SPAN}>"))).drop("__id", "__blob", "__found")
