"""From raw documents to token ids: the stages of a training corpus, each over all that the one before it kept.

Each stage takes the session, the documents so far and the folder of source tables, and returns a DataFrame. All but
the last return the columns of the documents. `run` writes what each stage returns as a Parquet table in the shared
checkpoint folder, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omoplift.llm import line_dedup, near_duplicates, quality, source_mixing, subword_codec
from omoplift.llm.queries import fit_quality_model
from omoplift.llm.tables import read_table
from omoplift.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality.classify(docs, fit_quality_model(spark, folder, docs))
    return scored.filter("accepted").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; `n_chars` follows the text."""
    kept = line_dedup.drop_repeated_lines(docs, min_documents=10)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more and large ones less, in random order."""
    return source_mixing.mix_sources(docs).select(docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = subword_codec.encode(docs, subword_codec.read_model(), decoded_col="decoded")
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_class),
    ("source mixing", mix_to_target_weights),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents in `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        out = f"{scratch_path(spark, 'corpus')}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
