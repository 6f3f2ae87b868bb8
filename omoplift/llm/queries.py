"""Corpus jobs: each takes the session and a folder of Parquet tables and returns the result for the whole table."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omoplift.llm import (
    line_dedup,
    main_text,
    quality,
    secret_scan,
    shard_tree,
    source_mixing,
    subword_codec,
    text_scoring,
    vector_codes,
    vector_forest,
)
from omoplift.llm.example_pages import example_pages
from omoplift.llm.near_duplicates import near_duplicate_classes
from omoplift.llm.tables import read_table, text_or_empty


def subword_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and digest of the text decoded from them."""
    model = subword_codec.read_model()
    docs = subword_codec.encode(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    docs = subword_codec.decode(docs.drop("text"), model)
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that each source's share follows the square root of its size, in random order."""
    return source_mixing.mix_sources(read_table(spark, folder, "documents"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines counted and dropped per document when lines found in ten or more documents go."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: how many of each kind, and where."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ledger = secret_scan.scan(docs, secret_scan.empty_ledger(spark))
    found = secret_scan.findings_by_document(docs, ledger)
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("secrets", place), ",").alias("spans"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; nine in ten documents, by a checksum of their id, train the model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    training = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 != 0
    return text_scoring.score_texts(docs, training)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return vector_forest.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def fit_quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> quality.TextModel:
    """A text model that takes documents labelled as good and not toxic for good ones."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return quality.fit_text_model(docs, read_table(spark, folder, "labels"), good)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior quality of every document and whether it is accepted."""
    docs = read_table(spark, folder, "documents")
    scored = quality.classify(docs, fit_quality_model(spark, folder, docs))
    return scored.select("doc_id", "accepted", "quality", "text_chance", "site_share", "part_share")


@cache
def main_text_model() -> main_text.BlockField:
    """The extractor trained on the library's labelled example pages, once per process."""
    return main_text.train(example_pages())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text.extract_main_text(read_table(spark, folder, "pages"), main_text_model())
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to."""
    return near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))


def vector_codes_by_part(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every vector, what it loses, and what the codes of all vectors of its label lose."""
    coded, codebooks = vector_codes.compress(read_table(spark, folder, "embeddings"))
    return vector_codes.with_group_error(coded, "label", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, close together by source, language and length."""
    docs = read_table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    docs = docs.select("doc_id", F.crc32(text_or_empty()).alias("text_crc32"), size.alias("bytes"),
                       shard_tree.text_coordinate(F.col("source")).alias("source"),
                       shard_tree.text_coordinate(F.col("lang")).alias("lang"))
    dimensions = [F.col("source"), F.col("lang"), F.log2("bytes")]
    out = shard_tree.assign_shards(docs, F.col("bytes"), dimensions, [F.col("doc_id"), F.col("text_crc32")], shards=24,
                                   keep=["doc_id", "text_crc32"])
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
