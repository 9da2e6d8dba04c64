"""Corpus jobs: each reads the tables of a folder and returns its full result."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import (
    language_id, main_text, mixing, near_duplicates, neighbour_graph, pieces, pseudonyms, quality_rules, sharding,
    toxicity,
)
from shelfmark.llm.tables import read_table
from shelfmark.session import run_dir

KEY_SETTING = "spark.shelfmark.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key from the session's settings, or a new one that links values within this run only."""
    configured = spark.conf.get(KEY_SETTING, None)
    return configured.encode() if configured else secrets.token_bytes(32)


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by format-preserving pseudonyms."""
    return pseudonyms.pseudonymise_documents(read_table(spark, data_dir, "documents"), pseudonym_key(spark))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    vocabulary = pieces.Vocabulary.load(pieces.default_model_path())
    return pieces.encode_documents(read_table(spark, data_dir, "documents"), vocabulary)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is the one kept."""
    return near_duplicates.find_groups(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality ledger of every document with the verdicts of the base and the current policy."""
    ledger = quality_rules.build_ledger(read_table(spark, data_dir, "documents"))
    return ledger.withColumns({"base_failed": ~quality_rules.passes("base"), "kept": quality_rules.passes("v1")})


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quality rule: the documents that fail it, and those that only this rule rejects."""
    return quality_rules.ablations(quality_rules.build_ledger(read_table(spark, data_dir, "documents")))


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's mixing weight, expected copies and copies in the sample."""
    return mixing.mixing_plan(read_table(spark, data_dir, "documents")).select(
        "_doc.doc_id", "_doc.source", "_doc.lang", "topic", "tokens", "weight", "expected_copies", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).withColumn("held_out", held_out)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_documents(docs, model).withColumn("held_out", held_out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_pages(read_table(spark, data_dir, "pages"), main_text.default_model())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbour_graph.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, read from the stored shards, and its shard if one more is appended."""
    stored = sharding.write_shards(read_table(spark, data_dir, "documents"), run_dir(spark, "shards"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return stored.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("key").alias("law"), "shard", "slot",
                         sharding.shard_of(F.col("doc_id"), sharding.SHARDS + 1).alias("grown_shard"))
