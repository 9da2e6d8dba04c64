"""Corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, sf_dir) and returns the next stage's documents;
``run`` writes every stage's result to the cluster's shared folder and reads it
back, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm import mixing, near_duplicates, pieces, pseudonyms, quality_rules
from shelfmark.llm.queries import pseudonym_key
from shelfmark.llm.tables import Scratch, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.apply_policy(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise_documents(docs, pseudonym_key(spark)).select(*docs.columns)


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled, and some repeated, to the target weights of source, language and topic."""
    return mixing.sample_to_targets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return pieces.encode_documents(docs, pieces.Vocabulary.load(pieces.default_model_path()))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("mixing", sample_mixture),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.store(f"stage-{i}", stage(spark, docs, sf_dir))
        scratch.drop(f"stage-{i - 1}")
    return docs
