"""Turn raw documents into a training corpus, stage by stage.

Junk goes first, then all but one of each group of near-duplicates, then
documents that hold benchmark items. Personal data is masked, and every document
that is left gets a sampling rate. Each stage works on what its predecessor
kept; between stages, documents lie in a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txclock.llm import decontamination, jaccard_join, personal_data, quality_classifier, queries, source_mixing
from txclock.llm.text import join_small
from txclock.session import scratch_path

KEPT_TARGETS = {"well_formed": 0.99, "toxic": 0.01}


def drop_junk(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    judged = quality_classifier.classify_quality(docs, queries.trusted_documents(spark, tables))
    return join_small(docs, judged.where("not keep").select("doc_id"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    grouped = jaccard_join.similar_documents(docs)
    return join_small(docs, grouped.where("doc_id != component_id").select("doc_id"), "left_anti")


def drop_leaked(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = decontamination.contained_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return join_small(docs, found.select("doc_id").distinct(), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return personal_data.mask_personal_data(docs, personal_data.find_personal_data(docs))


def set_sampling_rates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add each document's token count and sampling rate, in place of other columns of these names.

    Junk is gone by now, so only toxic text is held down. Domains are learned
    from all labelled documents.
    """
    mixed = source_mixing.mix_sources(docs, queries.labelled_texts(spark, tables), KEPT_TARGETS)
    return join_small(docs.drop("n_tokens", "rate"), mixed.select("doc_id", "n_tokens", "rate"), "left")


STAGES = [
    ("quality classifier", drop_junk),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("personal data", mask_personal_data),
    ("source mixing", set_sampling_rates),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the corpus with sampling rates."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
