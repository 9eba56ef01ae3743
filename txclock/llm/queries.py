"""One job per operator over a folder of Parquet tables.

Each function takes a session and the folder, applies its operator to the whole
table with the parameters of production and returns one row per document, page,
vector or pair. Texts and files stay with the operators; jobs return digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txclock.llm import (decontamination, jaccard_join, personal_data, quality_classifier, repeated_passages, secret_scan,
                         sequence_packing, source_mixing, subword_scoring, vector_neighbours, web_archive)
from txclock.llm.text import join_small

DOMAIN_TARGETS = {"well_formed": 0.96, "junk": 0.03, "toxic": 0.01}


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the basic kinds, a hash of their spans, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(secret_scan.spans_text(basic), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("spans")).alias("spans"))


def trusted_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents labelled as good and harmless."""
    return _table(spark, tables, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def labelled_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled documents (text, domain); the domain is junk, toxic or well_formed."""
    domain = F.when(F.col("quality") == 0, "junk").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "well_formed")
    labels = _table(spark, tables, "labels").select("doc_id", domain.alias("domain")).where("domain is not null").distinct()
    return join_small(_table(spark, tables, "documents").select("doc_id", "text"), labels, "inner").select("text", "domain")


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens, so that they can be masked."""
    return _span_digest(secret_scan.scan_secrets(_table(spark, tables, "documents")), ("assign", "access", "hex"))


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents read like trusted text of their language."""
    return quality_classifier.classify_quality(_table(spark, tables, "documents"), trusted_documents(spark, tables))


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document without passages that an earlier one has."""
    cut = repeated_passages.without_repeated_passages(_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings that are near-duplicates, and which one to keep."""
    return vector_neighbours.near_duplicate_vectors(_table(spark, tables, "embeddings"))


def text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How probable each text is under a model of six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return subword_scoring.score_documents(_table(spark, tables, "documents"), held_out)


def personal_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where documents hold personal data, so that it can be masked."""
    return _span_digest(personal_data.find_personal_data(_table(spark, tables, "documents")), personal_data.KINDS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages, archived and read back, as proof that the archive is complete."""
    return web_archive.archive_pages(_table(spark, tables, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with at least 75 % of their five-word shingles in common."""
    return jaccard_join.similar_documents(_table(spark, tables, "documents"))


def sampling_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often to sample each document so that well-formed text makes up the target share."""
    return source_mixing.mix_sources(_table(spark, tables, "documents"), labelled_texts(spark, tables), DOMAIN_TARGETS)


def leaked_items(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents contain, so that evaluations stay honest."""
    return decontamination.contained_items(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 1024 tokens."""
    return sequence_packing.pack_documents(_table(spark, tables, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
