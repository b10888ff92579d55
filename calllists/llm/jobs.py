"""Corpus jobs, each a function of ``(spark, base_dir)`` over whole tables.

``base_dir`` holds the tables as ``{base_dir}/{table}.parquet``: ``documents``
(doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calllists.llm import (
    archives,
    decontamination,
    divergence,
    language,
    licences,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    resampling,
    sharding,
    token_counts,
)
from calllists.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether it stands for the group."""
    return near_duplicates.near_duplicate_groups(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return language.predicted_languages(_table(spark, base_dir, "documents"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark item."""
    return decontamination.contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts, positions and a digest of them."""
    return personal_data.personal_data(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, interleaved so that small sources have more than their natural share."""
    return mixing.mixed(_table(spark, base_dir, "documents"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licences.document_licences(_table(spark, base_dir, "documents"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and the verdict of rules and classifier for every document."""
    return quality.document_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def unigram_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and tokens of every document, with the vocabulary that TOKENIZER_DIR holds."""
    vocabulary = token_counts.Vocabulary.from_file(token_counts.default_vocabulary_path())
    return token_counts.token_counts(_table(spark, base_dir, "documents"), vocabulary)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all pages to archives and tells what can be read back from each record."""
    pages = archives.read_archives(archives.write_archives(_table(spark, base_dir, "pages")))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and place of every document, for eight shards of nearly equal size."""
    law, unchanged = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    placed = sharding.sharded(_table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", unchanged)


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ, and in which terms."""
    return divergence.source_divergence(_table(spark, base_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark, with the weights of all."""
    return resampling.resampled(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
