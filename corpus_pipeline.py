"""Turns raw documents into a training mix, one stage at a time.

Every stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps,
with the columns they came with; the last adds their order in the mix. Each
result is written as Parquet and read again, so a lost executor costs no more
than part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calllists.llm import decontamination, language, mixing, near_duplicates, personal_data
from calllists.sources.tables import table_path
from calllists.workspace import stored

#: Documents that share at least this share of their shingles, in hundredths, are near copies.
NEAR_COPY_PERCENT = 80


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go."""
    return language.in_known_language(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return near_duplicates.without_near_duplicates(docs, NEAR_COPY_PERCENT)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def masked_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data in their text replaced by its kind."""
    masked = personal_data.without_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def training_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents in the order of the mix, with their slot and place in it."""
    return mixing.mixed(docs)


STAGES = [
    ("known_languages", known_languages),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark_passages", without_benchmark_passages),
    ("masked_personal_data", masked_personal_data),
    ("training_mix", training_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix of the table ``documents``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace("_", "-"))
    return docs
