"""Person identity checks: ids that merge into one mailing line, shared tax ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.functions.documents import digits_key


def identity_collisions(persons: DataFrame) -> DataFrame:
    """(document, name) pairs, exactly as stored, held by two or more person ids."""
    return (
        persons.where(F.col("document").isNotNull())
        .groupBy("document", "name")
        .agg(F.count(F.lit(1)).alias("persons"), F.array_sort(F.collect_list("person_id")).alias("person_ids"))
        .where(F.col("persons") >= 2)
    )


def document_conflicts(persons: DataFrame) -> DataFrame:
    """Digit keys held by two or more person ids, with how many distinct names they carry."""
    return (
        persons.withColumn("document_key", digits_key("document"))
        .where(F.col("document_key").isNotNull() & (F.col("document_key") != F.lit("")))
        .groupBy("document_key")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count_distinct("name").alias("names"),
            F.array_sort(F.collect_list("person_id")).alias("person_ids"),
        )
        .where(F.col("persons") >= 2)
    )
