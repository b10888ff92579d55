"""The manifest of mailing files: one row per file, with a unique file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calllists.functions.files import mailing_base_name

CAMPAIGN_JOB = "campanhas"
NEGOTIATOR_JOB = "negociadores"


def mailing_manifest(rows: DataFrame, job: str, run_date: str) -> DataFrame:
    """Group key, base and unique file name and row count of each file of one job.

    Groups whose sanitised names collide (``A/B`` and ``A:B``) keep the base
    name for the first in key order and get `` (2)``, `` (3)``... before the
    extension for the others, so no file overwrites another.
    """
    negotiator = job == NEGOTIATOR_JOB
    keys = ["negociador", "campanha"] if negotiator else ["campanha"]
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    neg = F.col("negociador") if negotiator else F.lit(None).cast("string")
    base = mailing_base_name(F.col("campanha"), run_date, F.col("negociador") if negotiator else None)
    renamed = {"campanha": "campaign", "negociador": "negotiator"}
    w = Window.partitionBy("base_name").orderBy(*[F.col(renamed[k]).asc() for k in keys])
    named = groups.select(
        F.lit(job).alias("job"),
        F.col("campanha").alias("campaign"),
        neg.alias("negotiator"),
        base.alias("base_name"),
        "rows",
    ).withColumn("_n", F.row_number().over(w))
    stem = F.regexp_replace(F.col("base_name"), r"\.csv$", "")
    unique = F.when(F.col("_n") == 1, F.col("base_name")).otherwise(
        F.concat(stem, F.lit(" ("), F.col("_n").cast("string"), F.lit(").csv"))
    )
    return named.select("job", "campaign", "negotiator", "base_name", unique.alias("file_name"), "rows")


def manifests(campaign_rows: DataFrame, negotiator_rows: DataFrame, run_date: str) -> DataFrame:
    """Both jobs' manifests, in ascending key order."""
    both = mailing_manifest(campaign_rows, CAMPAIGN_JOB, run_date).unionByName(
        mailing_manifest(negotiator_rows, NEGOTIATOR_JOB, run_date)
    )
    return both.orderBy("job", "negotiator", "campaign")


def file_fates(first: DataFrame, rerun: DataFrame) -> DataFrame:
    """What became of each group's file between two runs, given as manifests, with its rows in both."""
    runs = first.withColumnRenamed("rows", "rows_before").unionByName(
        rerun.withColumnRenamed("rows", "rows_after"), allowMissingColumns=True
    )
    fates = runs.groupBy("job", "campaign", "negotiator").agg(F.max("rows_before").alias("before"), F.max("rows_after").alias("after"))
    state = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "withdrawn").otherwise("replaced")
    return fates.select(
        "job", "campaign", "negotiator", state.alias("state"),
        F.coalesce("before", F.lit(0)).alias("rows_before"), F.coalesce("after", F.lit(0)).alias("rows_after"),
    )
