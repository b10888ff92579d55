"""Approximate reports: sketch-based aggregates that merge map-side.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` keep a
bounded sketch per group and task, so their shuffle is as small as the number
of groups however many rows feed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.operators.outcome_stats import distinct_events, keyed_events


def approx_debtors_per_campaign(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct debtors with a position, per campaign name (NULL included)."""
    return positions.groupBy("campaign_name").agg(
        F.approx_count_distinct("debtor_id", rsd).cast("double").alias("approx_debtors")
    )


def approx_attempt_quantiles(outcomes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of attempts per document key; exact key count and maximum."""
    per_key = keyed_events(outcomes).groupBy("document_key").agg(F.count(F.lit(1)).alias("attempts"))
    q = F.percentile_approx("attempts", [0.5, 0.9, 0.99], accuracy)
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        q.alias("_q"),
        F.max("attempts").alias("max_attempts"),
    ).select(
        "keys",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        F.col("max_attempts").cast("long").alias("max_attempts"),
    )


def frequent_documents(outcomes: DataFrame, support: float = 0.01) -> DataFrame:
    """Document keys holding at least ``support`` of all distinct events.

    Counts are combined map-side per key, and the total is a scalar subquery,
    so no step sees more than one partial count per key and task.
    """
    total = distinct_events(outcomes).agg(F.count(F.lit(1))).scalar()
    counts = keyed_events(outcomes).groupBy("document_key").agg(F.count(F.lit(1)).alias("events"))
    return counts.where(F.col("events") >= total * F.lit(support)).select(
        "document_key", F.col("events").cast("double").alias("approx_events")
    )
