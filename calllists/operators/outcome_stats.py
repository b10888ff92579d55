"""Reports over the contact-outcome log.

The log repeats some events verbatim (same event_id, identical row), so every
report first reduces it to one row per event with ``distinct_events``: a
shuffle on event_id, which is uniform however skewed documents are. Later
group-bys on the document key use plain ``count`` with map-side combining, so
a debtor holding a tenth of all attempts sends one partial row per task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calllists.functions.clock import at
from calllists.functions.documents import digits_key
from calllists.rules import Rules


def distinct_events(outcomes: DataFrame, *columns: str) -> DataFrame:
    """One row per event_id with ``columns``, by default all.

    Rows that share an event_id are copies, so whole rows are compared, which
    hashes them instead of sorting the log.
    """
    return outcomes.select("event_id", *(columns or [c for c in outcomes.columns if c != "event_id"])).distinct()


def keyed_events(outcomes: DataFrame, *columns: str) -> DataFrame:
    """Distinct events with a non-empty ASCII-digit document key; ``columns`` as above."""
    return (
        distinct_events(outcomes, *(["document", *columns] if columns else []))
        .withColumn("document_key", digits_key("document"))
        .where(F.col("document_key").isNotNull() & (F.col("document_key") != F.lit("")))
    )


def is_blocking(rules: Rules):
    return F.col("outcome_id").isin(*rules.blocking_outcomes)


def late_outcomes(outcomes: DataFrame, rules: Rules, lag: timedelta = timedelta(hours=24)) -> DataFrame:
    """Events logged more than ``lag`` after they happened."""
    delay_micros = F.timestamp_diff("MICROSECOND", F.col("occurred_at"), F.col("recorded_at"))
    late = outcomes.where(delay_micros > F.lit(int(lag.total_seconds() * 1_000_000)))
    return (
        distinct_events(late, "document", "outcome_id", "occurred_at", "recorded_at")
        .select(
            "event_id",
            "document",
            "outcome_id",
            "occurred_at",
            "recorded_at",
            F.floor(delay_micros / F.lit(60_000_000)).cast("long").alias("delay_minutes"),
            is_blocking(rules).alias("blocking"),
        )
    )


def daily_outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Events and distinct debtors reached per (day, outcome code)."""
    key = digits_key("document")
    return (
        distinct_events(outcomes)
        .withColumn("day", F.to_date("occurred_at"))
        .groupBy("day", "outcome_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct(F.when(key != F.lit(""), key)).alias("debtors"),
        )
    )


def attempts_per_debtor(outcomes: DataFrame, rules: Rules, days: int = 30) -> DataFrame:
    """Attempts, distinct numbers dialed, blocking outcomes and last attempt per key, last ``days`` days."""
    start = rules.as_of - timedelta(days=days)
    window = outcomes.where((F.col("occurred_at") >= at(start)) & (F.col("occurred_at") < at(rules.as_of)))
    return keyed_events(window, "phone", "outcome_id", "occurred_at").groupBy("document_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("phone").alias("phones"),
        F.count(F.when(is_blocking(rules), F.lit(1))).alias("blocking"),
        F.max("occurred_at").alias("last_at"),
    )


def last_outcome_per_debtor(outcomes: DataFrame) -> DataFrame:
    """Latest event per key: greatest occurred_at, ties by greater event_id."""
    latest = F.max_by(
        F.struct("event_id", "outcome_id", "occurred_at", "operator_id"), F.struct("occurred_at", "event_id")
    )
    return (
        keyed_events(outcomes, "outcome_id", "occurred_at", "operator_id")
        .groupBy("document_key")
        .agg(latest.alias("last"))
        .select("document_key", "last.event_id", "last.outcome_id", "last.occurred_at", "last.operator_id")
    )


def top_called_documents(outcomes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` keys with most events (ties by key), with their share of all events.

    The ordering is a top-k (partial top-k per task, then a merge), never a
    global sort; the total is a scalar subquery.
    """
    total = distinct_events(outcomes).agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = keyed_events(outcomes, "outcome_id").groupBy("document_key").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("document_key").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("document_key").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "document_key",
        "events",
        (F.col("events") / total).cast("double").alias("share"),
    )


def dialed_phone_stats(outcomes: DataFrame) -> DataFrame:
    """Per dialed number: attempts, distinct debtors, last outcome and when."""
    key = digits_key("document")
    return (
        distinct_events(outcomes)
        .where(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct(F.when(key != F.lit(""), key)).alias("debtors"),
            F.max_by(F.struct("outcome_id", "occurred_at"), F.struct("occurred_at", "event_id")).alias("last"),
        )
        .select("phone", "attempts", "debtors", F.col("last.outcome_id").alias("last_outcome"),
                F.col("last.occurred_at").alias("last_at"))
    )


def operator_outcome_rates(outcomes: DataFrame, operators: DataFrame, rules: Rules) -> DataFrame:
    """Per operator (NULL = automatic dialer): attempts, debtors reached, blocking share."""
    key = digits_key("document")
    per_operator = (
        distinct_events(outcomes)
        .groupBy("operator_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct(F.when(key != F.lit(""), key)).alias("debtors"),
            F.count(F.when(is_blocking(rules), F.lit(1))).alias("blocking"),
        )
    )
    names = operators.select("operator_id", F.col("name").alias("operator_name"))
    return per_operator.join(names, "operator_id", "left").select(
        "operator_id",
        "operator_name",
        "attempts",
        "debtors",
        (F.col("blocking") / F.col("attempts")).cast("double").alias("blocking_share"),
    )


def unmatched_outcome_documents(outcomes: DataFrame, persons: DataFrame) -> DataFrame:
    """Logged document keys that match no person's key."""
    known = persons.select(digits_key("document").alias("document_key")).where(F.col("document_key").isNotNull())
    return (
        keyed_events(outcomes)
        .groupBy("document_key")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max("occurred_at").alias("last_occurred"),
            F.count_distinct("document").alias("spellings"),
        )
        .join(known, "document_key", "left_anti")
    )
