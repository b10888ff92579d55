"""Contact attempts in the light of what was known when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.functions.documents import strip_key
from calllists.operators.asof import just_after, known_at
from calllists.operators.outcome_stats import is_blocking, keyed_events
from calllists.rules import Rules


def with_history(probes: DataFrame, call_history: DataFrame, installments: DataFrame, rules: Rules) -> DataFrame:
    """``probes`` (debtor_id, attempted_at, ...) with what was known about the debtor just before.

    Adds the number of earlier attempts and of those that ended in a blocking outcome,
    when the last one was and whether it was blocking, and the collectable installments that
    had come due. Whether these were still open is left out, because the status is today's.
    """
    blocked = is_blocking(rules)
    attempts = call_history.select(
        "debtor_id",
        just_after("attempted_at").alias("moment"),
        F.lit(1).cast("long").alias("prior_attempts"),
        blocked.cast("long").alias("prior_blocked"),
        F.struct("attempted_at", "attempt_id", blocked.alias("blocked")).alias("last"),
        F.lit(0).cast("long").alias("due_installments"),
    )
    due = installments.where(F.col("origin").isin(*rules.collectable_origins)).select("installment_id", "debtor_id", "due_at").distinct()
    facts = attempts.unionByName(
        due.select("debtor_id", just_after("due_at").alias("moment"), F.lit(1).cast("long").alias("due_installments")), allowMissingColumns=True
    )
    known = known_at(
        probes.withColumn("moment", F.col("attempted_at")), facts, "debtor_id", "moment",
        sums=["prior_attempts", "prior_blocked", "due_installments"], greatest=["last"],
    )
    return known.select(
        *probes.columns,
        "prior_attempts",
        "prior_blocked",
        F.col("last.attempted_at").alias("last_attempt_at"),
        F.col("last.blocked").alias("last_blocked"),
        "due_installments",
    )


def attempt_training_rows(call_history: DataFrame, installments: DataFrame, rules: Rules) -> DataFrame:
    """Each attempt, whether it ended in a blocking outcome, and the debtor's history before it.

    Nothing dated at or after an attempt changes its row, so a model learns only from
    what it will know when it is asked.
    """
    attempts = call_history.select("attempt_id", "debtor_id", "attempted_at", "channel", is_blocking(rules).alias("blocked"))
    return with_history(attempts, call_history, installments, rules)


def blocked_call_audit(outcomes: DataFrame, rules: Rules) -> DataFrame:
    """Calls made within the look-back days of an earlier blocking outcome of the same debtor.

    ``preventable``: one of those outcomes was logged by the time of the call, under a
    document that the call lists match. Debtors are told apart by the digits of their document.
    """
    events = keyed_events(outcomes, "outcome_id", "occurred_at", "recorded_at")
    blocking = events.where(is_blocking(rules)).select("document_key", "document", "occurred_at", "recorded_at")
    one = F.lit(1).cast("long")
    happened = blocking.select("document_key", just_after("occurred_at").alias("moment"), one.alias("until_call"), F.col("occurred_at").alias("last_blocking_at"))
    # An outcome can hold back a call once it is logged and lies in the past.
    logged = blocking.where(strip_key("document") == F.col("document_key")).select(
        "document_key",
        F.greatest("recorded_at", just_after("occurred_at")).alias("moment"),
        F.col("occurred_at").alias("last_logged_at"),
    )
    calls = events.select("event_id", "document_key", "occurred_at", "outcome_id", F.col("occurred_at").alias("moment"))
    seen = known_at(
        calls, happened.unionByName(logged, allowMissingColumns=True), "document_key", "moment",
        sums=["until_call"], greatest=["last_blocking_at", "last_logged_at"],
    )
    start = F.col("occurred_at") - F.expr(f"INTERVAL '{rules.lookback_days}' DAY")
    late = seen.where(F.col("last_blocking_at") >= start).withColumn("moment", start)
    counted = known_at(late, happened.withColumnRenamed("until_call", "until_start"), "document_key", "moment", sums=["until_start"])
    return counted.select(
        "event_id",
        "document_key",
        "occurred_at",
        "outcome_id",
        (F.col("until_call") - F.col("until_start")).alias("blocking_events"),
        "last_blocking_at",
        F.coalesce(F.col("last_logged_at") >= start, F.lit(False)).alias("preventable"),
    )
