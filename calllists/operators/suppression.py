"""Recent-contact suppression: debtors with a blocking outcome in the look-back
window are dropped from every campaign's list.

The outcome log is the largest table. It is filtered at the scan (codes and
date), reduced to distinct keys with a map-side partial aggregate, and only the
key set meets the positions, in a null-safe anti join: a NULL debtor document
is dropped exactly when some blocking outcome has a NULL document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calllists.functions.clock import at
from calllists.functions.documents import digits_key, strip_key
from calllists.rules import Rules


def recent_outcomes(outcomes: DataFrame, rules: Rules) -> DataFrame:
    """Blocking outcomes on or after the look-back start (no upper bound)."""
    return outcomes.where(
        F.col("outcome_id").isin(*rules.blocking_outcomes) & (F.col("occurred_at") >= at(rules.lookback_start))
    )


def suppression_keys(outcomes: DataFrame, rules: Rules, symmetric: bool = False) -> DataFrame:
    """Distinct keys of recent blocking outcomes; NULL is a key of its own.

    By default a logged document only loses '.', '-' and '/'; ``symmetric`` keeps
    only its ASCII digits, the way debtor documents are keyed.
    """
    key = digits_key("document") if symmetric else strip_key("document")
    return recent_outcomes(outcomes, rules).select(key.alias("document_key")).distinct()


def document_keys(persons: DataFrame) -> DataFrame:
    """Both normalised forms of each person's document."""
    return persons.select(
        "person_id",
        "document",
        digits_key("document").alias("digits_key"),
        strip_key("document").alias("strip_key"),
    )


def _debtor_key() -> Column:
    """The digits of a position's document; outcomes are matched byte by byte under any collation."""
    return digits_key(F.col("document").cast("string"))


def _matches(positions: DataFrame, keys: DataFrame):
    return positions["_debtor_key"].eqNullSafe(keys["document_key"])


def split_suppressed(positions: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, suppressed) positions, matching the debtor's digits key null-safely."""
    keyed = positions.withColumn("_debtor_key", _debtor_key())
    kept = keyed.join(keys, _matches(keyed, keys), "left_anti").drop("_debtor_key")
    dropped = keyed.join(keys, _matches(keyed, keys), "left_semi").drop("_debtor_key")
    return kept, dropped


def suppress_recent(positions: DataFrame, outcomes: DataFrame, rules: Rules, symmetric: bool = False) -> DataFrame:
    """Positions of debtors without a recent blocking outcome, in every campaign."""
    kept, _ = split_suppressed(positions, suppression_keys(outcomes, rules, symmetric))
    return kept


def mark_suppressed(positions: DataFrame, keys: DataFrame) -> DataFrame:
    """Positions with a ``suppressed`` flag, from one null-safe left join to the
    distinct keys (so no position is duplicated)."""
    keyed = positions.withColumn("_debtor_key", _debtor_key())
    flags = keys.select(F.col("document_key").alias("_key"), F.lit(True).alias("_hit"))
    return (
        keyed.join(flags, keyed["_debtor_key"].eqNullSafe(flags["_key"]), "left")
        .withColumn("suppressed", F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_debtor_key", "_key", "_hit")
    )
