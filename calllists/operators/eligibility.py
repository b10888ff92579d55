"""Which installments and debtors may be called.

Row-level filters come first (overdue, excluded campaigns, known debtors,
open agreements); ``debtor_positions`` then rolls eligible installments up to
one position per campaign, creditor and debtor.

Plan shape of ``debtor_positions`` at scale: installments are filtered at the
Parquet scan, pre-aggregated to (campaign, creditor, debtor) with a map-side
partial ``min``, and only then joined to the dimensions. A debtor who holds a
third of all installments therefore contributes one row per campaign and
creditor to the joins, never one row per installment. The agreement and
known-debtor tests are key-level, so they run on the pre-aggregated rows too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calllists.functions.clock import at
from calllists.functions.aging import aging_bucket, days_overdue
from calllists.rules import Rules

INSTALLMENT_COLUMNS = ["installment_id", "debtor_id", "creditor_id", "campaign_id", "status", "origin", "due_at"]

IDENTITY = ["campaign_name", "creditor_name", "document", "name"]
POSITION_KEY = IDENTITY + ["debtor_id"]
POSITION_COLUMNS = POSITION_KEY + ["oldest_due", "days_overdue", "aging_bucket"]


def compared(text: Column | str, rules: Rules) -> Column:
    """``text`` as the run compares it: byte by byte, or by the collation of its source."""
    column = F.col(text) if isinstance(text, str) else text
    return F.collate(column, rules.collation) if rules.collation else column


def is_claim(rules: Rules) -> Column:
    """Whether an installment is open, past due and collectable."""
    return (
        (F.col("status") == rules.open_status)
        & (F.col("due_at") < at(rules.as_of))
        & compared("origin", rules).isin(*rules.collectable_origins)
    )


def is_open_agreement(rules: Rules) -> Column:
    """Whether an installment belongs to an open payment agreement."""
    return (compared("origin", rules) == rules.agreement_origin) & (F.col("status") == rules.open_status)


def in_called_campaign(rules: Rules) -> Column:
    """Whether an installment's campaign gets call lists: not NULL and not excluded; unknown ones do."""
    return F.col("campaign_id").isNotNull() & ~F.col("campaign_id").isin(*rules.excluded_campaigns)


def overdue_installments(installments: DataFrame, rules: Rules) -> DataFrame:
    """Open, past-due, collectable installments."""
    return installments.select(*INSTALLMENT_COLUMNS).where(is_claim(rules))


def exclude_campaigns(installments: DataFrame, rules: Rules) -> DataFrame:
    """Drop excluded campaigns; a NULL campaign id is dropped, an unknown one kept."""
    return installments.where(in_called_campaign(rules))


def known_debtors(installments: DataFrame, persons: DataFrame) -> DataFrame:
    """Keep rows whose debtor exists in persons; never duplicates a row."""
    ids = persons.select(F.col("person_id").alias("debtor_id"))
    return installments.join(ids, "debtor_id", "left_semi").select(*installments.columns)


def agreement_debtors(installments: DataFrame, rules: Rules) -> DataFrame:
    """Distinct debtors holding any open payment-agreement installment."""
    return installments.where(is_open_agreement(rules)).select("debtor_id").distinct()


def callable_debtors(installments: DataFrame, persons: DataFrame, rules: Rules) -> DataFrame:
    """Known debtors with a claim in a called campaign and no open agreement anywhere; one row each."""
    claim, agreement = is_claim(rules) & in_called_campaign(rules), is_open_agreement(rules)
    debtors = installments.where(claim | agreement).groupBy("debtor_id").agg(
        F.count_if(claim).alias("claims"), F.count_if(agreement).alias("agreements")
    )
    return known_debtors(debtors.where("claims > 0 and agreements = 0").select("debtor_id"), persons)


def eligible_installments(installments: DataFrame, persons: DataFrame, rules: Rules) -> DataFrame:
    """Installment rows that may produce a position, exact repeats kept.

    The debtors are settled first, on one row each, so the installments meet a single
    join. It has one row a debtor on its other side, so the runtime planner can split a
    debtor who holds many installments over several tasks.
    """
    rows = exclude_campaigns(overdue_installments(installments, rules), rules)
    return rows.join(callable_debtors(installments, persons, rules), "debtor_id", "left_semi").select(*rows.columns)


def open_agreement_debtors(installments: DataFrame, rules: Rules) -> DataFrame:
    """Debtors blocked by an open agreement: its installments, first due date and campaigns."""
    return (
        installments.where(is_open_agreement(rules))
        .groupBy("debtor_id")
        .agg(
            F.count_distinct("installment_id").alias("open_installments"),
            F.min("due_at").alias("first_due"),
            F.count_distinct("campaign_id").alias("campaigns"),
        )
    )


def position_ids(installments: DataFrame, rules: Rules) -> DataFrame:
    """Eligible (campaign_id, creditor_id, debtor_id) with their oldest due date.

    Pre-aggregates before any join; ``min`` ignores exact repeats. Orphan
    debtors are dropped later by the inner join that fetches the debtor's
    document and name.
    """
    rows = exclude_campaigns(overdue_installments(installments, rules), rules)
    ids = rows.groupBy("campaign_id", "creditor_id", "debtor_id").agg(F.min("due_at").alias("oldest_due"))
    return ids.join(agreement_debtors(installments, rules), "debtor_id", "left_anti")


def creditor_names(installments: DataFrame, persons: DataFrame) -> DataFrame:
    """Names of the creditors that occur in ``installments``; one row per creditor.

    Built from a one-column distinct over installments, so the result is as
    small as the set of creditors: the runtime planner broadcasts it, and a
    creditor holding most positions cannot skew a shuffle join.
    """
    creditors = installments.select("creditor_id").distinct()
    names = persons.select(F.col("person_id").alias("creditor_id"), F.col("name").alias("creditor_name"))
    return creditors.join(names, "creditor_id", "inner")


def campaign_names(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaign_id", F.col("name").alias("campaign_name"))


def name_positions(
    ids: DataFrame,
    installments: DataFrame,
    persons: DataFrame,
    campaigns: DataFrame,
    rules: Rules,
    extra_keys: list[str] | None = None,
) -> DataFrame:
    """Resolve ids to names and regroup: same-named campaigns or creditors merge.

    With a collation, the identity columns carry it, so whatever groups or joins
    them later compares them alike; which spelling stands for a group is open.
    """
    extra_keys = extra_keys or []
    debtors = persons.select(F.col("person_id").alias("debtor_id"), "document", "name")
    named = (
        ids.join(debtors, "debtor_id", "inner")
        .join(creditor_names(installments, persons), "creditor_id", "left")
        .join(campaign_names(campaigns), "campaign_id", "left")
    )
    if rules.collation:
        named = named.withColumns({c: compared(c, rules) for c in IDENTITY})
    return named.groupBy(*POSITION_KEY, *extra_keys).agg(F.min("oldest_due").alias("oldest_due"))


def with_aging(positions: DataFrame, rules: Rules) -> DataFrame:
    days = days_overdue("oldest_due", rules.as_of)
    return positions.withColumn("days_overdue", days).withColumn(
        "aging_bucket", aging_bucket(F.col("days_overdue"), rules.aging_buckets, rules.aging_overflow)
    )


def debtor_positions(installments: DataFrame, persons: DataFrame, campaigns: DataFrame, rules: Rules) -> DataFrame:
    """One eligible position per (campaign, creditor, document, name, debtor_id)."""
    ids = position_ids(installments, rules)
    return with_aging(name_positions(ids, installments, persons, campaigns, rules), rules).select(*POSITION_COLUMNS)
