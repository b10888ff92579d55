"""Who owns a debtor in a campaign, and positions split by owning negotiator."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calllists.operators.eligibility import (
    POSITION_COLUMNS,
    creditor_names,
    name_positions,
    position_ids,
    with_aging,
)
from calllists.operators.sequence import rank_within
from calllists.rules import Rules

NEGOTIATOR_POSITION_COLUMNS = POSITION_COLUMNS + ["negotiator_name"]


def first_owner(assignments: DataFrame) -> DataFrame:
    """The lowest-assignment_id row per (person, campaign), even if its operator is NULL.

    ``min`` over a struct ordered by assignment_id is a combinable aggregate, so
    pairs with very many assignment rows are reduced map-side before the shuffle.
    """
    return (
        assignments.groupBy("person_id", "campaign_id")
        .agg(
            F.min(F.struct("assignment_id", "operator_id")).alias("first"),
            F.count(F.lit(1)).alias("owners"),
        )
        .select(
            "person_id",
            "campaign_id",
            F.col("first.assignment_id").alias("assignment_id"),
            F.col("first.operator_id").alias("operator_id"),
            "owners",
        )
    )


def owner_names(assignments: DataFrame, operators: DataFrame) -> DataFrame:
    """(person_id, campaign_id) -> negotiator_name; NULL for a NULL or unknown operator."""
    names = operators.select("operator_id", F.col("name").alias("negotiator_name"))
    return first_owner(assignments).join(names, "operator_id", "left").select(
        "person_id", "campaign_id", "negotiator_name"
    )


def attach_negotiator(ids: DataFrame, assignments: DataFrame, operators: DataFrame) -> DataFrame:
    """Left join (debtor, campaign) rows to their owner's name."""
    owners = owner_names(assignments, operators).withColumnRenamed("person_id", "debtor_id")
    return ids.join(owners, ["debtor_id", "campaign_id"], "left")


def negotiator_positions(
    installments: DataFrame,
    persons: DataFrame,
    campaigns: DataFrame,
    assignments: DataFrame,
    operators: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Eligible positions with the owning negotiator's name in the group key."""
    ids = attach_negotiator(position_ids(installments, rules), assignments, operators)
    named = name_positions(ids, installments, persons, campaigns, rules, extra_keys=["negotiator_name"])
    return with_aging(named, rules).select(*NEGOTIATOR_POSITION_COLUMNS)


#: Parts in which debtors without an owner are numbered.
SHARING_PARTS = 4_096


def share_out_unowned(unkeyed: DataFrame, operators: DataFrame) -> DataFrame:
    """Debtors of the positions that no negotiator owns, dealt evenly to the named negotiators.

    ``unkeyed`` are the positions that reach no negotiator's file. Debtors are numbered in
    a fixed order and dealt in turn, so two negotiators differ by one debtor at most and
    the same input is shared out alike. Without a named negotiator nobody gets them.
    """
    debtors = unkeyed.where(F.col("reason") == "no_negotiator").groupBy("debtor_id").agg(F.count(F.lit(1)).alias("positions"))
    part = F.pmod(F.xxhash64("debtor_id"), F.lit(SHARING_PARTS))
    numbered = rank_within(debtors, [], [F.col("debtor_id")], part, "number")
    named = operators.where(F.col("name").isNotNull())
    turn = F.row_number().over(Window.orderBy("operator_id")) - 1  # a small, fixed table
    dealt = named.select(turn.alias("turn"), "operator_id", F.col("name").alias("operator_name"))
    whose = F.pmod(F.col("number"), named.agg(F.count(F.lit(1))).scalar())
    return numbered.withColumn("turn", whose).join(dealt, "turn", "left").select("debtor_id", "positions", "operator_id", "operator_name")


def enrich_installments(
    installments: DataFrame,
    persons: DataFrame,
    campaigns: DataFrame,
    assignments: DataFrame,
    operators: DataFrame,
) -> DataFrame:
    """Every installment row with campaign, creditor, debtor and negotiator names."""
    debtors = persons.select(
        F.col("person_id").alias("debtor_id"),
        F.col("document").alias("debtor_document"),
        F.col("name").alias("debtor_name"),
    )
    # A creditor can hold a large share of all rows: its names come from the
    # small distinct-creditor dimension, which the planner broadcasts.
    creditors = creditor_names(installments, persons)
    owners = owner_names(assignments, operators).withColumnRenamed("person_id", "debtor_id")
    return (
        installments.join(campaigns.select("campaign_id", F.col("name").alias("campaign_name")), "campaign_id", "left")
        .join(creditors, "creditor_id", "left")
        .join(debtors, "debtor_id", "left")
        .join(owners, ["debtor_id", "campaign_id"], "left")
        .select(
            "installment_id", "debtor_id", "creditor_id", "campaign_id", "status", "origin", "due_at",
            "campaign_name", "creditor_name", "debtor_document", "debtor_name", "negotiator_name",
        )
    )
