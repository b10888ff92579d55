"""Installment rows the mailing jobs cannot interpret as intended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.rules import Rules


def installment_problems(
    installments: DataFrame, persons: DataFrame, campaigns: DataFrame, rules: Rules
) -> DataFrame:
    """One row per problematic installment_id, with sorted problem codes and one copy of the row.

    Codes: repeated, origin_null, origin_variant (equal to a known origin only
    after trimming and upper-casing), campaign_null, campaign_unknown,
    debtor_unknown. Campaigns are a small fixed dimension; persons are matched
    with a semi-join flag so no person column travels.
    """
    known_origins = [*rules.collectable_origins, rules.agreement_origin]
    per_id = installments.groupBy("installment_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first(F.struct(*[c for c in installments.columns if c != "installment_id"])).alias("_row"),
    )
    flat = per_id.select("installment_id", "_copies", "_row.*")
    campaign_ids = campaigns.select("campaign_id", F.lit(True).alias("_campaign_known"))
    person_ids = persons.select(F.col("person_id").alias("debtor_id"), F.lit(True).alias("_debtor_known"))
    joined = flat.join(campaign_ids, "campaign_id", "left").join(person_ids, "debtor_id", "left")
    origin = F.col("origin")
    codes = F.array(
        F.when(F.col("_copies") > 1, F.lit("repeated")),
        F.when(origin.isNull(), F.lit("origin_null")),
        F.when(
            ~origin.isin(*known_origins) & F.upper(F.trim(origin)).isin(*known_origins), F.lit("origin_variant")
        ),
        F.when(F.col("campaign_id").isNull(), F.lit("campaign_null")),
        F.when(F.col("campaign_id").isNotNull() & F.col("_campaign_known").isNull(), F.lit("campaign_unknown")),
        F.when(F.col("_debtor_known").isNull(), F.lit("debtor_unknown")),
    )
    problems = F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    return (
        joined.withColumn("problems", problems)
        .where(F.size("problems") > 0)
        .select("installment_id", "debtor_id", "creditor_id", "campaign_id", "status", "origin", "due_at", "problems")
    )


def validate_installments(
    installments: DataFrame, persons: DataFrame, campaigns: DataFrame, rules: Rules
) -> DataFrame:
    return installment_problems(installments, persons, campaigns, rules).select("installment_id", "problems")
