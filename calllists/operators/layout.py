"""The 24-column mailing layout and the rows that reach no file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.schemas import MAILING_COLUMNS


def mailing_layout(lists: DataFrame, slots: int = 20, negotiator: bool = False) -> DataFrame:
    """Spread each identity's phone array over ``slots`` columns, padding with ''.

    ``cod`` repeats the formatted document, as the dialer expects a code column.
    The projection is one ``selectExpr``, so its 24 columns are built in one call.
    """
    exprs = [
        "document AS cod",
        "document AS cpfcnpj_cliente",
        "name AS nome_razao_social",
        "campaign_name AS campanha",
    ] + [f"coalesce(get(phones, {i}), '') AS telefone_{i + 1}" for i in range(slots)]
    if negotiator:
        exprs.append("negotiator_name AS negociador")
    return lists.selectExpr(*exprs)


def keyed_rows(mailing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that reach a file: every group key is present."""
    return mailing.dropna(how="any", subset=keys)


def drop_unkeyed_rows(positions: DataFrame) -> DataFrame:
    """Negotiator positions with no campaign or no negotiator name, and why."""
    return positions.where(F.col("campaign_name").isNull() | F.col("negotiator_name").isNull()).withColumn(
        "reason",
        F.when(F.col("campaign_name").isNull(), F.lit("no_campaign")).otherwise(F.lit("no_negotiator")),
    )


__all__ = ["MAILING_COLUMNS", "drop_unkeyed_rows", "keyed_rows", "mailing_layout"]
