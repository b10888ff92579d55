"""What was known at a moment: running totals of facts, looked up for each probe.

Facts and probes share a key and lie on one time line. A probe gets, over the
facts of its key at or before its moment, sums and greatest values. A window over
each key would do, but sends every row of a key to one task. Here the time line of
each key is cut into days: rows are added up within their day, and the totals of
the key's earlier days, one row each, are added to that. A key with most of the
rows is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def just_after(moment: Column | str) -> Column:
    """The next microsecond: when a fact begins to count for strictly later probes."""
    return F.timestamp_add("MICROSECOND", F.lit(1), F.col(moment) if isinstance(moment, str) else moment)


def known_at(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    moment: str,
    sums: list[str] | None = None,
    greatest: list[str] | None = None,
) -> DataFrame:
    """``probes``, all rows and columns, with totals of the facts known at their ``moment``.

    ``facts`` has ``key``, ``moment`` and the columns named in ``sums`` (whole numbers;
    NULL adds nothing, no facts give 0) and ``greatest`` (any ordered type, structs
    included; NULL without a value).
    """
    sums, greatest = sums or [], greatest or []
    values = [*sums, *greatest]
    kinds = {f.name: f.dataType for f in facts.schema.fields}
    row = F.struct(*[F.col(c) for c in probes.columns])
    asked = probes.select(
        F.col(key).alias("_key"), F.col(moment).alias("_at"), row.alias("_row"), *[F.lit(None).cast(kinds[c]).alias(c) for c in values]
    )
    told = facts.where(F.col(moment).isNotNull()).select(
        F.col(key).alias("_key"), F.col(moment).alias("_at"), F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), *values
    )
    line = asked.unionByName(told).withColumn("_day", F.to_date("_at"))

    # Probes add nothing to their day's totals, but each finds its earlier days by it.
    days = line.groupBy("_key", "_day").agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in greatest])
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        F.col("_key").alias("_k"),
        F.col("_day").alias("_d"),
        *[F.sum(c).over(earlier).alias(f"_before_{c}") for c in sums],
        *[F.max(c).over(earlier).alias(f"_before_{c}") for c in greatest],
    )
    so_far = Window.partitionBy("_key", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = line.withColumns(
        {f"_within_{c}": F.sum(c).over(so_far) for c in sums} | {f"_within_{c}": F.max(c).over(so_far) for c in greatest}
    ).where(F.col("_row").isNotNull())
    same_day = within["_key"].eqNullSafe(before["_k"]) & within["_day"].eqNullSafe(before["_d"])
    zero = F.lit(0).cast("long")
    return within.join(before, same_day).select(
        "_row.*",
        *[(F.coalesce(f"_before_{c}", zero) + F.coalesce(f"_within_{c}", zero)).alias(c) for c in sums],
        *[F.greatest(f"_before_{c}", f"_within_{c}").alias(c) for c in greatest],
    )
