"""Exact 1..n numbering of rows within a key, without one task per key.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row
of a key to one task; a key holding a third of all rows would then be numbered
by a single task. Instead rows are range-partitioned on (key, order), which
splits a hot key across several tasks, numbered locally with
``monotonically_increasing_id`` (partition index in the high bits, position
within the partition in the low bits), and shifted by the row counts of the
same key in earlier partitions. The offsets table has at most one row per
(key, partition), so it stays small however large the input is.

Keys may be several columns and may hold NULLs; NULLs form a key of their own.

``rank_within`` needs no stored copy where a section of the order is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calllists.workspace import stored


def number_within(df: DataFrame, key: str | list[str], order: list[Column], name: str = "seq") -> DataFrame:
    """Add ``name`` = 1..n within each ``key`` value, following ``order``.

    ``order`` must make rows of a key totally ordered for the numbering to be
    reproducible.
    """
    keys = [key] if isinstance(key, str) else list(key)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k).asc_nulls_first() for k in keys]
    # The ids depend on the range bounds Spark samples from its input, which
    # may arrive in a different order each time it is computed; storing the
    # numbered rows once keeps ids and offsets consistent (and cuts lineage).
    ordered = stored(
        df.repartitionByRange(parts, *key_cols, *order)
        .sortWithinPartitions(*key_cols, *order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_id"), 33)),
        "numbering",
    )
    spans = ordered.groupBy(*keys, "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    o = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_part").alias("_o_part"), "_first", "_before")
    cond = [ordered[k].eqNullSafe(o[f"_o_{k}"]) for k in keys] + [ordered["_part"] == o["_o_part"]]
    return (
        ordered.join(o, cond, "inner")
        .withColumn(name, F.col("_id") - F.col("_first") + F.col("_before") + F.lit(1))
        .drop("_id", "_part", "_first", "_before", *[f"_o_{k}" for k in keys], "_o_part")
    )


def rank_within(df: DataFrame, keys: list[str], order: list[Column], section: Column, name: str) -> DataFrame:
    """Add ``name`` = 1..n within ``keys``, following ``order``.

    ``section`` must never fall as ``order`` goes on, like the beginning of the first
    order column. Rows are ranked within their section, and the rows of earlier
    sections of the key are added, so a key with most of the rows is split over many
    tasks.
    """
    sectioned = df.withColumn("_section", section)
    sizes = sectioned.groupBy(*keys, "_section").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(F.col("_section").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*[F.col(k).alias(f"_of_{k}") for k in [*keys, "_section"]], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = sectioned.withColumn("_within", F.row_number().over(Window.partitionBy(*keys, "_section").orderBy(*order)))
    same = [ranked[k].eqNullSafe(before[f"_of_{k}"]) for k in [*keys, "_section"]]
    return ranked.join(before, same).withColumn(name, F.col("_within") + F.col("_before")).select(*df.columns, name)
