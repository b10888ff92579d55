"""Loading the operational tables and the outcome log into the lake.

``snapshot_tables`` reads each table after checking its stored schema against
the declared one and writes it as a Parquet snapshot. ``load_outcome_log``
appends only events not yet in the day-partitioned log table, so a rerun or a
resumed run writes no event twice; Spark's commit protocol publishes a run's
files only when its job commits, so a stopped run leaves nothing half-written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calllists import schemas
from calllists.sources.tables import read_checked, table_path
from calllists.workspace import path_exists

OPERATIONAL_TABLES = ["persons", "installments", "contacts", "assignments", "campaigns", "operators"]




def snapshot_tables(spark: SparkSession, base_dir: str, lake_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Write each table as a snapshot under ``lake_dir``; return (table_name, rows) read back."""
    counts = None
    for name in tables or OPERATIONAL_TABLES:
        df = read_checked(spark, table_path(base_dir, name), schemas.TABLES[name], name)
        target = f"{lake_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(target)
        count = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = count if counts is None else counts.unionByName(count)
    return counts


def load_outcome_log(spark: SparkSession, source: str, table_dir: str) -> DataFrame:
    """Append events of ``source`` not yet in the log at ``table_dir``; return the whole log.

    Copies of an event (same event_id) are identical, so one is kept. The log
    is partitioned by the day of ``occurred_at``; Spark deals days to tasks by their
    size, so a busy day is not one task. A load that was stopped before its commit
    left no rows, and the next one adds them.
    """
    incoming = (
        read_checked(spark, source, schemas.OUTCOMES, "outcomes")
        .dropDuplicates(["event_id"])
        .withColumn("day", F.to_date("occurred_at"))
    )
    if path_exists(spark, table_dir):
        # Copies of an event share its day, so matching on (day, event_id) lets
        # dynamic partition pruning read only the days being loaded.
        present = spark.read.schema("event_id bigint, day date").parquet(table_dir)
        incoming = incoming.join(present, ["day", "event_id"], "left_anti")
    (
        incoming.hint("rebalance", "day")
        .write.mode("append")
        .partitionBy("day")
        .parquet(table_dir)
    )
    return spark.read.schema(schemas.OUTCOMES).parquet(table_dir).select(*schemas.OUTCOMES.fieldNames())
