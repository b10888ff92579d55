"""Structured Streaming over the contact-outcome log.

Three restartable streams read the log as files arrive:

* ``ingest_outcomes`` appends each event once to a table, however far apart
  its copies arrive: streaming de-duplication on event_id keeps the ids seen
  in the checkpointed state store.
* ``maintain_suppression_keys`` keeps the set of blocking-outcome keys, so
  call lists can drop newly blocked debtors between batch runs.
* ``hourly_outcome_counts`` counts events per clock hour and code. An event
  counts only if it was recorded at most two hours after its hour ended;
  windows are emitted once, when the watermark closes them.

The first two do not depend on the order of events. The third needs them in the
order in which they were recorded, which the files of a table need not follow. So
it first deals the log into arrivals by recording time, in one pass, and hands these
to the stream one after the other, as a live log would have brought them.

All three write to a file sink whose commit log, together with the
checkpoint, makes a restart resume without losing or repeating output. With
``availableNow`` a run processes what has arrived and stops; the hourly
stream's still-open windows are then closed by a batch pass over the same
input and the same rule (``drain``), so the result of a finished input is
complete.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calllists import schemas
from calllists.functions.clock import EPOCH, as_clock, as_instant, at, hour_start
from calllists.functions.documents import strip_key
from calllists.operators.suppression import recent_outcomes
from calllists.rules import Rules
from calllists.workspace import path_exists

ALLOWED_LATENESS_HOURS = 2
#: Events dealt into one arrival, about.
ARRIVAL_EVENTS = 50_000_000

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    De-duplication state holds every event id ever seen; the default provider
    keeps it in executor memory, RocksDB on local disk with checkpointed
    snapshots. Applies to queries started afterwards.
    """
    if spark.conf.get(STATE_PROVIDER, MEMORY_STATE) == MEMORY_STATE:
        spark.conf.set(STATE_PROVIDER, DISK_STATE)


COUNTS = "window_start timestamp_ntz, outcome_id bigint, events bigint"


@dataclasses.dataclass(frozen=True)
class StreamRun:
    """Where a stream keeps its output and progress."""

    output: str
    checkpoint: str


def read_outcome_stream(spark: SparkSession, source: str) -> DataFrame:
    """The outcome log as a stream; ``source`` is a folder or a glob of Parquet files.

    A batch takes all files that have arrived since the last one.
    """
    return spark.readStream.schema(schemas.OUTCOMES).parquet(source)


def _run(df: DataFrame, run: StreamRun, mode: str = "append", available_now: bool = True, every: str = "1 minute"):
    writer = (
        df.writeStream.format("parquet")
        .option("path", run.output)
        .option("checkpointLocation", run.checkpoint)
        .outputMode(mode)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def start(df: DataFrame, run: StreamRun, every: str = "1 minute"):
    """Run a stream continuously (append mode, file sink); returns the StreamingQuery."""
    return _run(df, run, available_now=False, every=every)


def event_stream(spark: SparkSession, source: str) -> DataFrame:
    """Each event of the log once, however far apart its copies arrive."""
    return read_outcome_stream(spark, source).dropDuplicates(["event_id"])


def suppression_key_stream(spark: SparkSession, source: str, rules: Rules) -> DataFrame:
    """Each key of a recent blocking outcome once."""
    keys = recent_outcomes(read_outcome_stream(spark, source), rules).select(
        strip_key("document").alias("document_key")
    )
    return keys.dropDuplicates(["document_key"])


def ingest_outcomes(spark: SparkSession, source: str, run: StreamRun) -> DataFrame:
    """Append each event of the stream once to ``run.output``; return the table."""
    _run(event_stream(spark, source), run)
    return spark.read.schema(schemas.OUTCOMES).parquet(run.output)


def maintain_suppression_keys(spark: SparkSession, source: str, run: StreamRun, rules: Rules) -> DataFrame:
    """Keep the distinct keys of recent blocking outcomes in ``run.output``; return them."""
    _run(suppression_key_stream(spark, source, rules), run)
    return spark.read.schema("document_key string").parquet(run.output)


def counted_events(events: DataFrame) -> DataFrame:
    """Events with their hour window that were recorded in time to count."""
    start = hour_start(F.col("occurred_at"))
    close = F.timestamp_add("HOUR", F.lit(1 + ALLOWED_LATENESS_HOURS), start)
    return events.withColumn("window_start", start).where(F.col("recorded_at") <= close)


def hourly_count_stream(spark: SparkSession, source: str) -> DataFrame:
    """Counts per (clock hour, outcome code), each window emitted once when it closes."""
    # Arrivals follow recorded_at, and a counted event is recorded at most
    # 1 + lateness hours after its window starts, so a watermark that delay
    # behind the latest occurred_at never drops an event the rule counts.
    delay = f"{1 + ALLOWED_LATENESS_HOURS} hours"
    stream = read_outcome_stream(spark, source).withColumn("_at", as_instant(F.col("occurred_at")))
    events = counted_events(stream.withWatermark("_at", delay))
    return (
        events.dropDuplicates(["event_id", "_at"])
        .groupBy(F.window("_at", "1 hour"), "outcome_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(as_clock(F.col("window.start")).alias("window_start"), "outcome_id", "events")
    )


def deal_arrivals(spark: SparkSession, source: str, arrivals: str, events: int = ARRIVAL_EVENTS) -> Iterator[str]:
    """Move the events of ``source`` that can count into ``arrivals``, in the order they were recorded.

    Yields each arrival's folder once it is in place, and goes on when asked for the next.
    Events dealt by an earlier run are left out: an event recorded later arrives later.
    """
    columns = ["event_id", "outcome_id", "occurred_at", "recorded_at"]
    log = counted_events(spark.read.schema(schemas.OUTCOMES).parquet(source)).select(*columns)
    if path_exists(spark, arrivals):
        dealt = spark.read.schema(log.schema).parquet(f"{arrivals}/*")
        last = at(dealt.agg(F.max("recorded_at")).first()[0])
        log = log.where(F.col("recorded_at") >= last).join(dealt.where(F.col("recorded_at") == last), "event_id", "left_anti")
    moment = F.timestamp_diff("MICROSECOND", at(EPOCH), F.col("recorded_at"))
    parts = -(-log.count() // events)
    if not parts:
        return
    bounds = log.agg(F.percentile_approx(moment, [k / parts for k in range(1, parts)], 10_000)).first()[0] if parts > 1 else []
    number = sum([(moment > bound).cast("int") for bound in sorted(set(bounds))], F.lit(0))
    staging = f"{arrivals}-{uuid.uuid4().hex}"
    log.withColumn("arrival", number).write.partitionBy("arrival").parquet(staging)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(arrivals).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(arrivals))
    for k in range(parts):
        folder = f"{arrivals}/{uuid.uuid4().hex}"
        if fs.exists(path(f"{staging}/arrival={k}")) and fs.rename(path(f"{staging}/arrival={k}"), path(folder)):
            yield folder
    fs.delete(path(staging), True)


def hourly_outcome_counts(spark: SparkSession, source: str, run: StreamRun, arrival_events: int = ARRIVAL_EVENTS) -> DataFrame:
    """Closed hourly windows of the stream, plus the windows still open at the end of input.

    The same rows give the same counts in whatever order or files ``source`` stores them.
    """
    arrivals = f"{run.checkpoint.rstrip('/')}-arrivals"
    if path_exists(spark, arrivals):
        _run(hourly_count_stream(spark, f"{arrivals}/*"), run)  # what a stopped run had dealt and not counted
    for _ in deal_arrivals(spark, source, arrivals, arrival_events):
        _run(hourly_count_stream(spark, f"{arrivals}/*"), run)
    closed = spark.createDataFrame([], COUNTS)
    if path_exists(spark, run.output):
        closed = spark.read.schema(COUNTS).parquet(run.output)
    last = closed.agg(F.max("window_start")).first()[0]
    return closed.unionByName(drain(spark, source, last))


def drain(spark: SparkSession, source: str, last_closed: datetime | None) -> DataFrame:
    """Counts of the windows after the last closed one, by a batch pass over ``source``.

    What is closed is read from the stream's own output, so a restart without
    new input gives the same counts again.
    """
    start = last_closed or datetime(1970, 1, 1)
    tail = spark.read.schema(schemas.OUTCOMES).parquet(source).where(F.col("occurred_at") > at(start))
    events = counted_events(tail).dropDuplicates(["event_id"])
    return events.where(F.col("window_start") > at(start)).groupBy("window_start", "outcome_id").agg(F.count(F.lit(1)).alias("events"))
