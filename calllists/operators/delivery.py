"""Sending request bodies to the dialer and keeping every reply as a receipt.

Bodies carry content-derived idempotency keys. A request is finished when the
dialer has answered it with anything but "too many requests" (429) or a server
error (5xx); finished requests are never sent again, all others are, up to a
number of sendings a run. Requests go out in steps of bounded size, and each
step's receipts are committed before the next one starts, so a stopped run
resumes where it stopped and loses the replies of one step at most, which the
dialer recognises by their keys when they are sent again.

How a request reaches the dialer is the caller's choice, a *transport*: it takes
the requests to send and returns them with the columns ``status`` (null when no
answer came) and ``reply``. ``through`` sends with a function of the caller's on
the executors; ``recorded`` answers from a table, to rehearse a delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calllists.operators.dialer import reply_outcome
from calllists.workspace import path_exists, stored

Send = Callable[[str, str, str], tuple[int | None, str | None]]
Transport = Callable[[DataFrame], DataFrame]

#: Sendings of an unfinished request in one run.
ATTEMPTS = 4
#: Requests sent between two commits of receipts.
STEP_REQUESTS = 20_000
#: Files that hold the requests of a step.
STEP_FILES = 8

REQUEST_COLUMNS = {"batch_key": "string", "body": "string", "mailing_id": "bigint", "campaign_id": "bigint", "batch_no": "int"}
RECEIPT_SCHEMA = (
    "batch_key string, kind string, mailing_id bigint, campaign_id bigint, batch_no int, attempt int, "
    "status int, body string, received_at timestamp_ntz"
)


def through(sender_factory: Callable[[], Send], parallelism: int = 8) -> Transport:
    """Send with ``sender_factory()(kind, key, body) -> (status, reply)``.

    The factory is called once per task, so connections and credentials stay on the
    executors; at most ``parallelism`` tasks send at a time.
    """

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = sender_factory()
        for batch in batches:
            requests = zip(*(batch[c].to_pylist() for c in ("kind", "batch_key", "body")))
            replies = [send(*request) for request in requests]
            status = pa.array([status for status, _ in replies], pa.int32())
            reply = pa.array([text for _, text in replies], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, status, reply], [*batch.schema.names, "status", "reply"])

    def send_all(requests: DataFrame) -> DataFrame:
        answered = requests.withColumns({"status": F.lit(None).cast("int"), "reply": F.lit(None).cast("string")})
        return requests.repartition(parallelism, "batch_key").mapInArrow(send_batches, answered.schema)

    return send_all


def recorded(answers: DataFrame) -> Transport:
    """Answer the n-th sending of a request with its n-th row of ``answers``, or not at all.

    ``answers`` (answer_id, kind, campaign_id, mailing_id, batch_no, status, body)
    name a request by its campaign, or by its dialer list where the campaign is null.
    """
    request = ["kind", "campaign_id", "mailing_id", "batch_no"]
    turn = F.row_number().over(Window.partitionBy(*request).orderBy("answer_id"))
    listed = answers.dropDuplicates(["answer_id"]).withColumn("attempt", turn)
    listed = listed.select(*[F.col(c).alias(f"_{c}") for c in [*request, "attempt"]], "status", F.col("body").alias("reply"))

    def answer(requests: DataFrame) -> DataFrame:
        asked_list = F.when(requests["campaign_id"].isNull(), requests["mailing_id"])
        same = (
            (requests["kind"] == listed["_kind"])
            & (requests["attempt"] == listed["_attempt"])
            & requests["campaign_id"].eqNullSafe(listed["_campaign_id"])
            & asked_list.eqNullSafe(listed["_mailing_id"])
            & requests["batch_no"].eqNullSafe(listed["_batch_no"])
        )
        return requests.join(listed, same, "left").select(requests["*"], "status", "reply")

    return answer


def is_final(status: Column) -> Column:
    """Whether a reply ends its request; no answer, 429 and 5xx do not."""
    return F.coalesce((status != 429) & (status < 500), F.lit(False))


def _receipts(requests: DataFrame, kind: str, receipts_dir: str) -> DataFrame:
    return requests.sparkSession.read.schema(RECEIPT_SCHEMA).parquet(receipts_dir).where(F.col("kind") == kind)


def _unfinished(requests: DataFrame, kind: str, receipts_dir: str) -> DataFrame:
    """Requests without a final reply, with ``attempt``, the number of the next sending."""
    if not path_exists(requests.sparkSession, receipts_dir):
        return requests.withColumn("attempt", F.lit(1))
    tried = _receipts(requests, kind, receipts_dir).groupBy("batch_key").agg(
        F.max("attempt").alias("attempt"), F.bool_or(is_final(F.col("status"))).alias("finished")
    )
    joined = requests.join(tried, "batch_key", "left").where("finished is null or not finished")
    return joined.drop("finished").withColumn("attempt", F.coalesce(F.col("attempt") + 1, F.lit(1)))


def _in_steps(waiting: DataFrame, step_requests: int) -> tuple[DataFrame, int]:
    """``waiting`` stored by ``step``, so that a step reads its own requests only, and the number of steps."""
    steps = -(-waiting.count() // step_requests)
    if not steps:
        return waiting, 0
    dealt = waiting.withColumn("step", F.pmod(F.xxhash64("batch_key"), F.lit(steps)).cast("int"))
    spread = dealt.repartition("step", F.pmod(F.hash("batch_key"), F.lit(STEP_FILES)))
    return stored(spread, "delivery-steps", ["step"]), steps


def deliver(
    requests: DataFrame,
    kind: str,
    transport: Transport,
    receipts_dir: str,
    attempts: int = ATTEMPTS,
    step_requests: int = STEP_REQUESTS,
) -> DataFrame:
    """Send every request of ``kind`` until it is finished; return all its receipts.

    ``requests`` has ``batch_key`` and ``body`` and optionally ``mailing_id``,
    ``campaign_id`` and ``batch_no``; equal keys are one request. Requests and receipts
    are read once for each round of sendings, however many steps it takes; ``requests``
    should be a stored table.
    """
    shaped = requests.select(
        *[(F.col(c) if c in requests.columns else F.lit(None)).cast(t).alias(c) for c, t in REQUEST_COLUMNS.items()]
    ).dropDuplicates(["batch_key"]).withColumn("kind", F.lit(kind))
    for _ in range(attempts):
        waiting, steps = _in_steps(_unfinished(shaped, kind, receipts_dir), step_requests)
        for step in range(steps):
            transport(waiting.where(F.col("step") == step).drop("step")).select(
                "batch_key", "kind", "mailing_id", "campaign_id", "batch_no", "attempt", "status",
                F.col("reply").alias("body"), F.localtimestamp().alias("received_at"),
            ).write.mode("append").parquet(receipts_dir)
        if not steps:
            break
    if not path_exists(requests.sparkSession, receipts_dir):
        return requests.sparkSession.createDataFrame([], RECEIPT_SCHEMA)
    return _receipts(requests, kind, receipts_dir)


def delivered(receipts: DataFrame) -> DataFrame:
    """The last receipt of each request, with its outcome class; ``attempt`` is the number of sendings."""
    last = receipts.groupBy("kind", "batch_key").agg(F.max_by(F.struct(*receipts.columns), "attempt").alias("last")).select("last.*")
    answered = F.when(F.col("status").isNull(), F.lit("no_answer")).when(F.col("status") == 204, F.lit("ok"))
    return last.withColumn("outcome", answered.otherwise(reply_outcome()))


def receipts_as_replies(receipts: DataFrame) -> DataFrame:
    """Receipts in the shape of the dialer reply log, for the reply operators."""
    return receipts.select(
        F.xxhash64("batch_key", "kind", "attempt").alias("reply_id"),
        "kind",
        F.col("batch_key").alias("request_key"),
        "mailing_id",
        "campaign_id",
        "status",
        "body",
        "received_at",
    )
