"""Learned propensity of a debtor's next contact to end in a blocking outcome.

Call lists can be ordered by it: a debtor likely to answer with a blocking
outcome (56-59) is called later.

The model learns from one row per past attempt, which holds only what was known
before it (``attempts.attempt_training_rows``), and is asked with the same features
as of the run clock. A logistic regression (Spark ML, trained in the JVM over the
distributed table) is fitted on the attempts of most debtors and evaluated on those
of the others, so it is judged on debtors it has never seen.
"""

from __future__ import annotations

import dataclasses

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calllists.functions.clock import at
from calllists.operators.attempts import attempt_training_rows, with_history
from calllists.rules import Rules
from calllists.workspace import stored

FEATURES = ["is_new", "blocked_share", "last_blocked", "recency", "attempts", "debts", "by_message", "by_robot"]

#: Channels told apart from a voice call, as the attempt log names them. Call lists are for voice calls.
MESSAGE, ROBOT, VOICE = "mensagem", "robô", "voz"
#: A debtor's share of blocking outcomes starts as if this many of so many attempts had been blocking.
PRIOR_BLOCKED, PRIOR_ATTEMPTS = 1, 3


@dataclasses.dataclass(frozen=True)
class PropensityModel:
    model: object
    held_out_auc: float
    train_rows: int
    test_rows: int


def features(rows: DataFrame) -> DataFrame:
    """``rows`` (attempts with their history) with the numeric features of the model."""
    days = F.timestamp_diff("HOUR", F.col("last_attempt_at"), F.col("attempted_at")) / 24
    channel = F.coalesce("channel", F.lit(VOICE))
    return rows.select(
        *[c for c in rows.columns if c != "last_blocked"],
        (F.col("prior_attempts") == 0).cast("double").alias("is_new"),
        ((F.col("prior_blocked") + PRIOR_BLOCKED) / (F.col("prior_attempts") + PRIOR_ATTEMPTS)).alias("blocked_share"),
        F.coalesce(F.col("last_blocked").cast("double"), F.lit(0.0)).alias("last_blocked"),
        F.coalesce(1 / (1 + days), F.lit(0.0)).alias("recency"),
        F.log1p("prior_attempts").alias("attempts"),
        F.log1p("due_installments").alias("debts"),
        (channel == MESSAGE).cast("double").alias("by_message"),
        (channel == ROBOT).cast("double").alias("by_robot"),
    )


def fit(table: DataFrame, held_out_buckets: int = 5, seed: int = 17) -> PropensityModel:
    """Fit on debtors outside one hash bucket; report the AUC on that bucket."""
    bucket = F.pmod(F.xxhash64("debtor_id", F.lit(seed)), F.lit(held_out_buckets))
    labelled = table.withColumn("label", F.col("blocked").cast("double"))
    train, test = labelled.where(bucket != 0), labelled.where(bucket == 0)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return PropensityModel(model, float(auc), train.count(), test.count())


def next_calls(call_history: DataFrame, installments: DataFrame, rules: Rules) -> DataFrame:
    """A voice call at the run clock to each debtor with a debt or an earlier attempt."""
    debtors = installments.select("debtor_id").union(call_history.select("debtor_id")).distinct()
    return debtors.select("debtor_id", at(rules.as_of).alias("attempted_at"), F.lit(VOICE).alias("channel"))


def blocking_outcome_propensity(
    call_history: DataFrame, installments: DataFrame, rules: Rules
) -> tuple[DataFrame, PropensityModel]:
    """Score and features of each debtor's next call, and the fitted model."""
    past = attempt_training_rows(call_history.where(F.col("attempted_at") < at(rules.as_of)), installments, rules)
    # The fit makes one pass per iteration; a stored table keeps the history
    # from being worked out again on each pass.
    model = fit(stored(features(past), "propensity-training"))
    calls = with_history(next_calls(call_history, installments, rules), call_history, installments, rules)
    scored = model.model.transform(features(calls))
    return scored.select("debtor_id", *FEATURES, vector_to_array("probability")[1].alias("score")), model
