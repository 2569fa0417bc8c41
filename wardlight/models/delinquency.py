"""Forecast which healthy validators will become delinquent within a day."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    log1p,
    struct,
    unix_micros,
    when,
)

from wardlight.functions.numbers import is_finite
from wardlight.functions.times import DAY, timestamp_literal, shift_time
from wardlight.operators.joins import lookup_join
from wardlight.operators.ordered import annotate, lead, last_non_null, previous
from wardlight.session import checkpoint

HORIZON = DAY
MAX_ITERATIONS = 15
REGULARIZATION = 0.001


def build_examples(state: DataFrame) -> DataFrame:
    """Build labelled examples from healthy snapshots that have a follow-up within a day.

    The label is ``became_delinquent``. The features in ``signs`` are point-in-time correct: vote
    lag behind the leading validator at the same timestamp, root lag behind the vote, skip rate,
    and the previous snapshot's skip rate and delinquency status.
    """
    metric_cols = "is_delinquent", "skip_rate", "last_vote", "root_slot"
    state = state.select("identity_key", "ts", *metric_cols)
    snapshots = state.fillna({"is_delinquent": False}).withColumn(
        "age", -unix_micros("ts")
    )
    # Rows are ordered newest first, so the preceding row is the later snapshot.
    timeline = annotate(
        snapshots,
        ["identity_key"],
        ["age"],
        next_ts=previous("ts"),
        next_outage=last_non_null(when(col("is_delinquent"), col("ts"))),
        before=lead(struct("skip_rate", "is_delinquent")),
    )
    horizon_end = shift_time("ts", HORIZON)
    healthy = timeline.filter(~col("is_delinquent") & (col("next_ts") <= horizon_end))
    leading_votes = state.groupBy("ts").agg(F.max("last_vote").alias("leading_vote"))
    vote = col("last_vote").cast("double")
    features = [
        col("leading_vote") - vote,
        vote - col("root_slot"),
        col("skip_rate"),
        col("before.skip_rate"),
        col("before.is_delinquent").cast("double"),
    ]
    return lookup_join(healthy, leading_votes, ["ts"]).select(
        "identity_key",
        "ts",
        coalesce(col("next_outage") <= horizon_end, lit(False)).alias(
            "became_delinquent"
        ),
        array(*map(_log_scale, features)).alias("signs"),
    )


def forecast(state: DataFrame, start: datetime) -> DataFrame:
    """Predict ``risk`` for examples at or after ``start`` with a model trained on earlier data.

    Training data ends one horizon before ``start`` to prevent label leakage.
    """
    all_examples = checkpoint(build_examples(state)).withColumn(
        "features", array_to_vector("signs")
    )
    train_df = _with_label(
        all_examples.filter(col("ts") < timestamp_literal(start - HORIZON))
    )
    test_df = all_examples.filter(col("ts") >= timestamp_literal(start))
    if train_df.isEmpty():
        scored = test_df.withColumn("risk", lit(0.5))
    else:
        model = LogisticRegression(
            family="binomial", maxIter=MAX_ITERATIONS, regParam=REGULARIZATION
        ).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.select("identity_key", "ts", "became_delinquent", "risk")


def area_under_curve(forecasts: DataFrame) -> float:
    """Return the ROC AUC of ``risk``, where 0.5 is random and 1 is perfect."""
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
        _with_label(forecasts)
    )


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", col("became_delinquent").cast("double"))


def _log_scale(value: Column) -> Column:
    """Apply ``log1p``, mapping null, negative and non-finite values to 0."""
    return when(is_finite(value) & (value > 0), log1p(value)).otherwise(0.0)
