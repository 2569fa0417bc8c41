"""Classify a finding's severity from its script output, as an alternative to the keyword rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    lit,
    lower,
    mode,
    regexp_extract_all,
    sort_array,
)

from wardlight.functions.text import is_present
from wardlight.functions.times import timestamp_literal
from wardlight.session import checkpoint

HASHED_TERMS = 1 << 14
MAX_ITERATIONS = 15
REGULARIZATION = 0.05


def split_findings(
    findings: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split findings with script output into train (before ``cutoff``) and test (at or after)."""
    with_output = findings.filter(is_present(col("script_output")))
    is_train = col("ts") < timestamp_literal(cutoff)
    return with_output.filter(is_train), with_output.filter(~is_train)


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on output unigrams and bigrams, or return None for empty input.

    Most outputs differ only in their numbers, so they deduplicate to a few weighted examples.
    """
    weighted = checkpoint(_with_terms(examples).groupBy("terms", "severity").count())
    if weighted.isEmpty():
        return None
    indexer = StringIndexer(inputCol="severity", outputCol="label").fit(weighted)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=HASHED_TERMS,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            regParam=REGULARIZATION,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_severity", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(weighted))


def predict(model: PipelineModel | None, findings: DataFrame) -> DataFrame:
    """Return each finding's stored and predicted severity, or no rows if ``model`` is None."""
    if model is None:
        scored = findings.filter(lit(False)).withColumn(
            "predicted_severity", col("severity")
        )
    else:
        scored = model.transform(_with_terms(findings))
    return scored.select("id", "severity", "predicted_severity")


def evaluate(predictions: DataFrame, examples: DataFrame) -> dict:
    """Return the accuracy of the model and of the training set's majority-class baseline."""
    majority_class = examples.select(mode("severity", deterministic=True)).scalar()
    correct = predictions.select(
        (col("severity") == col("predicted_severity")).cast("int").alias("accuracy"),
        (col("severity") == majority_class).cast("int").alias("baseline_accuracy"),
    )
    return (
        correct.agg(*[avg(name).alias(name) for name in correct.columns])
        .first()
        .asDict()
    )


def _with_terms(findings: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("script_output"), lit(r"\p{L}+"), 0)
    tokenized = findings.withColumn("words", words)
    with_bigrams = NGram(inputCol="words", outputCol="pairs").transform(tokenized)
    return with_bigrams.withColumn("terms", sort_array(array_union("words", "pairs")))
