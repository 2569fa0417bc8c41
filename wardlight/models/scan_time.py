"""Predict the duration of a host's vulnerability scan."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    timestamp_micros,
    unix_micros,
)

from wardlight.functions.numbers import is_finite
from wardlight.functions.scan_profiles import PLANNED_SECONDS, profile_details
from wardlight.functions.times import timestamp_literal
from wardlight.operators.timelines import as_of_join
from wardlight.schemas import HOST
from wardlight.session import checkpoint

REGULARIZATION = 0.001

# Clamp log predictions to this magnitude so that exp() returns a finite, positive double.
MAX_LOG = 700.0


def build_duration_examples(reports: DataFrame, ports: DataFrame) -> DataFrame:
    """Return reports with a valid duration, each joined to its latest prior ``open_ports`` count."""
    seconds = col("scan_seconds")
    scans = (
        reports.filter(is_finite(seconds) & (seconds > 0))
        .select("report_id", *HOST, "scan_type", seconds, col("scanned_at").alias("ts"))
        .distinct()
    )
    # Shift by one microsecond so the as-of join matches only strictly earlier port scans.
    valid_from = timestamp_micros(unix_micros("ts") + 1).alias("ts")
    port_scans = ports.groupBy(*HOST, valid_from).agg(
        count_distinct("port", "protocol").alias("open_ports")
    )
    return as_of_join(scans, checkpoint(port_scans), HOST)


def predict_durations(
    reports: DataFrame, ports: DataFrame, start: datetime
) -> DataFrame:
    """Return ``predicted_seconds`` for reports at or after ``start``, training on earlier reports.

    Duration is modelled as a power law in the profile's probed port count and the host's open port
    count. This also generalizes to profiles not seen in training.
    """
    features = [
        log(profile_details(col("scan_type"))["ports_probed"]),
        log1p(coalesce("open_ports", lit(0))),
        col("open_ports").isNull().cast("double"),
    ]
    scans = checkpoint(build_duration_examples(reports, ports)).withColumns(
        {"features": array_to_vector(array(*features)), "label": log("scan_seconds")}
    )
    is_train = col("ts") < timestamp_literal(start)
    train_df = scans.filter(is_train)
    test_df = scans.filter(~is_train)

    min_seconds, max_seconds = train_df.agg(
        F.min("scan_seconds"), F.max("scan_seconds")
    ).first()
    if min_seconds == max_seconds:
        predicted = lit(min_seconds or PLANNED_SECONDS)
    else:
        model = LinearRegression(solver="normal", regParam=REGULARIZATION).fit(train_df)
        test_df = model.transform(test_df)
        predicted = exp(greatest(least("prediction", lit(MAX_LOG)), lit(-MAX_LOG)))
    return test_df.select(
        "report_id", "scan_seconds", predicted.alias("predicted_seconds")
    )


def evaluate(predictions: DataFrame) -> dict:
    """Return the mean absolute error in seconds for the model and the fixed planning baseline."""
    actual = col("scan_seconds")
    errors = predictions.agg(
        avg(F.abs(actual - col("predicted_seconds"))).alias("model_error"),
        avg(F.abs(actual - PLANNED_SECONDS)).alias("planning_error"),
    )
    return errors.first().asDict()
