"""Machine learning queries. Predictive models log evaluation metrics for the rows they return."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wardlight.models import (
    delinquency,
    oddity,
    scan_time,
    segments,
    severity,
    templates,
)
from wardlight.plans.vulnerability_scans import script_outputs
from wardlight.queries.validators import scan_targets
from wardlight.schemas import (
    FINDINGS,
    GOSSIP_PEERS,
    OPEN_PORTS,
    VALIDATORS_STATE,
    VULN_REPORTS,
)
from wardlight.session import checkpoint
from wardlight.sources.tables import read_documents, read_table, read_tables

log = logging.getLogger(__name__)

EXAMPLE_HISTORY_SPLIT = datetime(2025, 3, 15, tzinfo=timezone.utc)
EXAMPLE_REPORT_SPLIT = datetime(2025, 3, 22, tzinfo=timezone.utc)


def severity_text_model(
    spark: SparkSession, data_dir: str, split_time: datetime = EXAMPLE_HISTORY_SPLIT
) -> DataFrame:
    """Predict finding severity from ``split_time`` onward, training on earlier script outputs."""
    train_df, test_df = severity.split_findings(
        read_documents(spark, data_dir, FINDINGS), split_time
    )
    predictions = checkpoint(severity.predict(severity.train(train_df), test_df))
    log.info("severity model: %s", severity.evaluate(predictions, train_df))
    return predictions


def delinquency_forecast(
    spark: SparkSession, data_dir: str, split_time: datetime = EXAMPLE_HISTORY_SPLIT
) -> DataFrame:
    """Predict one-day delinquency risk for each healthy snapshot from ``split_time`` onward."""
    forecasts = delinquency.forecast(
        read_table(spark, data_dir, VALIDATORS_STATE), split_time
    )
    log.info(
        "delinquency model: area under ROC %.3f",
        delinquency.area_under_curve(forecasts),
    )
    return forecasts


def scan_time_model(
    spark: SparkSession, data_dir: str, split_time: datetime = EXAMPLE_REPORT_SPLIT
) -> DataFrame:
    """Return predicted and actual vulnerability scan durations from ``split_time`` onward."""
    reports, ports = read_tables(spark, data_dir, VULN_REPORTS, OPEN_PORTS)
    predictions = scan_time.predict_durations(reports, ports, split_time)
    log.info("scan time model: %s", scan_time.evaluate(predictions))
    return predictions


def host_exposure_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into a few segments by their open ports."""
    return segments.exposure_segments(read_table(spark, data_dir, OPEN_PORTS))


def unusual_host_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank targets by how anomalous their ports, findings and address changes are."""
    history_tables = read_tables(spark, data_dir, GOSSIP_PEERS, OPEN_PORTS, FINDINGS)
    return oddity.rank_unusual_hosts(scan_targets(spark, data_dir), *history_tables)


def script_output_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring line templates from script outputs, with their keyword rule results."""
    return templates.extract_output_templates(
        script_outputs(read_documents(spark, data_dir, VULN_REPORTS))
    )
