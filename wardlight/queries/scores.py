"""Compute, store and query security scores."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans import scores
from wardlight.queries.validators import scan_targets
from wardlight.schemas import FINDINGS, OPEN_PORTS, SECURITY_SCORES
from wardlight.services.history import get_current_targets, starting_from
from wardlight.services.scores import (
    DAILY_SCORES,
    backfill_daily_scores,
    score_and_save,
)
from wardlight.sinks.tables import Warehouse
from wardlight.sources.tables import read_table, read_tables

EXAMPLE_RUN_TIME = datetime(2025, 3, 24, tzinfo=timezone.utc)


def security_score_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = EXAMPLE_RUN_TIME,
    limit: int | None = None,
    keep_old: bool = False,
) -> DataFrame:
    """Score every target from its latest scans, then save and return the new scores."""
    base_warehouse = Warehouse.open(spark, warehouse_dir)
    with starting_from(data_dir, base_warehouse, SECURITY_SCORES) as warehouse:
        targets = get_current_targets(data_dir, warehouse, limit)
        scan_tables = [
            warehouse.read_or(data_dir, spec) for spec in (OPEN_PORTS, FINDINGS)
        ]
        new_scores, _ = score_and_save(
            targets, *scan_tables, warehouse, run_time, keep_old
        )
    return new_scores


def score_table_replace_day(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = EXAMPLE_RUN_TIME,
) -> DataFrame:
    """Merge a scoring run into the score history, and return the whole history."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    security_score_run(spark, data_dir, warehouse.root, run_time)
    return warehouse.read(SECURITY_SCORES)


def score_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target count and the average, minimum and maximum score."""
    exposure = scores.host_exposure(
        scan_targets(spark, data_dir), *_read_scan_tables(spark, data_dir)
    )
    return scores.summarize_scores(exposure.select(scores.score_from_counts()))


def relative_security_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores scaled so that 100 means no exposure and 0 is the worst target."""
    return scores.relative_scores(
        scan_targets(spark, data_dir), *_read_scan_tables(spark, data_dir)
    )


def score_history_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill each host's daily scores from the stored scans, and return the written table."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    scan_tables = [warehouse.read_or(data_dir, spec) for spec in (OPEN_PORTS, FINDINGS)]
    backfill_daily_scores(*scan_tables, warehouse)
    return warehouse.read(DAILY_SCORES)


def latest_security_scores(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the latest stored score for each host."""
    return scores.latest_scores(read_table(spark, data_dir, SECURITY_SCORES), limit)


def score_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a host's stored score decreased, with the cause."""
    return scores.score_drops(read_table(spark, data_dir, SECURITY_SCORES))


def _read_scan_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, OPEN_PORTS, FINDINGS)
