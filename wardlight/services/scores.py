"""Score service: score each target from its latest scans and save one score per host and day."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from wardlight.plans import scores
from wardlight.schemas import HOST, SECURITY_SCORES, TableSpec
from wardlight.session import checkpoint
from wardlight.sinks.tables import Warehouse

log = logging.getLogger(__name__)

DAILY_SCORES = TableSpec(
    "daily_scores",
    {
        "ip_address": "string",
        "identity_key": "string",
        "day": "date",
        "ports_ts": "timestamp",
        "vulnerabilities_ts": "timestamp",
        "open_ports_count": "int",
        "vulnerabilities_count": "int",
        "security_score": "int",
    },
    key=(*HOST, "day"),
    day_of="day",
)


def score_and_save(
    targets: DataFrame,
    ports: DataFrame,
    findings: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    keep_old: bool = False,
) -> tuple[DataFrame, dict]:
    """Score the targets, save the scores and return them with the run metrics.

    Each score replaces its host's existing rows for the same day, unless ``keep_old`` is set.
    """
    scores_df = checkpoint(scores.score_hosts(targets, ports, findings, run_time))
    table = warehouse.table(SECURITY_SCORES)
    row_count = (
        table.append_keeping_old(scores_df)
        if keep_old
        else table.replace(scores_df, HOST)
    )
    metrics = scores.summarize_scores(scores_df).first().asDict() | {
        "rows_written": row_count
    }
    log.info("scores: %s", metrics)
    return scores_df, metrics


def backfill_daily_scores(
    ports: DataFrame, findings: DataFrame, warehouse: Warehouse
) -> None:
    """Rebuild daily scores from the stored scans, overwriting the affected day partitions."""
    warehouse.table(DAILY_SCORES).overwrite_partitions(
        scores.daily_score_history(ports, findings)
    )
