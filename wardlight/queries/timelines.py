"""Time series for charts, for all validators or one ``identity``, from ``since`` to ``until``.

The time range acts as a filter on the full history: its boundaries never introduce a change event
or truncate a period. Identity filters and, where safe, date filters are pushed down to the scan.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.times import HOUR, TimeRange
from wardlight.plans import open_ports, validator_history
from wardlight.queries.metadata import EXAMPLE_IDENTITY
from wardlight.schemas import OPEN_PORTS, VALIDATORS_STATE
from wardlight.sources.tables import read_table

EXAMPLE_SINCE = datetime(2025, 3, 5, 6, tzinfo=timezone.utc)
EXAMPLE_UNTIL = datetime(2025, 3, 19, tzinfo=timezone.utc)


def validator_hourly_history(
    spark: SparkSession,
    data_dir: str,
    identity: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Downsample each validator's state history to one point per hour for charting."""
    state = read_table(
        spark, data_dir, VALIDATORS_STATE, TimeRange(since, until).rounded_up(HOUR)
    )
    return validator_history.hourly_points(_filter_by_identity(identity, state))


def validator_version_history(
    spark: SparkSession,
    data_dir: str,
    identity: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the periods during which each validator ran each software version."""
    state = _filter_by_identity(identity, read_table(spark, data_dir, VALIDATORS_STATE))
    periods = validator_history.version_periods(state)
    return periods.filter(TimeRange(since, until).overlaps("valid_from", "valid_to"))


def open_port_history(
    spark: SparkSession,
    data_dir: str,
    identity: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the open and close events for each host and port."""
    ports = _filter_by_identity(
        identity, read_table(spark, data_dir, OPEN_PORTS, TimeRange(until=until))
    )
    return open_ports.port_changes(ports).filter(TimeRange(since).holds("ts"))


def validator_timeline(
    spark: SparkSession,
    data_dir: str,
    identity: str | None = EXAMPLE_IDENTITY,
    since: datetime | None = EXAMPLE_SINCE,
    until: datetime | None = EXAMPLE_UNTIL,
) -> DataFrame:
    """Return a validator's hourly points, version periods and port changes in a time range."""
    queries = validator_hourly_history, validator_version_history, open_port_history
    histories = [query(spark, data_dir, identity, since, until) for query in queries]
    return validator_history.build_timeline(*histories)


def _filter_by_identity(identity: str | None, df: DataFrame) -> DataFrame:
    return df if identity is None else df.filter(df.identity_key == identity)
