"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC; naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``to_utc(dt)`` as a timestamp literal."""
    return lit(to_utc(dt))


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Truncate ``time`` to the start of its UTC minute, hour or other ``interval``."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(interval)))
    )


def shift_time(time: Column | str, offset: timedelta) -> Column:
    """Shift ``time`` by exactly ``offset``, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(time) + to_microseconds(offset))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(
        floor(unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


@dataclass(frozen=True)
class TimeRange:
    """The half-open time range ``[since, until)``. Either end may be unbounded."""

    since: datetime | None = None
    until: datetime | None = None

    def holds(self, time: str) -> Column:
        """Check whether the timestamp in the column ``time`` falls within the range."""
        return self._spans(col(time), lambda bound: bound)

    def touches_day(self, date_col: str) -> Column:
        """Check whether the UTC day in ``date_col`` overlaps the range."""
        return self._spans(col(date_col), utc_day)

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Check whether the range overlaps a period; a null in ``end_col`` means it is ongoing."""
        overlap_start = (
            greatest(start_col, timestamp_literal(self.since))
            if self.since
            else col(start_col)
        )
        overlap_end = (
            least(end_col, timestamp_literal(self.until))
            if self.until
            else col(end_col)
        )
        return overlap_end.isNull() | (overlap_start < overlap_end)

    def rounded_up(self, interval: timedelta) -> TimeRange:
        """Return the range with both bounds rounded up to a UTC ``interval`` boundary."""

        def round_up(bound: datetime | None) -> datetime | None:
            return bound and to_utc(bound) + (EPOCH - to_utc(bound)) % interval

        return TimeRange(round_up(self.since), round_up(self.until))

    def _spans(
        self, value: Column, convert_bound: Callable[[Column], Column]
    ) -> Column:
        in_range = lit(True)
        if self.since:
            in_range &= value >= convert_bound(timestamp_literal(self.since))
        if self.until:
            in_range &= value <= convert_bound(
                timestamp_literal(to_utc(self.until) - timedelta.resolution)
            )
        return in_range


ALL_TIME = TimeRange()
