"""Lenient numeric parsing: invalid or out-of-range values give null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nanvl,
    regexp_replace,
    try_divide,
    when,
)

# Stakes exceed 2**53 and their sums exceed 2**63, so neither double nor bigint can hold a total.
STAKE_TOTAL_TYPE = "decimal(38,0)"

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?\s*+\z"


def parse_exact_integer(text: Column, sql_type: str) -> Column:
    """Parse ``text`` losslessly as a ``sql_type`` integer; ``5.0`` gives 5, ``5.5`` gives null."""
    rounded = text.try_cast(STAKE_TOTAL_TYPE)
    is_integral = _significant_digits(text) == _significant_digits(
        rounded.cast("string")
    )
    exact_decimal = when(text.rlike(_NUMBER_PATTERN) & is_integral, rounded)
    return coalesce(
        text.try_cast("bigint").try_cast(sql_type), exact_decimal.try_cast(sql_type)
    )


def real_number(text: Column) -> Column:
    """Parse ``text`` as a finite double; placeholders like ``-``, ``5%`` and ``NaN`` give null."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(value), value)


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite; null input gives null."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it in averages."""
    return nanvl(value, lit(None).cast("double"))


def sum_stake(stake: Column) -> Column:
    """Aggregate non-null stakes into an exact sum, or 0 if there are none."""
    return coalesce(F.sum(stake.cast(STAKE_TOTAL_TYPE)), lit(0).cast(STAKE_TOTAL_TYPE))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null if ``denominator`` is 0. Decimal division would lose precision."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def _significant_digits(number: Column) -> Column:
    """Return the mantissa's digits without leading or trailing zeros, used to detect rounding."""
    return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))
