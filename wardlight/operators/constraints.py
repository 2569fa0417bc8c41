"""Column constraints as data-quality checks. Writers enforce them because Parquet does not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class Constraints:
    """Non-null columns, maximum lengths in code points, and exclusive bounds on absolute values."""

    required: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    below: Mapping[str, float] = field(default_factory=dict)

    def breaches(self) -> list[tuple[str, str, Column]]:
        """Return (column name, violation type, violation predicate) for each rule."""
        return [
            *[(name, "required", col(name).isNull()) for name in self.required],
            *[
                (name, "too_long", length(name) > limit)
                for name, limit in self.max_length.items()
            ],
            # NaN is greater than every number in Spark, so it is out of range as well.
            *[
                (name, "out_of_range", F.abs(name) >= bound)
                for name, bound in self.below.items()
            ],
        ]


def violations(
    df: DataFrame, constraints: Constraints, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per violation, with ``keep_cols``, ``column_name`` and ``violation``.

    Rules for columns not yet present in ``df`` are skipped.
    """
    checks = [
        when(
            predicate,
            struct(lit(name).alias("column_name"), lit(kind).alias("violation")),
        )
        for name, kind, predicate in constraints.breaches()
        if name in df.columns
    ]
    return df.select(*keep_cols, inline(array_compact(array(*checks))))


def count_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count violating rows in a single pass, returning one row per rule."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            lit(kind).alias("violation"),
            count("*").alias("checked_rows"),
            count_if(predicate).alias("violating_rows"),
        )
        for name, kind, predicate in constraints.breaches()
    ]
    return df.agg(array(*counts).alias("rules")).select(inline("rules"))
