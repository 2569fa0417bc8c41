"""Helpers that extend Spark's array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, flatten, transform


def or_empty(items: Column) -> Column:
    """Return ``items``, or an empty array if it is null."""
    return coalesce(items, array())


def flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each item and flatten the results, treating null arrays as empty."""
    return or_empty(flatten(transform(items, lambda item: or_empty(func(item)))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return transform(array(value), body)[0]
