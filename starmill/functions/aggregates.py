"""Aggregate functions with consistent null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def unique_value_or_null(value: Column | str) -> Column:
    """Return the group's only distinct non-null value, or null if it has none or several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def has_conflicting_values(value: Column | str) -> Column:
    """Check whether the group has multiple distinct non-null values, avoiding a distinct count's extra shuffle."""
    return ~F.min(value).eqNullSafe(F.max(value))
