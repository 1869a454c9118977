"""Date parsing, validation and arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# This runs three times per order line, so a fast path builds dates directly from their digits. Spark's parser
# is about ten times slower and only handles leap days and invalid dates. Keep the expression short: a filter
# duplicates it, and the JVM does not JIT-compile a generated method larger than 8,000 bytes.
_INT_DATE_SQL = """
    CASE
        WHEN {n} < 10000000 THEN NULL
        WHEN {n} > 99999999 THEN NULL
        WHEN ({n} - 1) % 100 < get(array(0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31), {n} div 100 % 100)
            THEN make_date({n} div 10000, {n} div 100 % 100, {n} % 100)
        ELSE try_to_date(string({n}), 'yyyyMMdd')
    END
"""


def parse_int_date(column: str, strict: bool = False) -> Column:
    """Parse a yyyyMMdd integer column as a date, returning null for invalid values.

    With `strict`, an eight-digit value that is not a valid date raises an error instead.
    """
    parsed_date = F.expr(_INT_DATE_SQL.format(n=f"`{column}`"))
    if not strict:
        return parsed_date
    error = F.raise_error(F.format_string("no such day: %d", column))
    return F.coalesce(
        parsed_date, F.when(F.col(column).between(10_000_000, 99_999_999), error)
    )


def is_impossible_date(column: str) -> Column:
    """Check whether an integer has eight digits but is not a valid yyyyMMdd date. Never returns null."""
    return (
        F.zeroifnull(column).between(10_000_000, 99_999_999)
        & parse_int_date(column).isNull()
    )


def timestamp_to_date(timestamp: Column) -> Column:
    """Cast a timestamp to a date."""
    return timestamp.cast("date")


def null_future_dates(date_col: Column, as_of: date) -> Column:
    """Replace dates after `as_of` with null."""
    return F.when(date_col <= F.lit(as_of), date_col)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_col, "month")


def age_on(as_of: Column | str, birthdate: Column | str) -> Column:
    """Return the age in whole years on `as_of`. The result is negative if `as_of` precedes `birthdate`."""

    def to_month_day(value: Column | str) -> Column:
        return F.month(value) * 100 + F.dayofmonth(value)

    before_birthday = to_month_day(as_of) < to_month_day(birthdate)
    return F.year(as_of) - F.year(birthdate) - before_birthday.cast("int")
