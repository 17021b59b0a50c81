"""Arithmetic and date expressions shared by the summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc, try_divide

MONEY_TOTAL_TYPE = "decimal(20,2)"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0)).cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def cents(amount: Column | str) -> Column:
    """Convert a monetary amount to exact integer cents."""
    return (_to_column(amount) * 100).cast("bigint")


def month_start(timestamp: Column | str) -> Column:
    return trunc(_to_column(timestamp).cast("date"), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two timezone-naive timestamps, treating every day as 24 hours."""
    return (_to_column(end) - _to_column(start)).cast("interval second").cast("bigint")


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
