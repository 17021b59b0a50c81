"""Exact order statistics that never collect a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from salesmill.operators.ordering import with_running_total


def rank_values(df: DataFrame, group_by: Sequence[str], value_column: str) -> DataFrame:
    """Return one row per group and distinct value, with the value's rank within the group.

    ``copies`` is the value's frequency, ``rows_below`` the number of rows with a smaller value and
    ``group_size`` the group's row count.
    """
    value_counts = df.groupBy(*group_by, value_column).agg(count("*").alias("copies"))
    return with_running_total(value_counts, group_by, [value_column], "copies").select(
        *value_counts.columns,
        (col("running_total") - col("copies")).alias("rows_below"),
        col("group_total").alias("group_size"),
    )


def value_at(value_column: str, position: Column) -> Column:
    """Aggregate ``rank_values`` output to the value at a 0-based position in the sorted group."""
    return F.max(when(col("rows_below") <= position, col(value_column)))


def lower_median(value_column: str) -> Column:
    """Aggregate ``rank_values`` output to the middle value, or the lower of the two middle values."""
    return value_at(value_column, floor((col("group_size") - 1) / 2))


def interpolated_quantile(value_column: str, quantile: float) -> Column:
    """Aggregate ``rank_values`` output to a quantile, interpolating linearly between the two nearest values."""
    position = (col("group_size") - 1) * quantile
    lower = value_at(value_column, floor(position))
    upper = value_at(value_column, ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
