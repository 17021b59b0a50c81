"""Row-level cleaning: deduplication, missing values and whitespace trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, when

from salesmill.functions.text import MISSING_MARKERS, trim_blanks

# Optional metadata column with a row's position in its source files. It is not part of the row's data.
POSITION = "position"


def drop_repeats(df: DataFrame) -> DataFrame:
    """Deduplicate rows, treating nulls as equal. If there is a position column, keep the earliest position."""
    if POSITION not in df.columns:
        return df.distinct()
    data_columns = [column for column in df.columns if column != POSITION]
    return df.groupBy(*data_columns).agg(F.min(POSITION).alias(POSITION))


def nullify_missing(
    df: DataFrame,
    markers: Sequence[str] = MISSING_MARKERS,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Replace missing-value markers in string columns, and NaN in floating-point columns, with null."""
    replacements = {}
    for name, data_type in df.select(*columns).dtypes:
        if data_type == "string":
            replacements[name] = when(~col(name).isin(*markers), col(name))
        elif data_type in ("float", "double"):
            replacements[name] = when(~isnan(name), col(name))
    return df.withColumns(replacements)


def trim_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing blanks from every string column."""
    return df.withColumns(
        {
            name: trim_blanks(col(name))
            for name, data_type in df.dtypes
            if data_type == "string"
        }
    )
