"""Expressions for trimming, case normalization and detecting spreadsheet missing-value markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, btrim, lit, lower, trim, when

# Strings that represent a missing value. "NA" is excluded because it is a valid country code and region.
MISSING_MARKERS = ("N/A", "n/a", "#N/A", "NaN", "NULL", "null", "None")

_SPACE_AND_CONTROLS = "".join(map(chr, range(ord(" ") + 1)))


def is_missing_marker(text: Column) -> Column:
    return text.isin(*MISSING_MARKERS)


def trim_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs, line breaks and other control characters."""
    return btrim(text, lit(_SPACE_AND_CONTROLS))


def fold(text: Column) -> Column:
    """Trim spaces and lowercase the text for case-insensitive comparison."""
    return lower(trim(text))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return array_compact(array(*labels).cast("array<string>"))
