"""Schema and constraint validation against a ``TableSpec``, which Spark itself does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from salesmill.functions.parsing import money, whole_number
from salesmill.functions.text import matching_labels
from salesmill.operators.cleaning import POSITION
from salesmill.operators.joins import lookup_join
from salesmill.schemas import INDEX, MONEY, TEXT, INTEGER, Field, TableSpec

REJECT_REASON = "reject_reason"

# Optional column with the raw text of a record that the reader could not parse into columns.
MALFORMED_RECORD = "malformed_record"

_HAS_DUPLICATE_KEY = "_shares_key"
_TYPE_RULES = {MONEY: "money", INTEGER: "whole", INDEX: "whole"}


class ValidationRule(NamedTuple):
    """A constraint on a column, with the condition under which a row violates it."""

    column: str
    name: str
    broken: Column


def build_validation_rules(df: DataFrame, spec: TableSpec) -> list[ValidationRule]:
    """Build the rules that apply to ``df``. Columns that already have the expected type get no type rule."""
    dtypes = dict(df.dtypes)
    rules = []
    if MALFORMED_RECORD in dtypes:
        rules.append(
            ValidationRule("record", "field_count", col(MALFORMED_RECORD).isNotNull())
        )
    if _HAS_DUPLICATE_KEY in dtypes:
        rules.append(
            ValidationRule(", ".join(spec.key), "unique", col(_HAS_DUPLICATE_KEY))
        )
    for field in spec.fields:
        has_value = col(field.name).isNotNull()
        if field.required:
            rules.append(ValidationRule(field.name, "not_null", ~has_value))
        if field.type == TEXT and spec.max_text_length is not None:
            too_long = length(field.name) > spec.max_text_length
            rules.append(
                ValidationRule(
                    field.name, f"max_{spec.max_text_length}", has_value & too_long
                )
            )
        if field.type not in (TEXT, dtypes[field.name]):
            cast_failed = _typed(field, dtypes[field.name]).isNull()
            rules.append(
                ValidationRule(
                    field.name,
                    _TYPE_RULES.get(field.type, field.type),
                    has_value & cast_failed,
                )
            )
    return rules


def conform_to_spec(
    df: DataFrame, spec: TableSpec, *extra_columns: str | Column
) -> DataFrame:
    """Select and cast the spec's columns in order, followed by any extra columns and the position column if present.

    Values that cannot be cast become null.
    """
    dtypes = dict(df.dtypes)
    columns = [
        _typed(field, dtypes[field.name]).alias(field.name) for field in spec.fields
    ]
    return df.select(
        *columns, *extra_columns, *([POSITION] if POSITION in dtypes else [])
    )


def violates_any_rule(df: DataFrame, spec: TableSpec) -> Column:
    """Return a non-null boolean column that is true for the rows of ``df`` that fail validation."""
    is_invalid = lit(False)
    for rule in build_validation_rules(df, spec):
        is_invalid |= rule.broken
    return is_invalid


def flag_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Flag otherwise valid rows that share a key, which enables the uniqueness rule."""
    duplicate_keys = (
        get_valid_rows(df, spec)
        .groupBy(*spec.key)
        .agg((count("*") > 1).alias(_HAS_DUPLICATE_KEY))
        .filter(_HAS_DUPLICATE_KEY)
    )
    has_duplicate_key = col(_HAS_DUPLICATE_KEY).isNotNull() & ~violates_any_rule(
        df, spec
    )
    return lookup_join(df, duplicate_keys, spec.key).withColumn(
        _HAS_DUPLICATE_KEY, has_duplicate_key
    )


def get_valid_rows(
    df: DataFrame, spec: TableSpec, *extra_columns: str | Column
) -> DataFrame:
    """Return the rows that pass validation, conformed to the spec."""
    return conform_to_spec(
        df.filter(~violates_any_rule(df, spec)), spec, *extra_columns
    )


def get_rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that fail validation, unchanged, with every violated rule listed in ``reject_reason``."""
    reasons = [
        when(rule.broken, f"{rule.column}: {rule.name}")
        for rule in build_validation_rules(df, spec)
    ]
    return (
        df.filter(violates_any_rule(df, spec))
        .withColumn(REJECT_REASON, concat_ws("; ", *reasons))
        .drop(_HAS_DUPLICATE_KEY)
    )


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows that violate each rule in a single pass over the table."""
    counts = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule"),
            count_if(rule.broken).alias("violations"),
            count("*").alias("rows_checked"),
        )
        for rule in build_validation_rules(df, spec)
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with the columns in which their rows differ."""
    row_count = count("*")
    conflict_flags = {
        column: (F.min(column) != F.max(column))
        | count(column).between(1, row_count - 1)
        for column in sorted(set(df.columns) - set(key))
    }
    is_invalid = col("row_count") > 1
    for column in key:
        is_invalid |= col(column).isNull()
    key_stats = df.groupBy(*key).agg(
        row_count.alias("row_count"),
        matching_labels(conflict_flags).alias("differing_columns"),
    )
    return key_stats.filter(is_invalid)


def _typed(field: Field, actual_type: str) -> Column:
    if actual_type == TEXT and field.type == MONEY:
        return money(field.name)
    if actual_type == TEXT and field.type in (INTEGER, INDEX):
        return whole_number(field.name, field.type)
    return col(field.name).try_cast(field.type)
