"""Joins that tolerate key skew in the left table, and union helpers."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

JoinKeys = str | Sequence[str] | Mapping[str, str]


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``right`` onto ``left`` with a plan that is eligible for Spark's skew join optimisation.

    ``on`` either names join keys common to both sides, which appear once in the result, or maps left
    columns to right ones. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Null keys
    never match unless ``match_nulls`` is set.

    Adaptive query execution (AQE) broadcasts the right side if it turns out to be small. Otherwise it
    splits a skewed left partition across several tasks, but only if both sides come directly from a
    shuffle. A plain join would reuse the partitioning of a right side that was just grouped by the
    join key, which disables skew handling. Null-safe equality partitions by its own expressions, so
    both sides are always shuffled.
    """
    key_map = _normalize_join_keys(on)
    if not match_nulls:
        right = drop_null_keys(right, key_map.values())
        left = drop_null_keys(left, key_map) if how in ("inner", "left_semi") else left
    right_aliases = {
        key: f"_right_{key}" for left_key, key in key_map.items() if key == left_key
    }
    conditions = [
        col(left_key).eqNullSafe(col(right_aliases.get(key, key)))
        for left_key, key in key_map.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*right_aliases.values())


def drop_null_keys(df: DataFrame, key: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any key column. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(functools.reduce(operator.and_, map(isnotnull, key)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_with_label(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union tables, prepending a column with the name of each row's source table."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def _normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    if isinstance(on, Mapping):
        return on
    return {key: key for key in ([on] if isinstance(on, str) else on)}
