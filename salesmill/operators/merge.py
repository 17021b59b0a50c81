"""Operators that merge source rows into a target table by key.

Target keys are unique and non-null. Source keys must be too, unless a function says
otherwise: use ``last_per_key`` to deduplicate them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from salesmill.functions.text import matching_labels
from salesmill.operators.joins import lookup_join, drop_null_keys

ACTION = "action"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"


def distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys, excluding any with a null column since they cannot identify a row."""
    return drop_null_keys(df, key).select(*key).distinct()


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the last row per key, sorting ascending by ``order_by`` and then the other columns, nulls first.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key before the shuffle.
    """
    other_columns = [column for column in df.columns if column not in (*key, *order_by)]
    last_row = F.max(struct(*order_by, *other_columns)).alias("_last")
    return df.groupBy(*key).agg(last_row).select(*key, "_last.*").select(*df.columns)


def stale_keys(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the target keys that are missing from the source. Source keys may be duplicated or null."""
    return target.select(*key).join(distinct_keys(source, key), list(key), "left_anti")


def delete_missing(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep only the target rows whose key exists in the source. Both sides may have duplicate keys."""
    return lookup_join(target, distinct_keys(source, key), key, "left_semi")


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert source rows into the target. Source values, including nulls, overwrite target values.

    ``action`` is ``inserted``, ``overwritten`` or ``kept``.
    """
    action = (
        when(isnull("_stored"), "inserted")
        .when(isnull("_fresh"), "kept")
        .otherwise("overwritten")
    )
    merged = _join_stored_and_fresh(target, source, key).select(
        *key, "_newest.*", action.alias(ACTION)
    )
    return merged.select(*target.columns, ACTION)


def compute_change_set(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute the changes that turn the target into the source, with an ``action`` for every key in either.

    Rows hold the source values, or the target values for a delete. ``changed_columns`` lists the
    columns that an update modifies.
    """
    old, new = col("_stored"), col("_fresh")
    action = (
        when(old.isNull(), INSERT)
        .when(new.isNull(), DELETE)
        .when(old == new, UNCHANGED)
        .otherwise(UPDATE)
    )
    change_flags = {
        column: (old != new) & ~old[column].eqNullSafe(new[column])
        for column in target.columns
        if column not in key
    }
    changes = _join_stored_and_fresh(target, source, key).select(
        *key,
        "_newest.*",
        action.alias(ACTION),
        matching_labels(change_flags).alias("changed_columns"),
    )
    return changes.select(*target.columns, ACTION, "changed_columns")


def init_history(df: DataFrame, load_id: int) -> DataFrame:
    """Initialise an SCD Type 2 history with every row as an open version starting at the given load."""
    return df.withColumns(
        {"from_load": lit(load_id), "closed_by_load": lit(None).cast("int")}
    )


def merge_history(
    history: DataFrame, source: DataFrame, key: Sequence[str], load_id: int
) -> DataFrame:
    """Merge a full load into an SCD Type 2 history: close changed or deleted versions and open new ones."""
    value_columns = [column for column in source.columns if column not in key]
    is_open = col("closed_by_load").isNull()
    current = history.filter(is_open).select(
        *key, struct(*value_columns).alias("_stored"), "from_load"
    )
    joined = current.join(
        source.select(*key, struct(*value_columns).alias("_fresh")), list(key), "full"
    )

    has_changed = ~col("_stored").eqNullSafe(col("_fresh"))
    old_version = struct(
        "_stored.*", "from_load", when(has_changed, load_id).alias("closed_by_load")
    )
    new_version = struct(
        "_fresh.*",
        lit(load_id).alias("from_load"),
        lit(None).cast("int").alias("closed_by_load"),
    )
    # When a corrected load is merged again, outdated versions opened by that same load are dropped, not closed.
    keep_old = isnotnull("_stored") & ~(has_changed & (col("from_load") == load_id))
    versions = array(
        when(keep_old, old_version),
        when(isnotnull("_fresh") & has_changed, new_version),
    )
    return history.filter(~is_open).unionByName(
        joined.select(*key, inline(array_compact(versions)))
    )


def _join_stored_and_fresh(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join on the key, packing each side's non-key columns into a struct that is null if unmatched."""
    values = struct(*[column for column in target.columns if column not in key])
    joined = target.select(*key, values.alias("_stored")).join(
        source.select(*key, values.alias("_fresh")), list(key), "full"
    )
    return joined.withColumn("_newest", coalesce("_fresh", "_stored"))
