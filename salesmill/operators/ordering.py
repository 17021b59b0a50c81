"""Order-dependent operators for tables and groups too large for one task.

A window function processes each window partition in a single task. These operators instead
range-partition the rows evenly, compute within each partition, and propagate one small summary
from each partition to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from salesmill.operators.joins import lookup_join
from salesmill.schemas import ROW_INDEX
from salesmill.scratch import checkpoint

_PARTITION_ID = "_slice"


def sort_balanced(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort globally, ascending with nulls first, without skewing tied rows into one partition.

    Ties are broken by input partition id, which is stable across task retries.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str] | None = None, start: int = 0
) -> DataFrame:
    """Prepend a consecutive ``row_index`` ordered by ``order_by``, which defaults to all columns."""
    sorted_df = sort_balanced(df, order_by or df.columns)
    partitioned = checkpoint(
        sorted_df.withColumns(
            {_PARTITION_ID: spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Ids are consecutive within a partition, so collect just one row for each: its first id and row count.
    partition_stats = sorted(
        partitioned.groupBy(_PARTITION_ID).agg(F.min("_id"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][_PARTITION_ID] + 1 if partition_stats else 1)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start - first_id
        start += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        col(_PARTITION_ID)
    ]
    return partitioned.select((col("_id") + offset).alias(ROW_INDEX), *df.columns)


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    value_column: str,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_column`` within each group, and ``group_total``.

    ``order_by`` should be unique within a group: tied rows are summed in arbitrary order.
    """
    if not group_by:
        return with_running_total(
            df.withColumn("_all", lit(True)), ["_all"], order_by, value_column
        ).drop("_all")
    partition_key = [*group_by, _PARTITION_ID]
    partitioned = _sort_with_partition_id(df, [*group_by, *order_by])

    # These windows see at most one row per group and partition, however large the group is.
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(_PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*partition_key)
        .agg(F.sum(value_column).alias("_subtotal"))
        .select(
            *partition_key,
            coalesce(F.sum("_subtotal").over(preceding_window), lit(0)).alias(
                "_carried"
            ),
            F.sum("_subtotal").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumn(
        "_within", coalesce(F.sum(value_column).over(running_window), lit(0))
    )
    return lookup_join(local_totals, offsets, partition_key, match_nulls=True).select(
        *df.columns,
        (col("_carried") + col("_within")).alias("running_total"),
        "group_total",
    )


def with_previous(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_by`` values of the preceding row in the group."""
    partition_key = [*group_by, _PARTITION_ID]
    partitioned = _sort_with_partition_id(df, [*group_by, *order_by])
    values = struct(*order_by)

    sort_key = struct(*group_by, *order_by)
    partition_bounds = partitioned.groupBy(_PARTITION_ID).agg(
        array(F.min(sort_key), F.max(sort_key)).alias("_ends")
    )
    boundary_lags = (
        partition_bounds.select(_PARTITION_ID, inline("_ends"))
        .groupBy(*partition_key)
        .agg(F.max(values).alias("_last"))
        .select(
            *partition_key,
            lag("_last")
            .over(Window.partitionBy(*group_by).orderBy(_PARTITION_ID))
            .alias("_carried"),
        )
    )
    local_lags = partitioned.withColumn(
        "_within",
        lag(values).over(Window.partitionBy(*partition_key).orderBy(*order_by)),
    )
    return lookup_join(
        local_lags, boundary_lags, partition_key, match_nulls=True
    ).select(*df.columns, coalesce("_within", "_carried").alias("previous"))


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1 in ``place``.

    Spark applies the group limit to each input partition before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def _sort_with_partition_id(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Sort rows and add their partition id. Checkpointed because range partition bounds come from a sample."""
    return checkpoint(
        sort_balanced(df, order_by).withColumn(_PARTITION_ID, spark_partition_id())
    )
