"""A salted left join for many-to-many keys that may be skewed on either side.

Adaptive query execution never splits the right side of a left join, so one task would get every
right row of a hot key. Salting hashes that key's rows into several buckets on the side that has
more of them, and replicates the other side's rows to every bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from salesmill.operators.joins import lookup_join, union_with_label
from salesmill.scratch import ScratchTable
from salesmill.session import can_broadcast, get_target_parallelism

SAMPLE_FRACTION = 0.01
ROWS_PER_SALT_BUCKET = 2_000

SALT_COLUMN = "_part"


def find_hot_keys(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame | None:
    """Return each ``hot_key`` with its skewed side, ``hot_side``, and salt bucket count, ``hot_parts``.

    Returns None if no salting is needed. Skew is estimated from the number of distinct rows per key in
    a sample. Missing a hot key slows the join but does not change its result.
    """
    if can_broadcast(right):
        return None
    sides = {
        "left": (left, left_key),
        "right": (right.filter(isnotnull(right_key)), right_key),
    }
    samples = {
        side: df.sample(SAMPLE_FRACTION, seed=0).select(
            col(key).alias("hot_key"), xxhash64("*").alias("row")
        )
        for side, (df, key) in sides.items()
    }
    grouped_samples = union_with_label(samples, "hot_side").groupBy(
        "hot_side", "hot_key"
    )

    def select_hot_keys(sample_count: Column) -> DataFrame:
        num_buckets = floor(sample_count / (SAMPLE_FRACTION * ROWS_PER_SALT_BUCKET))
        return grouped_samples.agg(num_buckets.alias("hot_parts")).filter(
            "hot_parts > 1"
        )

    # The key column alone usually rules out skew. Full rows are read only when it does not.
    if select_hot_keys(count("*")).isEmpty():
        return None
    skewed_side = max_by("hot_side", struct("hot_parts", "hot_side")).alias("hot_side")
    num_buckets = least(
        F.max("hot_parts"), lit(4 * get_target_parallelism(left.sparkSession))
    ).alias("hot_parts")
    # Materialise the table so that Spark knows its size when deciding whether to broadcast it.
    return ScratchTable(
        select_hot_keys(count_distinct("row"))
        .groupBy("hot_key")
        .agg(skewed_side, num_buckets)
    ).rows


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Left join on ``key``, salting the hot keys. Null keys never match.

    Every key marked as hot on the right side must exist in ``right``.
    """
    if hot_keys is None:
        return lookup_join(left, right, key)
    salted_right = salt_join_side(right, key, hot_keys, "right").withColumn(
        "_matched", lit(True)
    )
    joined = lookup_join(
        _with_salt(left, key, hot_keys, "left"), salted_right, [key, SALT_COLUMN]
    )
    # A replicated left row always matches in at least one bucket, so drop its unmatched replicas.
    return joined.filter(col("_matched") | ~col("hot_side").eqNullSafe("right")).drop(
        *hot_keys.columns, SALT_COLUMN, "_matched"
    )


def salt_join_side(
    df: DataFrame, key: str, hot_keys: DataFrame | None, side: str
) -> DataFrame:
    """Salt one side of an inner join on ``key`` and ``SALT_COLUMN``. Also supports streaming DataFrames."""
    if hot_keys is None:
        return df.withColumn(SALT_COLUMN, lit(0))
    return _with_salt(df, key, hot_keys, side).drop(*hot_keys.columns)


def _with_salt(df: DataFrame, key: str, hot_keys: DataFrame, side: str) -> DataFrame:
    num_buckets = coalesce("hot_parts", lit(1))
    hashed_bucket = array(pmod(F.hash(*df.columns), num_buckets))
    all_buckets = sequence(lit(0), num_buckets - 1)
    salt = explode(when(col("hot_side") == side, hashed_bucket).otherwise(all_buckets))
    return lookup_join(df, hot_keys, {key: "hot_key"}, match_nulls=True).withColumn(
        SALT_COLUMN, salt
    )
