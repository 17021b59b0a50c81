from collections import Counter

from pyspark.sql.functions import col, count_distinct, sha2, spark_partition_id, when

from salesmill.operators.joins import lookup_join, union_with_label
from salesmill.operators.salting import (
    SALT_COLUMN,
    find_hot_keys,
    salt_join_side,
    salted_left_join,
)
from tests.support import get_final_plan, create_df, settings, collect_row_counts


def test_null_safe_key_matching_is_opt_in(spark):
    left = create_df(spark, "key string, a int", [("x", 1), (None, 2), ("", 3)])
    right = create_df(spark, "key string, b int", [("x", 10), ("x", 11), (None, 20)])
    non_null_key_rows = [("x", 1, 10), ("x", 1, 11), ("", 3, None)]
    assert collect_row_counts(lookup_join(left, right, "key")) == Counter(
        [*non_null_key_rows, (None, 2, None)]
    )
    assert collect_row_counts(
        lookup_join(left, right, "key", match_nulls=True)
    ) == Counter([*non_null_key_rows, (None, 2, 20)])
    assert collect_row_counts(lookup_join(left, right, "key", "left_anti")) == Counter(
        [(None, 2), ("", 3)]
    )


def test_join_keeps_both_key_columns_when_names_differ(spark):
    left = create_df(spark, "code string", [["a"], ["z"]])
    right = create_df(spark, "country string", [["a"]])
    assert collect_row_counts(lookup_join(left, right, {"code": "country"})) == Counter(
        [("a", "a"), ("z", None)]
    )


def test_aqe_skew_join_applies_when_right_side_is_grouped_by_join_key(
    spark, many_partitions
):
    key = (
        when(col("id") % 3 == 0, "guest")
        .otherwise(col("id").cast("string"))
        .alias("key")
    )
    lines = spark.range(30_000, numPartitions=8).select(
        key, sha2(col("id").cast("string"), 256).alias("payload")
    )
    totals = spark.range(30_000).groupBy(key).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, low_skew_thresholds):
        assert "skew=true" not in get_final_plan(lines.join(totals, "key", "left"))
        assert "skew=true" in get_final_plan(lookup_join(lines, totals, "key"))


def test_salted_join_matches_unsalted_join_for_any_hot_keys(spark):
    left = create_df(
        spark,
        "key string, a int",
        [(key, n) for key in ("l", "r", "plain", "alone", None) for n in range(6)],
    )
    right = create_df(
        spark,
        "key string, b int",
        [(key, n) for key in ("l", "r", "plain", None) for n in (None, 1, 2)],
    )
    hot_key_rows = [
        ("l", "left", 4),
        ("alone", "left", 3),
        (None, "left", 5),
        ("r", "right", 16),
    ]
    hot_keys = create_df(
        spark, "hot_key string, hot_side string, hot_parts int", hot_key_rows
    )
    assert collect_row_counts(
        salted_left_join(left, right, "key", hot_keys)
    ) == collect_row_counts(left.join(right, "key", "left"))


def test_hot_key_on_either_side_is_distributed_across_partitions(
    spark, many_partitions
):
    def create_skewed_df(hot_key, value_column):
        key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
        return spark.range(150_000).select(
            key.alias("key"), col("id").alias(value_column)
        )

    left = create_skewed_df(1, "a")
    right = create_skewed_df(2, "b")
    hot_keys = find_hot_keys(left, "key", right, "key")
    assert dict(hot_keys.select("hot_key", "hot_side").collect()) == {
        1: "left",
        2: "right",
    }
    assert find_hot_keys(left.drop("a"), "key", right.drop("b"), "key").isEmpty()

    partition_counts = (
        salted_left_join(left, right, "key", hot_keys)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 200_000 and max(sizes) < 40_000


def test_many_hot_keys_are_all_salted(spark, many_partitions):
    left = spark.range(1_000_000).select((col("id") % 100).alias("key"), "id")
    right = spark.range(100).toDF("key")
    salted_df = salt_join_side(
        left, "key", find_hot_keys(left, "key", right, "key"), "left"
    )
    assert (
        salted_df.groupBy("key")
        .agg(count_distinct(SALT_COLUMN).alias("parts"))
        .filter("parts > 1")
        .count()
        == 100
    )


def test_union_with_label_fills_missing_columns_with_null(spark):
    union_df = union_with_label(
        {
            "one": create_df(spark, "a int", [[1]]),
            "two": create_df(spark, "b int, a int", [[2, 3]]),
        }
    )
    assert union_df.columns == ["table_name", "a", "b"]
    assert collect_row_counts(union_df) == Counter([("one", 1, None), ("two", 3, 2)])
