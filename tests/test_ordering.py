"""Tests for the distributed ordering operators, with groups that span multiple partitions."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lit, struct, when

from salesmill.operators.ordering import (
    sort_balanced,
    top_per_group,
    with_previous,
    with_row_index,
    with_running_total,
)
from salesmill.operators.quantiles import (
    interpolated_quantile,
    lower_median,
    rank_values,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    nulls_first,
    collect_row_counts,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    choose = random.Random(3).choice
    groups = ["hot"] * 40 + [None] * 15 + [f"g{i}" for i in range(30)]
    return [
        (choose(groups), step, choose([None, -5, 0, 1, 7, 7, 100, step]))
        for step in range(900)
    ]


@pytest.fixture
def table(spark, rows):
    return create_df(spark, "team string, step int, amount int", rows)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_index_is_dense_ordered_and_independent_of_input_partitioning(
    table, rows, partitions
):
    indexed = with_row_index(table.drop("step").repartition(partitions), start=5)
    sorted_rows = sorted(((team, amount) for team, _, amount in rows), key=nulls_first)
    assert collect_row_counts(indexed) == Counter(
        (index, *row) for index, row in enumerate(sorted_rows, start=5)
    )


def test_strings_sort_by_code_point(spark):
    texts = [None, "", "1", "10", "2", "Z", "a", "～", "😀"]
    indexed = with_row_index(
        create_df(spark, "text string", [[text] for text in reversed(texts)])
    )
    assert collect_row_counts(indexed) == Counter(enumerate(texts))


def test_sort_balanced_distributes_duplicates_across_partitions(spark):
    duplicates = spark.range(8_000, numPartitions=8).select(
        when(col("id") >= 0, "same").alias("text")
    )
    partition_sizes = sort_balanced(duplicates, ["text"]).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) <= 3_000


@pytest.mark.parametrize("group_by", [["team"], []])
def test_running_total_matches_window_sum(table, group_by):
    window = Window.partitionBy(*group_by)
    expected = table.withColumns(
        {
            "running_total": coalesce(
                F.sum("amount").over(window.orderBy(desc("step"))), lit(0)
            ),
            "group_total": F.sum("amount").over(window),
        }
    )
    assert_same_rows(
        with_running_total(table, group_by, [desc("step")], "amount"), expected
    )


def test_previous_row_matches_window_lag(table):
    previous = lag(struct("amount", "step")).over(
        Window.partitionBy("team").orderBy("amount", "step")
    )
    assert_same_rows(
        with_previous(table, ["team"], ["amount", "step"]),
        table.withColumn("previous", previous),
    )


def test_exact_quantiles_match_numpy(table, rows):
    ranked = rank_values(table.dropna(subset="amount"), ["team"], "amount")
    actual = ranked.groupBy("team").agg(
        lower_median("amount").alias("median"),
        interpolated_quantile("amount", 0.95).alias("tail"),
    )
    non_null_rows = sorted(
        ((team, amount) for team, _, amount in rows if amount is not None),
        key=nulls_first,
    )
    expected = []
    for team, group_rows in itertools.groupby(non_null_rows, key=lambda row: row[0]):
        amounts = [amount for _, amount in group_rows]
        median = amounts[(len(amounts) - 1) // 2]
        p95 = float(np.quantile(amounts, 0.95))
        expected.append({"team": team, "median": median, "tail": p95})
    assert_same_rows(actual, expected)


def test_top_per_group_applies_partial_limit_before_shuffle(table):
    top_rows = top_per_group(table.repartition(4), ["team"], ["step"], 2)
    assert "row_number(), 2, Partial" in get_final_plan(top_rows)
    assert top_rows.filter("team = 'hot'").count() == 2
