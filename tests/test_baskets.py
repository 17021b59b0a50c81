import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, explode, lit

from salesmill.operators.components import connected_components
from salesmill.operators.itemsets import frequent_itemsets
from tests.support import create_df, collect_row_counts


@pytest.mark.parametrize("crowded_above", [1, 4, 64])
def test_itemsets_match_brute_force_for_any_large_basket_threshold(
    spark, crowded_above
):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample("abcdefghijklmn", rng.choice([1, 2, 3, 3, 4, 6, 12])))
        for _ in range(45)
    ]
    subsets = [
        itertools.combinations(basket, size) for basket in baskets for size in (2, 3, 4)
    ]
    counts = Counter(itertools.chain(*subsets))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    actual = frequent_itemsets(
        create_df(spark, "basket int, item string", rows), 4, 4, crowded_above
    )
    assert collect_row_counts(actual) == Counter(
        entry for entry in counts.items() if entry[1] >= 4
    )


@pytest.mark.parametrize("min_support", [1, 2, 3])
def test_pairs_in_large_baskets_match_brute_force_at_low_min_support(
    spark, min_support
):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(30), rng.choice([2, 3, 6, 6, 15]))) for _ in range(25)
    ]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    actual = frequent_itemsets(
        create_df(spark, "basket int, item int", rows), min_support, 2, crowded_above=4
    )
    assert collect_row_counts(actual) == Counter(
        entry for entry in counts.items() if entry[1] >= min_support
    )


def test_basket_with_all_items_does_not_cause_pair_explosion(spark):
    """Every item is frequent, so enumerating the large basket's pairs would produce over a billion rows."""
    items = spark.range(50_000).select(col("id").alias("item"))
    single_item_baskets = items.select(
        explode(array(col("item") * 2, col("item") * 2 + 1)).alias("basket"), "item"
    )
    rows = [(basket, item) for basket in (-2, -3) for item in (7, 8, 9)]
    basket_items = single_item_baskets.union(items.select(lit(-1), "item")).union(
        create_df(spark, "basket long, item long", rows)
    )
    expected = [((7, 8), 3), ((7, 9), 3), ((8, 9), 3), ((7, 8, 9), 3)]
    assert collect_row_counts(
        frequent_itemsets(basket_items, min_support=3, max_size=3)
    ) == Counter(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((499, leaf) for leaf in range(400, 499)),
        (7000, 7000),
    ]
    edges += [(600, 601), (601, 602), (602, 600), (600, 602)]
    components = [range(300), range(400, 500), range(600, 603)]
    expected = [(node, nodes[0]) for nodes in components for node in nodes]
    assert collect_row_counts(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == Counter(expected)
