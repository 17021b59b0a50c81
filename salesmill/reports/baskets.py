"""Market basket analysis for identifying product bundle candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    product,
    size,
)

from salesmill.operators.components import connected_components
from salesmill.operators.itemsets import frequent_itemsets
from salesmill.operators.joins import lookup_join
from salesmill.operators.merge import distinct_keys
from salesmill.scratch import checkpoint
from salesmill.sources.tables import read_table

MIN_SET_BASKETS = 5
MAX_SET_SIZE = 4

MIN_LINK_BASKETS = 3
MIN_LINK_PERCENT = 5


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products that appear in at least five orders.

    ``lift`` is the ratio of observed support to that expected if the products were bought independently.
    """
    basket_items = _load_basket_items(spark, data_dir)
    itemsets = frequent_itemsets(basket_items, MIN_SET_BASKETS, MAX_SET_SIZE)
    item_counts = lookup_join(
        itemsets.withColumn("item", explode("items")),
        _count_baskets_per_product(basket_items),
        "item",
    )
    itemset_stats = item_counts.groupBy("items", "support").agg(
        product("baskets").alias("member_baskets")
    )

    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    return itemset_stats.select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("support").alias("basket_count"),
        (
            col("support")
            * F.pow(total_baskets, size("items") - 1)
            / col("member_baskets")
        ).alias("lift"),
    )


def product_bundle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph, labelled by minimum product id.

    Two products share an edge if at least three orders contain both and their Jaccard similarity
    (orders with both / orders with either) is at least 5%.
    """
    basket_items = _load_basket_items(spark, data_dir)
    product_counts = checkpoint(_count_baskets_per_product(basket_items))
    pairs = frequent_itemsets(basket_items, MIN_LINK_BASKETS, max_size=2)
    edges = checkpoint(
        lookup_join(pairs.withColumn("item", explode("items")), product_counts, "item")
        .groupBy("items", "support")
        .agg((F.sum("baskets") - col("support")).alias("either"))
        .filter(col("support") * 100 >= col("either") * MIN_LINK_PERCENT)
    )
    components = connected_components(
        edges.selectExpr("items[0] AS first", "items[1] AS second")
    )
    component_sizes = components.groupBy("component").agg(
        count("*").alias("group_size")
    )
    degrees = (
        edges.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("link_count"))
    )

    product_groups = product_counts.join(
        lookup_join(components, component_sizes, "component").withColumnRenamed(
            "node", "item"
        ),
        "item",
        "left",
    )
    return product_groups.join(degrees, "item", "left").select(
        col("item").alias("product_id"),
        coalesce("component", "item").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("link_count", lit(0)).alias("link_count"),
    )


def _load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = distinct_keys(
        read_table(spark, data_dir, "raw_orders"), ["id", "product_id"]
    )
    return checkpoint(pairs.toDF("basket", "item"))


def _count_baskets_per_product(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(count("*").alias("baskets"))
