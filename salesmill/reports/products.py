"""Product reports: top sellers and per-product performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnotnull, year

from salesmill.functions.measures import sum_amounts, ratio
from salesmill.operators.joins import lookup_join
from salesmill.operators.ordering import top_per_group, with_running_total
from salesmill.sales import (
    get_customer_regions,
    dated_lines,
    get_product_catalogue,
    get_lines_with_milestones,
)
from salesmill.scratch import checkpoint
from salesmill.sources.tables import read_sources

TOP_PRODUCTS = 10


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each region and year, with their revenue share."""
    sources = read_sources(spark, data_dir)
    lines = lookup_join(
        dated_lines(sources).filter(isnotnull("product_id")),
        get_customer_regions(sources),
        "customer_id",
    )
    products = checkpoint(
        lines.groupBy(
            "region", year("purchase_date").alias("purchase_year"), "product_id"
        ).agg(count("*").alias("line_count"), sum_amounts("usd_price").alias("revenue"))
    )
    market_cols = ["region", "purchase_year"]
    top_products = top_per_group(
        products, market_cols, [desc("revenue"), "product_id"], TOP_PRODUCTS
    )
    market_totals = products.groupBy(*market_cols).agg(
        F.sum("revenue").alias("market_revenue")
    )
    return lookup_join(
        top_products, market_totals, market_cols, match_nulls=True
    ).select(
        *market_cols,
        "place",
        "product_id",
        "line_count",
        "revenue",
        ratio("revenue", "market_revenue").alias("revenue_share"),
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, refund rate, paid-to-list price ratio and cumulative revenue share per product.

    ``cumulative_share`` is the share of total revenue from all products with equal or higher revenue.
    """
    sources = read_sources(spark, data_dir)
    products = checkpoint(
        get_lines_with_milestones(sources)
        .filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            sum_amounts("usd_price").alias("revenue"),
            ratio(count("refunded_at"), count("*")).alias("refund_rate"),
            ratio(F.sum("usd_price"), count("usd_price")).alias("mean_price"),
        )
        .join(
            get_product_catalogue(sources).select("product_id", "list_price"),
            "product_id",
            "left",
        )
    )
    revenue_levels = products.groupBy("revenue").agg(
        F.sum("revenue").alias("level_revenue")
    )
    cumulative_shares = with_running_total(
        revenue_levels, [], [desc("revenue")], "level_revenue"
    ).select("revenue", ratio("running_total", "group_total").alias("cumulative_share"))
    return lookup_join(products, cumulative_shares, "revenue").select(
        "product_id",
        "line_count",
        "revenue",
        "refund_rate",
        "list_price",
        ratio("mean_price", "list_price").alias("price_ratio"),
        "cumulative_share",
    )
