"""Business-level views of the source tables, shared by reports, audits and models.

The published tables fan out each order line to one row per status record. Here every lookup is deduplicated
on its join key first, so each line counts once. Timestamps resolve to the earliest valid value and
descriptive attributes to the minimum non-null value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, isnotnull

from salesmill.functions.measures import sum_amounts
from salesmill.functions.parsing import money, valid_time, whole_number
from salesmill.operators.joins import lookup_join
from salesmill.scratch import checkpoint
from salesmill.sources.tables import Sources

# Maps each order lifecycle milestone to its source column in order_status.
MILESTONES = {
    "purchased_at": "purchase_ts",
    "shipped_at": "ship_ts",
    "delivered_at": "delivery_ts",
    "refunded_at": "refund_ts",
}


def order_lines(sources: Sources) -> DataFrame:
    """Return deduplicated order lines, one per unit sold, with local and USD prices parsed as decimals."""
    distinct_lines = (
        sources["orders"]
        .distinct()
        .drop("purchase_ts")
        .withColumnRenamed("id", "order_id")
    )
    return distinct_lines.withColumns(
        {"local_price": money("local_price"), "usd_price": money("usd_price")}
    )


def aggregate_order_milestones(statuses: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each order's earliest valid milestone timestamps and any extra aggregates. Supports streaming input."""
    milestone_aggs = [
        F.min(valid_time(column)).alias(milestone)
        for milestone, column in MILESTONES.items()
    ]
    return (
        statuses.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(*milestone_aggs, *extra_aggs)
    )


def get_purchased_orders(sources: Sources) -> DataFrame:
    """Return the milestones and ``purchase_date`` of orders that have a purchase timestamp."""
    return _get_milestones_with_purchase_date(sources).filter(isnotnull("purchased_at"))


def get_lines_with_milestones(sources: Sources) -> DataFrame:
    """Return all order lines with their order's milestones and ``purchase_date``, null where unknown."""
    return lookup_join(
        order_lines(sources), _get_milestones_with_purchase_date(sources), "order_id"
    )


def dated_lines(sources: Sources) -> DataFrame:
    """Return order lines with their milestones, excluding orders without a purchase timestamp."""
    return lookup_join(
        order_lines(sources), get_purchased_orders(sources), "order_id", "inner"
    )


def get_customer_accounts(sources: Sources) -> DataFrame:
    """Return one row per customer id, with the marketing channel and account creation method."""
    accounts = (
        sources["customers"]
        .filter(isnotnull("id"))
        .groupBy(col("id").alias("customer_id"))
    )
    return accounts.agg(
        *[
            F.min(column).alias(column)
            for column in ("marketing_channel", "account_creation_method")
        ]
    )


def get_customer_regions(sources: Sources, *extra_cols: str) -> DataFrame:
    """Return one row per customer id, with the sales ``region`` and the customer columns in ``extra_cols``."""
    regions = (
        sources["geo_lookup"].groupBy("country").agg(F.min("region").alias("region"))
    )
    with_region = lookup_join(
        sources["customers"].filter(isnotnull("id")),
        regions,
        {"country_code": "country"},
    )
    min_aggs = [F.min(column).alias(column) for column in (*extra_cols, "region")]
    return with_region.groupBy(col("id").alias("customer_id")).agg(*min_aggs)


def get_product_catalogue(sources: Sources) -> DataFrame:
    """Return one row per product id, with its ``category`` and highest parseable ``list_price``."""
    products = sources["products"].filter(isnotnull("product_id")).groupBy("product_id")
    return products.agg(
        F.min("category").alias("category"),
        F.max(whole_number("price_usd")).alias("list_price"),
    )


def buyer_activity(sources: Sources) -> DataFrame:
    """Compute recency, order count and revenue (RFM) per buyer.

    Recency is the number of days from the buyer's last purchase to the latest purchase by any buyer.
    """
    buyers = checkpoint(
        dated_lines(sources)
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max("purchase_date").alias("last_purchase"),
            count_distinct("order_id").alias("order_count"),
            sum_amounts("usd_price").alias("revenue"),
        )
    )
    as_of_date = buyers.agg(F.max("last_purchase")).scalar()
    recency = datediff(as_of_date, "last_purchase").alias("recency_days")
    return buyers.select("customer_id", recency, "order_count", "revenue")


def _get_milestones_with_purchase_date(sources: Sources) -> DataFrame:
    return aggregate_order_milestones(sources["order_status"]).withColumn(
        "purchase_date", col("purchased_at").cast("date")
    )
