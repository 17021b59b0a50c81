"""Metrics for the sales and customers dashboards, computed from the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from salesmill.functions.measures import (
    SECONDS_PER_DAY,
    sum_counts,
    sum_amounts,
    month_start,
    ratio,
    seconds_between,
)
from salesmill.operators.joins import lookup_join, union_all
from salesmill.sales import MILESTONES, aggregate_order_milestones
from salesmill.schemas import ROW_INDEX
from salesmill.scratch import checkpoint
from salesmill.session import estimate_aggregation_tasks
from salesmill.sources.tables import read_table
from salesmill.workspace import Workspace

# Tiles per dashboard. Each tile groups the measures by the column of the same name.
DASHBOARDS = {
    "sales": (
        "overall",
        "purchase_month",
        "category",
        "purchase_platform",
        "top_product",
    ),
    "customers": ("region", "country", "marketing_channel", "account_creation_method"),
}
TOP_PRODUCTS = 10

_TILES = [tile for tiles in DASHBOARDS.values() for tile in tiles]
_CELL_KEY = ["dashboard", "tile", "label"]


def build_enriched_lines(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate the loaded order lines and add ``units``, customer attributes and product attributes.

    The loaded table duplicates each line per order status row, which would overstate revenue. ``units``
    is the line's maximum row count under any one status. Timestamps are aggregated across all statuses.
    """
    line_columns = [
        column
        for column in orders.columns
        if column not in (ROW_INDEX, *MILESTONES.values())
    ]
    units = (
        orders.groupBy(*line_columns, *MILESTONES.values())
        .count()
        .groupBy(*line_columns)
        .agg(F.max("count").alias("units"))
    )
    lines = lookup_join(units, aggregate_order_milestones(orders), "order_id")
    return lookup_join(
        lookup_join(lines, customers.drop("currency"), "customer_id"),
        products,
        "product_id",
    )


def dashboard_figures(lines: DataFrame) -> DataFrame:
    """Compute a common set of measures, with one row per dashboard, tile and label."""
    units = col("units")
    delivery_seconds = seconds_between("purchased_at", "delivered_at")
    measures = {
        "units": units,
        "revenue": units * col("usd_price"),
        "refunds": when(isnotnull("refunded_at"), units),
        "deliveries": when(delivery_seconds >= 0, units),
        "delivery_days": when(
            delivery_seconds >= 0, units * delivery_seconds / SECONDS_PER_DAY
        ),
    }
    labels = {
        "overall": lit("all"),
        "purchase_month": month_start("purchased_at").cast("string"),
    }
    lines = lines.withColumns(measures | labels).withColumnRenamed(
        "product_id", "top_product"
    )
    lines = checkpoint(lines.select("order_id", "customer_id", *measures, *_TILES))

    product_revenue = lines.groupBy("top_product").agg(
        sum_amounts("revenue").alias("revenue")
    )
    top_product_ids = [
        row.top_product
        for row in product_revenue.orderBy(desc("revenue"), "top_product").take(
            TOP_PRODUCTS
        )
    ]
    lines = lines.withColumn(
        "top_product",
        when(col("top_product").isin(top_product_ids), col("top_product")),
    )
    num_partitions = estimate_aggregation_tasks(
        lines.sparkSession, lines.count() * len(_TILES)
    )
    cells = union_all(
        [
            _aggregate_entity_cells(lines, num_partitions, "order_id", *measures),
            _aggregate_entity_cells(lines, num_partitions, "customer_id"),
        ]
    )
    return cells.groupBy(*_CELL_KEY).agg(
        sum_counts("units").alias("line_count"),
        count("order_id").alias("order_count"),
        sum_amounts("revenue").alias("revenue"),
        ratio(sum_amounts("revenue"), count("order_id")).alias("average_order_value"),
        ratio(sum_counts("refunds"), F.sum("units")).alias("refund_rate"),
        ratio(F.sum("delivery_days"), F.sum("deliveries")).alias("mean_delivery_days"),
        count("customer_id").alias("customer_count"),
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute and save the metrics for the sales and customers dashboards."""
    tables = [
        read_table(spark, data_dir, f"db_{name}")
        for name in ("orders", "customers", "products")
    ]
    return Workspace(spark, output_dir).tables.save(
        "dashboard_figures", dashboard_figures(build_enriched_lines(*tables))
    )


def _aggregate_entity_cells(
    lines: DataFrame, num_partitions: int, entity_key: str, *measures: str
) -> DataFrame:
    """Aggregate ``measures`` to one row per entity (order or customer) and dashboard cell.

    Lines are pre-aggregated by entity and label combination, which limits skew from large entities.
    They are repartitioned by entity before being exploded across tiles, so the exploded rows are never
    shuffled.
    """

    def aggregate_by(df: DataFrame, *keys: str) -> DataFrame:
        agg_exprs = [F.sum(measure).alias(measure) for measure in measures]
        return (
            df.groupBy(entity_key, *keys).agg(*agg_exprs)
            if agg_exprs
            else df.select(entity_key, *keys).distinct()
        )

    cell_structs = [
        struct(
            lit(dashboard).alias("dashboard"),
            lit(tile).alias("tile"),
            col(tile).alias("label"),
        )
        for dashboard, tiles in DASHBOARDS.items()
        for tile in tiles
    ]
    pre_aggregated = aggregate_by(lines, *_TILES).repartition(
        num_partitions, entity_key
    )
    exploded = pre_aggregated.select(
        entity_key, *measures, inline(array(*cell_structs))
    )
    return aggregate_by(
        exploded.filter((col("tile") != "top_product") | isnotnull("label")), *_CELL_KEY
    )
