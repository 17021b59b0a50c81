"""Materialized data marts that BI tools query instead of the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    grouping,
    inline,
    lit,
    struct,
    when,
    year,
)

from salesmill.functions.measures import sum_counts, sum_amounts, month_start
from salesmill.operators.joins import lookup_join
from salesmill.sales import (
    MILESTONES,
    get_customer_regions,
    get_product_catalogue,
    get_lines_with_milestones,
)
from salesmill.session import estimate_aggregation_tasks
from salesmill.sources.tables import Sources, read_sources
from salesmill.workspace import Workspace


def denormalize_order_lines(sources: Sources) -> DataFrame:
    """Return one row per order line, enriched with order milestones, customer attributes and product category."""
    with_customer = lookup_join(
        get_lines_with_milestones(sources),
        get_customer_regions(sources, "marketing_channel"),
        "customer_id",
    )
    return lookup_join(
        with_customer, get_product_catalogue(sources), "product_id"
    ).select(
        "order_id",
        "customer_id",
        "product_id",
        "purchase_platform",
        "usd_price",
        *MILESTONES,
        "marketing_channel",
        "region",
        "category",
    )


def wide_sales_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the denormalized, typed order lines partitioned by purchase month, and return them."""
    lines = denormalize_order_lines(read_sources(spark, data_dir)).withColumn(
        "purchase_month", month_start("purchased_at")
    )
    saved_lines = Workspace(spark, output_dir).tables.save(
        "wide_sales", lines, partition_by="purchase_month"
    )
    return saved_lines.drop("purchase_month")


def sales_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a cube of line count, order count and revenue by year, region, category and platform.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 8, 4, 2 and 1 respectively. Each order belongs
    to one year, so distinct order counts are additive across years and only the other three dimensions
    need the expensive distinct count. Lines are pre-aggregated and repartitioned by order first, so that
    count avoids shuffling the rows after their 8x expansion. The partition count is based on the expanded rows.
    """
    dimensions = ["region", "category", "purchase_platform"]

    def build_grouping_key(level: int) -> Column:
        fields = [
            when(lit(not level & bit), col(name)).alias(name)
            for name, bit in zip(dimensions, (4, 2, 1))
        ]
        return struct(lit(level).alias("level"), *fields)

    sources = read_sources(spark, data_dir)
    grouping_keys = [build_grouping_key(level) for level in range(8)]
    num_partitions = estimate_aggregation_tasks(
        spark, sources["orders"].count() * len(grouping_keys)
    )
    yearly_cube = (
        denormalize_order_lines(sources)
        .withColumn("purchase_year", year("purchased_at"))
        .groupBy("order_id", "purchase_year", *dimensions)
        .agg(count("*").alias("line_count"), F.sum("usd_price").alias("revenue"))
        .repartition(num_partitions, "order_id")
        .select(
            "order_id",
            "purchase_year",
            "line_count",
            "revenue",
            inline(array(*grouping_keys)),
        )
        .groupBy("purchase_year", "level", *dimensions)
        .agg(
            sum_counts("line_count").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            sum_amounts("revenue").alias("revenue"),
        )
    )
    group_cols = ["level", *dimensions]
    cube = yearly_cube.groupingSets(
        [["purchase_year", *group_cols], group_cols], "purchase_year", *group_cols
    ).agg(
        (8 * grouping("purchase_year") + col("level")).cast("int").alias("rolled_up"),
        sum_counts("line_count").alias("line_count"),
        sum_counts("order_count").alias("order_count"),
        sum_amounts("revenue").alias("revenue"),
    )
    cube = cube.select(
        "rolled_up",
        "purchase_year",
        *dimensions,
        "line_count",
        "order_count",
        "revenue",
    )
    return Workspace(spark, output_dir).tables.save("sales_cube", cube)
