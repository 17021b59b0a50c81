"""Approximate metrics from bounded-size sketches that are built per task and merged by Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    trunc,
    xxhash64,
)

from salesmill.functions.measures import cents, sum_counts
from salesmill.operators.joins import lookup_join
from salesmill.sales import dated_lines, order_lines, get_product_catalogue
from salesmill.schemas import MONEY
from salesmill.session import get_target_parallelism
from salesmill.sources.tables import read_sources, read_table
from salesmill.workspace import Workspace

# 2**15 registers give a standard error of about 0.6% and use at most 32 KB per daily sketch.
DISTINCT_SKETCH_BITS = 15

PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Tracking this many keys keeps the count error below 0.04% of the rows. A 0.9% threshold therefore
# reports every key with at least 1% of the rows and none with less than 0.8%.
MAX_TRACKED_KEYS = 10_000
HEAVY_HITTER_THRESHOLD = 0.009


def daily_customer_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of customer ids for each purchase date."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), DISTINCT_SKETCH_BITS)
    lines_by_day = lines.filter(isnotnull("customer_id")).groupBy("purchase_date")
    return lines_by_day.agg(count("*").alias("line_count"), sketch.alias("customers"))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily customer sketches and merge them to estimate distinct buyers per month, year and overall."""
    sketches = daily_customer_sketches(dated_lines(read_sources(spark, data_dir)))
    saved_sketches = Workspace(spark, output_dir).tables.save(
        "daily_customer_sketches", sketches
    )
    periods = {
        "month": trunc("purchase_date", "month"),
        "year": trunc("purchase_date", "year"),
        "all": lit(None).cast("date"),
    }
    return (
        saved_sketches.withColumns(periods)
        .unpivot(["line_count", "customers"], list(periods), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            sum_counts("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five USD price percentiles per product category. Each estimate is an observed price."""
    sources = read_sources(spark, data_dir)
    priced_lines = lookup_join(
        order_lines(sources).filter(isnotnull("usd_price")),
        get_product_catalogue(sources),
        "product_id",
    )
    quantiles = percentile_approx(
        cents("usd_price"),
        [percent / 100 for percent in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    category_stats = priced_lines.groupBy("category").agg(
        count("*").alias("line_count"), quantiles.alias("quantiles")
    )
    return category_stats.select(
        "*", posexplode("quantiles").alias("index", "cents")
    ).select(
        "category",
        get(lit(list(PERCENTILES)), "index").alias("percent"),
        "line_count",
        (col("cents").cast("decimal(12,0)") / 100).cast(MONEY).alias("price_estimate"),
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products that account for about 1% or more of the order rows.

    Top-k sketches are built in a single pass and merged in two stages, so no task receives all of them.
    """
    columns = ["customer_id", "product_id"]
    max_candidates = int(2 / HEAVY_HITTER_THRESHOLD)

    def build_column_exprs(template: str) -> list[Column]:
        return [expr(template.format(column)).alias(column) for column in columns]

    merge_group = spark_partition_id() % math.isqrt(get_target_parallelism(spark))
    estimate_template = f"approx_top_k_estimate(approx_top_k_combine({{}}, {MAX_TRACKED_KEYS}), {max_candidates})"
    top_k = (
        read_table(spark, data_dir, "raw_orders")
        .groupBy(merge_group)
        .agg(
            count("*").alias("rows"),
            *build_column_exprs(f"approx_top_k_accumulate({{}}, {MAX_TRACKED_KEYS})"),
        )
        .groupBy(lit("all"))
        .agg(F.sum("rows").alias("total_rows"), *build_column_exprs(estimate_template))
    )
    candidates = top_k.unpivot("total_rows", columns, "column_name", "keys").select(
        "column_name", inline("keys").alias("key_value", "rows_estimate"), "total_rows"
    )
    return candidates.filter(
        isnotnull("key_value")
        & (col("rows_estimate") >= HEAVY_HITTER_THRESHOLD * col("total_rows"))
    )
