"""Checks of order prices against list prices and implied exchange rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, last, struct, when

from salesmill.functions.measures import cents, sum_counts, month_start, ratio
from salesmill.operators.joins import lookup_join
from salesmill.operators.quantiles import lower_median, rank_values
from salesmill.sales import (
    dated_lines,
    order_lines,
    get_product_catalogue,
    get_lines_with_milestones,
)
from salesmill.scratch import checkpoint
from salesmill.sources.tables import read_sources

OUTLIER_FACTOR = 2


def implausible_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose USD price passes validation but would distort revenue.

    The ``problem`` is ``negative``, ``zero``, ``far_from_list`` for over twice or under half the list
    price, or ``decimal_point_missing`` if dividing such a price by 100 would make it plausible.
    """
    sources = read_sources(spark, data_dir)
    price = col("usd_price")
    list_price = when(col("list_price") > 0, col("list_price").cast("bigint"))

    def is_plausible(amount: Column) -> Column:
        return (amount * OUTLIER_FACTOR >= list_price) & (
            amount <= list_price * OUTLIER_FACTOR
        )

    problem = (
        when(price < 0, "negative")
        .when(price == 0, "zero")
        .when(is_plausible(price / 100), "decimal_point_missing")
        .when(~is_plausible(price), "far_from_list")
    )
    lines = lookup_join(
        order_lines(sources), get_product_catalogue(sources), "product_id"
    ).withColumn("problem", problem)
    return lines.filter(isnotnull("problem")).select(
        "order_id", "product_id", "usd_price", "list_price", "problem"
    )


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median rate per currency and month, and count lines at over twice or under half of it."""
    group_keys = ["currency", "purchase_month"]
    rates = (
        dated_lines(read_sources(spark, data_dir))
        .filter(isnotnull("currency") & _has_positive_prices())
        .select(
            "currency",
            month_start("purchase_date").alias("purchase_month"),
            ratio(cents("local_price"), cents("usd_price")).alias("rate"),
        )
    )
    ranked = rank_values(rates, group_keys, "rate")
    medians = ranked.groupBy(*group_keys).agg(lower_median("rate").alias("median_rate"))

    rate, median = col("rate"), col("median_rate")
    is_outlier = (rate > median * OUTLIER_FACTOR) | (rate < median / OUTLIER_FACTOR)
    return (
        lookup_join(ranked, medians, group_keys)
        .groupBy(*group_keys)
        .agg(
            sum_counts("copies").alias("line_count"),
            F.max(median).alias("median_rate"),
            F.min(rate).alias("min_rate"),
            F.max(rate).alias("max_rate"),
            sum_counts(when(is_outlier, col("copies"))).alias("outlier_lines"),
        )
    )


def fill_missing_usd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each missing USD price from the local price and its currency's latest daily rate."""
    daily_keys = ["currency", "purchase_date"]
    lines = get_lines_with_milestones(read_sources(spark, data_dir))
    lines = checkpoint(
        lines.select(
            "order_id",
            "product_id",
            "currency",
            "local_price",
            "usd_price",
            "purchase_date",
        )
    )

    local_total, usd_total = (
        F.sum(when(_has_positive_prices(), col(price)))
        for price in ("local_price", "usd_price")
    )
    daily_rates = (
        lines.dropna(subset=daily_keys)
        .groupBy(*daily_keys)
        .agg(ratio(local_total, usd_total).alias("rate"))
    )

    # Forward-fill over daily rates rather than lines, so each window partition has at most one row per date.
    known_rate = when(
        isnotnull("rate"), struct(col("purchase_date").alias("rate_date"), "rate")
    )
    latest_rate = last(known_rate, ignorenulls=True).over(
        Window.partitionBy("currency").orderBy("purchase_date")
    )
    rates = daily_rates.select(*daily_keys, latest_rate.alias("latest")).select(
        *daily_keys, "latest.*"
    )

    unpriced = lines.filter(isnull("usd_price")).drop("usd_price")
    return (
        lookup_join(unpriced, rates, daily_keys)
        .withColumn("estimated_usd", ratio("local_price", "rate"))
        .drop("rate")
    )


def _has_positive_prices() -> Column:
    return (col("local_price") > 0) & (col("usd_price") > 0)
