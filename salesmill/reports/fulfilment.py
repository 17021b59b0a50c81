"""Fulfilment reports: shipping and delivery lead times, and the open order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from salesmill.functions.measures import (
    SECONDS_PER_HOUR,
    sum_counts,
    month_start,
    ratio,
    seconds_between,
)
from salesmill.operators.calendar import calendar_days
from salesmill.operators.joins import lookup_join
from salesmill.operators.quantiles import interpolated_quantile, rank_values
from salesmill.sales import MILESTONES, get_customer_regions, aggregate_order_milestones
from salesmill.scratch import checkpoint
from salesmill.sources.tables import read_sources


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, exact median and exact p95 hours from purchase to shipment and delivery, by region and month."""
    sources = read_sources(spark, data_dir)
    order_customers = (
        sources["orders"]
        .filter(isnotnull("id"))
        .select(col("id").alias("order_id"), "customer_id")
    )
    order_regions = (
        lookup_join(
            order_customers.distinct(), get_customer_regions(sources), "customer_id"
        )
        .groupBy("order_id")
        .agg(F.min("region").alias("region"))
    )
    orders = order_regions.join(
        aggregate_order_milestones(sources["order_status"]), "order_id"
    ).select(
        "region",
        month_start("purchased_at").alias("purchase_month"),
        (seconds_between("purchased_at", "shipped_at") / SECONDS_PER_HOUR).alias(
            "ship"
        ),
        (seconds_between("purchased_at", "delivered_at") / SECONDS_PER_HOUR).alias(
            "deliver"
        ),
    )
    durations = orders.unpivot(
        ["region", "purchase_month"], ["ship", "deliver"], "stage", "hours"
    ).filter("hours >= 0")

    group_cols = ["region", "purchase_month", "stage"]
    return (
        rank_values(durations, group_cols, "hours")
        .groupBy(*group_cols)
        .agg(
            sum_counts("copies").alias("order_count"),
            ratio(F.sum(col("hours") * col("copies")), F.sum("copies")).alias(
                "mean_hours"
            ),
            interpolated_quantile("hours", 0.5).alias("median_hours"),
            interpolated_quantile("hours", 0.95).alias("p95_hours"),
        )
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting shipment and in transit on each day.

    An order enters and leaves each state once, so the daily count is a running total of +1/-1 state changes.
    """
    purchased, shipped, delivered, refunded = (
        col(milestone).cast("date") for milestone in MILESTONES
    )

    def get_transition_date(*dates: Column) -> Column:
        """Return the earliest of ``dates``, clamped to be no earlier than the purchase date."""
        return when(least(*dates) < purchased, purchased).otherwise(least(*dates))

    def build_delta(state: str, date: Column, change: int) -> Column:
        return struct(
            lit(state).alias("state"),
            date.alias("backlog_date"),
            lit(change).alias("change"),
        )

    awaiting_end = get_transition_date(shipped, delivered, refunded)
    closed = get_transition_date(delivered, refunded)
    order_deltas = array(
        build_delta("awaiting_shipment", purchased, +1),
        build_delta("awaiting_shipment", awaiting_end, -1),
        build_delta("in_transit", awaiting_end, +1),
        build_delta("in_transit", closed, -1),
    )
    daily_deltas = checkpoint(
        aggregate_order_milestones(read_sources(spark, data_dir)["order_status"])
        .filter(purchased.isNotNull())
        .select(purchased.alias("purchase_date"), inline(order_deltas))
        .groupBy("state", "backlog_date")
        .agg(
            F.sum("change").alias("change"),
            F.max("purchase_date").alias("purchase_date"),
        )
    )

    states = ["awaiting_shipment", "in_transit"]
    # Each window partition has one row per calendar day, regardless of order volume.
    cumulative_window = Window.partitionBy("state").orderBy("backlog_date")
    return (
        calendar_days(daily_deltas, "purchase_date", "backlog_date")
        .withColumn("state", explode(lit(states)))
        .join(daily_deltas, ["state", "backlog_date"], "left")
        .withColumn("orders", F.sum("change").over(cumulative_window))
        .groupBy("backlog_date")
        .agg(
            *[
                sum_counts(when(col("state") == state, col("orders"))).alias(state)
                for state in states
            ]
        )
    )
