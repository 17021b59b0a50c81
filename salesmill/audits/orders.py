"""Consistency checks for orders that pass row-level validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, isnotnull, isnull

from salesmill.functions.measures import seconds_between
from salesmill.functions.parsing import valid_time
from salesmill.functions.text import matching_labels
from salesmill.operators.joins import lookup_join
from salesmill.operators.merge import distinct_keys
from salesmill.operators.ordering import with_previous
from salesmill.sales import MILESTONES, aggregate_order_milestones
from salesmill.sources.tables import read_sources

RESUBMIT_WINDOW_SECONDS = 600


def order_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status rows per order whose timestamps are invalid, out of sequence or inconsistent with its lines.

    Timestamps are compared as dates because some values have no time component.
    """
    sources = read_sources(spark, data_dir)
    line_date = valid_time("purchase_ts").cast("date")
    line_date_ranges = (
        sources["orders"]
        .groupBy(col("id").alias("order_id"))
        .agg(
            F.min(line_date).alias("first_own_day"),
            F.max(line_date).alias("last_own_day"),
        )
    )
    milestone_dates = {
        milestone: valid_time(column).cast("date")
        for milestone, column in MILESTONES.items()
    }
    statuses = (
        sources["order_status"]
        .filter(isnotnull("order_id"))
        .distinct()
        .withColumns(milestone_dates)
    )

    purchased, shipped, delivered, refunded = map(col, MILESTONES)
    parse_failures = [
        isnotnull(column) & isnull(milestone)
        for milestone, column in MILESTONES.items()
    ]
    checks = {
        "invalid_time": greatest(*parse_failures),
        "ship_before_purchase": shipped < purchased,
        "delivery_before_ship": delivered < shipped,
        "refund_before_purchase": refunded < purchased,
        "purchase_conflict": (col("first_own_day") != purchased)
        | (col("last_own_day") != purchased),
    }
    violations = lookup_join(statuses, line_date_ranges, "order_id").withColumn(
        "problem", explode(matching_labels(checks))
    )
    return violations.groupBy("order_id", "problem").agg(
        count("*").alias("status_rows")
    )


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that a customer resubmitted under a new order id within ten minutes.

    The rows have different ids, so exact deduplication does not catch them.
    """
    sources = read_sources(spark, data_dir)
    line_keys = distinct_keys(
        sources["orders"], ["id", "customer_id", "product_id"]
    ).withColumnRenamed("id", "order_id")
    purchase_times = (
        aggregate_order_milestones(sources["order_status"])
        .select("order_id", "purchased_at")
        .dropna()
    )
    purchases = lookup_join(line_keys, purchase_times, "order_id", "inner")
    gaps = with_previous(
        purchases, ["customer_id", "product_id"], ["purchased_at", "order_id"]
    ).select(
        *line_keys.columns,
        col("previous.order_id").alias("previous_order_id"),
        seconds_between("previous.purchased_at", "purchased_at").alias("gap_seconds"),
    )
    return gaps.filter(col("gap_seconds") <= RESUBMIT_WINDOW_SECONDS)
