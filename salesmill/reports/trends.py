"""Monthly and daily sales trend reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from salesmill.functions.measures import (
    MONEY_TOTAL_TYPE,
    sum_counts,
    sum_amounts,
    month_start,
    ratio,
)
from salesmill.operators.calendar import calendar_days
from salesmill.sales import dated_lines
from salesmill.scratch import checkpoint
from salesmill.sources.tables import read_sources

SHORT_WINDOW_DAYS = 7
LONG_WINDOW_DAYS = 28


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly line, order and customer counts, revenue, average order value and MoM/YoY revenue growth."""
    monthly_sales = checkpoint(
        dated_lines(read_sources(spark, data_dir))
        .groupBy(month_start("purchase_date").alias("purchase_month"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            sum_amounts("usd_price").alias("revenue"),
        )
    )
    trend = monthly_sales.withColumn(
        "average_order_value", ratio("revenue", "order_count")
    )
    for growth_col, lag_months in {"month_growth": 1, "year_growth": 12}.items():
        shifted_month = add_months("purchase_month", lag_months).alias("purchase_month")
        prior_period = monthly_sales.select(
            shifted_month, col("revenue").alias("earlier")
        )
        joined = trend.join(prior_period, "purchase_month", "left")
        trend = joined.withColumn(
            growth_col, ratio(col("revenue") - col("earlier"), "earlier")
        ).drop("earlier")
    return trend


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales net of refunds, booking refunds when paid so closed months are never restated."""
    lines = dated_lines(read_sources(spark, data_dir))
    bookings = lines.unpivot(
        "usd_price", ["purchased_at", "refunded_at"], "event", "booked_at"
    )

    def sum_bookings(event: str) -> Column:
        return sum_amounts(when(col("event") == event, col("usd_price")))

    return (
        bookings.filter(isnotnull("booked_at"))
        .groupBy(month_start("booked_at").alias("booking_month"))
        .agg(
            sum_bookings("purchased_at").alias("gross_revenue"),
            sum_bookings("refunded_at").alias("refunds"),
        )
        .withColumn(
            "net_revenue",
            (col("gross_revenue") - col("refunds")).cast(MONEY_TOTAL_TYPE),
        )
    )


def rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, rolling 7- and 28-day revenue and exact 28-day distinct customers per calendar day.

    A customer is active for 28 days from each purchase date or until their next purchase date, whichever
    comes first. A customer's intervals never overlap, so counting them gives the distinct customer count.
    """
    # Each customer's window partition has at most one row per calendar day.
    next_purchase = lead("purchase_date").over(
        Window.partitionBy("customer_id").orderBy("purchase_date")
    )
    active_intervals = checkpoint(
        dated_lines(read_sources(spark, data_dir))
        .groupBy("customer_id", "purchase_date")
        .agg(sum_amounts("usd_price").alias("revenue"))
        .withColumn(
            "active_days",
            least(datediff(next_purchase, "purchase_date"), lit(LONG_WINDOW_DAYS)),
        )
        .groupBy("purchase_date", "active_days")
        .agg(
            count("customer_id").alias("customers"),
            sum_amounts("revenue").alias("revenue"),
        )
    )

    def value_in_window(window_days: int | Column, column: str) -> Column:
        return when(col("age") < window_days, col(column))

    exploded = active_intervals.withColumn(
        "age", explode(sequence(lit(0), lit(LONG_WINDOW_DAYS - 1)))
    )
    return (
        calendar_days(active_intervals, "purchase_date", "sales_date")
        .join(
            exploded.withColumn("sales_date", date_add("purchase_date", "age")),
            "sales_date",
            "left",
        )
        .groupBy("sales_date")
        .agg(
            sum_amounts(value_in_window(1, "revenue")).alias("revenue"),
            sum_amounts(value_in_window(SHORT_WINDOW_DAYS, "revenue")).alias(
                "revenue_7d"
            ),
            sum_amounts("revenue").alias("revenue_28d"),
            sum_counts(value_in_window(col("active_days"), "customers")).alias(
                "customers_28d"
            ),
        )
    )
