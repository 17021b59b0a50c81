"""Customer reports: acquisition channel performance, cohort retention and RFM scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    months_between,
    when,
)

from salesmill.functions.measures import (
    MONEY_TOTAL_TYPE,
    sum_amounts,
    month_start,
    ratio,
)
from salesmill.operators.quantiles import rank_values
from salesmill.sales import (
    buyer_activity,
    get_customer_accounts,
    dated_lines,
    order_lines,
)
from salesmill.sources.tables import read_sources

SCORE_LEVELS = 5


def marketing_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accounts, buyers, repeat buyers and revenue by marketing channel and sign-up method."""
    sources = read_sources(spark, data_dir)
    buyers = (
        order_lines(sources)
        .groupBy("customer_id")
        .agg(
            (F.min("order_id") != F.max("order_id")).alias("came_back"),
            sum_amounts("usd_price").alias("spent"),
        )
    )
    return (
        get_customer_accounts(sources)
        .join(buyers, "customer_id", "left")
        .groupBy("marketing_channel", "account_creation_method")
        .agg(
            count("*").alias("accounts"),
            count("spent").alias("buyers"),
            count_if("came_back").alias("repeat_buyers"),
            sum_amounts("spent").alias("revenue"),
        )
        .withColumn("revenue_per_account", ratio("revenue", "accounts"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Lines are aggregated first, so both windows have at most one row per calendar month in each partition.
    """
    months_since = (
        months_between("purchase_month", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    cohorts = (
        dated_lines(read_sources(spark, data_dir))
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id", month_start("purchase_date").alias("purchase_month"))
        .agg(sum_amounts("usd_price").alias("spent"))
        .withColumn(
            "cohort_month",
            F.min("purchase_month").over(Window.partitionBy("customer_id")),
        )
        .groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"), sum_amounts("spent").alias("revenue")
        )
    )
    # Every customer is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio("active_customers", cohort_size).alias("retention"),
        "revenue",
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and revenue, by the fraction of buyers ranked lower.

    Distinct values are ranked to find the lower threshold of each score (at most fifteen in total).
    Buyers are then scored against the collected thresholds.
    """
    buyers = buyer_activity(read_sources(spark, data_dir))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "revenue_score": col("revenue"),
    }
    metric_values = buyers.select(
        *[metric.cast(MONEY_TOTAL_TYPE).alias(name) for name, metric in metrics.items()]
    )
    ranked = rank_values(
        metric_values.unpivot([], list(metrics), "name", "value"), ["name"], "value"
    )
    score = expr(f"1 + {SCORE_LEVELS} * rows_below DIV group_size").alias("score")
    thresholds = (
        ranked.groupBy("name", score).agg(F.min("value").alias("least")).collect()
    )

    scores = dict.fromkeys(metrics, lit(1))
    for name, level, threshold in thresholds:
        scores[name] = greatest(scores[name], when(metrics[name] >= threshold, level))
    return buyers.withColumns(scores)
