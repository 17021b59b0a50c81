"""Weekly demand forecast per category: the recent sales level times the seasonal uplift from earlier years."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    months_between,
    pmod,
    when,
)

from salesmill.functions.measures import sum_counts, ratio
from salesmill.operators.joins import lookup_join
from salesmill.sales import dated_lines, get_product_catalogue
from salesmill.scratch import checkpoint
from salesmill.sources.tables import read_sources

SEASON_START = date(2024, 11, 4)
SEASON_WEEKS = 8

# Lookback window for the baseline level, which is the mean weekly sales before a season.
LEVEL_DAYS = 16 * 7
# Shrinkage strength: at this many expected units, a category's own uplift and the pooled uplift have equal weight.
POOLING_UNITS = 2_000


def forecast_weeks(daily_sales: DataFrame, start: date, weeks: int) -> DataFrame:
    """Forecast each category's weekly units from ``start``, given its historical daily ``units``.

    A week's uplift is the ratio of units sold in past seasons to the units expected from each pre-season
    level. Categories with little history are shrunk towards the pooled uplift of all categories.
    If the current or a past season has no level to scale, the forecast falls back to past seasons' mean sales.
    """
    seasonal_sales = _with_seasons(daily_sales, start)
    patterns = checkpoint(_seasonal_patterns(seasonal_sales, weeks))
    pooled_uplift = coalesce(
        ratio(F.sum("sold_after_level"), F.sum("expected")), lit(1.0)
    )
    pooled = lookup_join(
        patterns,
        patterns.groupBy("week").agg(pooled_uplift.alias("shared_uplift")),
        "week",
    )
    uplift = (col("sold_after_level") + POOLING_UNITS * col("shared_uplift")) / (
        col("expected") + POOLING_UNITS
    )
    fallback_units = col("sold") - when(
        col("level") > 0, col("sold_after_level")
    ).otherwise(0)

    first_season = when(col("day") < 7 * weeks, col("season")).otherwise(
        col("season") - 1
    )
    categories = seasonal_sales.groupBy("category").agg(
        F.max(first_season).alias("past_seasons")
    )
    week_spine = categories.withColumn("week", _explode_range(weeks))
    return week_spine.join(pooled, ["category", "week"], "left").select(
        "category",
        date_add(lit(start), 7 * col("week")).alias("week_start"),
        greatest(
            col("level") * uplift, ratio(fallback_units, "past_seasons"), lit(0.0)
        ).alias("forecast_units"),
    )


def sales_forecast(
    spark: SparkSession, data_dir: str, start: date = SEASON_START
) -> DataFrame:
    """Return forecast and actual units per category for the eight weeks of the year-end season."""
    sources = read_sources(spark, data_dir)
    products = get_product_catalogue(sources).filter(isnotnull("category"))
    lines = lookup_join(dated_lines(sources), products, "product_id", "inner")
    daily_sales = checkpoint(
        lines.groupBy("category", "purchase_date").agg(F.count("*").alias("units"))
    )

    week_start = date_sub(
        "purchase_date", pmod(datediff("purchase_date", lit(start)), lit(7))
    )
    actuals = daily_sales.groupBy("category", week_start.alias("week_start")).agg(
        F.sum("units").alias("units")
    )
    forecast = forecast_weeks(
        daily_sales.filter(col("purchase_date") < start), start, SEASON_WEEKS
    )
    return forecast.join(actuals, ["category", "week_start"], "left").select(
        "category",
        "week_start",
        coalesce("units", lit(0)).alias("actual_units"),
        "forecast_units",
    )


def _with_seasons(daily_sales: DataFrame, start: date) -> DataFrame:
    """Add ``season``, ``season_start`` and the ``day`` offset from the season's start.

    Season 0 is the one to forecast, and season n began n years before it. Each season's year starts with
    the lookback window for its level.
    """
    months_before = months_between(lit(start), date_add("purchase_date", LEVEL_DAYS))
    return (
        daily_sales.withColumn("season", ceil(months_before / 12).cast("int"))
        .withColumn("season_start", add_months(lit(start), -12 * col("season")))
        .withColumn("day", datediff("purchase_date", "season_start"))
    )


def _seasonal_patterns(seasonal_sales: DataFrame, weeks: int) -> DataFrame:
    """Aggregate the current ``level`` and past seasons' ``expected`` and ``sold`` units by category and week."""
    day = col("day")
    history_days = datediff(
        "season_start", seasonal_sales.agg(F.min("purchase_date")).scalar()
    )
    levels = (
        seasonal_sales.filter(day < 0)
        .groupBy("category", "season", "season_start")
        .agg(F.sum("units").alias("units"))
        .withColumn("level", 7 * col("units") / least(history_days, lit(LEVEL_DAYS)))
    )
    weekly_sales = (
        seasonal_sales.filter(day.between(0, 7 * weeks - 1))
        .groupBy("category", "season", floor(day / 7).alias("week"))
        .agg(F.sum("units").alias("sold"))
    )
    is_past = col("season") > 0
    return (
        levels.withColumn("week", _explode_range(weeks))
        .join(weekly_sales, ["category", "season", "week"], "full")
        .fillna({"level": 0.0})
        .groupBy("category", "week")
        .agg(
            F.sum(when(~is_past, col("level")).otherwise(0.0)).alias("level"),
            F.sum(when(is_past, col("level")).otherwise(0.0)).alias("expected"),
            sum_counts("sold").alias("sold"),
            sum_counts(when(col("level") > 0, col("sold"))).alias("sold_after_level"),
        )
    )


def _explode_range(count: int) -> Column:
    """Generate one row for each integer in ``range(count)``."""
    return explode(lit(list(range(count))))
