"""Individual pipeline steps exposed as jobs, for tracing the lineage of a published value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from salesmill.functions.parsing import money
from salesmill.operators.cleaning import drop_repeats, nullify_missing
from salesmill.operators.joins import union_with_label
from salesmill.operators.merge import distinct_keys
from salesmill.operators.ordering import with_row_index
from salesmill.operators.validation import conform_to_spec
from salesmill.plans import star
from salesmill.schemas import DATABASE_TABLES, SOURCE_COLUMNS
from salesmill.sources.tables import Sources, read_sources


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all five sources with missing-value markers replaced by null."""
    return _union_sources(read_sources(spark, data_dir).map(nullify_missing))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rows of all five sources."""
    return _union_sources(read_sources(spark, data_dir).map(drop_repeats))


def orders_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to their statuses, leaving prices as raw strings."""
    return star.orders_with_status(read_sources(spark, data_dir))


def customers_matching_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to the geography lookup using a null-safe match on country code."""
    return star.build_customers(read_sources(spark, data_dir), match_nulls=True)


def money_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw order price with its row count and parsed ``amount`` (null if invalid)."""
    prices = read_sources(spark, data_dir)["orders"].unpivot(
        [], ["local_price", "usd_price"], "column_name", "price"
    )
    price_counts = prices.groupBy("column_name", "price").agg(
        count("*").alias("row_count")
    )
    return price_counts.withColumn("amount", money("price"))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the products table to the database schema without rejecting any rows."""
    return conform_to_spec(
        star.build_products(read_sources(spark, data_dir)), DATABASE_TABLES["products"]
    )


def order_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source's distinct (order_id, product_id) keys. Stored lines that match are not deleted."""
    return distinct_keys(
        read_sources(spark, data_dir)["orders"], ["id", "product_id"]
    ).toDF("order_id", "product_id")


def orders_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build orders with a zero-based row index, ordered by all columns, to serve as the database key."""
    return with_row_index(star.build_orders(read_sources(spark, data_dir)))


def _union_sources(sources: Sources) -> DataFrame:
    return union_with_label(
        {name: sources[name] for name in SOURCE_COLUMNS}, "source_name"
    )
