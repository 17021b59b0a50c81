"""Referential integrity and fan-out checks on the join keys between sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from salesmill.functions.measures import MONEY_TOTAL_TYPE, sum_amounts
from salesmill.functions.text import fold
from salesmill.operators.cleaning import drop_repeats
from salesmill.operators.joins import lookup_join, union_all
from salesmill.sales import order_lines
from salesmill.sources.tables import Sources, read_sources

# The foreign key column and the referenced column of each relation, keyed by source.
REFERRING_COLUMNS = {
    "orders": {
        "order_customer": "customer_id",
        "order_product": "product_id",
        "order_status": "id",
    },
    "order_status": {"status_order": "order_id"},
    "customers": {"customer_country": "country_code"},
}
TARGET_COLUMNS = {
    "customers": {"order_customer": "id"},
    "products": {"order_product": "product_id"},
    "order_status": {"order_status": "order_id"},
    "orders": {"status_order": "id"},
    "geo_lookup": {"customer_country": "country"},
}


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys per relation, with the number of distinct rows that contain each.

    ``near_match`` is true if the key would match when ignoring case and leading or trailing spaces.
    """
    sources = read_sources(spark, data_dir)
    join_keys = ["relation", "key_value"]
    foreign_keys = _collect_relation_keys(sources.map(drop_repeats), REFERRING_COLUMNS)
    targets = _collect_relation_keys(sources, TARGET_COLUMNS).distinct()
    orphans = (
        foreign_keys.groupBy(*join_keys)
        .agg(count("*").alias("row_count"))
        .join(targets, join_keys, "left_anti")
    )

    normalized_key = fold(col("key_value")).alias("folded")
    near_matches = targets.groupBy("relation", normalized_key).agg(
        lit(True).alias("near_match")
    )
    return (
        lookup_join(
            orphans.select("*", normalized_key), near_matches, ["relation", "folded"]
        )
        .drop("folded")
        .fillna(False)
    )


def status_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders that the status join fans out in the published table, and the overstated revenue.

    Both sides are aggregated per order before the join, so the fan-out is never materialized.
    """
    sources = read_sources(spark, data_dir)
    statuses = (
        sources["order_status"]
        .distinct()
        .groupBy("order_id")
        .agg(count("*").alias("status_rows"))
    )
    orders = (
        order_lines(sources)
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), sum_amounts("usd_price").alias("revenue"))
    )
    extra_status_rows = col("status_rows") - 1
    return orders.join(statuses.filter(extra_status_rows > 0), "order_id").select(
        "order_id",
        "line_count",
        "status_rows",
        (col("line_count") * extra_status_rows).alias("extra_rows"),
        (col("revenue") * extra_status_rows)
        .cast(MONEY_TOTAL_TYPE)
        .alias("overstated_usd"),
    )


def _collect_relation_keys(
    sources: Sources, columns: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Unpivot the key columns to one row per source row and relation, dropping null keys."""
    key_dfs = [
        sources[source]
        .select(*relations.values())
        .toDF(*relations)
        .unpivot([], None, "relation", "key_value")
        for source, relations in columns.items()
    ]
    return union_all(key_dfs).filter(isnotnull("key_value"))
