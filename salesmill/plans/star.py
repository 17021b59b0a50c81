"""Shared transformations that build the orders, customers and products tables from the five sources.

Each source is deduplicated before any column is dropped or parsed. Rows that only become identical
afterwards represent distinct source rows and are all retained. Joins fan out when a key has multiple
matches. If the sources have a position column, so does the output: a struct of the left row's
position followed by the right row's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from salesmill.operators.cleaning import POSITION, drop_repeats
from salesmill.operators.joins import lookup_join
from salesmill.operators.salting import find_hot_keys, salted_left_join
from salesmill.operators.validation import conform_to_spec
from salesmill.schemas import EXTRACT_TABLES
from salesmill.sources.tables import Sources


def orders_with_status(sources: Sources) -> DataFrame:
    """Left join order lines to statuses, leaving values as strings. ``purchase_ts`` comes from the status."""
    orders = sources["orders"]
    statuses = sources["order_status"]
    hot_keys = find_hot_keys(
        orders.drop(POSITION), "id", statuses.drop(POSITION), "order_id"
    )
    lines = drop_repeats(orders).drop("purchase_ts").withColumnRenamed("id", "order_id")
    return _merge_positions(
        salted_left_join(lines, _prepare_lookup(statuses), "order_id", hot_keys)
    )


def build_orders(sources: Sources) -> DataFrame:
    """Build the orders table from lines and statuses, parsing both prices as money (null if invalid)."""
    return conform_to_spec(orders_with_status(sources), EXTRACT_TABLES["orders"])


def build_customers(sources: Sources, match_nulls: bool = False) -> DataFrame:
    """Build the customers table. Geography comes from the lookup, so unmatched country codes are lost."""
    accounts = drop_repeats(sources["customers"]).withColumnRenamed("id", "customer_id")
    enriched = lookup_join(
        accounts,
        _prepare_lookup(sources["geo_lookup"]),
        {"country_code": "country"},
        match_nulls=match_nulls,
    )
    return _merge_positions(enriched.drop("country_code"))


def build_products(sources: Sources) -> DataFrame:
    """Build the products table. The list price stays a string so validation can reject unparseable values."""
    return drop_repeats(sources["products"])


TABLE_BUILDERS = {
    "orders": build_orders,
    "customers": build_customers,
    "products": build_products,
}


def build_tables(sources: Sources, match_nulls: bool = False) -> dict[str, DataFrame]:
    """Build all three tables. With ``match_nulls``, the join on country code is null-safe.

    The join on order id is never null-safe: every load rejects lines with a null order id anyway, and
    matching them would produce a Cartesian product of the null-key lines and statuses.
    """
    return {
        "orders": build_orders(sources),
        "customers": build_customers(sources, match_nulls),
        "products": build_products(sources),
    }


def _prepare_lookup(source: DataFrame) -> DataFrame:
    return drop_repeats(source).withColumnRenamed(POSITION, "match_position")


def _merge_positions(joined: DataFrame) -> DataFrame:
    if POSITION not in joined.columns:
        return joined
    return joined.withColumn(POSITION, struct(POSITION, "match_position")).drop(
        "match_position"
    )
