"""Jobs that incrementally update stored Parquet tables from a new load.

On the first run in a workspace, each table is seeded from the ``db_`` snapshot in the data folder.
Later runs start from the previous run's output.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from salesmill.functions.measures import sum_amounts, month_start
from salesmill.functions.parsing import valid_time
from salesmill.operators import merge
from salesmill.operators.merge import ACTION
from salesmill.operators.multisets import count_copies, surplus_totals, sync_by_content
from salesmill.operators.validation import get_valid_rows
from salesmill.plans.admission import validate_and_quarantine
from salesmill.plans.star import TABLE_BUILDERS, build_customers, build_orders
from salesmill.schemas import DATABASE_CONTENT_SPECS, ROW_INDEX
from salesmill.scratch import checkpoint
from salesmill.sources.tables import Sources, read_sources, read_table
from salesmill.workspace import Workspace

FIRST_OPEN_MONTH = date(2023, 9, 1)

_CUSTOMER_KEY = DATABASE_CONTENT_SPECS["customers"].key
_PRODUCT_KEY = DATABASE_CONTENT_SPECS["products"].key


def customer_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action a sync would apply to each customer and the columns each update would change."""
    existing = read_table(spark, data_dir, "db_customers")
    return merge.compute_change_set(
        existing, _get_latest_customers(read_sources(spark, data_dir)), _CUSTOMER_KEY
    )


def customer_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, load_id: int = 2
) -> DataFrame:
    """Merge the staged customers into an SCD Type 2 history table. The initial snapshot is load 1."""
    store = Workspace(spark, output_dir).tables
    history = store.read_or(
        "customer_history",
        merge.init_history(read_table(spark, data_dir, "db_customers"), 1),
    )
    incoming = _get_latest_customers(read_sources(spark, data_dir))
    return store.save(
        "customer_history",
        merge.merge_history(history, incoming, _CUSTOMER_KEY, load_id),
    )


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged products by key, without deletes, and return the merged rows with their actions."""
    workspace = Workspace(spark, output_dir)
    existing = workspace.tables.read_or(
        "products", read_table(spark, data_dir, "db_products")
    )
    incoming = merge.last_per_key(
        _build_validated_table("products", read_sources(spark, data_dir), workspace),
        _PRODUCT_KEY,
    )
    merged = checkpoint(merge.upsert(existing, incoming, _PRODUCT_KEY))
    workspace.tables.save("products", merged.drop(ACTION))
    return merged


def delete_missing_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete stored lines whose (order_id, product_id) is not in the staged orders, and return the rest."""
    workspace = Workspace(spark, output_dir)
    existing = workspace.tables.read_or(
        "orders", read_table(spark, data_dir, "db_orders")
    )
    staged_lines = read_table(spark, data_dir, "raw_orders").withColumnRenamed(
        "id", "order_id"
    )
    remaining = workspace.tables.save(
        "orders",
        merge.delete_missing(existing, staged_lines, ["order_id", "product_id"]),
    )
    workspace.report("orders", deleted=existing.count() - remaining.count())
    return remaining


def orders_stable_index_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the stored orders by row content, so that inserts do not shift existing row indexes."""
    workspace = Workspace(spark, output_dir)
    existing = workspace.tables.read_or(
        "orders", read_table(spark, data_dir, "db_orders")
    )
    incoming = _build_validated_table(
        "orders", read_sources(spark, data_dir), workspace
    )
    existing_count, next_index = existing.agg(
        count("*"), coalesce(F.max(ROW_INDEX) + 1, lit(0))
    ).first()
    synced = workspace.tables.save(
        "orders", sync_by_content(existing, incoming, next_index)
    )

    is_retained = col(ROW_INDEX) < next_index
    retained_count, inserted_count = synced.agg(
        count_if(is_retained), count_if(~is_retained)
    ).first()
    workspace.report(
        "orders",
        kept=retained_count,
        inserted=inserted_count,
        deleted=existing_count - retained_count,
    )
    return synced.withColumn(ACTION, when(is_retained, "kept").otherwise("inserted"))


def orders_month_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_open_month: date = FIRST_OPEN_MONTH,
) -> DataFrame:
    """Overwrite the open-month and null-month partitions of the orders table and return the full table.

    Closed-month partitions are carried over into the new commit without being read or rewritten.
    """
    workspace = Workspace(spark, output_dir)
    name = "orders_by_month"
    store = workspace.tables
    if name not in store.tables():
        snapshot = read_table(spark, data_dir, "db_orders").drop(ROW_INDEX)
        store.save(name, _with_purchase_month(snapshot), partition_by="purchase_month")

    incoming = _with_purchase_month(
        _build_validated_table("orders", read_sources(spark, data_dir), workspace)
    )
    rows_to_reload = incoming.filter(
        isnull("purchase_month") | (col("purchase_month") >= first_open_month)
    )
    closed_partitions = store.tables()[name].partitions(
        lambda month: month is not None and month < first_open_month.isoformat()
    )
    store.commit(
        closed_partitions
        + store.write(name, rows_to_reload, partition_by="purchase_month")
    )
    return store.read(name)


def monthly_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the new load's monthly sales summary and return a per-month comparison with the snapshot."""
    existing = read_table(spark, data_dir, "db_orders").drop(ROW_INDEX)
    incoming = get_valid_rows(
        build_orders(read_sources(spark, data_dir)), DATABASE_CONTENT_SPECS["orders"]
    )
    monthly_comparison = checkpoint(
        _with_purchase_month(count_copies(existing, incoming))
        .groupBy("purchase_month")
        .agg(
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
            *surplus_totals(),
            sum_amounts(col("usd_price") * col("old_rows")).alias("old_revenue"),
            sum_amounts(col("usd_price") * col("new_rows")).alias("new_revenue"),
        )
    )
    summary = monthly_comparison.selectExpr(
        "purchase_month", "new_rows AS row_count", "new_revenue AS revenue"
    )
    Workspace(spark, output_dir).tables.save(
        "monthly_sales", summary.filter("row_count > 0")
    )
    return monthly_comparison


def _build_validated_table(
    name: str, sources: Sources, workspace: Workspace
) -> DataFrame:
    return validate_and_quarantine(
        {name: TABLE_BUILDERS[name](sources)},
        DATABASE_CONTENT_SPECS,
        workspace.quarantine,
    )[name]


def _get_latest_customers(sources: Sources) -> DataFrame:
    return merge.last_per_key(
        get_valid_rows(build_customers(sources), DATABASE_CONTENT_SPECS["customers"]),
        _CUSTOMER_KEY,
    )


def _with_purchase_month(orders: DataFrame) -> DataFrame:
    return orders.select(
        month_start(valid_time("purchase_ts")).alias("purchase_month"), "*"
    )
