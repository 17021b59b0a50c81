"""Jobs that export tables as files for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, xxhash64

from salesmill.functions.measures import sum_counts
from salesmill.operators.joins import lookup_join, union_all
from salesmill.operators.merge import distinct_keys
from salesmill.plans.star import TABLE_BUILDERS, build_orders
from salesmill.scratch import checkpoint
from salesmill.sinks.csv_export import export_csv_file, export_csv_folder
from salesmill.sources.csv_files import read_csv
from salesmill.sources.tables import Sources, read_sources
from salesmill.workspace import Workspace

SAMPLE_FRACTION = 0.1


def export_table(name: str, sources: Sources, workspace: Workspace) -> DataFrame:
    """Build the named table and export it as ``<name>.csv``, sorted lexicographically by id."""
    table = checkpoint(TABLE_BUILDERS[name](sources))
    export_csv_file(table, workspace.exports, f"{name}.csv", sort_by=table.columns[:1])
    return table


def star_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the orders table from staged orders and statuses and export it as ``orders.csv``."""
    return export_table(
        "orders", read_sources(spark, data_dir), Workspace(spark, output_dir)
    )


def star_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the customers table from staged customers and geography and export it as ``customers.csv``."""
    return export_table(
        "customers", read_sources(spark, data_dir), Workspace(spark, output_dir)
    )


def star_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the products table from staged products and export it as ``products.csv``."""
    return export_table(
        "products", read_sources(spark, data_dir), Workspace(spark, output_dir)
    )


def csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export orders as sorted CSV part files and read them back with string columns.

    Use this when the table is too large for a single file.
    """
    orders = build_orders(read_sources(spark, data_dir))
    return read_csv(
        spark,
        export_csv_folder(
            orders, f"{Workspace(spark, output_dir).exports}/orders", ["order_id"]
        ),
    )


def csv_lossless_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the staged products to a CSV folder and read them back in a lossless round trip."""
    products = read_sources(spark, data_dir)["products"]
    folder = export_csv_folder(
        products, f"{Workspace(spark, output_dir).exports}/raw_products"
    )
    return read_csv(spark, folder, products.schema)


def sample_sources(
    sources: Sources, fraction: float = SAMPLE_FRACTION
) -> dict[str, DataFrame]:
    """Sample customers along with all their order lines and the related statuses, products and countries.

    Sampling hashes the customer id, so it is deterministic and unaffected by row order or duplicates.
    """

    def sample_by_hash(source_name: str, id_column: str) -> DataFrame:
        normalized_hash = xxhash64(id_column) / 2.0**64 + 0.5
        return (
            sources[source_name]
            .filter(isnotnull(id_column) & (normalized_hash < fraction))
            .distinct()
        )

    def semi_join(
        left: DataFrame, left_key: str, right: DataFrame, right_key: str
    ) -> DataFrame:
        return lookup_join(
            left,
            distinct_keys(right, [right_key]).toDF(left_key),
            left_key,
            "left_semi",
        )

    customers = checkpoint(sample_by_hash("customers", "id"))
    lines = checkpoint(
        semi_join(
            sample_by_hash("orders", "customer_id"), "customer_id", customers, "id"
        )
    )
    return {
        "customers": customers,
        "orders": lines,
        "order_status": semi_join(
            sources["order_status"].distinct(), "order_id", lines, "id"
        ),
        "products": semi_join(
            sources["products"].distinct(), "product_id", lines, "product_id"
        ),
        "geo_lookup": semi_join(
            sources["geo_lookup"].distinct(), "country", customers, "country_code"
        ),
    }


def customer_sample_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a consistent 10% sample of the sources for dashboard work and return row counts per customer."""
    store = Workspace(spark, output_dir).tables
    store.update(
        replace={
            f"sample_{name}": df
            for name, df in sample_sources(read_sources(spark, data_dir)).items()
        }
    )

    lines = store.read("sample_orders")
    status_counts = (
        store.read("sample_order_status")
        .groupBy("order_id")
        .agg(count("*").alias("status_rows"))
    )
    partial_counts = [
        store.read("sample_customers").select(
            col("id").alias("customer_id"), lit(1).alias("customer_rows")
        ),
        lines.select("customer_id", lit(1).alias("order_lines")),
        lookup_join(
            distinct_keys(lines, ["customer_id", "id"]),
            status_counts,
            {"id": "order_id"},
            "inner",
        ),
    ]
    agg_exprs = [
        sum_counts(column).alias(column)
        for column in ("customer_rows", "order_lines", "status_rows")
    ]
    return union_all(partial_counts).groupBy("customer_id").agg(*agg_exprs)
