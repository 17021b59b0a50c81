"""Row-level lineage for the built orders table, so bad values can be corrected in the source workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, min_by, sort_array

from salesmill.functions.parsing import money
from salesmill.operators.cleaning import POSITION
from salesmill.operators.salting import find_hot_keys, salted_left_join
from salesmill.sources.headers import split_sources
from salesmill.sources.tables import read_table
from salesmill.sources.workbooks import read_sheets, workbook_rows


def orders_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each joined order row to the first occurrence of its line and status, and to all files containing them."""
    workbooks = read_table(spark, data_dir, "workbook_files").filter(
        "source_name IN ('orders', 'order_status')"
    )
    sources = split_sources(workbook_rows(read_sheets(workbooks)), with_position=True)
    lines = sources["orders"].withColumnRenamed("id", "order_id")
    statuses = sources["order_status"]
    hot_keys = find_hot_keys(
        lines.drop(POSITION), "order_id", statuses.drop(POSITION), "order_id"
    )
    lineage_dfs = with_lineage(lines, "order").drop("purchase_ts"), with_lineage(
        statuses, "status"
    )
    joined = salted_left_join(*lineage_dfs, "order_id", hot_keys)
    lineage_columns = ["order_file", "order_row", "status_file", "status_row"]
    data_columns = [
        "order_id",
        "customer_id",
        "product_id",
        money("usd_price").alias("usd_price"),
        "purchase_ts",
    ]
    return joined.select(
        *lineage_columns,
        *data_columns,
        "order_copies",
        "order_files",
        "status_copies",
        "status_files",
    )


def with_lineage(df: DataFrame, prefix: str) -> DataFrame:
    """Deduplicate rows, adding ``_file`` and ``_row`` (first occurrence), a ``_copies`` count and a ``_files`` list.

    Rows are pre-aggregated per file, so each group has at most one entry per file.
    """
    data_columns = df.drop(POSITION).columns
    per_file = df.groupBy(*data_columns, col(POSITION)["file_stem"].alias("file")).agg(
        F.min(col(POSITION)["sheet_row"]).alias("row"), count("*").alias("copies")
    )
    return per_file.groupBy(*data_columns).agg(
        F.min("file").alias(f"{prefix}_file"),
        min_by("row", "file").alias(f"{prefix}_row"),
        F.sum("copies").alias(f"{prefix}_copies"),
        sort_array(collect_list("file")).alias(f"{prefix}_files"),
    )
