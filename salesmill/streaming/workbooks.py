"""Streaming workbook ingestion. Input streams have one row per file, like the ``workbook_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from salesmill.functions.measures import sum_counts
from salesmill.operators.joins import lookup_join, union_all
from salesmill.operators.merge import last_per_key
from salesmill.operators.validation import get_valid_rows, get_rejected_rows
from salesmill.schemas import ALL_SOURCE_COLUMNS, DATABASE_TABLES, SOURCE_COLUMNS
from salesmill.scratch import checkpoint
from salesmill.sinks.store import Store
from salesmill.sources.headers import rows_of_source
from salesmill.sources.tables import read_table
from salesmill.sources.workbooks import (
    read_sheets,
    sheet_headers,
    unreadable_files,
    workbook_rows,
)
from salesmill.streaming.batches import UpsertTable, start_stream
from salesmill.workspace import Workspace

# Catch-all table for rows from sources with no declared schema.
OTHER_SOURCES = "other_sources"

# Lineage columns of a customer row and their types, in upsert precedence order.
_LINEAGE_COLUMNS = {
    "modified_at": "timestamp",
    "file_stem": "string",
    "sheet_row": "int",
}


def ingest_workbooks(
    workbooks_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each workbook's rows, with file lineage, to its source's table exactly once.

    The same commit records the workbook in ``read_files`` or, if it is corrupt, in ``unreadable_files``.
    A recorded workbook is skipped if it is redelivered with the same modification time.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for tracking_table in store.tables().keys() & {
            "read_files",
            "unreadable_files",
        }:
            batch_df = batch_df.join(
                store.read(tracking_table), ["file_stem", "modified_at"], "left_anti"
            )
        sheets_df = checkpoint(read_sheets(batch_df))
        rows_df = workbook_rows(sheets_df)
        lineage_columns = ("source_name", "file_stem", "sheet_row")
        tables = {
            source: rows_of_source(rows_df, source, *lineage_columns)
            for source in SOURCE_COLUMNS
        }
        tables[OTHER_SOURCES] = rows_df.filter(
            ~col("source_name").isin(*SOURCE_COLUMNS)
        ).select(*lineage_columns)
        tables["read_files"] = (
            sheet_headers(sheets_df).filter(isnull("error")).drop("error")
        )
        tables["unreadable_files"] = unreadable_files(sheets_df)
        store.update(append=tables, batch=batch_id)

    return start_stream(workbooks_df, store, process_batch, interval)


def get_current_customers_table(store: Store) -> UpsertTable:
    """Return the target table of ``maintain_customers``.

    The most recently modified file takes precedence, regardless of arrival order.
    """
    return UpsertTable(
        store, "customers", key=["customer_id"], precedence=list(_LINEAGE_COLUMNS)
    )


def maintain_customers(
    workbooks_df: DataFrame,
    geo_df: DataFrame,
    initial_df: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert rows from incoming customer workbooks into a table initialized from ``initial_df``.

    Rows without an ID are quarantined in ``rejected_rows`` and corrupt workbooks in ``unreadable_files``.
    """
    spec = DATABASE_TABLES["customers"]
    target = get_current_customers_table(store)
    target.start_as(
        initial_df.withColumns(
            {
                column: lit(None).cast(dtype)
                for column, dtype in _LINEAGE_COLUMNS.items()
            }
        )
    )
    countries_df = last_per_key(geo_df, ["country"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sheets_df = checkpoint(read_sheets(batch_df))
        customers_df = rows_of_source(
            workbook_rows(sheets_df), "customers", *_LINEAGE_COLUMNS
        ).withColumnRenamed("id", "customer_id")
        enriched_df = lookup_join(
            customers_df, countries_df, {"country_code": "country"}
        )
        latest_df = last_per_key(
            get_valid_rows(enriched_df, spec, *_LINEAGE_COLUMNS),
            target.key,
            target.precedence,
        )
        quarantined = {
            "rejected_rows": get_rejected_rows(enriched_df, spec),
            "unreadable_files": unreadable_files(sheets_df),
        }
        target.upsert(latest_df, batch_id, quarantined)

    return start_stream(
        workbooks_df.filter(col("source_name") == "customers"),
        store,
        process_batch,
        interval,
    )


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the workbooks as a stream into one staging table per source and return file and row counts for each."""
    inbox, store = Workspace(spark, output_dir).stream("staged_sources")
    inbox.replay(data_dir, ["workbook_files"], lambda df: ingest_workbooks(df, store))

    staged_df = union_all(store.read(name) for name in (*SOURCE_COLUMNS, OTHER_SOURCES))
    grouped = staged_df.groupBy("source_name", *ALL_SOURCE_COLUMNS)
    count_dfs = [
        store.read("read_files").select("source_name", lit(1).alias("files_read")),
        store.read("unreadable_files").select(
            "source_name", lit(1).alias("files_unreadable")
        ),
        grouped.agg(count("*").alias("staged_rows"), lit(1).alias("distinct_rows")),
    ]
    metrics = ("files_read", "files_unreadable", "staged_rows", "distinct_rows")
    return (
        union_all(count_dfs)
        .groupBy("source_name")
        .agg(*[sum_counts(column).alias(column) for column in metrics])
    )


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the workbooks as streaming upserts into the customers snapshot; return each row with its source file."""
    inbox, store = Workspace(spark, output_dir).stream("customers")
    geo_df, snapshot_df = (
        read_table(spark, data_dir, name) for name in ("raw_geo_lookup", "db_customers")
    )
    inbox.replay(
        data_dir,
        ["workbook_files"],
        lambda df: maintain_customers(df, geo_df, snapshot_df, store),
    )
    return get_current_customers_table(store).compact().drop("modified_at", "sheet_row")
