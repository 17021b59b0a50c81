"""Jobs that publish the extract: three typed Parquet tables at fixed paths, for BI tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from salesmill.functions.measures import MONEY_TOTAL_TYPE, sum_amounts
from salesmill.operators.cleaning import trim_text
from salesmill.operators.joins import union_with_label
from salesmill.parallel import run_concurrently
from salesmill.plans.admission import validate_and_quarantine
from salesmill.plans.intake import decode_sources, restored_workspace, stage_sources
from salesmill.plans.star import TABLE_BUILDERS, build_tables
from salesmill.schemas import EXTRACT_TABLES
from salesmill.sinks.csv_export import export_csv_folder
from salesmill.sources.csv_files import NULL_TOKEN, read_csv_by_position
from salesmill.sources.tables import Sources, read_sources, read_table
from salesmill.workspace import Workspace


def publish(tables: Mapping[str, DataFrame], workspace: Workspace) -> None:
    """Validate the tables and publish them to the extract together. Readers see the old versions until then."""
    workspace.extract.publish(
        validate_and_quarantine(tables, EXTRACT_TABLES, workspace.quarantine)
    )


def resume_extract(sources: Sources, workspace: Workspace) -> DataFrame:
    """Resume an interrupted extract by building only the missing tables.

    Tables are published one at a time, so another interruption loses at most the table in progress.
    Returns each table's outcome (``kept`` or ``written``), row count and distinct id count.
    """
    existing_tables = workspace.extract.names()
    summaries = {}
    for name, spec in EXTRACT_TABLES.items():
        if name not in existing_tables:
            publish({name: TABLE_BUILDERS[name](sources)}, workspace)
        summaries[name] = workspace.extract.read(name).agg(
            lit("kept" if name in existing_tables else "written").alias("outcome"),
            count("*").alias("row_count"),
            count_distinct(spec.columns[0]).alias("distinct_ids"),
        )
    return union_with_label(summaries)


def publish_csv(paths: Mapping[str, str], workspace: Workspace) -> None:
    """Load each table's CSV files into the extract, mapping fields to schema columns by position."""
    spark = workspace.spark
    tables = {
        name: read_csv_by_position(spark, path, EXTRACT_TABLES[name].columns)
        for name, path in paths.items()
    }
    publish(tables, workspace)


def publish_staged_workbooks(workbooks: DataFrame, workspace: Workspace) -> None:
    """Stage new workbooks, export the three tables as trimmed and sorted CSV, and publish those exports."""
    tables = build_tables(stage_sources(workbooks, workspace))

    def export_to_csv(name: str) -> str:
        table = trim_text(tables[name])
        return export_csv_folder(
            table, f"{workspace.exports}/{name}", table.columns[:1], NULL_TOKEN
        )

    publish_csv(run_concurrently(workspace.spark, tables, export_to_csv), workspace)


def publish_workbooks(workbooks: DataFrame, workspace: Workspace) -> None:
    """Publish the extract directly from the workbooks.

    Missing-value markers become null, the country join is null-safe and text is not trimmed.
    """
    publish(
        build_tables(decode_sources(workbooks, workspace), match_nulls=True), workspace
    )


def read_extract_rows(workspace: Workspace) -> DataFrame:
    """Return all rows of the published extract, labelled with their ``table_name``."""
    return union_with_label(
        {name: workspace.extract.read(name) for name in EXTRACT_TABLES}
    )


def compute_extract_metrics(workspace: Workspace) -> DataFrame:
    """Compute each table's row count, distinct id count and price total.

    Reads the Parquet paths directly, as a BI tool would.
    """
    price_totals = {
        "orders": sum_amounts("usd_price"),
        "customers": lit(None),
        "products": sum_amounts("price_usd"),
    }
    return union_with_label(
        {
            name: workspace.spark.read.parquet(workspace.extract.folder / name).agg(
                count("*").alias("row_count"),
                count_distinct(spec.columns[0]).alias("distinct_ids"),
                price_totals[name].cast(MONEY_TOTAL_TYPE).alias("price_total"),
            )
            for name, spec in EXTRACT_TABLES.items()
        }
    )


def extract_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the extract from already staged sources and return its rows."""
    workspace = Workspace(spark, output_dir)
    publish(build_tables(read_sources(spark, data_dir)), workspace)
    return read_extract_rows(workspace)


def workbooks_to_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the extract from workbooks via staging and CSV exports, and return its rows."""
    workspace = restored_workspace(spark, data_dir, output_dir)
    publish_staged_workbooks(read_table(spark, data_dir, "workbook_files"), workspace)
    return read_extract_rows(workspace)


def workbooks_to_extract_direct(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the extract from workbooks without intermediate CSV files, and return its rows."""
    workspace = Workspace(spark, output_dir)
    publish_workbooks(read_table(spark, data_dir, "workbook_files"), workspace)
    return read_extract_rows(workspace)
