"""Workbook checks: header drift, mixed cell types, duplicate rows and stale CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from salesmill.functions.measures import sum_counts
from salesmill.functions.text import fold, is_missing_marker, matching_labels
from salesmill.operators.joins import union_all
from salesmill.operators.multisets import count_copies, surplus_totals
from salesmill.schemas import ALL_SOURCE_COLUMNS
from salesmill.scratch import checkpoint
from salesmill.sources.csv_files import csv_rows
from salesmill.sources.headers import declared_columns
from salesmill.sources.tables import read_table
from salesmill.sources.workbooks import read_sheets, sheet_headers, workbook_rows

_CELL_TYPES = ("date", "number", "boolean", "missing", "text")


def workbook_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each workbook's header against the declared columns, which positional loads rely on."""
    headers = sheet_headers(
        read_sheets(read_table(spark, data_dir, "workbook_files"), with_rows=False)
    )
    actual = transform(array_compact("header"), fold)
    expected = declared_columns()
    missing = array_except(expected, actual)
    extra = F.filter(actual, lambda name: ~array_contains(expected, name))
    verdict = (
        when(isnotnull("error"), "unreadable")
        .when(size(missing) > 0, "missing_columns")
        .when(size(extra) > 0, "extra_columns")
        .when(actual != expected, "reordered")
        .otherwise("ok")
    )
    return headers.select(
        "file_stem",
        "source_name",
        verdict.alias("verdict"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
    )


def workbook_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source column's cells by stored type and infer the column type from the counts."""
    sheets = read_sheets(read_table(spark, data_dir, "workbook_files"), with_kinds=True)
    columns = sheets.select(
        "source_name", "rows", posexplode("header").alias("index", "title")
    )
    # Use inline_outer to keep the columns of sheets with no rows.
    cells = columns.filter(isnotnull("title")).select(
        "source_name", "title", "index", inline_outer("rows")
    )

    raw_type = get("kinds", "index")
    cell_type = when(
        (raw_type == "error") | is_missing_marker(get("cells", "index")), "missing"
    ).otherwise(raw_type)
    counts = (
        cells.withColumn("kind", cell_type)
        .groupBy("source_name", fold(col("title")).alias("column_name"))
        .agg(
            *[
                count_if(col("kind") == name).alias(f"{name}_cells")
                for name in _CELL_TYPES
            ]
        )
    )
    seen_types = matching_labels(
        {name: col(f"{name}_cells") > 0 for name in _CELL_TYPES if name != "missing"}
    )
    inferred_type = when(size(seen_types) > 1, "mixed").otherwise(
        coalesce(get(seen_types, 0), lit("empty"))
    )
    return counts.withColumn("inferred_type", inferred_type)


def resent_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks with rows duplicated within the file or from an earlier file of the same source.

    Loads deduplicate silently, so use this report to find outlets that export overlapping periods.
    Each row is attributed to the first file that contains it, which avoids pairwise file comparisons.
    """
    dedup_keys = ["source_name", *ALL_SOURCE_COLUMNS]
    rows = workbook_rows(read_sheets(read_table(spark, data_dir, "workbook_files")))
    row_counts = checkpoint(
        rows.groupBy("file_stem", "modified_at", *dedup_keys).agg(
            count("*").alias("copies")
        )
    )
    first_file = F.min(struct("modified_at", "file_stem"))["file_stem"].alias(
        "file_stem"
    )
    first_occurrences = row_counts.groupBy(*dedup_keys).agg(
        first_file, lit(True).alias("is_first")
    )
    by_file = union_all([row_counts, first_occurrences]).groupBy(
        "file_stem", "source_name"
    )
    return by_file.agg(
        sum_counts("copies").alias("data_rows"),
        sum_counts(col("copies") - 1).alias("repeated_rows"),
        (count("copies") - count("is_first")).alias("resent_rows"),
    ).filter("repeated_rows + resent_rows > 0")


def staging_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged CSV files that are out of sync with their workbook but still used by staged loads.

    The ``finding`` is ``workbook_gone``, ``workbook_unreadable``, ``outdated`` or, for a CSV that differs
    without being older, ``edited``. The last two include the row counts that restaging would add and remove.
    """
    staged = read_table(spark, data_dir, "staged_csv_files")
    source_files = read_table(spark, data_dir, "workbook_files").join(
        staged, "file_stem", "left_semi"
    )
    sheets = checkpoint(read_sheets(source_files))
    current_rows = workbook_rows(sheets).select("file_stem", *ALL_SOURCE_COLUMNS)
    differences = (
        count_copies(csv_rows(staged), current_rows)
        .groupBy("file_stem")
        .agg(*surplus_totals())
    )
    workbooks = sheet_headers(sheets).select(
        "file_stem", col("modified_at").alias("saved_at"), "error"
    )

    source_error = when(isnull("saved_at"), "workbook_gone").when(
        isnotnull("error"), "workbook_unreadable"
    )
    drift_type = when(col("modified_at") < col("saved_at"), "outdated").otherwise(
        "edited"
    )
    finding = coalesce(
        source_error, when(col("rows_added") + col("rows_removed") > 0, drift_type)
    )
    counts = [
        when(source_error.isNull(), col(column)).alias(column)
        for column in ("rows_added", "rows_removed")
    ]
    joined = staged.join(workbooks, "file_stem", "left").join(
        differences, "file_stem", "left"
    )
    return joined.select(
        "file_stem", "source_name", finding.alias("finding"), *counts
    ).filter(isnotnull("finding"))
