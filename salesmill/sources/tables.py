"""Schemas and readers for the tables in a data folder, including the five sources used by the jobs.

A data folder holds one Parquet table per name below, as ``<name>.parquet``:

* ``raw_<source>``: a staged source with all-string columns, including any duplicates and missing values.
* ``workbook_files`` and ``staged_csv_files``: one row per exported or already staged file.
* ``db_<table>``: a snapshot of a table in the reporting database.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmill.schemas import DATABASE_TABLES, SOURCE_COLUMNS

FILE_SCHEMA = (
    "file_stem string, source_name string, modified_at timestamp, file_bytes binary"
)


def get_source_schema(source: str) -> str:
    return ", ".join(f"{column} string" for column in SOURCE_COLUMNS[source])


TABLE_SCHEMAS = {
    **{f"raw_{source}": get_source_schema(source) for source in SOURCE_COLUMNS},
    **{f"db_{name}": spec.schema for name, spec in DATABASE_TABLES.items()},
    "workbook_files": FILE_SCHEMA,
    "staged_csv_files": FILE_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


class Sources:
    """Format-independent access to the five sources as all-string DataFrames. Each is read lazily on access."""

    def __init__(self, reader: Callable[[str], DataFrame]) -> None:
        self._read = reader

    def __getitem__(self, source: str) -> DataFrame:
        return self._read(source)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Sources:
        """Return a new ``Sources`` that applies ``transform`` to each source."""
        return Sources(lambda source: transform(self[source]))


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Return the staged sources in a data folder."""
    return Sources(lambda source: read_table(spark, data_dir, f"raw_{source}"))
