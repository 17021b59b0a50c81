"""Data profiling for inspecting the sources and built tables before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmill.operators.joins import union_with_label
from salesmill.operators.profiling import (
    describe_shape,
    preview,
    profile_text_columns,
    spelling_variants,
)
from salesmill.operators.validation import conform_to_spec
from salesmill.plans.star import build_tables
from salesmill.schemas import EXTRACT_TABLES, SOURCE_COLUMNS
from salesmill.sources.tables import Sources, read_sources

# Categorical columns that dashboards group by.
LABEL_COLUMNS = {
    "orders": ("currency", "purchase_platform"),
    "customers": ("marketing_channel", "account_creation_method", "country_code"),
    "geo_lookup": ("region",),
    "products": ("category",),
}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row counts, columns, types and nulls of the three built tables, including invalid rows."""
    tables = build_tables(read_sources(spark, data_dir))
    return union_with_label(
        {
            name: describe_shape(conform_to_spec(df, EXTRACT_TABLES[name]))
            for name, df in tables.items()
        }
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of each staged source."""
    return _union_source_results(read_sources(spark, data_dir).map(preview))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column: nulls, missing-value markers, padding, distinct values, lengths and mode."""
    return _union_source_results(
        read_sources(spark, data_dir).map(profile_text_columns)
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a dashboard label into several groups, each with its canonical spelling."""
    sources = read_sources(spark, data_dir)
    variants = {
        source: spelling_variants(sources[source], columns)
        for source, columns in LABEL_COLUMNS.items()
    }
    return union_with_label(variants, "source_name")


def _union_source_results(results: Sources) -> DataFrame:
    return union_with_label(
        {f"raw_{source}": results[source] for source in SOURCE_COLUMNS}
    )
