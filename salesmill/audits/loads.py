"""Dry-run load audits: rejected rows, row count reconciliation and differences between load variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from salesmill.functions.measures import sum_counts
from salesmill.functions.text import MISSING_MARKERS
from salesmill.operators.cleaning import nullify_missing
from salesmill.operators.joins import lookup_join, union_with_label
from salesmill.operators.multisets import count_copies
from salesmill.operators.validation import (
    violates_any_rule,
    count_violations,
    find_key_violations,
    get_rejected_rows,
)
from salesmill.plans.star import (
    TABLE_BUILDERS,
    build_customers,
    build_tables,
    orders_with_status,
)
from salesmill.schemas import DATABASE_TABLES, EXTRACT_TABLES
from salesmill.sources.tables import Sources, read_sources

# Strings that a DataFrame library parses as null by default, including the country code "NA".
NOTEBOOK_MARKERS = ("", "NA", *MISSING_MARKERS)

# For each table built by a join: (join key, lookup source, lookup key).
_LOOKUPS = {
    "orders": ("id", "order_status", "order_id"),
    "customers": ("country_code", "geo_lookup", "country"),
}


def check_load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the built rows that violate each extract validation rule, before prices are cast from strings."""
    sources = read_sources(spark, data_dir)
    tables = {
        name: build(sources)
        for name, build in (TABLE_BUILDERS | {"orders": orders_with_status}).items()
    }
    return union_with_label(
        {
            name: count_violations(df, EXTRACT_TABLES[name])
            for name, df in tables.items()
        }
    )


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the extract would quarantine, with rejection reasons so they can be fixed."""
    tables = build_tables(read_sources(spark, data_dir))
    return union_with_label(
        {
            name: get_rejected_rows(df, EXTRACT_TABLES[name])
            for name, df in tables.items()
        }
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product primary key violations and the columns in which their rows conflict."""
    sources = read_sources(spark, data_dir)
    violations = {}
    for name in ("customers", "products"):
        (key,) = DATABASE_TABLES[name].key
        violations[name] = find_key_violations(
            TABLE_BUILDERS[name](sources), [key]
        ).withColumnRenamed(key, "key_value")
    return union_with_label(violations)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an extract's source row counts with its duplicate, fan-out, rejected and published rows.

    Input counts are derived from key counts and output counts from the actual build, so the two sides
    balance only if the build neither drops nor adds rows unexpectedly.
    """
    sources = read_sources(spark, data_dir)
    output_counts = {}
    for name, df in build_tables(sources).items():
        is_invalid = violates_any_rule(df, EXTRACT_TABLES[name])
        output_counts[name] = df.agg(count_if(is_invalid), count_if(~is_invalid)).toDF(
            "rejected_rows", "published_rows"
        )
    input_counts = {
        name: _aggregate_load_counts(sources, name) for name in output_counts
    }
    counts = union_with_label(input_counts).unionByName(
        union_with_label(output_counts), allowMissingColumns=True
    )
    return counts.groupBy("table_name").agg(
        *[sum_counts(column).alias(column) for column in counts.columns[1:]]
    )


def customer_variant_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer rows that change under notebook semantics: missing-value markers as null and null-safe joins."""
    sources = read_sources(spark, data_dir)
    notebook_customers = build_customers(
        sources.map(lambda df: nullify_missing(df, NOTEBOOK_MARKERS)), match_nulls=True
    )
    differences = count_copies(build_customers(sources), notebook_customers).filter(
        "old_rows != new_rows"
    )
    return differences.withColumnsRenamed(
        {"old_rows": "script_rows", "new_rows": "notebook_rows"}
    )


def _aggregate_load_counts(sources: Sources, table_name: str) -> DataFrame:
    source = sources[table_name]
    row_counts = source.groupBy(*source.columns).agg(count("*").alias("copies"))
    if table_name in _LOOKUPS:
        join_key, lookup_source, lookup_key = _LOOKUPS[table_name]
        match_counts = (
            sources[lookup_source]
            .distinct()
            .groupBy(lookup_key)
            .agg(count("*").alias("matches"))
        )
        row_counts = lookup_join(row_counts, match_counts, {join_key: lookup_key})
    else:
        row_counts = row_counts.withColumn("matches", lit(1))
    return row_counts.agg(
        sum_counts("copies").alias("source_rows"),
        sum_counts(col("copies") - 1).alias("repeats_dropped"),
        count_if(isnull("matches")).alias("unmatched_rows"),
        sum_counts(col("matches") - 1).alias("rows_added"),
    )
