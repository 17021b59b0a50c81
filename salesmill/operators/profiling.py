"""Data profiling: table shape, row previews and column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from salesmill.functions.measures import sum_counts
from salesmill.functions.text import fold, is_missing_marker
from salesmill.operators.joins import lookup_join, union_all


def describe_shape(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null count, plus the table's row and column counts."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            count_if(isnull(name)).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first rows, sorted by all columns so that the result is deterministic."""
    values = array(*[col(column).cast("string") for column in df.columns]).alias(
        "row_values"
    )
    first_rows = (
        df.orderBy(*df.columns)
        .limit(rows)
        .agg(sort_array(collect_list(struct("*", values))).alias("rows"))
    )
    numbered = first_rows.select(posexplode("rows").alias("index", "row"))
    return numbered.select((col("index") + 1).alias("row_no"), "row.row_values")


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every column of an all-string table in a single scan.

    Values are counted first, so a heavily skewed value is reduced to one row for the later stages.
    """
    # An all-null row of weight 0 keeps the columns of an empty table in the result.
    placeholder_row = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("copies")
    )
    weighted = union_all([df.withColumn("copies", lit(1)), placeholder_row])
    unpivoted = weighted.select(
        "copies", posexplode(array(*df.columns)).alias("index", "value")
    )
    value_counts = unpivoted.groupBy("index", "value").agg(
        F.sum("copies").alias("copies")
    )

    value, frequency = col("value"), col("copies")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("negated_count"), value))
    )
    profiles = value_counts.groupBy("index").agg(
        lit(df.columns)[col("index")].alias("column_name"),
        sum_counts(frequency).alias("row_count"),
        sum_counts(when(value.isNull(), frequency)).alias("null_count"),
        sum_counts(when(is_missing_marker(value), frequency)).alias("marker_count"),
        sum_counts(when(value.startswith(" ") | value.endswith(" "), frequency)).alias(
            "padded_count"
        ),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["negated_count"], lit(0)).alias("top_count"),
    )
    return profiles.drop("index")


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ only in case or surrounding spaces from their most frequent form, ``usual_spelling``."""
    unpivoted = df.unpivot([], list(columns), "column_name", "spelling").filter(
        isnotnull("spelling")
    )
    value_counts = unpivoted.groupBy("column_name", "spelling").agg(
        count("*").alias("row_count")
    )
    spellings = value_counts.withColumn("folded", fold(col("spelling")))
    most_frequent = F.min(struct(-col("row_count"), "spelling"))["spelling"].alias(
        "usual_spelling"
    )
    group_key = ["column_name", "folded"]
    joined = lookup_join(
        spellings, spellings.groupBy(*group_key).agg(most_frequent), group_key
    )
    return joined.filter("spelling != usual_spelling").drop("folded")
