"""Corpus table readers, plus column expressions and sampling helpers shared across operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from salesmill.operators.joins import union_all
from salesmill.sources.tables import get_table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table in ``data_dir``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the labels table in ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, "labels")).select(
        "doc_id", col(label_col).alias("label")
    )


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(or_empty(text), lit(pattern), 0)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda in ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any existing column of the same name."""
    tmp_col = temp_column_name()
    docs = docs.withColumn(tmp_col, struct_col)
    return docs.withColumns(
        {name: col(tmp_col)[name] for name in docs.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars``, if present, for rows whose text changed."""
    tmp_col = temp_column_name()
    docs = docs.withColumn(tmp_col, new_text)
    replacements = {"text": col(tmp_col)}
    if "n_chars" in docs.columns:
        new_length = length(tmp_col).cast(docs.schema["n_chars"].dataType)
        replacements["n_chars"] = when(
            col(tmp_col) != col("text"), new_length
        ).otherwise(col("n_chars"))
    return docs.withColumns(replacements).drop(tmp_col)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def bounded_sample(df: DataFrame, key: Column, limit: int, row_count: int) -> DataFrame:
    """Sample the ``limit`` rows with the lowest key hashes.

    ``row_count`` is the number of rows in ``df``, used to filter out most of them before sorting.
    """
    normalized_hash = xxhash64(key, lit("sample")) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash * row_count <= 2 * limit + 100)
        .orderBy(normalized_hash)
        .limit(limit)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Return a stratified sample of up to ``rows_per_class`` documents per ``label`` (0 and 1), chosen by ID hash.

    ``weight`` is the number of labelled rows each sampled row represents. Null labels and null IDs are
    dropped, and documents that share an ID are deduplicated by keeping the minimum row in struct order.
    """
    valid = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    class_counts = {0: 0, 1: 0} | dict(valid.groupBy("label").count().collect())
    sampled_labels = union_all(
        bounded_sample(
            valid.filter(col("label") == label), col("doc_id"), rows_per_class, count
        ).withColumn("weight", lit(max(count / rows_per_class, 1.0)))
        for label, count in class_counts.items()
    )
    return (
        docs.select("doc_id", struct("*").alias("document"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min("document").alias("document"))
        .select("document.*", "label", "weight")
    )
