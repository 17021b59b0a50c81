"""Product category prediction from names and specs, using leave-one-out naive Bayes.

A naive Bayes model consists only of counts. Subtracting a product's own contribution gives exactly the
model that would have been trained without it, so one pass yields a held-out prediction for every product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from salesmill.functions.text import is_missing_marker
from salesmill.operators.joins import lookup_join, union_all
from salesmill.scratch import checkpoint
from salesmill.sources.tables import read_table

SMOOTHING = 0.1

# Match words and unit symbols. Numbers vary too much to be useful features.
_TOKEN = r'[\p{L}\p{M}]++|["%\p{S}]'


def predict_leave_one_out(labels: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add a ``predicted_category`` to each product in ``labels``, using a model trained on all other products.

    ``labels`` has one nullable ``known_category`` per ``product_id``; ``tokens`` has one row per product and ``token``.
    """
    tokens = checkpoint(tokens)
    lengths = tokens.groupBy("product_id").agg(count("*").alias("length"))
    products = checkpoint(
        labels.join(lengths, "product_id", "left").fillna({"length": 0})
    )
    category_stats = checkpoint(
        products.dropna()
        .groupBy(col("known_category").alias("category"))
        .agg(count("*").alias("members"), F.sum("length").alias("all_mentions"))
    )

    # Compute the log posterior, up to a term that is constant across a product's categories.
    vocab_size = tokens.agg(count_distinct("token") + 1).scalar()
    category_size = _leave_one_out_total("members", 1)
    log_norm = col("length") * log1p(
        _leave_one_out_total("all_mentions", col("length")) / (SMOOTHING * vocab_size)
    )
    log_posterior = when(
        col("support") > 0, col("support") - log_norm + log(category_size)
    )
    sort_key = struct(
        log_posterior.isNull().alias("unsupported"),
        -log_posterior,
        -category_size,
        "category",
    )
    predictions = (
        lookup_join(
            _candidate_categories(products, tokens, category_stats),
            category_stats,
            "category",
        )
        .filter(category_size > 0)
        .withColumn("preference", sort_key)
        .groupBy("product_id")
        .agg(F.min("preference")["category"].alias("predicted_category"))
    )
    return products.select("product_id", "known_category").join(
        predictions, "product_id", "left"
    )


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's known and predicted category, for imputing missing labels and finding incorrect ones."""
    products = read_table(spark, data_dir, "raw_products").filter(
        isnotnull("product_id")
    )
    known_category = when(~is_missing_marker(col("category")), col("category"))
    labels = products.groupBy("product_id").agg(
        F.min(known_category).alias("known_category")
    )
    tokens = regexp_extract_all(
        lower(concat_ws(" ", "product_name", "specs")), lit(_TOKEN), 0
    )
    product_tokens = products.select(
        "product_id", explode(array_distinct(tokens)).alias("token")
    ).distinct()
    return predict_leave_one_out(labels, product_tokens)


def _candidate_categories(
    products: DataFrame, tokens: DataFrame, category_stats: DataFrame
) -> DataFrame:
    """Pair each product with the categories that share any of its tokens, summing token scores as ``support``.

    The two largest categories are added as a fallback for products that share no token with any other.
    Two are needed because leaving the product out can change which one is the largest.
    """
    product_tokens = lookup_join(tokens, products, "product_id")
    token_counts = (
        product_tokens.dropna()
        .groupBy("token", col("known_category").alias("category"))
        .count()
    )
    # Cast to decimal so that the sum is deterministic regardless of task order.
    token_score = log1p(_leave_one_out_total("count", 1) / SMOOTHING).cast(
        "decimal(18,9)"
    )
    matches = lookup_join(product_tokens, token_counts, "token", "inner").withColumn(
        "support", token_score
    )

    largest = (
        category_stats.orderBy(desc("members"), "category")
        .limit(2)
        .agg(collect_list("category"))
        .scalar()
    )
    fallbacks = products.withColumn("largest", largest).withColumn(
        "category", explode("largest")
    )
    candidates = union_all([matches, fallbacks]).groupBy(*products.columns, "category")
    return candidates.agg(F.sum("support").alias("support"))


def _leave_one_out_total(total_col: str, contribution: Column | int) -> Column:
    """Return a category's total excluding the current product's contribution."""
    return col(total_col) - when(
        col("category") == col("known_category"), contribution
    ).otherwise(0)
