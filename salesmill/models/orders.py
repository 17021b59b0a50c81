"""Refund risk and delivery time predictions for newly placed orders.

Both models train on the orders before a cut-off date and score those on or after it. Their
features are limited to what is known at purchase time.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    dayofweek,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log10,
    log1p,
    month,
    struct,
    when,
)

from salesmill.functions.measures import SECONDS_PER_DAY, seconds_between
from salesmill.functions.text import fold
from salesmill.operators.joins import lookup_join
from salesmill.sales import (
    get_customer_accounts,
    get_customer_regions,
    order_lines,
    get_product_catalogue,
    get_purchased_orders,
)
from salesmill.scratch import checkpoint
from salesmill.sources.tables import read_sources

logger = logging.getLogger(__name__)

CUT_OFF = date(2024, 1, 1)

# Feature hashing gives a fixed-size vector, needs no vocabulary and tolerates unseen categorical values.
HASHED_FEATURES = 4096
# Training stops when the loss converges within the tolerance; the iteration limit is only a safeguard.
TOLERANCE = 1e-4
SAFETY_ITERATIONS = 1_000
# L2 regularization strength, in orders: a categorical value needs about this many to get a meaningful weight.
PRIOR_ORDERS = 5.0


def refund_risk(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict refund probability from ``cut_off`` on, by logistic regression on product, channel and account data."""
    sources = read_sources(spark, data_dir)
    lines = lookup_join(
        order_lines(sources), get_product_catalogue(sources), "product_id"
    )
    price = greatest(coalesce("usd_price", "list_price").cast("double"), lit(0.0))
    category_by_price = when(
        isnotnull("category"), struct(price, fold(col("category")).alias("category"))
    )
    categorical_cols = (
        "purchase_platform",
        "marketing_channel",
        "account_creation_method",
    )
    features_df = (
        lookup_join(lines, get_customer_accounts(sources), "customer_id")
        .groupBy("order_id")
        .agg(
            *[F.min(fold(col(name))).alias(name) for name in categorical_cols],
            F.max(category_by_price)["category"].alias("dearest_category"),
            F.min(category_by_price)["category"].alias("cheapest_category"),
            log10(1 + F.max(price)).alias("price_level"),
            log10(count("*")).alias("size_level"),
        )
    )
    orders = features_df.join(get_purchased_orders(sources), "order_id").withColumn(
        "refunded", isnotnull("refunded_at")
    )
    orders = orders.withColumn("label", col("refunded").cast("double"))
    train_df, test_df = _split(orders, features_df.columns[1:], cut_off)

    num_examples, num_refunds = train_df.agg(count("*"), count_if("refunded")).first()
    if 0 < num_refunds < num_examples:
        test_df = _fit(
            LogisticRegression(family="binomial"), train_df, num_examples
        ).transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((num_refunds + 1) / (num_examples + 2))
    return test_df.select(
        "order_id", "refunded", probability.alias("refund_probability")
    )


def delivery_time_estimate(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict delivery days for each order on or after ``cut_off``, using its destination and the season.

    The target is log-transformed, so the regression estimates the typical delivery time and is not
    skewed by the few outliers that take months.
    """
    sources = read_sources(spark, data_dir)
    lines = (
        sources["orders"]
        .selectExpr("id AS order_id", "customer_id", "currency", "purchase_platform")
        .distinct()
    )
    categorical_cols = ("region", "country_code", "currency", "purchase_platform")
    features_df = (
        lookup_join(lines, get_customer_regions(sources, "country_code"), "customer_id")
        .groupBy("order_id")
        .agg(*[F.min(fold(col(name))).alias(name) for name in categorical_cols])
    )
    derived_features = {
        # For a shared or unknown account, the currency predicts the destination better than the region does.
        "route": concat_ws("/", "region", "currency"),
        "month": month("purchased_at").cast("string"),
        "weekday": dayofweek("purchased_at").cast("string"),
    }
    delivery_days = seconds_between("purchased_at", "delivered_at") / SECONDS_PER_DAY
    orders = (
        features_df.join(get_purchased_orders(sources), "order_id")
        .withColumns(
            {**derived_features, "actual_days": when(delivery_days >= 0, delivery_days)}
        )
        .withColumn("label", log1p("actual_days"))
    )
    train_df, test_df = _split(orders, [*categorical_cols, *derived_features], cut_off)

    num_examples, min_label, max_label = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label != max_label:
        test_df = _fit(
            LinearRegression(solver="l-bfgs"), train_df, num_examples
        ).transform(test_df)
        log_estimate = least(greatest("prediction", lit(min_label)), lit(max_label))
    else:
        log_estimate = lit(min_label or 0.0)
    return test_df.select(
        "order_id", "actual_days", expm1(log_estimate).alias("estimated_days")
    )


def _split(
    orders: DataFrame, feature_cols: Sequence[str], cut_off: date
) -> tuple[DataFrame, DataFrame]:
    """Hash ``feature_cols`` into ``features`` and split at ``cut_off`` into a labelled training set and a test set."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    orders = hasher.transform(checkpoint(orders))
    is_before_cut_off = col("purchase_date") < cut_off
    return orders.filter(is_before_cut_off & isnotnull("label")), orders.filter(
        ~is_before_cut_off
    )


def _fit(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    num_examples: int,
) -> Model:
    estimator.setParams(regParam=PRIOR_ORDERS / num_examples, standardization=False)
    model = estimator.setTol(TOLERANCE).setMaxIter(SAFETY_ITERATIONS).fit(train_df)
    if model.summary.totalIterations >= SAFETY_ITERATIONS:
        logger.warning(
            "%s had not settled after %d iterations",
            type(estimator).__name__,
            SAFETY_ITERATIONS,
        )
    return model
