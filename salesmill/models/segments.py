"""Customer segmentation by k-means clustering of purchase behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from salesmill.sales import buyer_activity
from salesmill.sources.tables import read_sources

NUM_SEGMENTS = 5
MAX_ITERATIONS = 50
# Training stops once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
SEED = 7


def with_segment(
    df: DataFrame, feature_columns: Sequence[str], num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a ``segment`` column by running k-means on log-transformed, standardised features.

    The features are skewed: without the log transform, one shared guest account would get its own
    segment and dominate the scale for all other customers.
    """
    log_features = [
        log1p(greatest(col(column).cast("double"), lit(0.0)))
        for column in feature_columns
    ]
    stats = df.agg(
        *[struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features]
    ).first()
    if not any(has_variance for _, _, has_variance in stats):
        return df.withColumn("segment", lit(0))

    scaled = [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(log_features, stats)
        if has_variance
    ]
    features_df = df.withColumn("features", array_to_vector(array(*scaled)))
    k_means = KMeans(
        k=num_segments,
        predictionCol="segment",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=SEED,
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, order count and revenue (RFM)."""
    return with_segment(
        buyer_activity(read_sources(spark, data_dir)),
        ["recency_days", "order_count", "revenue"],
    )
