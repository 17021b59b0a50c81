"""SparkSession defaults and helpers for configuration, parallelism and size estimation.

Job results are independent of session configuration, including the time zone and ANSI mode.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE skip the sort and use a shuffled hash join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single load has more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
GROUPS_PER_TASK = 500_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving the master to ``spark-submit`` unless one is given."""
    builder = SparkSession.builder.appName("salesmill").config(
        map={**DEFAULT_SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. If overlapping contexts set the same value, only the first restores it."""
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM, as they do under ``local[n]``."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully use the cluster and keep partitions small."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_aggregation_tasks(spark: SparkSession, num_groups: int) -> int:
    """Estimate the number of tasks needed to aggregate ``num_groups`` groups with bounded memory per task.

    AQE sizes tasks by input bytes, so it underestimates stages whose rows fan out after the shuffle.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_groups / GROUPS_PER_TASK)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the automatic broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
