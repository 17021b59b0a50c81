"""Checkpoint intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesmill.filesystem import Folder, SessionFolder
from salesmill.session import is_local_mode, setting

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Small row groups with a size check after every row keep reader memory low, even when individual rows are large.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}
_VALIDATED_ROOTS: set[str] = set()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return _validate_shared_root(spark, checkpoint_dir.rstrip("/"))
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_scratch_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it can be reused without recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(df.sparkSession))
    return df.checkpoint()


class ScratchTable:
    """A Parquet-backed alternative to ``checkpoint``, for large results and reads that benefit from pruning.

    ``rows`` is the materialized DataFrame. Upstream shuffle files are cleaned up as soon as the write finishes.
    """

    def __init__(self, df: DataFrame, split_by: str | None = None) -> None:
        spark = df.sparkSession
        self._folder = SessionFolder(spark, get_scratch_root(spark), "table")
        self._split_by = split_by
        with setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ):
            df.write.options(**_PARQUET_OPTIONS).parquet(
                self._folder / "rows", partitionBy=split_by
            )
        self.rows = spark.read.schema(df.schema).parquet(self._folder / "rows")

    def part(self, value: object) -> DataFrame:
        """Read only the partition where the ``split_by`` column equals ``value``."""
        return self.rows.filter(col(self._split_by) == value)

    def discard(self, *values: str) -> None:
        """Delete the given partitions, or the whole table if none are given. Call only after their last read."""
        for name in [f"rows/{self._split_by}={value}" for value in values] or ["rows"]:
            self._folder.discard(name)


def checkpoint_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Materialize ``df`` as a ``ScratchTable`` partitioned by ``partition_col`` and return its rows."""
    return ScratchTable(df, partition_col).rows


def _validate_shared_root(spark: SparkSession, path: str) -> str:
    if path not in _VALIDATED_ROOTS:
        Folder(spark, path).require_shared()
        _VALIDATED_ROOTS.add(path)
    return path


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="salesmill-", ignore_cleanup_errors=True)
