"""Shared streaming utilities: exactly-once commits, deduplication and upserts by key."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from salesmill.operators.merge import last_per_key
from salesmill.session import is_local_mode
from salesmill.sinks.store import Store

COMPACTION_INTERVAL_BATCHES = 32
CHECKPOINT_FOLDER = "_checkpoint"

# Late data is always accepted (no watermark), so state never expires and must be kept on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a streaming query that writes to a dedicated store, resuming from its checkpoint.

    ``process_batch`` must make one commit that records the batch ID, so that a batch replayed after
    a failure is detected and skipped. With an ``interval`` such as ``"1 minute"`` the query keeps
    running; without one it processes the available data and stops.
    """

    def process_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch():
            process_batch(batch_df, batch_id)
            if (batch_id + 1) % COMPACTION_INTERVAL_BATCHES == 0:
                store.merge_small_folders()
        else:
            # An already committed batch must still be evaluated to update the streaming state.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.foreachBatch(process_batch_idempotently).outputMode(
        output_mode
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _SETTINGS_LOCK, _apply_default_settings(
        stream_df.sparkSession, _get_state_settings(stream_df.sparkSession)
    ):
        return writer.option(
            "checkpointLocation", store.folder / CHECKPOINT_FOLDER
        ).start()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if its earliest and latest batch timestamps match.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    batch_times_df = grouped.agg(
        F.min("_batch_time").alias("_earliest"), F.max("_batch_time").alias("_latest")
    )
    return batch_times_df.filter("_earliest = _latest").select(*stream_df.columns)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that resolves each key to the row with the highest ``precedence``.

    Rewriting a large table for every small batch would be too expensive. Upserts only append rows and
    reads deduplicate by key; the table is compacted after ``max_layers`` upserts.
    """

    store: Store
    name: str
    key: Sequence[str]
    precedence: Sequence[str]
    max_layers: int = 16

    def read(self) -> DataFrame:
        """Return the highest-precedence row for each key."""
        return last_per_key(self.store.read(self.name), self.key, self.precedence)

    def start_as(self, initial_df: DataFrame) -> None:
        """Initialize the table from ``initial_df`` if it does not exist yet."""
        if self.name not in self.store.tables():
            self.store.save(self.name, initial_df)

    def upsert(
        self,
        updates_df: DataFrame,
        batch_id: int,
        side_outputs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Upsert one micro-batch, appending any ``side_outputs`` to their tables in the same commit."""
        self.store.update(
            append={self.name: updates_df, **(side_outputs or {})}, batch=batch_id
        )
        if len(self.store.tables()[self.name].folders) > self.max_layers:
            self.compact()

    def compact(self) -> DataFrame:
        """Rewrite the table with only the highest-precedence row for each key and return the result."""
        return self.store.save(self.name, self.read())


def _get_state_settings(spark: SparkSession) -> Mapping[str, str]:
    """Return the state store settings, matching shuffle partitions to the core count in local mode.

    Each partition opens its own state stores, so Spark's default of 200 is excessive on one machine.
    """
    if is_local_mode(spark):
        return _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    return _STATE_SETTINGS


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
