"""The landing zone from which streaming jobs ingest new Parquet files."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from salesmill.filesystem import Folder
from salesmill.parallel import run_concurrently
from salesmill.session import get_target_parallelism
from salesmill.sources.files import NO_AGE_LIMIT
from salesmill.sources.tables import TABLE_SCHEMAS, read_table

BATCH_BYTES_PER_TASK = 64 * 2**20
REPLAY_DELIVERIES = 3


class Inbox:
    """A landing zone where producers add files, with one subfolder per input table, such as ``raw_orders``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def stream(self, table: str) -> DataFrame:
        """Stream a table's incoming files using its declared schema, with micro-batches sized to the cluster."""
        Folder(self.spark, self.folder / table).create()
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table]).options(
            recursiveFileLookup=True,
            maxFileAge=NO_AGE_LIMIT,
            maxBytesPerTrigger=BATCH_BYTES_PER_TASK
            * get_target_parallelism(self.spark),
        )
        return reader.parquet(self.folder / table)

    def replay(
        self,
        data_dir: str,
        tables: Sequence[str],
        start_query: Callable[..., StreamingQuery],
        num_deliveries: int = REPLAY_DELIVERIES,
    ) -> None:
        """Backfill a streaming job with full tables from a data folder, split into several deliveries.

        After each delivery, ``start_query`` is called with one stream per table and runs until it has
        caught up, so the job restarts between deliveries. A rerun delivers only what is still pending.
        A table whose files have moved or changed is treated as a new input.
        """
        input_ids = run_concurrently(
            self.spark,
            tables,
            lambda table: self._prepare(data_dir, table, num_deliveries),
        )
        streams = [self.stream(table) for table in tables]
        for delivery_index in range(num_deliveries):
            for table, input_id in input_ids.items():
                if self.folder.exists(
                    pending_dir := f"{input_id}.pending/delivery={delivery_index}"
                ):
                    self.folder.rename(
                        pending_dir, f"{table}/{input_id}-{delivery_index}"
                    )
            start_query(*streams).awaitTermination()

    def _prepare(self, data_dir: str, table: str, num_deliveries: int) -> str:
        """Split a table round-robin into pending deliveries and return an ID that fingerprints its source files."""
        df = read_table(self.spark, data_dir, table)
        files_df = df.select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        ).distinct()
        input_id = f"{table}-{files_df.agg(F.hex(bit_xor(xxhash64(*files_df.columns)))).first()[0] or 'empty'}"
        if self.folder.exists(f"{input_id}.pending"):
            return input_id
        temp_dir = f".{uuid.uuid4().hex}.draft"
        df = df.withColumn(
            "delivery", pmod(monotonically_increasing_id(), lit(num_deliveries))
        )
        df.write.partitionBy("delivery").parquet(self.folder / temp_dir)
        if not self.folder.last(f"{temp_dir}/delivery=*"):
            # An empty table must still trigger one micro-batch so that the job creates its output tables.
            df.drop("delivery").write.parquet(self.folder / f"{temp_dir}/delivery=0")
        self.folder.rename(temp_dir, f"{input_id}.pending")
        return input_id
