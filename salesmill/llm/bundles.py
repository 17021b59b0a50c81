"""Pack many small fixed-width records into each row, for shuffles that scale with the corpus word count.

With one row per record, row overhead would dominate. Records with the same address (the shuffle key) are
bundled into one row instead, and large bundles are compressed. In the worst case, with one record per
bundle, the cost matches that of a regular shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmill.llm.arrays import counts_to_offsets, run_start_mask
from salesmill.operators.joins import union_all

SCHEMA = "kind string, address long, sender long, size long, body binary"
_SMALL_BUNDLE_RECORDS = 32


@dataclass(frozen=True)
class RecordType:
    """Schema and serialization for one kind of record.

    ``fields`` maps field names to NumPy type codes. ``ascending`` optionally names a mostly increasing
    integer field to delta-encode.
    """

    kind: str
    fields: dict[str, str]
    ascending: str | None = None

    def records(self, size: int, **columns: np.ndarray | float) -> np.ndarray:
        """Build a structured array from ``columns``, zero-filling any omitted fields."""
        records = np.zeros(size, list(self.fields.items()))
        for name, column in columns.items():
            records[name] = column
        return records

    def bundle(
        self, records: np.ndarray, addresses: np.ndarray | int, sender: int = 0
    ) -> pa.RecordBatch:
        """Pack records into one row per address, preserving their order within each address."""
        addresses = np.broadcast_to(addresses, len(records))
        order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max(initial=0))),
            kind="stable",
        )
        starts = np.flatnonzero(run_start_mask(addresses[order]))
        sizes = np.diff(starts, append=len(records))
        records = records.take(order)
        bodies = [
            self._pack(records[start:end])
            for start, end in pairwise(counts_to_offsets(sizes).tolist())
        ]
        columns = (
            pa.repeat(self.kind, len(sizes)),
            addresses[order[starts]],
            np.full(len(sizes), sender),
            sizes,
        )
        return pa.record_batch(
            [*columns, pa.array(bodies, pa.binary())],
            ["kind", "address", "sender", "size", "body"],
        )

    def read(self, bundles: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Deserialize all records of this kind from ``bundles``, ordered by sender."""
        matching = self._own(bundles)
        sizes = matching["size"].to_pylist()
        records = self.records(sum(sizes))
        for (start, end), body in zip(
            pairwise(counts_to_offsets(sizes).tolist()), matching["body"].to_pylist()
        ):
            self._unpack(body, records[start:end])
        return records

    def senders(self, bundles: pa.Table) -> np.ndarray:
        """Return the sender of each record, aligned with the output of ``read``."""
        matching = self._own(bundles)
        return np.repeat(matching["sender"].to_numpy(), matching["size"].to_numpy())

    def unbundled(self, bundles: DataFrame) -> DataFrame:
        """Explode bundles into one row per record. All fields must be 64-bit integers."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in map(self.read, batches):
                yield pa.record_batch({name: records[name] for name in self.fields})

        return bundles.mapInArrow(
            unpack, ", ".join(f"{name} long" for name in self.fields)
        )

    def _pack(self, records: np.ndarray) -> bytes:
        """Serialize records. Large bundles are delta-encoded on ``ascending``, byte-transposed and compressed."""
        if len(records) <= _SMALL_BUNDLE_RECORDS:
            return records.tobytes()
        if self.ascending:
            records[self.ascending][1:] = np.diff(records[self.ascending])
        return pa.compress(
            records.view(np.uint8).reshape(len(records), -1).T.copy(),
            "zstd",
            asbytes=True,
        )

    def _unpack(self, body: bytes, records: np.ndarray) -> None:
        if len(records) <= _SMALL_BUNDLE_RECORDS:
            records[:] = np.frombuffer(body, records.dtype)
            return
        byte_columns = np.frombuffer(
            pa.decompress(body, records.nbytes, "zstd"), np.uint8
        ).reshape(-1, len(records))
        records.view(np.uint8).reshape(len(records), -1)[:] = byte_columns.T
        if self.ascending:
            records[self.ascending] = np.cumsum(records[self.ascending])

    def _own(self, bundles: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
        return bundles.filter(pc.equal(bundles["kind"], self.kind)).sort_by("sender")


Handler = Callable[[int, pa.Table], Iterable[pa.RecordBatch]]


def map_by_address(
    handler: Handler, *bundles: DataFrame, schema: str = SCHEMA
) -> DataFrame:
    """Shuffle bundles by address and call ``handler`` with each address and its rows."""

    def process_group(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(handler(key[0].as_py(), rows))

    return union_all(bundles).groupBy("address").applyInArrow(process_group, schema)


def map_by_row(handler: Handler, bundles: DataFrame) -> DataFrame:
    """Call ``handler`` with each row's address and the row itself, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, address in enumerate(batch["address"].to_pylist()):
                yield from handler(address, batch.slice(row_idx, 1))

    return bundles.mapInArrow(process_partition, SCHEMA)


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width shards, so sorting by hash also sorts by shard."""
    return ((hashes >> 32) * num_shards >> 32).astype(np.int64)
