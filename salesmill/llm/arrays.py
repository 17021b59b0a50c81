"""Vectorized helpers that process text batches as flat NumPy arrays inside Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct

from salesmill.llm.corpus import or_empty

SLICE_BYTES = 1 << 20
WHITESPACE = b" \t\n\v\f\r"
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: Column | str) -> Column:
    """Convert null text to an empty string and replace invalid UTF-8 sequences."""
    return make_valid_utf8(or_empty(text))


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *other_cols: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to Arrow arrays of ``text`` and ``other_cols``, in slices of about ``size`` bytes of text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in bounded_slices(columns[0], size):
                yield func(*(column[row_slice] for column in columns))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice when it is filtered on and selected.
    return arrow_udf(apply, return_type).asNondeterministic()(
        struct(sanitize_text(text), *other_cols)
    )


def bounded_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of at most ``max_bytes``. An oversized text gets its own slice."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each contiguous group, returning zero for empty groups. The groups must cover all of ``values``."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=0)
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_sequence(*hashes: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise into one hash per sequence, given one array per sequence position."""
    combined = hashes[0]
    for next_hashes in hashes[1:]:
        combined = combined * _GOLDEN_GAMMA + next_hashes
    return splitmix64_mix(combined)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class TokenizedBatch:
    """A batch of texts tokenized on ASCII whitespace, with words stored as byte ranges in a single buffer."""

    def __init__(self, texts: pa.Array) -> None:
        self.text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
        self.utf8 = b"".join(texts.cast(pa.large_binary()).to_pylist())
        is_whitespace = np.concatenate([[True], self.bytes_in(WHITESPACE), [True]])
        is_text_boundary = np.zeros(len(self.utf8) + 1, bool)
        is_text_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(
            ~is_whitespace[1:] & (is_whitespace[:-1] | is_text_boundary)
        )
        self.lengths = (
            np.flatnonzero(~is_whitespace[:-1] & (is_whitespace[1:] | is_text_boundary))
            - self.starts
        )
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def bytes_in(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask marking the bytes of the batch that are in ``byte_values``."""
        lookup_table = np.zeros(256, bool)
        lookup_table[list(byte_values)] = True
        return np.frombuffer(self.utf8.translate(lookup_table.tobytes()), bool)

    def strings(self) -> pa.Array:
        buffers = pa.py_buffer(counts_to_offsets(self.lengths)), pa.py_buffer(
            self.utf8.translate(None, WHITESPACE)
        )
        return pa.LargeStringArray.from_buffers(len(self.starts), *buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each ASCII-lowercased word by summing the hashes of its 8-byte chunks."""
        windows = np.ndarray(
            len(self.utf8), "<u8", self.utf8.lower() + bytes(8), strides=(1,)
        )
        chunk_counts = (self.lengths + 7) >> 3
        word_idx, chunk_idx = expand_group_indices(chunk_counts)
        remaining_bytes = (self.lengths[word_idx] - 8 * chunk_idx).astype(np.uint64)
        chunks = windows[self.starts[word_idx] + 8 * chunk_idx] << (
            8 * (8 - np.minimum(remaining_bytes, 8))
        )
        return group_sums(
            splitmix64_mix(chunks + remaining_bytes * _GOLDEN_GAMMA),
            counts_to_offsets(chunk_counts),
        )

    def padded(self, values: np.ndarray, pad_width: int) -> np.ndarray:
        """Return the per-word ``values`` with ``pad_width`` zeros inserted after each text."""
        padded_values = np.zeros(
            len(values) + pad_width * len(self.counts), values.dtype
        )
        padded_values[np.arange(len(values)) + pad_width * self.text_of] = values
        return padded_values
