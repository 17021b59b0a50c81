"""A quality classifier: a factorization machine over hashed words, text statistics and metadata."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod

from salesmill.llm.arrays import (
    TokenizedBatch,
    group_sums,
    list_array,
    map_texts,
    sigmoid,
    struct_array,
)
from salesmill.llm.corpus import labelled_sample
from salesmill.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)

WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 12
NUM_KNOTS = 8

# Character classes. The fraction of a text's bytes in each class is used as a structural feature.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&@^~",
    "|<>[]{}=_/\\",
    "\n",
)
_NUM_STATISTICS = len(_CHAR_CLASSES) + 5
_NUM_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + _NUM_STATISTICS * NUM_KNOTS


@dataclass(frozen=True)
class QualityModel:
    machine: FactorizationMachine
    metadata: Sequence[Column | str]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    rows_per_class: int = 3_000,
) -> QualityModel:
    """Fit the classifier on at most ``rows_per_class`` documents per ``label``, where 1 means high quality.

    Each ``metadata`` column is a categorical feature, with null as its own category. Null labels are
    dropped. If there are no labels, every document scores 0.5.
    """
    inputs = docs.select(
        "doc_id", "text", _metadata_features(metadata).alias("metadata")
    )
    features_col = map_texts(
        _extract_feature_lists,
        "features array<int>, values array<float>",
        "text",
        col("metadata"),
    )
    sample = labelled_sample(inputs, labels, rows_per_class).select(
        "doc_id", "label", "weight", features_col.alias("row")
    )
    rows = sample.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])

    features, values = rows["row"].combine_chunks().flatten()
    matrix = SparseRows(
        features.offsets.to_numpy(),
        features.values.to_numpy(),
        values.values.to_numpy(),
    )
    classifier = fit_factorization_machine(
        matrix, rows["label"].to_numpy(), _NUM_FEATURES
    )
    class_weights = dict(zip(rows["label"].to_pylist(), rows["weight"].to_pylist()))
    classifier.bias += math.log(class_weights.get(1, 1.0) / class_weights.get(0, 1.0))
    return QualityModel(classifier, tuple(metadata))


def with_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``quality``, the probability that a document is high quality, without a shuffle.

    Texts are not truncated. Null or empty text is scored on its metadata, with all text statistics set to zero.
    Duplicate rows get the same score, and an existing ``quality`` column is overwritten.
    """
    classifier = model.machine

    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(sigmoid(classifier.margins(_extract_features(texts, metadata))))

    return docs.withColumn(
        "quality",
        map_texts(score_batch, "double", text_col, _metadata_features(model.metadata)),
    )


def _metadata_features(metadata: Sequence[Column | str]) -> Column:
    buckets = [
        pmod(F.hash(lit(index), column), lit(METADATA_BUCKETS))
        for index, column in enumerate(metadata)
    ]
    return array(*[WORD_BUCKETS + bucket for bucket in buckets]).cast("array<int>")


def _extract_feature_lists(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    offsets, features, values = _extract_features(texts, metadata)
    return struct_array(
        features=list_array(offsets, features.astype(np.int32)),
        values=list_array(offsets, values),
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build a sparse feature matrix with one row per text.

    Words are weighted by the square root of their relative term frequency, and each statistic is linearly
    interpolated between its two nearest knots.
    """
    words = TokenizedBatch(texts)
    hashes = words.hashes()
    row_starts = np.arange(len(texts) + 1) * _NUM_FEATURES
    buckets = (hashes % WORD_BUCKETS).astype(np.int64)
    word_indices, term_counts = np.unique(
        row_starts[words.text_of] + buckets, return_counts=True
    )
    distinct_counts = np.diff(np.searchsorted(word_indices, row_starts))

    positions = np.sqrt(_compute_text_statistics(words, hashes, distinct_counts)).clip(
        0.0, 0.999
    ) * (NUM_KNOTS - 1)
    knot_starts = (
        row_starts[:-1, None]
        + WORD_BUCKETS
        + METADATA_BUCKETS
        + NUM_KNOTS * np.arange(_NUM_STATISTICS)
    )
    knot_indices = (knot_starts + positions.astype(np.int64)).ravel()
    upper_weights = positions.ravel() % 1
    metadata_indices = (
        np.repeat(row_starts[:-1], metadata.value_lengths())
        + metadata.flatten().to_numpy()
    )

    flat_indices = np.concatenate(
        [word_indices, knot_indices, knot_indices + 1, metadata_indices]
    )
    word_values = np.sqrt(term_counts / np.repeat(words.counts, distinct_counts))
    values = np.concatenate(
        [word_values, 1 - upper_weights, upper_weights, np.ones(len(metadata_indices))],
        dtype=np.float32,
    )
    order = np.argsort(flat_indices, kind="stable")
    return SparseRows(
        np.searchsorted(flat_indices[order], row_starts),
        flat_indices[order] % _NUM_FEATURES,
        values[order],
    )


def _compute_text_statistics(
    words: TokenizedBatch, hashes: np.ndarray, distinct_counts: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per text, scaled to roughly [0, 1]."""
    byte_counts = np.diff(words.text_offsets).clip(1)
    word_counts = words.counts.clip(1)
    char_class_positions = [
        np.flatnonzero(words.bytes_in(char_class.encode()))
        for char_class in _CHAR_CLASSES
    ]
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        words.text_of[1:] == words.text_of[:-1]
    )
    return np.column_stack(
        [
            *(
                np.diff(np.searchsorted(positions, words.text_offsets)) / byte_counts
                for positions in char_class_positions
            ),
            distinct_counts / word_counts,
            group_sums(repeats_previous, words.offsets) / word_counts,
            group_sums(words.lengths <= 3, words.offsets) / word_counts,
            group_sums(words.lengths, words.offsets) / word_counts / 20,
            np.square(np.log1p(words.counts) / 12),
        ]
    )
