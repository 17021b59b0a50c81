"""Toxicity scoring on the deobfuscated text of each document.

A few words make a document toxic regardless of its length, so the classifier is a sparse logistic
regression on word stem counts with non-negative stem weights. Each count is the maximum over the raw and
deobfuscated text, so a stem still counts if the deobfuscator mistakes its double letter for obfuscation.
"""

from __future__ import annotations

import logging
import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    concat_ws,
    desc,
    explode,
    flatten,
    least,
    lit,
    log,
    lower,
    rpad,
    sequence,
    transform,
)

from salesmill.llm.arrays import (
    group_sums,
    list_array,
    map_texts,
    counts_to_offsets,
    sigmoid,
    struct_array,
    sanitize_text,
)
from salesmill.llm.corpus import labelled_sample, split_words, with_struct_fields
from salesmill.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from salesmill.llm.fingerprints import ScaledSketch
from salesmill.scratch import checkpoint

logger = logging.getLogger(__name__)

THRESHOLD = 0.5
STEM_LENGTHS = range(3, 12)
L1_PENALTY = 0.5
L2_PENALTY = 0.02
TOLERANCE = 1e-2
MAX_ITERATIONS = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on stem counts. A stem is a word prefix, or a whole word followed by a space."""

    restorer: Deobfuscator
    stem_weights: dict[str, float]
    length_weight: float
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is toxic. The score depends only on the text."""
        counter = _StemCounter(list(self.stem_weights))
        weights = np.array(list(self.stem_weights.values()))

        def score_batch(texts: pa.Array) -> pa.Array:
            raw_texts = texts.to_pylist()
            lengths, offsets, stem_ids, log_counts = counter.features(
                raw_texts, self.restorer.restore_all(raw_texts)
            )
            logits = (
                self.bias
                + self.length_weight * lengths
                + group_sums(log_counts * weights[stem_ids], offsets)
            )
            return pa.array(sigmoid(logits))

        return map_texts(score_batch, "double", text)


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``toxicity`` score and a boolean ``toxic`` column, without a shuffle.

    Null or empty text gets the same low score as any short text without toxic stems. Duplicate rows get
    identical scores, the threshold is inclusive, and existing columns of the same name are overwritten.
    """
    return docs.withColumn("toxicity", model.score(text_col)).withColumn(
        "toxic", col("toxicity") >= threshold
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 3_000
) -> ToxicityModel:
    """Fit the deobfuscator on all documents and the classifier on at most ``rows_per_class`` rows per ``label``.

    The regression selects from all discriminative stems in the sample, after removing near-duplicates.
    If there are no toxic examples, no stems are learned and every text scores below 0.5.
    """
    deobfuscator = fit_deobfuscator(docs)
    sample = checkpoint(
        labelled_sample(docs.select("doc_id", "text"), labels, rows_per_class)
        .groupBy(
            "label",
            "weight",
            array_min(ScaledSketch().fingerprint("text")).alias("least_shingle"),
        )
        .agg(F.min("text").alias("text"))
        .select(
            "label",
            "weight",
            "least_shingle",
            "text",
            deobfuscator.restored("text").alias("restored"),
        )
    )
    class_stats = {
        row["label"]: row for row in sample.groupBy("label", "weight").count().collect()
    }
    if 1 not in class_stats:
        return ToxicityModel(
            deobfuscator,
            {},
            0.0,
            -math.log(2 + sum(row["count"] for row in class_stats.values())),
        )

    clean_stats = class_stats.get(0, {"count": 0, "weight": 1.0})
    stems = _select_discriminative_stems(
        sample, class_stats[1]["count"], clean_stats["count"]
    )
    feature_schema = "length double, stems array<long>, evidence array<float>"
    features = map_texts(
        _StemCounter(stems).rows, feature_schema, "text", col("restored")
    )
    examples = with_struct_fields(sample, features).drop("text", "restored").toArrow()
    examples = examples.sort_by(
        [("label", "ascending"), ("least_shingle", "ascending")]
    )
    bias, length_weight, weights = _fit_regression(examples, len(stems))
    stem_weights = {
        stem: float(weight) for stem, weight in zip(stems, weights) if weight > 0
    }
    return ToxicityModel(
        deobfuscator,
        stem_weights,
        length_weight,
        bias + math.log(class_stats[1]["weight"] / clean_stats["weight"]),
    )


def _select_discriminative_stems(
    sample: DataFrame, num_toxic: int, num_clean: int
) -> list[str]:
    """Return the stems that are frequent in toxic texts and rare in clean ones, most discriminative first."""

    def extract_stems(word: Column) -> Column:
        lengths = sequence(
            lit(STEM_LENGTHS[0]), least(F.length(word) + 1, lit(STEM_LENGTHS[-1]))
        )
        return transform(lengths, lambda length: rpad(word, length, " "))

    combined_text = concat_ws(" ", lower(sanitize_text("text")), "restored")
    words = array_distinct(split_words(combined_text, r"[\p{L}\p{N}_]{2,}"))
    doc_stems = sample.select(
        "label",
        explode(array_distinct(flatten(transform(words, extract_stems)))).alias("stem"),
    )
    toxic_freq = F.sum("label")
    clean_freq = F.sum(1 - col("label"))
    lift = (toxic_freq / num_toxic) / ((clean_freq + 1) / (num_clean + 2))
    scored = doc_stems.groupBy("stem").agg(
        (toxic_freq * log(lift / 2)).alias("merit"), toxic_freq.alias("toxic")
    )
    selected = scored.filter("toxic > 1 AND merit > 0").orderBy(
        desc("merit"), F.length("stem").desc(), "stem"
    )
    return [row["stem"] for row in selected.collect()]


def _fit_regression(
    examples: pa.Table, num_stems: int
) -> tuple[float, float, np.ndarray]:
    """Fit an elastic-net logistic regression by coordinate descent, keeping the stem weights non-negative."""
    labels = examples["label"].to_numpy()
    row_indices = pc.list_parent_indices(examples["stems"]).to_numpy()
    stem_ids, log_counts = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("stems", "evidence")
    )
    by_stem = np.split(
        np.argsort(stem_ids, kind="stable"),
        np.bincount(stem_ids, minlength=num_stems).cumsum(),
    )[:-1]
    sparse_columns = [
        (row_indices[entries], log_counts[entries]) for entries in by_stem
    ]
    dense_features = np.column_stack(
        [np.ones(len(labels)), examples["length"].to_numpy()]
    )
    dense_weights = np.zeros(2)
    weights = np.zeros(num_stems)
    logits = np.zeros(len(labels))
    full_sweep = True
    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(logits)
        hessian = dense_features.T * (
            probs * (1 - probs)
        ) @ dense_features + L2_PENALTY * np.eye(2)
        steps = np.linalg.solve(
            hessian, dense_features.T @ (labels - probs) - L2_PENALTY * dense_weights
        ).clip(-1, 1)
        dense_weights += steps
        logits += dense_features @ steps
        max_step = np.abs(steps).max()
        # Revisit zero-weight stems only after the active set has converged.
        for stem_id in range(num_stems) if full_sweep else np.flatnonzero(weights):
            rows, values = sparse_columns[stem_id]
            probs = sigmoid(logits[rows])
            grad = (
                (labels[rows] - probs) @ values
                - L1_PENALTY
                - L2_PENALTY * weights[stem_id]
            )
            step = grad / ((probs * (1 - probs)) @ values**2 + L2_PENALTY)
            step = min(max(step, -weights[stem_id], -1.0), 1.0)
            weights[stem_id] += step
            logits[rows] += step * values
            max_step = max(max_step, abs(step))
        if full_sweep and max_step < TOLERANCE:
            break
        full_sweep = max_step < TOLERANCE
    else:
        logger.warning(
            "the toxicity regression had not settled after %d passes", MAX_ITERATIONS
        )
    return *dense_weights.tolist(), weights


class _StemCounter:
    def __init__(self, stems: Sequence[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for stem_id, stem in enumerate(stems):
            self._automaton.add_word(f" {stem}", stem_id)
        self._automaton.make_automaton()

    def features(
        self, raw_texts: Sequence[str], restored_texts: Sequence[str]
    ) -> tuple[np.ndarray, ...]:
        """Return the text lengths, followed by the stem counts in CSR form (offsets, stem ids, counts).

        Each count is the maximum over the raw and deobfuscated text. Lengths and counts are log-scaled.
        """
        stem_counts = [
            self._count(restored) | self._count(raw.lower())
            for raw, restored in zip(raw_texts, restored_texts)
        ]
        stem_ids = np.array(
            [stem_id for counts in stem_counts for stem_id in counts], np.int64
        )
        log_counts = np.log1p(
            [count for counts in stem_counts for count in counts.values()],
            dtype=np.float32,
        )
        lengths = np.log1p([len(text) / 1000 for text in restored_texts])
        return (
            lengths,
            counts_to_offsets([len(counts) for counts in stem_counts]),
            stem_ids,
            log_counts,
        )

    def _count(self, text: str) -> Counter[int]:
        if not len(self._automaton):
            return Counter()
        return Counter(
            stem_id
            for _, stem_id in self._automaton.iter(re.sub(r"[^\w ]", " ", f" {text} "))
        )

    def rows(self, raw_texts: pa.Array, restored_texts: pa.Array) -> pa.Array:
        """Return the output of ``features`` as one Arrow struct per text."""
        lengths, offsets, stem_ids, log_counts = self.features(
            raw_texts.to_pylist(), restored_texts.to_pylist()
        )
        return struct_array(
            length=lengths,
            stems=list_array(offsets, stem_ids),
            evidence=list_array(offsets, log_counts),
        )
