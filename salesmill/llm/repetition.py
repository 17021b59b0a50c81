"""Quality filters for repetition within a text, measured with a word-level suffix array.

Suffixes that share a prefix are adjacent in the array, so an interval with a longest common prefix (LCP)
of at least ``n`` words contains all occurrences of a repeat of that length. Each task sorts the suffixes
of a whole batch of texts at once by prefix doubling, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, regexp_count, size, split

from salesmill.llm.arrays import (
    TokenizedBatch,
    group_sums,
    list_array,
    map_texts,
    counts_to_offsets,
    run_start_mask,
    struct_array,
)
from salesmill.llm.corpus import WORD_PATTERN, let, or_empty, with_struct_fields

_REPETITION_SCHEMA = (
    "n_words long, word_chars long, n_repeat_words long, longest_repeat long, covered_fraction double, "
    "repeated_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for detecting repeats and filtering repetitive texts. Lengths are in words."""

    min_repeat: int = 4
    long_repeat: int = 8
    max_covered_fraction: float = 0.5
    max_longest_repeat: int = 200


def with_repetition(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_col: str = "text",
) -> DataFrame:
    """Add repetition metrics and a filter flag for each text. Words must match exactly; repeats may overlap.

    Adds ``n_words``, ``word_chars`` (code points in words), ``repeated_spans`` (the union of all maximal
    repeats of at least ``min_repeat`` words, as end-exclusive word offsets), ``covered_fraction`` (the
    fraction of ``word_chars`` in those spans), ``n_repeat_words`` (words in repeats of at least
    ``long_repeat`` words), ``longest_repeat`` and ``kept``.

    Null or blank text has zero metrics and no spans, and passes the filter. Each row is evaluated
    independently, regardless of its length or any duplicates. Existing columns of the same name are overwritten.
    """
    metrics_df = with_struct_fields(
        docs,
        map_texts(partial(_measure_repetition, limits), _REPETITION_SCHEMA, text_col),
    )
    within_coverage_limit = col("covered_fraction") <= limits.max_covered_fraction
    return metrics_df.withColumn(
        "kept",
        within_coverage_limit & (col("longest_repeat") <= limits.max_longest_repeat),
    )


def symbol_count(text_col: Column | str) -> Column:
    """Count the symbol characters typical of markup and noisy text."""
    return regexp_count(or_empty(text_col), lit("[#*$%&|<>]")).cast("long")


def duplicate_line_count(text_col: Column | str) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        split(or_empty(text_col), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("long")


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next. The last symbol must be unique."""
    order = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    tied, keys = np.arange(len(symbols)), symbols
    ranks_by_level = []
    while len(tied):
        sort_indices = np.argsort(keys)
        order[tied] = order[tied[sort_indices]]
        is_run_start = run_start_mask(keys[sort_indices])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        keys = (
            rank[order[tied]].astype(np.int64) << 32
            | rank[order[tied] + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(rank.copy())

    lcp = np.zeros(len(order) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        lcp += (rank[order[:-1] + lcp] == rank[order[1:] + lcp]) << level
    return order, lcp


def _longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position."""
    order, lcp = suffix_array(symbols)
    lengths = np.empty(len(symbols), np.int64)
    lengths[order] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return lengths


def _covered_spans(
    lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the maximal repeats (those that cannot be extended left) into spans, and return their starts and ends."""
    starts = np.flatnonzero((lengths >= min_length) & (lengths >= np.roll(lengths, 1)))
    ends = starts + lengths[starts]
    is_span_start = starts > np.append(-1, ends)[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _measure_repetition(limits: RepetitionLimits, texts: pa.Array) -> pa.Array:
    words = TokenizedBatch(texts)
    word_strings = words.strings()
    text_offsets = counts_to_offsets(words.counts + 1)
    text_indices = np.repeat(np.arange(len(texts)), words.counts + 1)
    # Each text gets a disjoint symbol range and its own end sentinel, so repeats never cross text boundaries.
    lengths = _longest_repeats(
        text_indices << 32
        | words.padded(word_strings.dictionary_encode().indices.to_numpy() + 1, 1)
    )

    char_offsets = counts_to_offsets(
        words.padded(pc.utf8_length(word_strings).to_numpy(), 1)
    )
    word_chars = np.diff(char_offsets[text_offsets])
    starts, ends = _covered_spans(lengths, limits.min_repeat)
    span_offsets = np.searchsorted(starts, text_offsets)
    text_starts = text_offsets[text_indices[starts]]
    long_starts, long_ends = _covered_spans(lengths, limits.long_repeat)
    return struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_repeat_words=group_sums(
            long_ends - long_starts, np.searchsorted(long_starts, text_offsets)
        ),
        longest_repeat=np.maximum.reduceat(lengths, text_offsets[:-1]),
        covered_fraction=group_sums(
            char_offsets[ends] - char_offsets[starts], span_offsets
        )
        / word_chars.clip(1),
        repeated_spans=list_array(
            span_offsets,
            struct_array(start=starts - text_starts, end=ends - text_starts),
        ),
    )
