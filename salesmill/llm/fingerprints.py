"""Threshold-scaled fingerprints (FracMinHash; Irber et al., 2022), in built-in expressions only.

A fingerprint keeps every shingle hash in the lowest ``fraction`` of the hash range. Its size follows
the text's, and all texts sample the same shingles, so a paragraph can be compared with a book and the
fingerprints of several texts merge into that of their union.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from salesmill.llm.corpus import let, split_words


@dataclass(frozen=True)
class ScaledSketch:
    """Column expressions that make and compare fingerprints: sorted arrays of 63-bit hashes.

    A null or blank text has the empty fingerprint. A text shorter than a shingle is one shingle. A text
    without a hash under the threshold keeps its least hash, so that short texts stay apart. Being
    expressions of the text alone, fingerprints are indifferent to other columns and repeated rows.
    """

    fraction: float = 0.125
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the fraction must lie in (0, 1], and a shingle needs a word"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """The fingerprint of a text's lower-cased word shingles."""
        word_hashes = transform(split_words(lower(text)), lambda word: xxhash64(word))
        return let(let(word_hashes, self._shingle_hashes), self._retain)

    def merge(self, *fingerprints: Column | str) -> Column:
        """The fingerprint of all the texts' shingles together."""
        return let(concat(*fingerprints), self._retain)

    def resemblance(self, first: Column | str, second: Column | str) -> Column:
        """The estimated Jaccard similarity of two texts; 1 if both are blank."""
        shared = size(array_intersect(first, second))
        return let(
            shared,
            lambda n: coalesce(try_divide(n, size(first) + size(second) - n), lit(1.0)),
        )

    def containment(self, part: Column | str, whole: Column | str) -> Column:
        """The estimated share of ``part``'s shingles that ``whole`` has; null if none of them was sampled."""
        sampled = F.filter(part, self._is_sampled)
        return try_divide(size(array_intersect(whole, sampled)), size(sampled))

    def _shingle_hashes(self, words: Column) -> Column:
        def shingle_at(start: Column) -> Column:
            members = [get(words, start + step) for step in range(self.shingle_words)]
            return shiftrightunsigned(xxhash64(*members), 1)

        starts = sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, shingle_at)).otherwise(words)

    def _retain(self, hashes: Column) -> Column:
        def sampled_or_least(sampled: Column) -> Column:
            least = F.slice(sort_array(hashes), 1, 1)
            return when(
                size(sampled) > 0, sort_array(array_distinct(sampled))
            ).otherwise(least)

        return let(F.filter(hashes, self._is_sampled), sampled_or_least)

    def _is_sampled(self, value: Column) -> Column:
        return value <= int(self.fraction * 2**63) - 1


def to_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as text, with sixteen hexadecimal digits per hash."""
    return lower(
        array_join(
            transform(fingerprint, lambda value: lpad(F.hex(value), 16, "0")), ""
        )
    )
