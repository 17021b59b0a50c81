"""Noisy-channel decoding of obfuscated words, such as ``1d10t``, ``i d i o t`` and ``idiooot``.

Each character can be kept, replaced by a letter it resembles, or deleted if it is a separator or a
repeat. Viterbi decoding finds the lowest-cost path through this lattice under the channel costs and a
character language model. The model's context resets at every word boundary, so whitespace that would never
be deleted splits a text into independent segments, and an unambiguous word has a single path. All paths also
converge after three unambiguous letters, so only the ambiguous segments between such runs are decoded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmill.llm.arrays import (
    bounded_slices,
    code_points,
    map_texts,
    counts_to_offsets,
    run_start_mask,
    sanitize_text,
)

# Maps each lookalike (leetspeak) sequence to the letters it can represent.
LOOKALIKES = dict(entry.split("=") for entry in r"""
        0=o 1=il 2=z 3=e 4=a 5=s 6=g 7=t 8=b 9=g
        @=a $=s !=i |=il +=t €=e *=aeiou ()=o |<=k |-|=h \/=v
    """.split())
SEPARATORS = " .,-_*~/"
SEGMENT_CACHE_SIZE = 1 << 17

# Channel model costs, in nats.
LOOKALIKE_COST = 2.0
SEPARATOR_COST = 1.0
REPEAT_COST = 1.5
STRAY_SYMBOL_COST = 6.0
SPLIT_WORD_COST = (
    4.0  # Whitespace rarely occurs inside a word, except between single characters.
)

NGRAM_ORDER = 4
_ALPHABET_SIZE = 32
_LOOKALIKE = 1
_SEPARATOR = 2
_BLANK = 4
_ALPHANUMERIC = 8
_GAP = re.compile(rf"([\s{re.escape(SEPARATORS)}]+)")
_TEXT_DELIMITER = "\n\0\n"


def _encode_char(char: str) -> int:
    """Map a character to a model symbol: 0 for a word boundary, 1-26 for a-z, and five buckets for other letters."""
    if "a" <= char <= "z":
        return ord(char) - ord("a") + 1
    return 27 + ord(char) % 5 if char.isalpha() else 0


def _char_flags(char: str) -> int:
    obfuscation_flags = _LOOKALIKE * (char in "".join(LOOKALIKES)) | _SEPARATOR * (
        char in SEPARATORS
    )
    return obfuscation_flags | _BLANK * char.isspace() | _ALPHANUMERIC * char.isalnum()


_SYMBOLS = np.array(
    [_encode_char(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)
_CHAR_FLAGS = np.array(
    [_char_flags(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


class Deobfuscator:
    """A Viterbi decoder backed by a character 4-gram model with Witten-Bell smoothing."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        ngram_counts = np.bincount(ngrams, counts, _ALPHABET_SIZE**NGRAM_ORDER)
        probs = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
        for order in range(1, NGRAM_ORDER + 1):
            order_counts = ngram_counts.reshape(-1, *[_ALPHABET_SIZE] * order).sum(0)
            num_successors = np.count_nonzero(
                order_counts, axis=-1, keepdims=True
            ).clip(1)
            probs = (order_counts + num_successors * probs) / (
                order_counts.sum(-1, keepdims=True) + num_successors
            )
        self._costs = -np.log(probs, dtype=np.float32).ravel()
        self._costs[0] = 0.0  # Consecutive word boundaries count as one.

    def restored(self, text: Column | str) -> Column:
        """Return the full text lowercased and deobfuscated. Null becomes an empty string."""
        return map_texts(
            lambda texts: pa.array(self.restore_all(texts.to_pylist()), pa.string()),
            "string",
            text,
        )

    def restore(self, text: str) -> str:
        return self.restore_all([text])[0]

    def restore_all(self, texts: Sequence[str]) -> list[str]:
        """Deobfuscate each text independently, finding candidate segments for the whole batch at once."""
        lowercased = [text.lower() + _TEXT_DELIMITER for text in texts]
        joined = "".join(lowercased)
        offsets = counts_to_offsets([len(text) for text in lowercased]).tolist()
        segments = _find_obfuscated_segments(joined, self._costs)
        segments_by_text = np.split(segments, segments[:, 0].searchsorted(offsets[1:]))
        restored = []
        for cursor, text_end, text_segments in zip(
            offsets, offsets[1:], segments_by_text
        ):
            parts = []
            for start, end, left_context, right_context in text_segments.tolist():
                decoded = self._decoded(
                    joined[start - left_context : end + right_context]
                )
                parts += (
                    joined[cursor:start],
                    decoded[left_context : len(decoded) - right_context],
                )
                cursor = end
            restored.append(
                "".join(parts) + joined[cursor : text_end - len(_TEXT_DELIMITER)]
            )
        return restored

    def decode(self, segment: str) -> str:
        """Return the lowest-cost decoding, keeping only the best path for each position and model state."""
        paths: dict[int, dict[int, tuple]] = {0: {0: (0.0, None)}}
        for position, arcs in enumerate(build_lattice(segment)):
            current_paths = paths.pop(position)
            for length, char, channel_cost in arcs:
                next_paths = paths.setdefault(position + length, {})
                for state, (cost, backpointer) in current_paths.items():
                    next_state, model_cost = self.advance(state, char)
                    if (total := cost + channel_cost + model_cost) < next_paths.get(
                        next_state, (math.inf,)
                    )[0]:
                        next_paths[next_state] = total, (char, backpointer)

        end_paths = paths[len(segment)]
        _, backpointer = end_paths[
            min(
                end_paths,
                key=lambda state: end_paths[state][0] + self.advance(state, " ")[1],
            )
        ]
        chars = []
        while backpointer:
            char, backpointer = backpointer
            chars.append(char)
        return "".join(reversed(chars))

    def advance(self, state: int, char: str) -> tuple[int, float]:
        """Return the next model state and transition cost for ``char``, which may be empty. Words start in state 0."""
        if not char:
            return state, 0.0
        symbol = _encode_char(char)
        ngram = state * _ALPHABET_SIZE + symbol
        return symbol and ngram % _ALPHABET_SIZE ** (NGRAM_ORDER - 1), self._costs.item(
            ngram
        )

    @cached_property
    def _decoded(self) -> Callable[[str], str]:
        return lru_cache(SEGMENT_CACHE_SIZE)(self.decode)

    def __getstate__(self) -> dict:
        return {"_costs": self._costs}


def fit_deobfuscator(docs: DataFrame, text_col: str = "text") -> Deobfuscator:
    """Fit the model on character 4-gram counts. Each task emits one count table, bounded by the alphabet size."""
    partial_counts = docs.select(sanitize_text(text_col)).mapInArrow(
        _count_ngrams, "gram long, n long"
    )
    counts = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    return Deobfuscator(counts["gram"].to_numpy(), counts["n"].to_numpy())


def build_lattice(segment: str) -> Iterator[list[tuple[int, str, float]]]:
    """Yield the outgoing arcs at each position as (input length, output character or empty string, channel cost)."""
    start = 0
    for gap_start, end in _find_word_breaks(segment):
        for position, arcs in enumerate(_build_word_lattice(segment[start:end]), start):
            yield (
                arcs
                if position < gap_start
                else [*arcs, (end - position, "", SPLIT_WORD_COST)]
            )
        start = end
    yield from _build_word_lattice(segment[start:])


def _find_word_breaks(segment: str) -> Iterator[tuple[int, int]]:
    """Yield the span of each gap through its last whitespace character.

    Gaps without whitespace and gaps between single, possibly repeated, characters are skipped.
    """
    parts, start = _GAP.split(segment), 0
    for left, gap, right in zip(parts[::2], parts[1::2], parts[2::2]):
        start += len(left)
        length = len(gap.rstrip(SEPARATORS.strip()))
        if length and any(
            sum(char.isalnum() for char, _ in groupby(token)) > 1
            for token in (left, right)
        ):
            yield start, start + length
        start += len(gap)


def _build_word_lattice(word: str) -> Iterator[list[tuple[int, str, float]]]:
    last_alnum_idx = next(
        (idx for idx in reversed(range(len(word))) if word[idx].isalnum()), -1
    )
    gap_ends = {
        idx: gap.end() for gap in _GAP.finditer(word) for idx in range(*gap.span())
    }
    for position, char in enumerate(word):
        in_word = position <= last_alnum_idx
        arcs = [
            (
                1,
                char,
                (
                    STRAY_SYMBOL_COST
                    if in_word and last_alnum_idx and char in LOOKALIKES
                    else 0.0
                ),
            )
        ]
        # Treat trailing symbols as punctuation, though the first two may be lookalikes for the final letters.
        if not char.isalpha() and (
            in_word or (position <= last_alnum_idx + 2 and char not in SEPARATORS)
        ):
            for length in range(1, min(3, len(word) - position) + 1):
                candidates = LOOKALIKES.get(word[position : position + length], "")
                arcs += [(length, letter, LOOKALIKE_COST) for letter in candidates]
        if position and in_word and position in gap_ends:
            # Deleting a gap costs the same regardless of its length, but part of it may also be a lookalike.
            arcs += [
                (length, "", SEPARATOR_COST)
                for length in {1, gap_ends[position] - position}
            ]
        elif position and in_word and char == word[position - 1]:
            arcs.append((1, "", REPEAT_COST))
        yield arcs


def _find_obfuscated_segments(text: str, costs: np.ndarray) -> np.ndarray:
    """Find ambiguous segments in words with a lookalike, separator or repeated letter, and in possibly split words.

    A gap is a run of separators and whitespace, and gaps split the text into tokens. A gap is decoded if it
    lies between single characters or next to a lookalike, or if removing it could lower the total cost.
    """
    codes = code_points(f"{_TEXT_DELIMITER}{text}{_TEXT_DELIMITER}")
    flags = _CHAR_FLAGS.take(codes, mode="clip")
    symbols = _SYMBOLS.take(codes, mode="clip")
    is_lookalike, is_separator, is_space, is_alnum = (
        flags & flag > 0 for flag in (_LOOKALIKE, _SEPARATOR, _BLANK, _ALPHANUMERIC)
    )
    is_letter = symbols > 0
    in_token = ~(is_separator | is_space)
    is_run_start = run_start_mask(codes)
    is_token_start = in_token & run_start_mask(in_token)
    token_starts = np.flatnonzero(is_token_start)

    def count_per_token(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, token_starts, dtype=np.int32)

    is_single = count_per_token(is_alnum & is_run_start) <= 1
    has_lookalike = count_per_token(is_lookalike) > 0
    # The text delimiter is never a word, even when the next text starts with an asterisk.
    is_word = (count_per_token(is_letter) > 0) | is_single & has_lookalike & (
        codes[token_starts] > 0
    )
    can_merge = (
        is_word[:-1]
        & is_word[1:]
        & (is_single[:-1] & is_single[1:] | has_lookalike[:-1] | has_lookalike[1:])
    )
    for sel in in_token, in_token & is_run_start:
        can_merge |= (
            _max_gap_removal_gains(
                symbols[sel], np.flatnonzero(is_token_start[sel])[1:], costs
            )
            >= SPLIT_WORD_COST
        )

    prev = slice(-2)
    curr = slice(1, -1)
    nxt = slice(2, None)
    in_merge, flagged = np.zeros((2, len(codes)), bool)
    in_merge[token_starts[0] : token_starts[-1]] = np.repeat(
        can_merge, np.diff(token_starts)
    )
    flagged[curr] = is_letter[curr] & (
        ~is_run_start[curr]
        | is_lookalike[nxt]
        | (is_lookalike | is_separator & ~is_space)[prev]
    )

    boundaries = np.flatnonzero(is_space & ~in_merge)
    is_candidate = np.zeros(len(codes), bool)
    needs_decoding = np.logical_or.reduceat(flagged | is_space & in_merge, boundaries)
    is_candidate[boundaries[0] : boundaries[-1]] = np.repeat(
        needs_decoding[:-1], np.diff(boundaries)
    )
    is_candidate[boundaries] = False
    return _find_ambiguous_segments(
        is_candidate[len(_TEXT_DELIMITER) :],
        (is_letter & is_run_start)[len(_TEXT_DELIMITER) :],
    )


def _find_ambiguous_segments(
    is_candidate: np.ndarray, unambiguous: np.ndarray
) -> np.ndarray:
    """Return each segment's start, end, and the left and right context lengths the decoder needs.

    A run of unambiguous letters that fills the model's context is an anchor: all paths converge to one state.
    The text on either side can therefore be decoded independently, and such short segments recur far more
    often than whole words.
    """
    context_len = NGRAM_ORDER - 1
    shifts = [
        slice(step, len(unambiguous) - context_len + 1 + step)
        for step in range(context_len)
    ]
    run_starts = np.logical_and.reduce([unambiguous[s] for s in shifts])
    in_anchor = np.zeros(len(unambiguous), bool)
    for shift in shifts:
        in_anchor[shift] |= run_starts
    starts, ends = (
        np.flatnonzero(np.diff(is_candidate & ~in_anchor, prepend=False))
        .reshape(-1, 2)
        .T
    )
    return np.column_stack(
        [
            starts,
            ends,
            context_len * in_anchor[starts - 1],
            context_len * in_anchor[ends],
        ]
    )


def _max_gap_removal_gains(
    symbols: np.ndarray, gaps: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the model cost saved by removing the word boundary before each index in ``gaps``.

    The bound holds regardless of which other gaps are removed.
    """
    context_len = NGRAM_ORDER - 1
    symbols, gaps = np.pad(symbols, context_len), gaps + context_len
    follows_gap = np.zeros(len(symbols), bool)
    follows_gap[gaps] = True
    next_symbols = [
        symbols[gaps + step].astype(np.int32) for step in range(context_len)
    ]
    may_end = np.array(
        [
            follows_gap[gaps + length] | (length == context_len)
            for length in range(1, NGRAM_ORDER)
        ]
    )

    def score_continuations(state: np.ndarray | int) -> np.ndarray:
        cost, totals = 0.0, []
        for symbol in next_symbols:
            ngram = state * _ALPHABET_SIZE + symbol
            cost = cost + costs.take(ngram)
            state = (ngram & _ALPHABET_SIZE**context_len - 1) * (symbol > 0)
            totals.append(cost + costs.take(state * _ALPHABET_SIZE))
        return np.array(totals)

    split_costs, gains, state, in_word = (
        score_continuations(0),
        np.zeros(len(gaps), np.float32),
        0,
        True,
    )
    for length in range(1, NGRAM_ORDER):
        symbol = symbols[gaps - length].astype(np.int32) * in_word
        state, in_word = state + symbol * _ALPHABET_SIZE ** (length - 1), symbol > 0
        savings = (
            costs.take(state * _ALPHABET_SIZE)
            + split_costs
            - score_continuations(state)
        ) * may_end
        gains = np.maximum(
            gains,
            savings.max(0) * (follows_gap[gaps - length] | (length == context_len)),
        )
    return gains


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_ALPHABET_SIZE**NGRAM_ORDER, np.int64)
    for batch in batches:
        for row_slice in bounded_slices(batch[0]):
            joined = (
                " " * NGRAM_ORDER
                + " ".join(batch[0][row_slice].to_pylist()).lower()
                + " "
            )
            symbols = _SYMBOLS.take(code_points(joined), mode="clip")
            ngrams = symbols.astype(np.int32)
            for _ in range(NGRAM_ORDER - 1):
                ngrams[1:] = (
                    ngrams[:-1] * (symbols[:-1] > 0) * _ALPHABET_SIZE + symbols[1:]
                )
            counts[1:] += np.bincount(ngrams, minlength=len(counts))[1:]
    yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})
