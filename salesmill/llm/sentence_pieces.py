"""SentencePiece encoding and decoding with a pretrained vocabulary.

An Aho-Corasick automaton over the pieces scans each word once. At every character its output links
list the pieces that end there, and each of them relaxes the best score of that position (Viterbi).

A unigram vocabulary's scores are log probabilities, so the best path is its encoding. A BPE
vocabulary's scores are merge ranks. With BPE, a piece may follow another only if no merge would cross
their boundary, which leaves exactly one valid path: the standard BPE segmentation of the word.

Texts are pre-tokenized into words at boundaries that no piece can span. Each task deduplicates and sorts
the words of a batch, so that a word can reuse the lattice for the prefix it shares with the previous one.
"""

from __future__ import annotations

import math
import os
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from salesmill.llm.arrays import list_array, map_texts, counts_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
BATCH_BYTES = 12 << 20
PAIR_CACHE_SIZE = 1 << 18
_MAX_COMMON_PREFIX = 32
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's pieces, with U+2581 replaced by a space, and its byte-fallback and unknown ids."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...] = ()
    unknown_id: int = 0
    scores_are_ranks: bool = False
    adds_leading_space: bool = True


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a ``.model`` file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_token_checks)
    }
    scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
    return Vocabulary(
        ids,
        scores,
        byte_ids=tuple(filter(model.is_byte, range(len(model)))),
        unknown_id=model.unk_id(),
        scores_are_ranks=all(score.is_integer() for score in scores.values()),
        adds_leading_space=model.encode("a", out_type=str)[0].startswith(_SPACE_MARK),
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text of any length as piece ids. Null or empty text yields an empty array.

    The text is not normalised. Out-of-vocabulary characters fall back to their UTF-8 bytes, or to the unknown
    id if the vocabulary has no byte pieces. This includes a literal U+2581, so it survives a round trip.
    The result depends only on the text and is unaffected by other columns or duplicate rows.
    """
    return map_texts(
        _Encoder(vocabulary).encode_batch, "array<int>", text, size=BATCH_BYTES
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null array yields null.

    Control, null and out-of-vocabulary ids are skipped. The unknown id and invalid UTF-8
    sequences become U+FFFD.
    """
    id_to_bytes = {
        piece_id: piece.encode() for piece, piece_id in vocabulary.ids.items()
    }
    id_to_bytes |= {
        piece_id: bytes([value]) for value, piece_id in enumerate(vocabulary.byte_ids)
    }
    id_to_bytes[vocabulary.unknown_id] = "�".encode()
    oov_id = max(id_to_bytes) + 1
    piece_bytes = pa.array(
        [id_to_bytes.get(piece_id, b"") for piece_id in range(oov_id + 1)]
    )
    dummy_prefix = b" " * vocabulary.adds_leading_space

    def decode_row(row: pa.ListScalar) -> str | None:
        if not row.is_valid:
            return None
        piece_ids = row.values.drop_null().to_numpy().astype(np.uint64).clip(max=oov_id)
        utf8 = piece_bytes.take(piece_ids).buffers()[2].to_pybytes()
        return utf8.removeprefix(dummy_prefix).decode(errors="replace")

    return arrow_udf(
        lambda rows: pa.array(map(decode_row, rows), pa.string()), "string"
    )(ids)


class PieceAutomaton:
    """An Aho-Corasick automaton. State 0 is the root, which matches no piece."""

    def __init__(self, pieces: list[str]) -> None:
        self.edges: list[dict[str, int]] = [{}]
        self.piece = [""]
        for piece in pieces:
            state = 0
            for char in piece:
                state = self.edges[state].setdefault(char, len(self.edges))
                if state == len(self.edges):
                    self.edges.append({})
                    self.piece.append("")
            self.piece[state] = piece

        self.failure_link = [0] * len(self.edges)
        self.output_link = [0] * len(self.edges)
        queue = deque(self.edges[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in self.edges[parent].items():
                suffix = self.failure_link[state] = self.step(
                    self.failure_link[parent], char
                )
                self.output_link[state] = (
                    suffix if self.piece[suffix] else self.output_link[suffix]
                )
                queue.append(state)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.edges[state]:
            state = self.failure_link[state]
        return self.edges[state].get(char, 0)


class _Lattice:
    """Viterbi search over a word's segmentations. An unmatched character becomes its own segment."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._automaton = PieceAutomaton(list(vocabulary.ids))
        self._unknown_score = min(vocabulary.scores.values(), default=0.0) - 10.0
        self._merge_steps, self._packed_ids = cache(self._trace_merges), cache(
            self._pack
        )
        self._gain = lru_cache(PAIR_CACHE_SIZE)(self._score_after)

    def encode(self, sorted_words: Iterable[str]) -> Iterator[bytes]:
        """Yield the piece ids of each word as packed int32 bytes."""
        automaton = self._automaton
        pair_score = self._gain
        is_bpe = self._vocabulary.scores_are_ranks
        # One node per position: (automaton state, best path score, last piece on that path).
        nodes, prefix = [(0, 0.0, "")], ""
        for word in sorted_words:
            while not word.startswith(prefix):
                prefix = prefix[:-1]
            del nodes[len(prefix) + 1 :]
            for char in word[len(prefix) :]:
                match_state = state = automaton.step(nodes[-1][0], char)
                best_score, best_piece = -math.inf, None
                while match_state and not (best_piece and is_bpe):
                    if piece := automaton.piece[match_state]:
                        _, score, prev_piece = nodes[-len(piece)]
                        if (
                            score := score + pair_score(prev_piece, piece)
                        ) > best_score:
                            best_score, best_piece = score, piece
                    match_state = automaton.output_link[match_state]
                nodes.append(
                    (state, best_score, best_piece)
                    if best_piece
                    else (state, nodes[-1][1] + self._unknown_score, char)
                )

            parts, end = [], len(word)
            while end:
                parts.append(self._packed_ids(piece := nodes[end][2]))
                end -= len(piece)
            yield b"".join(reversed(parts))
            prefix = word[:_MAX_COMMON_PREFIX]

    def _score_after(self, prev_piece: str, piece: str) -> float:
        """Return the piece's log probability or, for BPE, 0 if it may follow ``prev_piece`` and -inf otherwise."""
        scores = self._vocabulary.scores
        if not self._vocabulary.scores_are_ranks:
            return scores[piece]
        left_steps = iter(self._merge_steps(prev_piece))
        right_steps = iter(self._merge_steps(piece))
        (_, left_symbol, left_rank), (right_symbol, _, right_rank) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_rank = scores.get(
                left_symbol and left_symbol + right_symbol, -math.inf
            )
            if boundary_rank > left_rank and boundary_rank >= right_rank:
                return -math.inf
            if right_rank > left_rank:
                right_symbol, _, right_rank = next(right_steps)
            elif left_rank > -math.inf:
                _, left_symbol, left_rank = next(left_steps)
            else:
                return 0.0 if right_symbol == piece else -math.inf

    def _trace_merges(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next rank) for each BPE step, merging best rank and leftmost first."""
        symbols, steps = list(piece) or [""], []
        while True:
            ranks = [
                self._vocabulary.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            steps.append(
                (symbols[0], symbols[-1], best_rank := max(ranks, default=-math.inf))
            )
            if best_rank == -math.inf:
                return steps
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _pack(self, piece: str) -> bytes:
        vocabulary = self._vocabulary
        if piece in vocabulary.ids or not vocabulary.byte_ids:
            return np.int32(vocabulary.ids.get(piece, vocabulary.unknown_id)).tobytes()
        return np.array(
            [vocabulary.byte_ids[value] for value in piece.encode()], np.int32
        ).tobytes()


class _Encoder:
    """Batch encoder. The lattice is built lazily on the executor, so it is not serialized with the task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        # Whether two bytes can be adjacent within a piece or a multi-byte UTF-8 character.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in vocabulary.ids for pair in pairwise(piece.encode())
        }:
            self._joinable[pair] = True

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        word_offsets, words = self._split(texts)
        order = pc.sort_indices(words.dictionary)
        encoded = pa.array(
            self._lattice.encode(words.dictionary.take(order).to_numpy(False)),
            pa.binary(),
        )
        _, byte_offsets, ids = (
            encoded.take(pc.sort_indices(order)).take(words.indices).buffers()
        )
        return list_array(
            np.frombuffer(byte_offsets, np.int32)[word_offsets] // 4,
            np.frombuffer(ids, np.int32),
        )

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Split texts into words, returning each text's word offset and the dictionary-encoded words."""
        dummy_prefix = b" " * self._vocabulary.adds_leading_space
        prefixed = [
            text and dummy_prefix + text
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        offsets = counts_to_offsets(list(map(len, prefixed)))
        utf8 = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.ones(len(utf8) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[utf8[:-1], utf8[1:]]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(utf8)
        )
        return np.searchsorted(starts, offsets), words.dictionary_encode()

    @cached_property
    def _lattice(self) -> _Lattice:
        return _Lattice(self._vocabulary)
