import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from salesmill.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceAutomaton,
    Vocabulary,
    decode,
    encode,
    load_vocabulary,
)
from tests.llm.corpora import documents, build_edge_case_documents
from tests.support import create_df


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def test_output_links_list_all_pieces_ending_at_each_position():
    pieces = ["he", "she", "his", "hers", "e", "s"]
    text = "ushershishe"
    state = 0
    automaton = PieceAutomaton(pieces)
    for end, char in enumerate(text, 1):
        matches = set()
        state = automaton.step(state, char)
        output_state = state
        while output_state:
            matches.add(automaton.piece[output_state])
            output_state = automaton.output_link[output_state]
        assert matches - {""} == {
            piece for piece in pieces if text[:end].endswith(piece)
        }


def test_token_ids_match_reference_encoder_and_round_trip(spark, vocabulary):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aaeinst    .=-\r\n1Я梦🦜", k=length))
        for length in range(300)
    ] + [" " * 70 + "x"]
    docs = build_edge_case_documents(spark, ["ids"]).unionByName(
        documents(spark, random_texts), allowMissingColumns=True
    )
    encoded = docs.withColumn("ids", encode("text", vocabulary)).select(
        "text", "ids", decode("ids", vocabulary)
    )
    reference_encoder = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    for text, ids, decoded in encoded.collect():
        assert decoded == (text or "")
        assert "▁" in decoded or ids == reference_encoder.encode(decoded)


def test_unigram_encoding_finds_optimal_segmentation(spark):
    rng = random.Random(1)
    pieces = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(12)),
        }
    )
    scores = {piece: -rng.uniform(1, 5) for piece in pieces}
    unigram = Vocabulary(
        {piece: n for n, piece in enumerate(pieces, 1)},
        scores,
        adds_leading_space=False,
    )

    def find_best_score(text):
        return max(
            (
                scores[piece] + find_best_score(text[len(piece) :])
                for piece in pieces
                if text.startswith(piece)
            ),
            default=0,
        )

    docs = documents(spark, ["".join(rng.choices("ab", k=10)) for _ in range(30)])
    for text, ids in docs.select("text", encode("text", unigram)).collect():
        assert "".join(pieces[n - 1] for n in ids) == text
        assert sum(scores[pieces[n - 1]] for n in ids) == pytest.approx(
            find_best_score(text)
        )
    assert (
        documents(spark, ["a?b"])
        .select(decode(encode("text", unigram), unigram))
        .first()[0]
        == "a�b"
    )


def test_decode_skips_control_and_invalid_ids(spark, vocabulary):
    token_id = vocabulary.ids[" the"]
    ids = create_df(
        spark,
        "ids array<int>",
        [
            [None],
            [[]],
            [[1, token_id, None, -5, 10**6, 2]],
            [[vocabulary.byte_ids[0xC3]]],
        ],
    )
    assert [row[0] for row in ids.select(decode("ids", vocabulary)).collect()] == [
        None,
        "",
        "the",
        "�",
    ]
    assert documents(spark, []).select(encode("text", vocabulary)).collect() == []
