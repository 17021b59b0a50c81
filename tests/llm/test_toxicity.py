"""The insults and their obfuscated variants are synthetic test data."""

import copy
import random
import string

import pytest

from salesmill.llm.deobfuscation import build_lattice
from salesmill.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.corpora import (
    documents,
    build_edge_case_documents,
    build_edge_case_rows,
    generate_text,
)
from tests.support import create_df

INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "I D I O T.": "idiot.",
    "s.t.u.p.i.d": "stupid",
    "stuuuuupid": "stupid",
    "st*pid": "stupid",
    "l0$3r!!!": "loser!!!",
    "l 0 s e r": "loser",
    "l()ser": "loser",
    "iddiot": "idiot",
    "iiddiioott": "idiot",
    "id iot": "idiot",
    "1d 10t": "idiot",
    "iidd iioott": "idiot",
    "st up id": "stupid",
    "stupi d": "stupid",
    "i  d  i  o  t": "idiot",
    "i. d. i. o. t": "idiot",
    "i - d - i - o - t": "idiot",
    "l\to\ns \xa0 e" + " " * 40 + "r": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 20 + n)} {INSULTS[n % 3] * (n % 4 == 0)} {generate_text(-n, 10)}"
        for n in range(240)
    ]
    labels = [(n + 100, int(n % 4 == 0)) for n in range(240)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (50, 0),
        (50, 0),
    ]
    docs = build_edge_case_documents(spark, ["label", "weight"]).unionByName(
        documents(spark, texts, 100), allowMissingColumns=True
    )
    return fit_toxicity(docs, create_df(spark, "doc_id long, label int", labels))


@pytest.mark.parametrize("disguised, plain", OBFUSCATIONS.items())
def test_obfuscated_words_are_restored(model, disguised, plain):
    assert model.restorer.restore(f"bade {disguised} kale") == f"bade {plain} kale"


def test_plain_text_is_only_lowercased(model):
    text = f"Bade, 2024: 3.50 (figo) and kale!\n{generate_text(7, 50)}"
    assert model.restorer.restore(text) == text.lower()


def test_span_decoding_matches_full_text_decoding(model):
    texts = [
        f"{generate_text(n, 30)} {obfuscated} {generate_text(-n, 30)}"
        for n, obfuscated in enumerate(OBFUSCATIONS)
    ]
    texts += ["id", "iot", "", " - ", "i d", "i o t"]
    assert model.restorer.restore_all(texts) == [
        model.restorer.decode(text.lower()) for text in texts
    ]


def test_ambiguous_segment_shared_across_words_is_decoded_once(model):
    restorer = copy.copy(model.restorer)
    decode_calls = []
    restorer.decode = lambda segment: decode_calls.append(
        segment
    ) or model.restorer.decode(segment)
    texts = [f"{prefix}ostuupido{suffix}" for prefix in "bdfgk" for suffix in "lmnpr"]
    assert restorer.restore_all(texts) == [
        model.restorer.decode(text) for text in texts
    ]
    assert decode_calls == ["stuupid"]


def test_segment_decoding_matches_full_word_decoding(model):
    rng = random.Random(1)
    parts = [
        *INSULTS,
        "ba",
        "de",
        "kal",
        "o",
        "oo",
        "é",
        "1",
        "0",
        "$",
        "*",
        ".",
        "-",
        "%",
        "|-|",
        "()",
    ]
    texts = [
        "".join([*rng.choices(parts, k=4), "dd", *rng.choices(parts, k=4)])
        for _ in range(500)
    ]
    assert model.restorer.restore_all(texts) == [
        model.restorer.decode(text) for text in texts
    ]


def test_detects_insult_differing_from_common_word_by_double_letter(spark):
    texts = [
        f"{generate_text(n, 30)} kale {'kalle' if n % 8 == 0 else 'kale'} kale {generate_text(n + 500, 30)}"
        for n in range(160)
    ]
    labels = create_df(
        spark, "doc_id long, label int", [(n, int(n % 8 == 0)) for n in range(160)]
    )
    trained_model = fit_toxicity(documents(spark, texts), labels)
    assert trained_model.restorer.restore("kalle") == "kale"
    test_docs = documents(
        spark, [f"{generate_text(900, 60)} {word}" for word in ("Kalle", "kale")]
    )
    assert [row.toxic for row in with_toxicity(test_docs, trained_model).collect()] == [
        True,
        False,
    ]


@pytest.mark.parametrize("stretch", ["1d10t", "b 4 d e", "k@l3$$", "pu-r-aaa", "|-|u1"])
def test_decoding_finds_minimum_cost_path(model, stretch):
    arcs = list(build_lattice(stretch))
    advance = model.restorer.advance

    def enumerate_paths(position, state):
        if position == len(stretch):
            yield advance(state, " ")[1], ""
            return
        for length, char, channel_cost in arcs[position]:
            next_state, model_cost = advance(state, char)
            for cost, suffix in enumerate_paths(position + length, next_state):
                yield channel_cost + model_cost + cost, char + suffix

    assert model.restorer.decode(stretch) == min(enumerate_paths(0, 0))[1]


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    toxic = [
        f"{generate_text(500, 60)} {obfuscated}" for obfuscated in OBFUSCATIONS
    ] + [generate_text(501, 30_000) + " 1d10t, l0ser"]
    clean = [generate_text(seed, 80) for seed in range(600, 620)]
    predictions = [
        row.toxic
        for row in with_toxicity(documents(spark, toxic + clean), model).collect()
    ]
    assert predictions == [True] * len(toxic) + [False] * len(clean)


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    rng = random.Random(0)
    insults = ["".join(rng.sample(string.ascii_lowercase, 10)) for _ in range(200)]
    # The last 50 insults each have one fewer occurrence than the others.
    texts = [
        f"{generate_text(n, 30)} {insults[n // 2 % 200] * (n % 2)}"
        for n in range(2_700)
    ]
    labels = create_df(
        spark, "doc_id long, label int", [(n, n % 2) for n in range(2_700)]
    )
    trained_model = fit_toxicity(documents(spark, texts), labels)
    test_docs = documents(
        spark, [f"{generate_text(5_000, 30)} {word}" for word in ("", *insults)]
    )
    assert [row.toxic for row in with_toxicity(test_docs, trained_model).collect()] == [
        False
    ] + [True] * len(insults)


def test_edge_case_rows_are_non_toxic(spark, model):
    rows = with_toxicity(
        build_edge_case_documents(spark, ["toxicity", "toxic"]), model
    ).collect()
    assert len(rows) == len(build_edge_case_rows()) and all(
        0 <= row.toxicity < 0.5 and not row.toxic for row in rows
    )
    assert rows[0].toxicity == rows[1].toxicity


def test_model_fit_on_empty_table_predicts_non_toxic(spark):
    empty_model = fit_toxicity(
        documents(spark, []), create_df(spark, "doc_id long, label int", [])
    )
    assert [
        row.toxic
        for row in with_toxicity(
            documents(spark, ["1d10t", None]), empty_model
        ).collect()
    ] == [False, False]
    assert with_toxicity(documents(spark, []), empty_model).collect() == []
