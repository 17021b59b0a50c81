import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmill.llm.repetition import RepetitionLimits, suffix_array, with_repetition
from tests.llm.corpora import (
    documents,
    build_edge_case_documents,
    build_edge_case_rows,
    generate_text,
    tokenize,
)


def find_repeated_positions(words, n):
    ngram_starts = {}
    for start in range(len(words) - n + 1):
        ngram_starts.setdefault(tuple(words[start : start + n]), []).append(start)
    return {
        start + offset
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for offset in range(n)
    }


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    order, lcp = suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in order]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    for first, second, length in zip(suffixes, suffixes[1:], lcp):
        assert first[:length] == second[:length] and first[length] != second[length]


def test_repetition_metrics_match_brute_force_ngram_counts(spark):
    rng = np.random.default_rng(0)
    repetitive_texts = [
        " ".join(rng.choice(["a", "bb", "ççç"], size)) for size in range(0, 120, 3)
    ]
    docs = build_edge_case_documents(spark, ["kept", "n_words"]).unionByName(
        documents(spark, repetitive_texts, 100), allowMissingColumns=True
    )
    rows = with_repetition(docs).collect()
    assert len(rows) == len(build_edge_case_rows()) + len(repetitive_texts)
    for row in rows:
        words = tokenize(row.text)
        covered = find_repeated_positions(words, 4)
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert [
            pos for start, end in row.repeated_spans for pos in range(start, end)
        ] == sorted(covered)
        assert row.covered_fraction == sum(len(words[pos]) for pos in covered) / max(
            row.word_chars, 1
        )
        assert row.n_repeat_words == len(find_repeated_positions(words, 8))
        assert not find_repeated_positions(words, row.longest_repeat + 1)
        assert not row.longest_repeat or find_repeated_positions(
            words, row.longest_repeat
        )


def test_rejects_texts_over_either_limit_and_ignores_cross_document_repeats(spark):
    passage = generate_text(1, 30)
    texts = [
        passage,
        passage,
        None,
        f"{generate_text(2, 5)} " * 3,
        f"{passage} {generate_text(3, 500)} {passage}",
    ]
    result_df = with_repetition(
        documents(spark, texts), RepetitionLimits(max_longest_repeat=29)
    )
    assert [row.kept for row in result_df.collect()] == [True, True, True, False, False]
    assert with_repetition(documents(spark, [])).collect() == []
