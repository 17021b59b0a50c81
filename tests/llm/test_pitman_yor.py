import math
import random
from collections import Counter

import numpy as np
import pytest

from salesmill.llm.pitman_yor import (
    SamplerSettings,
    fit_language_model,
    score_documents,
)
from salesmill.llm.seating import PitmanYor
from tests.llm.corpora import (
    documents,
    tokenize_lowercase,
    build_edge_case_documents,
    build_edge_case_rows,
)
from tests.support import assert_same_rows

FAST_SAMPLER_SETTINGS = {"burn_in": 1, "samples": 2}


def exact_table_count_distribution(discount, customers, new_table_weight):
    """Compute the exact table count distribution for one dish using the Chinese restaurant process recurrence."""
    table_counts = np.arange(1, customers + 1)
    pmf = np.eye(customers)[0]
    for n_seated in range(1, customers):
        pmf = pmf * (n_seated - discount * table_counts) + np.append(
            0, (pmf * new_table_weight(table_counts))[:-1]
        )
        pmf /= pmf.sum()
    return pmf


@pytest.mark.parametrize(
    "customers, rate",
    [(2, 0.3), (9, 2.0), (256, 5.0), (300, 0.01), (300, 5.0), (1_000, 400.0)],
)
def test_sampled_table_counts_match_exact_distribution(customers, rate):
    pmf = exact_table_count_distribution(0.8, customers, lambda _: rate)
    table_counts = np.arange(1, customers + 1)
    mean = pmf @ table_counts
    std = math.sqrt(pmf @ table_counts**2 - (pmf @ table_counts) ** 2)
    samples = PitmanYor(0.8, 1.0).draw_tables(
        np.full(20_000, customers), rate, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(
        mean, rel=0.03
    ) and samples.std() == pytest.approx(std, rel=0.05, abs=0.12)


def test_gibbs_sampler_with_auxiliary_gamma_converges_to_posterior():
    process = PitmanYor(0.6, 2.0)
    rng = np.random.default_rng(0)
    table_counts = np.ones(20_000)
    for _ in range(10):
        table_counts = process.draw_tables(
            np.full(len(table_counts), 6),
            0.3 * process.draw_rates(table_counts, rng),
            rng,
        )
    pmf = exact_table_count_distribution(
        0.6, 6, lambda n_tables: 0.3 * process.backoff(n_tables)
    )
    assert np.bincount(table_counts, minlength=7)[1:] / len(
        table_counts
    ) == pytest.approx(pmf, abs=0.015)


def test_sharded_model_matches_sequential_gibbs_sampler(spark):
    rng = random.Random(0)
    process = PitmanYor(0.5, 1.0)
    texts = [
        " ".join(rng.choice(["a b", "b c", "a", "d a b"]) for _ in range(6))
        for _ in range(12)
    ]
    bigrams = [
        bigram
        for text in texts
        for bigram in zip(["", *text.split()], [*text.split(), ""])
    ]
    table_sizes = {}

    def predict(context, word):
        context_tables = [
            sizes
            for (table_context, _), sizes in table_sizes.items()
            if table_context == context
        ]
        word_tables = table_sizes.get((context, word), [])
        parent_prob = 1 / 6 if context is None else predict(None, word)
        new_table_weight = process.backoff(sum(map(len, context_tables))) * parent_prob
        return (
            sum(word_tables) - process.discount * len(word_tables) + new_table_weight
        ) / (process.strength + sum(map(sum, context_tables)))

    def add_customer(context, word):
        n_tables = sum(
            len(sizes)
            for (table_context, _), sizes in table_sizes.items()
            if table_context == context
        )
        word_tables = table_sizes.setdefault((context, word), [])
        new_table_weight = process.backoff(n_tables) * (
            1 / 6 if context is None else predict(None, word)
        )
        (index,) = rng.choices(
            range(len(word_tables) + 1),
            [size - process.discount for size in word_tables] + [new_table_weight],
        )
        word_tables[index : index + 1] = [sum(word_tables[index : index + 1]) + 1]
        if word_tables[index] == 1 and context is not None:
            add_customer(None, word)

    def remove_customer(context, word):
        word_tables = table_sizes[context, word]
        (index,) = rng.choices(range(len(word_tables)), word_tables)
        word_tables[index] -= 1
        if (
            not word_tables[index]
            and not word_tables.pop(index)
            and context is not None
        ):
            remove_customer(None, word)

    eval_texts = ["a b", "b c a", "c d", "zz a", ""]
    eval_bigrams = {
        text: list(zip(["", *text.split()], [*text.split(), ""])) for text in eval_texts
    }
    mean_probs = {
        text: np.zeros(len(text_bigrams)) for text, text_bigrams in eval_bigrams.items()
    }
    for sweep in range(60):
        for bigram in bigrams:
            if sweep:
                remove_customer(*bigram)
            add_customer(*bigram)
        for text, text_bigrams in eval_bigrams.items() if sweep >= 10 else ():
            mean_probs[text] += [predict(*bigram) / 50 for bigram in text_bigrams]

    settings = SamplerSettings(
        process,
        process,
        burn_in=3,
        samples=5,
        block_tokens=40,
        text_bytes_per_shard=100,
    )
    scores_df = score_documents(
        documents(spark, eval_texts),
        fit_language_model(documents(spark, texts), settings),
    )
    for row in scores_df.collect():
        assert row.score == pytest.approx(
            np.log10(mean_probs[eval_texts[row.doc_id]]).sum(), rel=0.1
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_probabilities_match_closed_form_when_tokens_are_unique(spark):
    settings = SamplerSettings(
        PitmanYor(0.5, 1.0), PitmanYor(0.25, 2.0), **FAST_SAMPLER_SETTINGS
    )
    model = fit_language_model(documents(spark, ["a b"]), settings)
    unseen_prob = (2 + 0.25 * 3) / 5 / 4
    seen_prob = 0.75 / 5 + unseen_prob
    expected = [((0.5 + 1.5 * seen_prob) / 2) ** 3, 1.5 * unseen_prob / 2 * seen_prob]
    scores_df = score_documents(documents(spark, ["A b", "new"]), model).orderBy(
        "doc_id"
    )
    assert [10**row.score for row in scores_df.collect()] == pytest.approx(expected)


def test_counts_and_scores_all_tokens_in_edge_case_rows(spark):
    docs = build_edge_case_documents(spark, ["score", "kind"])
    model = fit_language_model(
        docs,
        SamplerSettings(
            block_tokens=100, text_bytes_per_shard=50_000, **FAST_SAMPLER_SETTINGS
        ),
    )
    tokenized_docs = [
        (row[0], [*tokenize_lowercase(row[1]), None]) for row in build_edge_case_rows()
    ]
    counts = Counter(token for _, tokens in tokenized_docs for token in tokens)
    assert (model.tokens, model.vocabulary_size) == (counts.total(), len(counts))

    def compute_laplace_score(tokens):
        return math.fsum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )

    scores = score_documents(docs, model).toArrow()
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": len(tokens),
            "unigram_score": compute_laplace_score(tokens),
        }
        for doc_id, tokens in tokenized_docs
    ]
    assert_same_rows(scores.drop(["score", "perplexity"]), expected)
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_language_model(
        documents(spark, []), SamplerSettings(**FAST_SAMPLER_SETTINGS)
    )
    row = score_documents(documents(spark, ["a b"]), model).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, pytest.approx(0.0))
    assert score_documents(documents(spark, []), model).collect() == []
