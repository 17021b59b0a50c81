from collections import Counter

import pytest

from salesmill.llm.mixing import (
    MixSettings,
    apply_mix,
    apportion,
    cyclic_weights,
    plan_mix,
)
from tests.llm.corpora import (
    SCHEMA,
    documents,
    build_edge_case_documents,
    build_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import create_df, collect_row_counts

WEIGHTS = {"tiny": 5.0, "small": 3.0, "hot": 1.0, None: 2.0, "unwanted": 0.0}


@pytest.fixture(scope="module")
def docs(spark):
    sources = (
        ["tiny"]
        + ["small"] * 12
        + ["hot"] * 50
        + [None] * 27
        + ["unwanted", "unknown"] * 5
    )
    return create_df(
        spark,
        SCHEMA,
        [
            (n, generate_text(n, 100), "en", source, 0)
            for n, source in enumerate(sources)
        ],
    )


def build_mix_plan(docs, **settings):
    weights_df = create_df(
        docs.sparkSession, "source string, weight double", WEIGHTS.items()
    )
    return plan_mix(docs, weights_df, MixSettings(blocks_per_shard=100, **settings))


@pytest.fixture(scope="module")
def mix(docs):
    return build_mix_plan(docs)


def test_apportion_allocates_by_highest_quotient_and_breaks_ties_by_source(spark):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 24.0}
    allocations = Counter()
    expected = []
    for _ in range(15):
        expected.append(
            max(
                weights,
                key=lambda source: weights[source] / (2 * allocations[source] + 1),
            )
        )
        allocations[expected[-1]] += 1
    candidates = [
        (source, weight, index)
        for source, weight in weights.items()
        for index in range(15)
    ]
    allocated_df = apportion(
        create_df(spark, "source string, claim double, turn int", candidates), 15
    )
    assert [row.source for row in allocated_df.orderBy("seat").collect()] == expected


def test_redistributes_shortfall_from_exhausted_sources_by_weight(mix):
    rows = mix.usage().collect()
    words_by_source = Counter()
    for row in rows:
        words_by_source[row.source] += row.taken
    targets = {
        "tiny": 300,
        "small": 3_600,
        "hot": 6_100 / 3,
        None: 12_200 / 3,
        "unwanted": 0,
        "unknown": 0,
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert words_by_source == pytest.approx(targets, abs=mix.block_words)
    assert (
        max(row.taken for row in rows) == 300
        and max(row.taken for row in rows if row.source == "hot") == 100
    )


def test_full_shards_have_integer_quotas_close_to_targets(mix):
    target_blocks = {row.source: row.target / 100 for row in mix.targets.collect()}
    quotas = mix.quotas().filter("shard < 9").collect()
    assert sum(row.blocks for row in quotas) == 900
    assert all(abs(row.blocks - target_blocks[row.source]) < 2 for row in quotas)


def test_sampling_depends_on_seed_but_not_on_partitioning(docs, mix, many_partitions):
    assert (
        collect_row_counts(build_mix_plan(docs.repartition(5)).usage())
        == collect_row_counts(mix.usage())
        != collect_row_counts(build_mix_plan(docs, seed=1).usage())
    )


def test_mixed_word_counts_match_plan_for_edge_case_rows(spark):
    edge_case_df = build_edge_case_documents(
        spark, ["size", "epoch", "spans", "row", "text_hash"]
    )
    weights_df = cyclic_weights(edge_case_df, [5, 2, 1])
    assert dict(weights_df.collect()) == {"s0": 5, "s1": 2, "s2": 1, None: 5}
    plan = plan_mix(edge_case_df, weights_df)
    usage = plan.usage().collect()
    mixed_df = apply_mix(edge_case_df, plan)
    assert (
        len(usage) == len(build_edge_case_rows())
        and mixed_df.columns == edge_case_df.columns
    )
    planned_counts = Counter()
    actual_counts = Counter()
    for row in usage:
        planned_counts[row.doc_id] += row.taken
    for row in mixed_df.collect():
        actual_counts[row.doc_id] += len(tokenize(row.text))
    assert actual_counts == planned_counts and planned_counts[50] == 3 * 90
    assert planned_counts.total() == pytest.approx(
        sum(row.size for row in usage), abs=plan.block_words
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_produces_empty_mix(spark, texts):
    blank_df = documents(spark, texts)
    plan = plan_mix(blank_df, cyclic_weights(blank_df, [1]))
    assert [(row.target, row.taken) for row in plan.usage().collect()] == [
        (0.0, 0)
    ] * len(texts)
    assert apply_mix(blank_df, plan).collect() == []
