from itertools import combinations

import numpy as np
import pytest

from salesmill.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from salesmill.llm.quality import fit_quality, with_quality
from tests.llm.corpora import (
    documents,
    build_edge_case_documents,
    build_edge_case_rows,
    generate_text,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id long, label int"


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(9, 5))
    features = np.array([0, 3, 4, 8])
    values = rng.normal(size=4)
    terms = weights[features] * values[:, None]
    expected = (
        0.3
        + terms[:, 0].sum()
        + sum(first @ second for first, second in combinations(terms[:, 1:], 2))
    )
    margins = FactorizationMachine(0.3, weights).margins(
        SparseRows(np.array([0, 0, 4]), features, values)
    )
    assert margins == pytest.approx([0.3, expected])


def test_factorization_machine_learns_xor():
    xor_features = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    model = fit_factorization_machine(
        xor_features, np.array([0, 1, 1, 0]), feature_count=4
    )
    assert (model.margins(xor_features) * [-1, 1, 1, -1] > 2).all()


def test_structure_and_metadata_interactions_generalize_to_unseen_documents(spark):
    # Pipe separators indicate low quality, except in source s0, where the label is inverted.
    docs = documents(
        spark,
        [
            generate_text(n, 40).replace(" ", " | " if n % 2 else " ")
            for n in range(400)
        ],
    )
    labels = [int((n % 2 == 1) == (n % 3 == 0)) for n in range(400)]
    model = fit_quality(
        docs,
        create_df(spark, LABEL_SCHEMA, enumerate(labels[:300])),
        metadata=["source"],
    )
    assert [
        int(row.quality >= 0.5) for row in with_quality(docs, model).collect()[300:]
    ] == labels[300:]


def test_fits_and_scores_edge_case_rows(spark):
    docs = build_edge_case_documents(spark, ["quality", "label", "metadata"])
    model = fit_quality(
        docs,
        create_df(
            spark,
            LABEL_SCHEMA,
            [(0, 0), (1, 0), (11, 1), (50, 1), (3, None), (None, 1)],
        ),
        ["lang"],
    )
    scores = [row.quality for row in with_quality(docs, model).collect()]
    assert len(scores) == len(build_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] < 0.5 < scores[12] == scores[13]


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality(documents(spark, []), create_df(spark, LABEL_SCHEMA, []))
    assert [
        row.quality
        for row in with_quality(documents(spark, ["a b", None]), model).collect()
    ] == [0.5, 0.5]
    assert with_quality(documents(spark, []), model).collect() == []
