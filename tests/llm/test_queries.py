"""Test the LLM jobs on a data folder against their reference SQL and held-out labels."""

import hashlib
import math
import zlib
from collections import Counter

import pytest

from salesmill.llm import queries
from salesmill.llm.corpus import read_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    create_df,
    get_shared_data_dir,
    collect_row_counts,
)

PARAMETRIZE_CLASSIFIERS = pytest.mark.parametrize(
    "job, label, fold",
    [
        (queries.toxicity_scores, "toxic", queries.TOXICITY_FOLD),
        (queries.quality_scores, "quality", queries.QUALITY_FOLD),
    ],
)


def is_held_out(doc_id, fold):
    return zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]


def write_corpus_folder(spark, folder, texts):
    documents(spark, texts).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    notices = [
        "not under the MIT-license; CC BY-NC-SA cc by nc",
        "éapache license version 2",
    ]
    notices += ["Apache License,\nVersion 2.0"]
    return write_corpus_folder(
        spark, tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_TEXTS[:-1] + notices
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.repetition_verdicts, queries.REPETITION_COUNTS_SQL),
        (queries.license_labels, queries.LICENSE_PHRASES_SQL),
        (queries.near_duplicate_classes, queries.SIMILARITY_CLASSES_SQL),
    ],
    ids=["repetition", "licenses", "near_duplicates"],
)
def test_job_matches_reference_sql(spark, odd_corpus, job, sql):
    for data_dir in (odd_corpus, get_shared_data_dir("sf0.01")):
        expected = run_duckdb_query(sql, data_dir)
        assert_same_rows(job(spark, data_dir).select(*expected[0]), expected)


@PARAMETRIZE_CLASSIFIERS
def test_classifiers_have_high_recall_per_class_on_held_out_documents(
    spark, job, label, fold
):
    data_dir = get_shared_data_dir("sf0.1")
    rows = (
        job(spark, data_dir)
        .join(read_labels(spark, data_dir, label), "doc_id")
        .collect()
    )
    assert all(row.held_out == is_held_out(row.doc_id, fold) for row in rows)
    for value in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.label == value
        ]
        assert predictions.count(value) >= 0.9 * len(predictions)


@PARAMETRIZE_CLASSIFIERS
def test_classifiers_do_not_train_on_held_out_labels(spark, tmp_path, job, label, fold):
    data_dir = write_corpus_folder(
        spark,
        tmp_path,
        [f"{generate_text(n, 20)} {'marker' * (n % 2)}" for n in range(80)],
    )
    labels = [(n, n % 2) for n in range(80) if is_held_out(n, fold)]
    create_df(spark, f"doc_id long, {label} int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    assert len(collect_row_counts(job(spark, data_dir).select("score"))) == 1


def test_language_model_does_not_train_on_held_out_documents(spark, tmp_path):
    texts = [f"{generate_text(n % 3, 30)} own{n}" for n in range(30)]
    tokens = [[*tokenize_lowercase(text), None] for text in texts]
    train_docs = [
        doc
        for n, doc in enumerate(tokens)
        if not is_held_out(n, queries.LANGUAGE_MODEL_FOLD)
    ]
    counts = Counter(token for doc in train_docs for token in doc)
    for row in queries.language_model_scores(
        spark, write_corpus_folder(spark, tmp_path, texts)
    ).collect():
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            32,
            32 - row.held_out,
            32 * len(train_docs),
        )
        probs = [
            (counts[token] + 1) / (counts.total() + len(counts) + 1)
            for token in tokens[row.doc_id]
        ]
        assert (
            row.base_score == pytest.approx(sum(map(math.log10, probs)))
            and row.base_score < row.score < 0
        )


def test_source_mix_meets_all_targets_on_shared_corpus(spark):
    mix_df = queries.source_mix(spark, get_shared_data_dir("sf0.01"))
    sources = mix_df.groupBy("source", "target").sum("taken", "size").collect()
    assert all(
        taken == pytest.approx(target, rel=0.005) for _, target, taken, _ in sources
    )
    assert sum(target for _, target, _, _ in sources) == pytest.approx(
        sum(size for *_, size in sources)
    )


def test_pii_spans_are_sorted_by_type_then_code_point_offset(spark, tmp_path):
    # The addresses are synthetic.
    texts = [None, "😀 10.0.0.1 bade jo@example.com"]
    rows = (
        queries.personal_data_spans(spark, write_corpus_folder(spark, tmp_path, texts))
        .orderBy("doc_id")
        .collect()
    )
    for row, counts, spans in zip(
        rows, [(0, 0, 0, 0), (1, 1, 0, 0)], ["", "email:16:30,ip:2:10"], strict=True
    ):
        assert row[1:] == (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_tokenizer_round_trips_edge_case_texts(spark, odd_corpus):
    assert set(
        collect_row_counts(
            queries.piece_round_trip(spark, odd_corpus).select("round_trip")
        )
    ) == {(True,)}
