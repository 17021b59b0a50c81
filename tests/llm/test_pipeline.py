"""End-to-end tests for the corpus pipeline. The toxic text and email address are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from salesmill.llm.sentence_pieces import decode, load_vocabulary
from tests.llm.corpora import (
    documents,
    build_edge_case_documents,
    build_edge_case_rows,
    generate_text,
)
from tests.support import create_df, collect_row_counts

CLEAN = range(100, 160)
TOXIC = range(160, 180)
NEAR_COPY = 180
PRIVATE = 181


def data_folder(folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(docs.sparkSession, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run each stage on the previous stage's Parquet output and return the input and all outputs by name."""
    texts = [generate_text(n, 60) for n in CLEAN] + [
        f"{generate_text(n, 60)} idiot" for n in TOXIC
    ]
    texts += [
        generate_text(CLEAN[0], 61),
        f"{generate_text(PRIVATE, 60)} jo@mail.example.com",
    ]
    edge_case_df = build_edge_case_documents(
        spark, ["toxicity", "row", "size", "token_ids"]
    )
    docs = edge_case_df.unionByName(
        documents(spark, texts, CLEAN[0]), allowMissingColumns=True
    )
    folder = data_folder(
        tmp_path_factory.mktemp("corpus"),
        docs,
        [(n, int(n in TOXIC)) for n in (*CLEAN, *TOXIC)],
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        results[name] = docs = spark.read.parquet(f"{folder}/{name}")
    return results


def ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_all_stages_except_last_preserve_schema(outputs):
    assert len({tuple(docs.dtypes) for docs in list(outputs.values())[:-1]}) == 1


def test_filters_remove_only_toxic_and_near_duplicate_documents(outputs):
    assert ids(outputs["toxicity"]) == Counter(
        [*(row[0] for row in build_edge_case_rows()), *CLEAN, NEAR_COPY, PRIVATE]
    )
    assert ids(outputs["toxicity"]) - ids(outputs["near_duplicates"]) == Counter(
        [5, 50, NEAR_COPY]
    )


def test_redaction_changes_only_document_with_pii(outputs):
    (redacted_row,) = (
        outputs["personal_data"].exceptAll(outputs["near_duplicates"]).collect()
    )
    assert (redacted_row.text, redacted_row.n_chars) == (
        f"{generate_text(PRIVATE, 60)} [EMAIL]",
        len(redacted_row.text),
    )
    assert ids(outputs["personal_data"]) == ids(outputs["near_duplicates"])


def test_token_ids_decode_to_mixed_texts(outputs):
    assert max(ids(outputs["source_mix"].filter("doc_id >= 100")).values()) == 3
    decoded_df = outputs["sentence_pieces"].select(
        "doc_id", decode("token_ids", load_vocabulary())
    )
    assert collect_row_counts(decoded_df) == collect_row_counts(
        outputs["source_mix"].select("doc_id", "text")
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, data_folder(tmp_path, documents(spark, []), [])
    )
    assert (
        result_df.columns
        == ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens"]
        and result_df.isEmpty()
    )
