"""Convert raw documents to token ids for training: ``spark-submit corpus_pipeline.py DATA_FOLDER RESULT_FOLDER``.

Each stage takes a session, the previous stage's output and a data folder. All but the last preserve
the input schema. Every stage treats null text as empty, processes long text without truncation, passes
through other nulls and extra columns of any name, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from salesmill.llm.corpus import read_documents
from salesmill.llm.jaccard import drop_near_duplicates
from salesmill.llm.mixing import apply_mix, cyclic_weights, plan_mix
from salesmill.llm.pii import fit_pii_tagger, redact_personal_data
from salesmill.llm.pii_examples import generate_synthetic_examples
from salesmill.llm.queries import SOURCE_WEIGHTS, toxicity_model
from salesmill.llm.sentence_pieces import encode, load_vocabulary
from salesmill.llm.toxicity import THRESHOLD
from salesmill.scratch import ScratchTable
from salesmill.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the data folder's labels. Duplicate rows get the same score."""
    return docs.filter(toxicity_model(spark, sf_dir).score("text") < THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest id in each near-duplicate cluster. Blank texts are not clustered."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped."""
    return redact_personal_data(docs, fit_pii_tagger(generate_synthetic_examples(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count. Blank texts are dropped."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting any existing columns with those names."""
    encoded = docs.withColumn("token_ids", encode("text", load_vocabulary())).drop(
        "text"
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder's documents, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    current_table = None
    for _, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs, sf_dir))
        docs = current_table.rows
        if previous_table:
            previous_table.discard()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and tokenize a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("result", help="new folder for the token ids as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.result)


if __name__ == "__main__":
    main()
