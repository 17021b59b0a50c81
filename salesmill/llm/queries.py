"""Jobs that apply each operator to the full corpus in a data directory and summarize the results per document.

The DuckDB reference queries reproduce a job's model-independent columns, for validation against a second engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    floor,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    transform,
)

from salesmill.llm.corpus import in_fold, or_empty, read_documents, read_labels
from salesmill.llm.jaccard import similarity_classes
from salesmill.llm.license_rules import phrase_rule
from salesmill.llm.licenses import distinct_labels, with_licenses
from salesmill.llm.mixing import cyclic_weights, plan_mix
from salesmill.llm.pii import fit_pii_tagger, with_personal_data
from salesmill.llm.pii_examples import generate_synthetic_examples
from salesmill.llm.pitman_yor import fit_language_model, score_documents
from salesmill.llm.quality import fit_quality, with_quality
from salesmill.llm.repetition import duplicate_line_count, symbol_count, with_repetition
from salesmill.llm.sentence_pieces import decode, encode, load_vocabulary
from salesmill.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity

# Holdout folds as (remainder, modulus). A document is excluded from training if its id checksum % modulus == remainder.
TOXICITY_FOLD = 0, 5
QUALITY_FOLD = 2, 4
LANGUAGE_MODEL_FOLD = 2, 7

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
BASE_LICENSE_RULES = (
    phrase_rule("mit", "under the mit license"),
    phrase_rule("apache-2", "apache license version 2"),
    phrase_rule("cc-by-nc", "cc by nc"),
)

REPETITION_COUNTS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
               unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS phrase
        FROM texts
    ), repeated AS (
        SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
"""

_LOWER_CASE_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

SIMILARITY_CLASSES_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM ({_LOWER_CASE_WORDS_SQL}) WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
              FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL)
        JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
        WHERE 100 * shared >= 75 * (x.n + y.n - shared)
    ), reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
    )
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id,
           (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

LICENSE_PHRASES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ), places AS (
        SELECT doc_id, unnest(range(len(words))) AS start, unnest([CASE
                   WHEN words[i + 1:i + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                   WHEN words[i + 1:i + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                   WHEN words[i + 1:i + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
               END FOR i IN range(len(words))]) AS label
        FROM texts
    ), found AS (
        SELECT doc_id, count(*) AS n, min(start) AS first_word, max(start) AS last_word,
               string_agg(DISTINCT label, ',' ORDER BY label) AS names
        FROM places WHERE label IS NOT NULL GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
           coalesce(names, '') AS base_labels
    FROM texts LEFT JOIN found USING (doc_id)
"""


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model for a data directory, excluding the labels of held-out documents."""
    train_labels = read_labels(spark, data_dir, "toxic").filter(
        ~in_fold(*TOXICITY_FOLD)
    )
    return fit_toxicity(read_documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity after normalizing obfuscated words."""
    return with_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(*TOXICITY_FOLD).alias("held_out"),
        col("toxicity").alias("score"),
        col("toxic").cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by ``SOURCE_WEIGHTS`` with a word budget equal to the corpus size, and report per-document usage."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a SHA-256 digest of the rule-based matches only."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    rule_spans = F.filter("pii_spans", lambda span: ~span.learned)
    return with_personal_data(
        docs, fit_pii_tagger(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repeats, and flag whether it passes the repetition filter.

    A document always fails if it has fewer than 20 words, or if repeated 8-grams cover over 30% of its words.
    """
    base_failed = (col("n_words") < 20) | (
        100 * col("n_repeat_words") > 30 * col("n_words")
    )
    return with_repetition(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        symbol_count("text").alias("n_symbols"),
        duplicate_line_count("text").alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        "covered_fraction",
        "longest_repeat",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return similarity_classes(read_documents(spark, data_dir))


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to the original text."""
    vocabulary = load_vocabulary(model_path)
    encoded = read_documents(spark, data_dir).withColumn(
        "token_ids", encode("text", vocabulary)
    )
    round_trip = decode("token_ids", vocabulary) == or_empty("text")
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The only metadata feature is a size bucket, so scores depend only on the text."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*QUALITY_FOLD)
    size_bucket = floor(log2(octet_length(or_empty("text")) + 1))
    model = fit_quality(
        docs,
        read_labels(spark, data_dir, "quality").filter(~held_out),
        metadata=[size_bucket],
    )
    predicted = (col("quality") >= QUALITY_THRESHOLD).cast("int")
    return with_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("quality").alias("score"),
        predicted.alias("predicted"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses. Matches of ``BASE_LICENSE_RULES`` are reported wherever they occur."""
    base_detections = col("pinned_detections")
    return with_licenses(
        read_documents(spark, data_dir), pinned=BASE_LICENSE_RULES
    ).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).cast("long").alias("first_word"),
        array_max(base_detections["start"]).cast("long").alias("last_word"),
        array_join(distinct_labels(base_detections), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor model and a unigram baseline, both fitted on the training split."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )
