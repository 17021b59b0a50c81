import re

import pytest
from pyspark.sql.functions import lit

from salesmill.llm.fingerprints import ScaledSketch, to_hex
from tests.llm.corpora import (
    documents,
    build_edge_case_documents,
    generate_text,
    tokenize,
)
from tests.support import get_final_plan, create_df

SKETCH = ScaledSketch()


def fingerprint_pair(spark, first, second):
    pair_df = create_df(spark, "a string, b string", [(first, second)])
    return pair_df.select(
        SKETCH.fingerprint("a").alias("a"), SKETCH.fingerprint("b").alias("b")
    )


def test_fingerprint_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    docs = build_edge_case_documents(spark, ["fingerprint"])
    fingerprints_df = docs.select(
        "text", ScaledSketch(1.0).fingerprint("text"), SKETCH.fingerprint("text")
    )
    for text, all_hashes, fingerprint in fingerprints_df.collect():
        words = tokenize(text and text.lower())
        shingles = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        }
        assert len(all_hashes) == len(shingles)
        assert fingerprint == (
            [value for value in all_hashes if value < 2**60] or all_hashes[:1]
        )
    assert not re.search("Python|Arrow|Exchange", get_final_plan(fingerprints_df))


def test_passage_in_long_text_has_high_containment_and_low_similarity(spark):
    passage = generate_text(1, 800)
    other_passage = generate_text(2, 800)
    metrics = SKETCH.containment("a", "b"), SKETCH.resemblance("a", "b")
    full_containment, similarity = (
        fingerprint_pair(
            spark, passage, f"{generate_text(3, 50_000)} {passage.upper()}"
        )
        .select(*metrics)
        .first()
    )
    partial_containment, _ = (
        fingerprint_pair(
            spark, f"{passage} {other_passage}", f"{generate_text(3, 50_000)} {passage}"
        )
        .select(*metrics)
        .first()
    )
    assert (
        full_containment == 1.0
        and similarity == pytest.approx(800 / 50_800, abs=0.005)
        and partial_containment == pytest.approx(0.5, abs=0.1)
    )


def test_merged_fingerprints_equal_fingerprint_of_shingle_union(spark):
    words = generate_text(4, 300).split()
    for end, split_index in [(300, 100), (6, 1), (7, 1), (40, 35)]:
        pair_df = fingerprint_pair(
            spark, " ".join(words[: split_index + 4]), " ".join(words[split_index:end])
        )
        merged, expected = pair_df.select(
            SKETCH.merge("a", "b"), SKETCH.fingerprint(lit(" ".join(words[:end])))
        ).first()
        assert merged == expected


@pytest.mark.parametrize(
    "first, second, likeness",
    [(None, " ", 1), ("", "a", 0), ("a", "b", 0), ("a", "A", 1)],
)
def test_similarity_is_defined_for_short_and_blank_texts(
    spark, first, second, likeness
):
    assert (
        fingerprint_pair(spark, first, second)
        .select(SKETCH.resemblance("a", "b"))
        .first()[0]
        == likeness
    )


def test_handles_null_text_and_empty_input(spark):
    assert fingerprint_pair(spark, None, "a").select(
        to_hex("a"), SKETCH.containment("a", "b")
    ).first() == ("", None)
    assert documents(spark, []).select(SKETCH.fingerprint("text")).isEmpty()
