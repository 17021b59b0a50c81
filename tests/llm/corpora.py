"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "One  TWO\nthree",
        "one two three",
        "É é İ K ß",
    ),
    *(
        "a\xa0b\x1fc d \x00 😀😀 ▁x",
        "same line\nsame line\n\n \nsame line\r\n",
        "x " * 3_000,
        "y" * 70_000,
    ),
    generate_text(0, 40_000),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    return create_df(spark, SCHEMA, build_document_rows(texts, first_id))


def build_document_rows(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [
        (n, text, "en", f"s{n % 3}", text and len(text) or None)
        for n, text in enumerate(texts, first_id)
    ]


def build_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and nulls in every column."""
    duplicate_row = (50, generate_text(1, 30), "en", "s0", 1)
    rows_with_nulls = [
        (50, generate_text(2, 30), None, None, None),
        (None, generate_text(3, 30), "en", None, 2),
        (None,) * 5,
    ]
    return [
        *build_document_rows(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        *rows_with_nulls,
    ]


def build_edge_case_documents(
    spark: SparkSession, conflicting_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the edge-case rows as a DataFrame, adding ``conflicting_columns`` and a column with a dotted name."""
    return create_df(spark, SCHEMA, build_edge_case_rows()).withColumns(
        {name: lit("mine") for name in ("a.b", *conflicting_columns)}
    )


def tokenize(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
