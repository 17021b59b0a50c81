"""PII detection and redaction, using validated regexes for standard formats and a trained tagger for the rest."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from salesmill.llm.arrays import map_texts, sanitize_text
from salesmill.llm.corpus import bounded_sample, replace_text
from salesmill.llm.tagger import Tagger, encode_chars, tag_texts, train_tagger
from salesmill.scratch import checkpoint

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "secret")
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, learned: boolean>>"
TRAINING_WINDOW = 80
# In nats. PII is far more frequent in the training examples than in real text, which inflates the tagger's odds.
MIN_SCORE_MARGIN = 5.0

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AFTER_BREAK = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``. ``learned`` is true if the tagger found it rather than a regex."""

    kind: str
    start: int
    end: int
    learned: bool = False


def with_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Add ``pii_spans``, sorted in ``PII_KINDS`` order and then by start offset, without a shuffle.

    The tagger scans the full text without truncation. It adds spans that the regexes miss, regardless of
    length or content, if they score at least ``MIN_SCORE_MARGIN`` above non-PII. Null or empty texts have
    no spans, and duplicate rows get identical spans. An existing ``pii_spans`` column is overwritten.
    """
    spans = map_texts(
        lambda texts: spans_to_arrow(find_spans(tagger, texts.to_pylist())),
        SPANS_SCHEMA,
        text,
    )
    return docs.withColumn("pii_spans", spans)


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace the spans ``with_personal_data`` detects with placeholders such as ``[EMAIL]``.

    All rows are preserved, and null texts stay null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        text_list = texts.to_pylist()
        return pa.array(
            map(_mask_spans, text_list, find_spans(tagger, text_list)), pa.string()
        )

    return replace_text(
        docs, when(isnotnull("text"), map_texts(redact_batch, "string", "text"))
    )


def fit_pii_tagger(
    labelled_docs: DataFrame, max_windows: int = 20_000, **train_kwargs: int
) -> Tagger:
    """Train a tagger on up to ``max_windows`` windows of ``text``, labelled by ``spans`` (kind, start, end structs).

    Null texts, null spans and kinds outside ``PII_KINDS`` contribute no PII labels. A tagger trained on no
    text detects nothing. ``train_kwargs`` is forwarded to ``train_tagger``.
    """
    chunks = regexp_extract_all(
        sanitize_text("text"), lit(f"(?s).{{1,{TRAINING_WINDOW}}}"), 0
    )
    window_start = col("pos") * TRAINING_WINDOW
    overlapping_spans = F.filter(
        "spans",
        lambda span: (span["end"] > window_start)
        & (span["start"] < window_start + TRAINING_WINDOW),
    )
    windows = checkpoint(
        labelled_docs.select("spans", posexplode(chunks)).select(
            window_start.alias("origin"), "col", overlapping_spans.alias("spans")
        )
    )
    rows = bounded_sample(
        windows, struct(*windows.columns), max_windows, windows.count()
    ).collect()

    char_ids = encode_chars(
        "".join(row["col"].ljust(TRAINING_WINDOW) for row in rows)
    ).reshape(-1, TRAINING_WINDOW)
    tags = np.zeros(char_ids.shape, np.int64)
    for window_tags, (start, _, spans) in zip(tags, rows):
        for span in spans or ():
            if span["kind"] in PII_KINDS:
                window_tags[max(span["start"] - start, 0) : span["end"] - start] = (
                    1 + PII_KINDS.index(span["kind"])
                )
    return train_tagger(char_ids, tags, 1 + len(PII_KINDS), **train_kwargs)


def find_spans(tagger: Tagger, texts: Sequence[str]) -> list[list[Span]]:
    """Return each text's regex spans plus any high-confidence tagger spans that do not duplicate them."""
    spans_per_text = []
    for text, predictions in zip(texts, tag_texts(tagger, texts)):
        spans, covered_mask = find_pattern_spans(text), np.zeros(len(text), bool)
        for span in spans:
            covered_mask[span.start : span.end] = True
        spans += [
            Span(PII_KINDS[tag - 1], start, end, learned=True)
            for tag, start, end, margin in predictions
            if margin >= MIN_SCORE_MARGIN
            and not _is_duplicate_span(text[start:end], covered_mask[start:end])
        ]
        spans_per_text.append(
            sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))
        )
    return spans_per_text


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping regex matches that pass validation. Runs in linear time."""
    spans = [Span("email", *match.span()) for match in _find_emails(text)]
    detectors: tuple[tuple[str, re.Pattern, Callable[[str], bool]], ...] = (
        ("ip", _IP, _has_valid_octets),
        (
            "card",
            _CARD,
            lambda match: 13 <= len(digits := _extract_digits(match)) <= 19
            and _passes_luhn(digits),
        ),
        ("phone", _PHONE, lambda match: 9 <= len(_extract_digits(match)) <= 15),
    )
    for kind, pattern, is_valid in detectors if re.search("[0-9]", text) else ():
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def spans_to_arrow(spans: Sequence[Sequence[Span]]) -> pa.Array:
    fields = zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_()))
    return pa.array(spans, pa.list_(pa.struct(fields)))


def _is_duplicate_span(span_text: str, covered_mask: np.ndarray) -> bool:
    """Return whether regex matches already cover a tagger span, ignoring non-alphanumeric characters."""
    return bool(covered_mask.any()) and not any(
        span_text[i].isalnum() for i in np.flatnonzero(~covered_mask)
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches, starting only at the previous match's end or a token boundary to avoid rescanning."""
    end, last_at_index = 0, text.rfind("@")
    while end < last_at_index and (
        match := _EMAIL.match(text, end) or _EMAIL_AFTER_BREAK.search(text, end)
    ):
        yield match
        end = match.end()


def _has_valid_octets(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with ``[KIND]`` placeholders. Overlapping spans are merged under the first span's placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
