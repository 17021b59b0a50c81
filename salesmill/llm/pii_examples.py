"""Generate synthetic PII training data by injecting random templated values into text from an unlabelled corpus."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from salesmill.llm.arrays import map_texts, struct_array
from salesmill.llm.corpus import bounded_sample
from salesmill.llm.pii import SPANS_SCHEMA, TRAINING_WINDOW, Span, spans_to_arrow

# In a template, <...> marks the labelled span and {...} is a randomly filled placeholder: w is a passage word,
# b a decimal byte, W a capitalised word, and k a secret name with its separator. The rest take a length or range:
# d (digits), x (hex digits), U (uppercase letters and digits), A (alphanumeric), L (letters), l (lowercase letters).
PII_TEMPLATES = {
    "email": (
        "<{w}.{d2}@{w}{d1}.{w}.com>",
        "<{w}@{w}.org>",
        "<{w}[at]{w}.com>",
        "<{w}(at){w}.de>",
    ),
    "ip": ("<{b}.{b}.{b}.{b}>", "<10.{b}.{b}.{b}>", "<2001:{x3}:{x4}:{x4}::{x4}>"),
    "card": ("<{d16}>", "<{d15}>", "<{d4} {d4} {d4} {d4}>", "<{d4}-{d4}-{d4}-{d4}>"),
    "phone": (
        "<+1 ({d3}) {d3}-{d4}>",
        "<({d3}) {d3}-{d4}>",
        "<{d3}-{d3}-{d4}>",
        "<+{d2} {d3} {d7}>",
        "<+{d11}>",
    ),
    "national_id": ("<{d3}-{d2}-{d4}>",),
    "secret": (
        "<AKIA{U16}>",
        "key <AKIA{U16}>",
        "password=<{x18}>",
        "password: <{A12}>",
        'api_key = "<{x40}>"',
        "token=<{A32}>",
        "<ghp_{A36}>",
        "{k}<{L8-24}>",
        "{k}<{L4-12}>",
        "{k}<{A4-8}>",
        "{k}<{l4-14}>",
        "{k}<{w}{d0-3}>",
        "{k}<{d4-8}>",
        "{k}<{x16-40}>",
        '{k}"<{x16-40}>"',
        '{k}"<{L4-16}>"',
    ),
}
NON_PII_TEMPLATES = re.split(
    r";\s+",
    """{d1}; {d2}; {d3}; 19{d2}; {d5}; {d1}.{d1}.; version {d1}.{d1}; v{d1}.{d2}.{d1}; ({d4}); {d2}%;
    20{d2}-0{d1}-1{d1}; {d2}/{d2}/20{d2}; 1{d1}:{d2}; ${d3}.{d2}; {d1},{d3},{d3}; 19{d2}-20{d2};
    {w}-{w} {d1}.0; {w}{d1}; {w}.{w}; {w},{w}; {w} = {w}; "{w}"; www.{w}.com; {w}{w}{w};
    {w}!! {w}!!; {w}### {w}$$$; {w}%%% {w}&&&; | {w} |; {W}; {W}{W}; {w}{W}; {w}: {w}; {W}: {W};
    password {w}; token {w}; secret {w}; key {w};
    {l2-10}; {l2-10} {l2-10}; {l2-10}: {w}; {l8-20}; {W}{l2-10}.; {w}{w}{w}!!""",
)
SECRET_NAMES = ("password", "Password", "passwd", "pwd", "token", "secret", "api_key")
_NAMED_SECRET = re.compile(rf"(?:{'|'.join(SECRET_NAMES)})\s*[:=]\s*\S*", re.IGNORECASE)
_PLACEHOLDER = re.compile(r"{(\w)(\d*)-?(\d*)}")
_ALPHABETS = {
    "d": string.digits,
    "x": string.digits + "abcdef",
    "U": string.ascii_uppercase + "234567",
    "A": string.ascii_letters + string.digits,
    "L": string.ascii_letters,
    "l": string.ascii_lowercase,
}


def generate_synthetic_examples(
    docs: DataFrame, passages: int = 2_000, num_examples: int = 16_000
) -> DataFrame:
    """Generate about ``num_examples`` short rows of ``text`` and ``spans`` from at most ``passages`` documents.

    Named secrets and words containing digits or ``@`` are removed from each passage first, so that real PII
    is not labelled as non-PII. The output is deterministic, and empty input produces no examples.
    """
    row_count = docs.count()
    max_start = greatest(length("text") - 4 * TRAINING_WINDOW, lit(1))
    passage = substring(
        "text", 1 + pmod(F.hash("doc_id"), max_start), 4 * TRAINING_WINDOW
    ).alias("passage")
    sampled_passages = bounded_sample(
        docs.select("doc_id", passage), struct("doc_id", "passage"), passages, row_count
    )
    variants = sequence(
        lit(1), lit(max(num_examples // max(min(passages, row_count), 1), 1))
    )
    passage_variants = sampled_passages.withColumn("variant", explode(variants))
    example = map_texts(
        _generate_example_batch,
        f"text string, spans {SPANS_SCHEMA}",
        "passage",
        xxhash64("doc_id", "variant"),
    )
    return passage_variants.select(example.alias("example")).select("example.*")


def _generate_example_batch(passages: pa.Array, seeds: pa.Array) -> pa.Array:
    texts, spans = zip(
        *map(plant, passages.to_pylist(), map(random.Random, seeds.to_pylist()))
    )
    return struct_array(text=pa.array(texts), spans=spans_to_arrow(spans))


def plant(passage: str, draw: random.Random) -> tuple[str, list[Span]]:
    """Inject synthetic PII and non-PII values between passage words, returning one training window and its spans."""
    words = [
        word
        for word in _NAMED_SECRET.sub("", passage).split()
        if not re.search("[0-9@]", word)
    ] or ["text"]
    vocabulary = re.findall("[a-z]{2,10}", passage.lower()) or ["name"]
    use_uppercase = draw.random() < 0.1

    def fill_placeholder(match: re.Match) -> str:
        if match[1] in _ALPHABETS:
            return "".join(
                draw.choices(
                    _ALPHABETS[match[1]],
                    k=draw.randint(int(match[2]), int(match[3] or match[2])),
                )
            )
        if match[1] == "k":
            return draw.choice(SECRET_NAMES) + draw.choice((": ", "=", " = "))
        if match[1] == "W":
            return draw.choice(vocabulary).capitalize()
        return str(draw.randrange(256)) if match[1] == "b" else draw.choice(vocabulary)

    templates = [
        (kind, template)
        for kind, kind_templates in PII_TEMPLATES.items()
        for template in kind_templates
    ]
    text = " " * draw.choice((0, 0, 0, 1, 30))
    spans = []
    word_idx = draw.randrange(len(words))
    target_length = draw.choice(
        (TRAINING_WINDOW, TRAINING_WINDOW, TRAINING_WINDOW, TRAINING_WINDOW // 2)
    )
    while len(text) < target_length:
        if (random_value := draw.random()) < 0.14:
            kind, template = draw.choice(templates)
            prefix, value, suffix = re.split(
                "[<>]", _PLACEHOLDER.sub(fill_placeholder, template)
            )
            if len(text + prefix + value) > TRAINING_WINDOW:
                continue
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix + draw.choice(("", "", "", ".", ","))
        else:
            word_idx += 1
            word = (
                _PLACEHOLDER.sub(fill_placeholder, draw.choice(NON_PII_TEMPLATES))
                if random_value < 0.24
                else words[word_idx % len(words)]
            )
            text += word.upper() if use_uppercase else word
        text += "\n" if draw.random() < 0.05 else " "
    return text[:TRAINING_WINDOW], spans
