"""License notices, found by ordered signature rules in built-in expressions only.

A text is reduced to its lower-case words, so punctuation, line breaks and comment marks do not
matter. Its keywords select the few rules worth trying, and a sweep over their matches settles
overlaps. The rules are data in the plan, so their number changes neither its size nor the cost of a
text without keywords. Nothing is shuffled.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    flatten,
    from_json,
    lit,
    lower,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from salesmill.llm.corpus import let, split_words, with_struct_fields
from salesmill.llm.license_rules import RULES, Rule

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MATCH_MARKER = "#"


def with_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    pinned: Sequence[Rule] = (),
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, the ``detections`` that remain after suppression, their ``licenses`` and a ``score``.

    A detection has ``start`` and ``end`` (word positions from 0, the end excluded), ``priority`` (its rule's
    place in ``rules``; lower wins), ``label`` and ``confidence``. One that lies inside another is
    suppressed; of two that cover the same words or cross, the earlier rule wins. Matches of the
    ``pinned`` rules are never suppressed and are listed in ``pinned_detections``. ``licenses`` holds the
    sorted labels of both, and ``score`` their highest confidence.

    A null or blank text has no detections and the score 0. Each row is scanned whole and alone, however
    often it is repeated, and results replace columns of the same name.
    """

    def summarize(found: Column) -> Column:
        both = concat(found["detections"], found["pinned_detections"])
        score = coalesce(array_max(both["confidence"]), lit(0.0))
        return found.withField("licenses", distinct_labels(both)).withField(
            "score", score
        )

    def scan(words: Column) -> Column:
        standing = F.filter(
            _resolve_overlaps(_find_matches(words, rules)),
            lambda match: match["label"].isNotNull(),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            standing.alias("detections"),
            _find_matches(words, pinned).alias("pinned_detections"),
        )

    return with_struct_fields(
        docs, let(let(split_words(lower(text), _WORD), scan), summarize)
    )


def distinct_labels(detections: Column) -> Column:
    return sort_array(array_distinct(detections["label"]))


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Every match of each rule that has a keyword among the words."""
    gates = defaultdict(list)
    for priority, rule in enumerate(rules):
        for keyword in rule.keywords:
            gates[keyword].append(priority)
    table = _nested_literal(
        [
            {**rule._asdict(), "pattern": f" (?:{rule.pattern})(?= )", "priority": n}
            for n, rule in enumerate(rules)
        ],
        "array<struct<priority: int, label: string, confidence: double, pattern: string>>",
    )
    rules_behind = _nested_literal(gates, "map<string, array<int>>")
    keywords = array_intersect(words, map_keys(rules_behind))
    opened = array_distinct(
        flatten(transform(keywords, lambda keyword: rules_behind[keyword]))
    )

    def try_rules(priorities: Column) -> Column:
        joined = when(
            size(priorities) > 0, concat(lit(" "), array_join(words, " "), lit(" "))
        )
        return let(
            joined,
            lambda line: flatten(
                transform(priorities, lambda n: _find_rule_matches(line, table[n]))
            ),
        )

    return let(opened, try_rules)


def _find_rule_matches(line: Column, rule: Column) -> Column:
    """Marking the first word of each match gives all their positions in one pass over the line."""

    def detection(start: Column, matched: Column) -> Column:
        end = start + size(split(matched, " ")) - 1
        details = [
            rule[name].alias(name) for name in ("priority", "label", "confidence")
        ]
        return struct(start.alias("start"), end.alias("end"), *details)

    marked = split(
        regexp_replace(line, rule["pattern"], lit(f"{_MATCH_MARKER}$0")), " "
    )
    starts = array_compact(
        transform(
            marked, lambda before, place: when(before.endswith(_MATCH_MARKER), place)
        )
    )
    return let(
        regexp_extract_all(line, rule["pattern"], 0),
        lambda found: zip_with(
            when(size(found) > 0, starts).otherwise(array()), found, detection
        ),
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Sweep from left to right, longest first, holding each match against the last one that stands."""

    def with_sort_key(match: Column) -> Column:
        return struct(
            match["start"].alias("start"),
            (-match["end"]).alias("reach"),
            match.alias("match"),
        )

    def admit(standing: Column, match: Column) -> Column:
        last = try_element_at(standing, lit(-1))
        return (
            when(
                last.isNull() | (last["end"] <= match["start"]),
                concat(standing, array(match)),
            )
            .when(
                (match["end"] <= last["end"]) | (last["priority"] < match["priority"]),
                standing,
            )
            .otherwise(concat(F.slice(standing, 1, size(standing) - 1), array(match)))
        )

    in_order = sort_array(transform(matches, with_sort_key))["match"]
    return let(
        in_order, lambda ordered: aggregate(ordered, F.slice(ordered, 1, 0), admit)
    )


def _nested_literal(value: object, schema: str) -> Column:
    """A nested value that the optimizer folds into one literal."""
    return from_json(lit(json.dumps(value)), schema)
