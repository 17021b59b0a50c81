"""License detection rules, loaded from ``license_rules.txt``."""

from __future__ import annotations

from importlib import resources
from typing import NamedTuple

_SHORTHANDS = {
    "license": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<fsf>": "(?:as published by the free software foundation (?:inc )?)?(?:either )?",
    "<later>": "(?: of the licen[cs]e)? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "<gap>": "(?:[^ ]+ ){0,6}?",
}


class Rule(NamedTuple):
    """A regular expression over lowercase words joined by single spaces.

    Every match must contain one of ``keywords`` as a whole word. An unlabelled rule only suppresses other matches.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def phrase_rule(label: str, phrase: str, confidence: float = 0.9) -> Rule:
    """Build a rule for a fixed lowercase phrase, using its longest word as the prefilter keyword."""
    return Rule(label, (max(phrase.split(), key=len),), phrase, confidence)


def parse_rules(rules_text: str) -> tuple[Rule, ...]:
    """Parse rules in the format described in the header of ``license_rules.txt``."""
    rules, confidence = [], 1.0
    for line in map(str.strip, rules_text.splitlines()):
        if line.startswith("confidence "):
            confidence = float(line.split()[1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = (field.strip() for field in line.split(";"))
            for shorthand, expansion in _SHORTHANDS.items():
                pattern = pattern.replace(shorthand, expansion)
            rules.append(
                Rule(
                    None if label == "-" else label,
                    tuple(keywords.split()),
                    pattern,
                    confidence,
                )
            )
    return tuple(rules)


RULES = parse_rules(
    resources.files(__package__)
    .joinpath("license_rules.txt")
    .read_text(encoding="utf-8")
)
