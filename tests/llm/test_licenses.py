import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesmill.llm.license_rules import RULES, parse_rules, phrase_rule
from salesmill.llm.licenses import with_licenses
from tests.llm.corpora import (
    documents,
    build_edge_case_documents,
    build_edge_case_rows,
    generate_text,
)
from tests.support import get_final_plan

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "GNU Lesser General Public Licence,\n * version 3": ["lgpl-3"],
    "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, "
    "or (at your option) any later version.": ["gpl-3-or-later"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Dual licensed: GPLv2, or the Apache License, Version 2.0. All Rights Reserved.": [
        "all-rights-reserved",
        "apache-2",
        "gpl-2",
    ],
    "This file is not licensed under the MIT License.": [],
    "Er kam mit dem Zug. Alle Rechte vorbehalten.": ["all-rights-reserved"],
    "submit licenses to the general public": [],
}


def test_assigns_most_specific_license_labels(spark):
    result_df = with_licenses(documents(spark, NOTICES))
    assert {row.text: row.licenses for row in result_df.collect()} == NOTICES
    assert not re.search("Python|Arrow|Exchange", get_final_plan(result_df))


@pytest.mark.parametrize("first", range(0, len(RULES), 30))
@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 30]:
        match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert set(match.split(" ")) & set(rule.keywords), rule


def test_suppresses_nested_matches_and_resolves_overlaps_by_priority(spark):
    rules = parse_rules(
        "inner; b; b\nconfidence 0.5\nlate; d; c d\nouter; b; a b c\ntwin; b; a b c"
    )
    docs = documents(spark, ["a b c", "a b c d", "b, b; a b c"])
    rows = with_licenses(docs, rules, pinned=[phrase_rule("pin", "c d", 0.7)]).collect()
    assert [
        [
            (detection.label, detection.start, detection.end)
            for detection in row.detections
        ]
        for row in rows
    ] == [
        [("outer", 0, 3)],
        [("late", 2, 4)],
        [("inner", 0, 1), ("inner", 1, 2), ("outer", 2, 5)],
    ]
    assert [(row.licenses, row.score) for row in rows[:2]] == [
        (["outer"], 0.5),
        (["late", "pin"], 0.7),
    ]


def test_detects_all_notices_in_long_text(spark):
    row = with_licenses(
        documents(spark, [generate_text(1, 50_000) + " MIT License." * 2_000])
    ).first()
    assert [detection.start for detection in row.detections] == list(
        range(50_000, 54_000, 2)
    )


def test_detects_no_licenses_in_edge_case_rows(spark):
    rows = with_licenses(
        build_edge_case_documents(spark, ["score", "detections"])
    ).collect()
    assert [(row.licenses, row.score, row["a.b"]) for row in rows] == [
        ([], 0.0, "mine")
    ] * len(build_edge_case_rows())
    assert with_licenses(documents(spark, [])).collect() == []
