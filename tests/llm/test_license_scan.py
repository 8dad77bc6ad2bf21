"""License scan tests against hand-labelled notices and a brute-force scan with no prefilter."""

import random
import re

import pytest

from shelfwise.llm import jobs
from shelfwise.llm.inputs import read_input
from shelfwise.llm.license_rules import RULES, LicenseRule
from shelfwise.llm.license_scan import PHRASES, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    is_jvm_only_plan,
    add_conflicting_columns,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0 (the License)": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2"
    ],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "CC BY-NC-ND": ["cc-by-nc-nd"],
    "Dual: GPLv2 or Mozilla Public License, v. 2.0": ["gpl-2", "mpl-2"],
    "Tous droits réservés. ALL RIGHTS\nRESERVED": ["all-rights-reserved"] * 2,
    "This is not licensed under the GPL": [],
    "It is not in the public domain": [],
    "Er kam mit dem Apache-Hubschrauber; submit license papers by cc": [],
}


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_phrase_positions(words):
    return sorted(
        (position, label)
        for phrase, label in PHRASES.items()
        for position in range(len(words))
        if words[position : position + len(phrase.split())] == phrase.split()
    )


def resolve_rule_matches(words):
    line = " ".join(words) + " "
    matches = [
        (
            line.count(" ", 0, match.start()),
            line.count(" ", 0, match.end()),
            order,
            rule,
        )
        for order, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern}) ", line)
    ]
    outermost = sorted(
        (start, end, order, rule)
        for start, end, order, rule in matches
        if not any(
            s <= start and end <= e and ((s, e) != (start, end) or o < order)
            for s, e, o, _ in matches
        )
    )
    return [
        (start, end, rule.label, rule.confidence)
        for start, end, _, rule in outermost
        if rule.label
        and not any(
            s < end and start < e and r.priority < rule.priority
            for s, e, _, r in outermost
        )
    ]


def generate_matching_text(pattern, rng):
    """Generate a random text that matches a rule's pattern."""

    def expand_group(match):
        min_repeats, max_repeats = {"": (1, 1), "?": (0, 1), "+": (1, 2)}.get(
            match[2]
        ) or match.group(3, 4)
        return "".join(
            rng.choices(
                match[1].split("|"), k=rng.randint(int(min_repeats), int(max_repeats))
            )
        )

    text = (
        pattern.replace("[^ ]+", "any")
        .replace("[a-z]*", "s")
        .replace("[1-4]", "[1234]")
    )
    text = re.sub(r"([\w ])\?", lambda match: match[1] * rng.randint(0, 1), text)
    text = re.sub(r"\[(.*?)]", lambda match: rng.choice(match[1]), text)
    while "(" in text:
        text = re.sub(r"\(\?:([^()]*)\)(\{(\d+),(\d+)}|[?+]?)", expand_group, text)
    return text


def test_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(2)
    for rule in RULES:
        for text in {generate_matching_text(rule.pattern, rng) for _ in range(60)}:
            assert re.fullmatch(rule.pattern, text)
            assert set(rule.keywords) <= set(text.split()), (rule, text)


def test_each_rule_detects_its_label(spark):
    rng = random.Random(3)
    cases = {
        generate_matching_text(rule.pattern, rng): rule.label for rule in RULES * 5
    }
    scanned = scan_licenses(documents(spark, enumerate(cases))).collect()
    actual = {
        row.text: {detection.label for detection in row.detections} for row in scanned
    }
    assert actual == {text: {label} - {None} for text, label in cases.items()}


def test_rule_patterns_are_unique_and_contain_their_keywords():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    for rule in RULES:
        assert not re.fullmatch(rule.pattern, "")
        expanded_pattern = rule.pattern.replace("licen[sc]e", "license licence")
        assert all(keyword in expanded_pattern for keyword in rule.keywords), rule


def test_detects_expected_labels_in_notices(spark):
    scanned = scan_licenses(documents(spark, enumerate(NOTICES))).collect()
    assert {
        row.text: [detection.label for detection in row.detections] for row in scanned
    } == NOTICES


def test_scan_matches_brute_force(spark):
    rng = random.Random(1)
    parts = [*NOTICES, *PHRASES, *" ".join(NOTICES).split(), "é", "İ"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150)]
    docs = add_conflicting_columns(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, *texts])), "labels", "Score"
    )
    scanned = scan_licenses(docs)
    assert is_jvm_only_plan(scanned) and len(set(map(str.lower, scanned.columns))) == 12
    for row in scanned.collect():
        words = tokenize(row.text)
        phrase_matches, detections = find_phrase_positions(words), resolve_rule_matches(
            words
        )
        assert (row.n_words, row.phrases, row.detections) == (
            len(words),
            phrase_matches,
            detections,
        )
        assert row.labels == sorted(
            {match[1] for match in phrase_matches} | {d[2] for d in detections}
        )
        assert row.score == max(
            [0.5 * bool(phrase_matches), *(d[3] for d in detections)]
        )


def test_priority_resolves_identical_and_overlapping_matches(spark):
    rules = [
        LicenseRule("weak", ("b",), "a b", 1, 0.1),
        LicenseRule("strong", ("b",), "a b", 0, 0.2),
        LicenseRule("tail", ("c",), "b c", 1, 0.3),
        LicenseRule("gated", ("absent",), "a b c", 0, 0.4),
    ]
    (row,) = scan_licenses(documents(spark, [(1, "a b c, b c")]), rules, {}).collect()
    assert row.detections == [(0, 2, "strong", 0.2), (3, 5, "tail", 0.3)]


def test_handles_many_repeated_notices_and_empty_input(spark):
    (row,) = scan_licenses(documents(spark, [(1, "CC BY-NC " * 30_000)])).collect()
    assert len(row.phrases) == len(row.detections) == 30_000 and row.labels == [
        "cc-by-nc"
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_job_reports_phrase_matches(spark, medium_tables):
    docs = read_input(spark, medium_tables, "documents")
    rows = jobs.license_report(spark, medium_tables).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and any("gpl-3" in row.labels for row in rows)
    for row in rows:
        phrase_matches = find_phrase_positions(tokenize(row.text))
        position_range = (
            (phrase_matches[0][0], phrase_matches[-1][0])
            if phrase_matches
            else (None, None)
        )
        assert (row.n_base, row.first_word, row.last_word) == (
            len(phrase_matches),
            *position_range,
        )
        assert row.base_labels == ",".join(
            sorted({label for _, label in phrase_matches})
        )
        assert (
            row.score == pytest.approx(0.75, abs=0.25) if row.labels else row.score == 0
        )
