"""License detection with ordered signature rules, using only built-in Spark functions.

A single pass over each text collects its keywords, and a rule is evaluated only if all of its
keywords are present. Rules are embedded in the plan as data, so the generated code does not grow
with the number of rules. No shuffle is required.
"""

import json
import operator
import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import (
    let,
    find_match_spans,
    drop_contained_spans,
    index_range,
    text_or_empty,
)
from shelfwise.llm.license_rules import RULES, LicenseRule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Exact phrases that always produce their label, regardless of which rules match.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
PHRASE_CONFIDENCE = 0.5

_RULE_TYPE = (
    "array<struct<label: string, keywords: array<string>, pattern: string, priority: int, "
    "confidence: double>>"
)
_OUTPUT_COLUMNS = ("n_words", "phrases", "detections", "labels", "score")


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Detect licenses in each document, adding or replacing the following columns:

    - ``n_words``: the word count, splitting on non-alphanumeric ASCII characters;
    - ``phrases``: the ``(start, label)`` of every occurrence of one of the ``phrases``;
    - ``detections``: the ``(start, end, label, confidence)`` of each unsuppressed rule match;
    - ``labels``: the sorted, distinct labels from ``phrases`` and ``detections``;
    - ``score``: the highest confidence across both, or 0 if nothing matched.

    Positions are zero-based word offsets and ``end`` is exclusive. A match contained in another is
    suppressed. For identical spans the earlier rule is kept, and for partial overlaps the match
    with the lower-precedence priority is dropped. Null text is treated as empty.
    """
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    keywords = {word for rule in rules for word in rule.keywords}
    keywords |= {word for phrase in phrases for word in phrase.split()}

    def scan_words(words: Column) -> Column:
        return let(
            F.array_intersect(words, F.split(F.lit(" ".join(sorted(keywords))), " ")),
            lambda found_keywords: F.struct(
                F.size(words).cast("long").alias("n_words"),
                _find_phrase_positions(words, found_keywords, phrases).alias("phrases"),
                _resolve_overlaps(
                    _find_rule_matches(words, found_keywords, rules)
                ).alias("detections"),
            ),
        )

    def add_labels_and_score(result: Column) -> Column:
        labels = F.array_union(
            result["phrases"]["label"], result["detections"]["label"]
        )
        phrase_score = F.when(
            F.size(result["phrases"]) > 0, PHRASE_CONFIDENCE
        ).otherwise(0.0)
        score = F.greatest(
            F.array_max(result["detections"]["confidence"]), phrase_score
        )
        return result.withField("labels", F.sort_array(labels)).withField(
            "score", score
        )

    scan_result = let(
        let(F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0), scan_words),
        add_labels_and_score,
    )
    return docs.drop(*_OUTPUT_COLUMNS).select("*", F.inline(F.array(scan_result)))


def _find_phrase_positions(
    words: Column, found_keywords: Column, phrases: Mapping[str, str]
) -> Column:
    def find_occurrences(phrase_words: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                operator.and_,
                (words[start + i] == word for i, word in enumerate(phrase_words)),
            )

        has_all_words = F.forall(
            F.lit(phrase_words), lambda word: F.array_contains(found_keywords, word)
        )
        n_starts = F.when(
            has_all_words, F.size(words) - len(phrase_words) + 1
        ).otherwise(0)
        return F.transform(
            F.filter(index_range(n_starts), matches_at),
            lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
        )

    empty_array = F.array().cast("array<struct<start: int, label: string>>")
    occurrences = (
        find_occurrences(phrase.split(), label) for phrase, label in phrases.items()
    )
    return F.sort_array(F.concat(empty_array, *occurrences))


def _find_rule_matches(
    words: Column, found_keywords: Column, rules: Sequence[LicenseRule]
) -> Column:
    """Return the matches of all rules that pass the keyword prefilter.

    Matches are sorted by start, descending length, priority and rule order, so each one precedes
    those it contains or takes precedence over.
    """
    all_rules = F.from_json(
        F.lit(json.dumps([rule._asdict() for rule in rules])), _RULE_TYPE
    )
    candidate_rules = F.filter(
        all_rules,
        lambda rule: F.forall(
            rule["keywords"], lambda word: F.array_contains(found_keywords, word)
        ),
    )

    def count_words(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def match_rule(text: Column, rule: Column, rule_index: Column) -> Column:
        whole_word_pattern = F.concat(
            F.lit("(?<![^ ])(?:"), rule["pattern"], F.lit(") ")
        )
        return F.transform(
            find_match_spans(text, whole_word_pattern, count_words),
            lambda span: F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest_first"),
                rule["priority"].alias("priority"),
                rule_index.alias("order"),
                span["end"].alias("end"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
            ),
        )

    def match_rules(candidates: Column) -> Column:
        matches_per_rule = let(
            F.concat(F.array_join(words, " "), F.lit(" ")),
            lambda text: F.transform(
                candidates, lambda rule, rule_index: match_rule(text, rule, rule_index)
            ),
        )
        return F.when(
            F.size(candidates) > 0, F.sort_array(F.flatten(matches_per_rule))
        ).otherwise(F.array())

    return let(candidate_rules, match_rules)


def _resolve_overlaps(matches: Column) -> Column:
    def filter_by_priority(outer_matches: Column) -> Column:
        def should_keep(match: Column, index: Column) -> Column:
            def is_suppressed_by(other: Column) -> Column:
                overlaps = (other["start"] < match["end"]) & (
                    match["start"] < other["end"]
                )
                return (overlaps & (other["priority"] < match["priority"])).eqNullSafe(
                    True
                )

            is_suppressed = is_suppressed_by(
                F.get(outer_matches, index - 1)
            ) | is_suppressed_by(F.get(outer_matches, index + 1))
            return match["label"].isNotNull() & ~is_suppressed

        return F.filter(outer_matches, should_keep)

    output_fields = ("start", "end", "label", "confidence")
    return F.transform(
        let(drop_contained_spans(matches), filter_by_priority),
        lambda match: F.struct(*(match[name].alias(name) for name in output_fields)),
    )
