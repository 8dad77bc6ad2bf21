"""Test quality rules against a brute-force reference and hand-built per-host examples."""

import random
import re
from collections import Counter

from shelfwise.llm import jobs
from shelfwise.llm.inputs import read_input
from shelfwise.llm.quality import (
    STATISTIC_COLUMNS,
    QualityRules,
    assess_quality,
    filter_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    generate_text,
    is_jvm_only_plan,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def compute_expected_statistics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    n_repeated = len(
        {start + offset for start in repeated_starts for offset in range(3)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def extract_statistics(row):
    return tuple(row[name] for name in (*STATISTIC_COLUMNS, "base_failed"))


def generate_paragraphs(rng, n_lines):
    return "\n".join(generate_text(rng, 15) for _ in range(n_lines))


def perturb_text(rng, text):
    words = text.split(" ")
    words.insert(rng.randrange(len(words)), generate_text(rng, 1))
    return " ".join(words)


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "c\n", "é🌙 ", "\n", " ", "\r\n", "#|", "\x0b", "\u00a0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(200)]
    repeated_text = generate_text(rng, 15)
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000),
        f"{repeated_text} {generate_text(rng, 30)} {repeated_text}",
        "x " * 50_000,
    ]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "host", "row_key", "removed"
    )
    assessed_df = assess_quality(docs_df, QualityRules(min_line_docs=1_000))
    assert is_jvm_only_plan(assessed_df) and len(set(assessed_df.columns)) == len(
        assessed_df.columns
    )
    actual = assessed_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert (
            extract_statistics(row) == compute_expected_statistics(row.text)
            and row.kept != row.base_failed
        )
        assert row["row"] == row["a.b"] == row["host"] == "own"


def test_removes_host_boilerplate_and_drops_mostly_boilerplate_documents(spark):
    rng = random.Random(2)
    bodies = [generate_text(rng, 60) for _ in range(40)]
    legal_terms = generate_text(rng, 200)
    footers = [f"© 20{n}5 The  Shop! " if n % 2 else f"{n} the shop" for n in range(40)]
    pages = [f"{body}\n\n---\n{footer}" for body, footer in zip(bodies, footers)]
    stripped = [f"{body}\n\n---" for body in bodies]
    rows = [(n, pages[n], "shop" if n < 5 else None) for n in range(10)]
    expected = [(n, stripped[n], source) for n, _, source in rows]

    below_threshold = [(n, pages[n], "blog") for n in range(10, 14)]
    duplicates = [(n, pages[14], "mirror") for n in range(14, 30)] + [
        (14, pages[14], "mirror")
    ]
    mostly_boilerplate = [
        (n, f"{legal_terms}\n{bodies[n]}", "legal") for n in range(30, 36)
    ]
    docs_df = documents(
        spark,
        rows
        + below_threshold
        + duplicates
        + mostly_boilerplate
        + [(99, "short", "shop")],
    )
    assert collect_sorted_rows(filter_quality(docs_df)) == sorted(
        expected + below_threshold + duplicates
    )


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    rng = random.Random(3)
    rows = [
        (n, generate_text(rng, 3) + "\nrare" * (n < 7) + "\ncommon" * (n < 9), "a")
        for n in range(800)
    ]
    for rules, n_removed in ((QualityRules(), 9), (QualityRules(max_line_docs=6), 16)):
        assessed_df = assess_quality(documents(spark, rows), rules)
        assert assessed_df.groupBy().sum("n_removed_lines").first()[0] == n_removed


def test_removes_long_repeated_line_on_large_host_and_preserves_near_duplicates(spark):
    rng = random.Random(4)
    boilerplate = generate_text(rng, 12)
    quote = generate_text(rng, 12)
    clean_texts = [
        generate_text(rng, 60) + f"\n{quote}" * (n < 4) + "\nYes." * (n < 9)
        for n in range(2_000)
    ]
    for n_copies, n_lines in ((6, 20), (12, 6), (60, 20)):
        original = generate_paragraphs(rng, n_lines)
        clean_texts += [perturb_text(rng, original) for _ in range(n_copies)]
    boilerplate_doc_ids = {*range(5), *range(2_000, 2_006)}
    rows = [
        (n, text + f"\n{boilerplate}" * (n in boilerplate_doc_ids), "a")
        for n, text in enumerate(clean_texts)
    ]
    actual = dict(
        filter_quality(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert [n for n, text in actual.items() if boilerplate in text] == []
    assert [n for n, text in enumerate(clean_texts) if actual.get(n) != text] == []


def test_keeps_one_near_duplicate_when_other_documents_repeat_its_lines(spark):
    rng = random.Random(5)
    original = generate_paragraphs(rng, 20)
    footer = generate_text(rng, 8)
    near_duplicates = [f"{original}\n{generate_text(rng, 2)}" for _ in range(8)]
    other_texts = [generate_text(rng, 300) for _ in range(60)]
    texts = near_duplicates + [
        text + f"\n{original}" * (n < 5) for n, text in enumerate(other_texts)
    ]
    rows = [(n, f"{text}\n{footer}", "a") for n, text in enumerate(texts)]
    actual = dict(
        filter_quality(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert actual == {
        0: near_duplicates[0],
        **dict(enumerate(other_texts, len(near_duplicates))),
    }


def test_retained_near_duplicate_passes_quality_rules_on_its_own(spark):
    rng = random.Random(6)
    original = generate_paragraphs(rng, 3)
    texts = [
        f"{original}\n{generate_text(rng, n_words)}" for n_words in (1, 5, *[100] * 5)
    ]
    actual = filter_quality(documents(spark, enumerate(texts))).collect()
    assert sorted(row.doc_id for row in actual) == list(range(1, 7))


def test_empty_input_returns_no_rows(spark):
    assert filter_quality(documents(spark, [])).count() == 0


def test_quality_report_job_keeps_documents_labelled_good(spark, medium_tables):
    docs_df, labels_df = (
        read_input(spark, medium_tables, table) for table in ("documents", "labels")
    )
    report_df = jobs.quality_report(spark, medium_tables).join(docs_df, "doc_id")
    rows = report_df.join(labels_df, "doc_id", "left").collect()
    assert len(rows) == docs_df.count()
    assert all(
        extract_statistics(row) == compute_expected_statistics(row.text) for row in rows
    )
    assert all(row.kept != row.base_failed for row in rows if row.quality)
