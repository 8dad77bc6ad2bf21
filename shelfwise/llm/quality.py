"""Quality filters for repetition within a document and boilerplate lines across a host's documents.

Uses only built-in Spark functions. Lines are shuffled as hashes and counted with partial
aggregation, so neither a large host nor a line found on all of its pages causes task skew.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import (
    WORD_PATTERN,
    let,
    index_range,
    text_or_empty,
    total,
    words,
)
from shelfwise.llm.copy_groups import group_near_duplicates
from shelfwise.operators.joins import counted_join, skew_join
from shelfwise.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document-level checks, boilerplate detection and maximum text removal.

    A line is boilerplate on a host if it appears in more than ``min_line_docs`` of the host's
    distinct texts, regardless of host size. A line with fewer than ``long_line_chars`` letters and
    numbers can recur by chance, so it must also appear in more than ``max_line_share`` of those
    texts or in more than ``max_line_docs`` of them.

    Exact duplicates, and near duplicates with a similarity of at least ``copy_similarity``, count
    once, so that duplication alone does not make a document boilerplate. If other texts also repeat
    their lines, the first near duplicate that passes the document-level checks is not dropped for
    exceeding ``max_removed_share``: only its most frequent lines are removed.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_line_docs: int = 4
    max_line_share: float = 0.01
    max_line_docs: int = 100_000
    max_removed_share: float = 0.7
    long_line_chars: int = 20
    copy_similarity: float = 0.8


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Evaluate the quality rules for each row and strip boilerplate lines from its ``text``.

    Adds or replaces these columns:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters matching :data:`SYMBOL_PATTERN`;
    - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by trigrams that occur more than once;
    - ``base_failed``: whether the document has too few words or too many repeated words;
    - ``n_removed_lines`` and ``removed_share``: the boilerplate line count and character fraction;
    - ``kept``: whether the document passed the base checks and is within ``max_removed_share``.

    Statistics describe the original text. Line comparison ignores case, punctuation and whitespace
    and treats all numbers as equal; lines without a letter or digit are never removed. A null text
    stays null and has no words. Null hosts are grouped as one separate host. Duplicate rows get the
    same result.
    """
    evaluated_df = _evaluate_rules(docs, rules, host)
    added_cols = [name for name in evaluated_df.columns if name != "row"]
    input_cols = [
        F.col("row")[name].alias(name) for name in docs.drop(*added_cols).columns
    ]
    return evaluated_df.select(*input_cols, *added_cols)


def filter_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, without boilerplate or added columns."""
    return _evaluate_rules(docs, rules, host).filter("kept").select("row.*")


def _evaluate_rules(docs: DataFrame, rules: QualityRules, host_col: str) -> DataFrame:
    """Return each input ``row`` with its cleaned text, statistics and pass/fail flags."""
    text = text_or_empty()
    # A struct join key is null-safe: it still matches when one of its fields is null.
    row_key = F.struct("doc_id", F.xxhash64(host_col, text).alias("content")).alias(
        "row_key"
    )
    # The generator blocks predicate pushdown, which would duplicate this expression in each filter.
    statistics = F.inline(
        F.array(let(words(text), lambda doc_words: _text_statistics(text, doc_words)))
    )
    stats_df = docs.select(F.struct("*").alias("row"), row_key, statistics)

    texts_df = docs.select(
        row_key, F.xxhash64(host_col).alias("host"), text.alias("text")
    )
    joined_df = skew_join(
        stats_df, _find_boilerplate(texts_df, rules), "row_key", "left"
    )
    base_failed = _fails_document_rules(
        F.col("n_words"), F.col("n_repeat_words"), rules
    )
    removed_lines = F.coalesce("removed", F.array())
    removed_share = total(removed_lines["n_chars"]) / (F.col("text_chars") + 1)
    cleaned_text = _remove_lines(F.col("row.text"), removed_lines["line_no"])
    return joined_df.select(
        F.col("row").withField("text", cleaned_text).alias("row"),
        *STATISTIC_COLUMNS,
        base_failed.alias("base_failed"),
        F.size(removed_lines).cast("long").alias("n_removed_lines"),
        removed_share.alias("removed_share"),
        (~base_failed & (removed_share <= rules.max_removed_share)).alias("kept"),
    )


def _fails_document_rules(
    n_words: Column, n_repeat_words: Column, rules: QualityRules
) -> Column:
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _find_boilerplate(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``removed`` line numbers and lengths for each ``row_key`` with boilerplate."""
    # The generator prevents the text length from being recomputed for every line.
    lines_df = docs.select(
        "*", F.explode(F.array(F.length("text") + 1)).alias("all_chars")
    )
    lines_df = lines_df.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    normalised = F.lower(F.regexp_replace("line", r"[^\p{L}\p{M}\p{N}]+", ""))
    lines_df = lines_df.withColumn(
        "normalised", F.regexp_replace(normalised, "[0-9]+", "0")
    )
    lines_df = materialize(
        lines_df.select(
            "row_key",
            "host",
            "line_no",
            "all_chars",
            (F.length("line") + 1).alias("n_chars"),
            F.xxhash64("normalised").alias("line_hash"),
            (F.length("normalised") >= rules.long_line_chars).alias("is_long"),
        )
    ).filter(F.col("line_hash") != F.xxhash64(F.lit("")))

    def fails_rules(doc_words: Column) -> Column:
        return _fails_document_rules(
            F.size(doc_words), _count_repeated_ngram_words(doc_words), rules
        )

    texts_df = docs.select("row_key.*", "host", "text")
    groups_df = group_near_duplicates(
        texts_df, rules.copy_similarity, let(words(F.col("text")), fails_rules)
    )
    lines_df = lines_df.withColumn("content", F.col("row_key.content"))
    lines_df = counted_join(lines_df, groups_df, groups_df.count(), "content", "left")

    n_groups = F.count_distinct(F.coalesce("group", "content"))
    n_docs = F.col("n_docs")
    host_counts_df = lines_df.groupBy("host").agg(n_groups.alias("host_docs"))
    repeated_df = lines_df.groupBy("host", "line_hash", "is_long").agg(
        n_groups.alias("n_docs")
    )
    repeated_df = skew_join(
        repeated_df.filter(n_docs > rules.min_line_docs), host_counts_df, "host"
    )
    short_line_limit = F.least(
        rules.max_line_share * F.col("host_docs"), F.lit(rules.max_line_docs)
    )
    repeated_df = repeated_df.filter(F.col("is_long") | (n_docs > short_line_limit))
    removed_df = skew_join(lines_df, repeated_df.drop("is_long"), ["host", "line_hash"])
    removed_df = removed_df.groupBy("row_key", "all_chars", "leads").agg(
        F.collect_set(F.struct("line_no", "n_chars", "n_docs")).alias("removed")
    )
    boilerplate = F.col("removed")
    exceeds_max_share = (
        total(boilerplate["n_chars"]) / F.col("all_chars") > rules.max_removed_share
    )
    capped_lines = F.when(
        F.col("leads") & exceeds_max_share,
        _most_frequent_lines(boilerplate, rules.max_removed_share),
    )
    return removed_df.select(
        "row_key", capped_lines.otherwise(boilerplate).alias("removed")
    )


def _most_frequent_lines(lines: Column, max_share: float) -> Column:
    """Return lines whose ``n_docs`` exceeds the character-weighted mean divided by ``max_share``.

    By Markov's inequality, these lines make up less than ``max_share`` of the characters.
    """
    weighted_sum = total(
        F.transform(lines, lambda line: line["n_docs"] * line["n_chars"])
    )
    return let(
        weighted_sum / total(lines["n_chars"]),
        lambda mean: F.filter(lines, lambda line: line["n_docs"] * max_share > mean),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), line_numbers)
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(
        F.size(line_numbers) > 0, let(F.split(text, "\n"), join_remaining)
    ).otherwise(text)


def _text_statistics(text: Column, doc_words: Column) -> Column:
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = {
        "n_words": F.size(doc_words),
        "word_chars": F.length(F.array_join(doc_words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines_with_words,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_ngram_words(doc_words),
        "text_chars": F.length(text),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_ngram_words(doc_words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are sorted as longs, with the hash in the high bits and the position in the low bits.
    Only those with equal hashes are compared as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [
            doc_words[start],
            *(doc_words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("at")
        )

    def count_covered_words(starts: Column) -> Column:
        ngram_size = F.lit(WINDOW_WORDS)
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(ngram_size, F.get(starts, i + 1) - start),
            )
        )

    packed_ngrams = F.transform(
        index_range(F.size(doc_words) - (WINDOW_WORDS - 1)),
        lambda start: F.shiftleft(F.xxhash64(*ngram_at(start)), 32).bitwiseOR(start),
    )
    candidates = _filter_duplicate_keys(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    return let(F.sort_array(duplicates["at"]), count_covered_words)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key is not unique. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
