"""Column expressions for document text, composed of built-in Spark functions.

All of them run in roughly linear time in the text length, regardless of the number of
matches.
"""

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the named text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array, sent to the JVM as one string instead of element by element."""
    joined = ",".join(map(str, values))
    return (F.split(F.lit(joined), ",") if joined else F.array()).cast(
        f"array<{element_type}>"
    )


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array under an associative ``combine``.

    The stride doubles on each pass (Hillis-Steele). Appending to an accumulator array instead
    would copy it for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        n_levels = F.ceil(F.log2(F.greatest(F.size(items), F.lit(1)))).cast("int")
        return F.aggregate(index_range(n_levels), items, scan_step)

    return let(values, scan)


def find_match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value)`` structs.

    Offsets are zero-based and measured by ``length_fn`` (code points by default), and ``end`` is
    exclusive. The pattern must not match the empty string.
    """

    def build_span(value: Column, end: Column) -> Column:
        start = end - length_fn(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, value: length_fn(gap) + length_fn(value)
        )
        spans = F.zip_with(matches, prefix_scan(end_deltas, operator.add), build_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def drop_contained_spans(spans: Column) -> Column:
    """Drop spans contained in an earlier span. The input must be sorted by ``start``."""

    def filter_spans(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda running_max_end: F.filter(
                sorted_spans,
                lambda span, i: (i == 0)
                | (span["end"] > F.get(running_max_end, i - 1)),
            ),
        )

    return let(spans, filter_spans)
