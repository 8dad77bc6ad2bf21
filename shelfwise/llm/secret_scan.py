"""Detect and mask credentials in text, using only built-in Spark functions and no shuffle.

Three regexes match well-known credential formats. Any other long token is reported as kind
``random`` if a :class:`RandomnessModel` scores it as much more likely to be a random string than an
identifier. Ordinary words in a path or name can hide an embedded key by lowering the score, so long
substrings of a token are also scored: those delimited by slashes, and those delimited by any of
``/``, ``_`` and ``-``. When random matches are nested, only the outermost is reported.

A null text has no secrets and stays null. Rows are processed independently and keep all columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import (
    let,
    find_match_spans,
    drop_contained_spans,
    text_or_empty,
)
from shelfwise.llm.markov import RandomnessModel, build_training_samples

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_KEY_PATTERN = r"[0-9a-f]{16,}"
LONG_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
PATH_SEGMENT_PATTERN = r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{16,}"
TOKEN_PART_PATTERN = r"(?<![A-Za-z0-9+])[A-Za-z0-9+]{16,}"

MIN_SCORE = 0.6
MASK = "[SECRET]"


def find_secrets(
    docs: DataFrame, model: RandomnessModel | None = None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace ``secrets``, an array of ``(kind, start, end, value_start)`` findings.

    Findings are sorted by start, then by kind in :data:`SECRET_KINDS` order. Findings of different
    kinds may overlap. Offsets are in code points and ``end`` is exclusive. An assignment's span
    includes the variable name; the secret value begins at ``value_start``. If no ``model`` is
    given, one is trained on the documents using :func:`build_training_samples`.
    """
    model = model or RandomnessModel.train(build_training_samples(docs))
    return docs.withColumn(
        "secrets", _find_secret_spans(text_or_empty(), model, min_score)
    )


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel | None = None,
    min_score: float = MIN_SCORE,
    mask: str = MASK,
) -> DataFrame:
    """Mask the values detected by :func:`find_secrets`, using one ``mask`` where they overlap."""
    model = model or RandomnessModel.train(build_training_samples(docs))
    value_spans = F.transform(
        _find_secret_spans(text_or_empty(), model, min_score),
        lambda finding: F.struct(
            finding["value_start"].alias("start"), finding["end"].alias("end")
        ),
    )
    outer_spans = drop_contained_spans(F.sort_array(value_spans))
    return docs.withColumn(
        "text", let(outer_spans, lambda spans: _mask_spans(F.col("text"), spans, mask))
    )


def _find_secret_spans(
    text: Column, model: RandomnessModel, min_score: float
) -> Column:
    def assigned_length(span: Column) -> Column:
        return F.length(F.regexp_extract(span["value"], ASSIGNMENT_PATTERN, 2))

    def tag_spans(kind: str, spans: Column) -> Column:
        def to_finding(span: Column) -> Column:
            value_start = (
                span["end"] - assigned_length(span)
                if kind == "assign"
                else span["start"]
            )
            return F.struct(
                span["start"].alias("start"),
                F.lit(SECRET_KINDS.index(kind)).alias("kind"),
                span["end"].alias("end"),
                value_start.alias("value_start"),
            )

        return F.transform(spans, to_finding)

    def compare_spans(left: Column, right: Column) -> Column:
        start_diff = left["start"] - right["start"]
        return F.when(start_diff != 0, start_diff).otherwise(right["end"] - left["end"])

    def scan_tokens(tokens: Column) -> Column:
        # Access and hex keys only occur inside long tokens, so most texts can skip these scans.
        part_spans = (
            find_match_spans(text, F.lit(pattern))
            for pattern in (PATH_SEGMENT_PATTERN, TOKEN_PART_PATTERN)
        )
        has_delimiter = F.exists(tokens, lambda span: span["value"].rlike("[/_-]"))
        candidates = F.when(has_delimiter, F.concat(tokens, *part_spans)).otherwise(
            tokens
        )
        random_spans = F.filter(
            candidates, lambda span: model.score(span["value"]) >= min_score
        )
        random_spans = drop_contained_spans(F.array_sort(random_spans, compare_spans))
        findings = F.concat(
            tag_spans("access", find_match_spans(text, F.lit(ACCESS_KEY_PATTERN))),
            tag_spans("hex", find_match_spans(text, F.lit(HEX_KEY_PATTERN))),
            tag_spans("random", random_spans),
        )
        return F.when(F.size(tokens) > 0, findings).otherwise(F.array())

    assignments = F.filter(
        find_match_spans(text, F.lit(ASSIGNMENT_PATTERN)),
        lambda span: assigned_length(span) >= MIN_ASSIGNED_LENGTH,
    )
    token_findings = let(find_match_spans(text, F.lit(LONG_TOKEN_PATTERN)), scan_tokens)
    return F.transform(
        F.sort_array(F.concat(tag_spans("assign", assignments), token_findings)),
        lambda finding: F.struct(
            F.lit(list(SECRET_KINDS))[finding["kind"]].alias("kind"),
            *(finding[name].alias(name) for name in ("start", "end", "value_start")),
        ),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    # UTF-32 gives O(1) offset lookups; a string would be rescanned from the start for each span.
    def mask_from_first_span(utf32_text: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            gap_start = span["end"].cast("long") * 4
            gap_end = F.coalesce(
                F.get(spans, index + 1)["start"].cast("long") * 4, F.length(utf32_text)
            )
            gap = F.substring(utf32_text, gap_start + 1, gap_end - gap_start)
            segment = F.decode(F.concat(F.encode(F.lit(mask), "UTF-32"), gap), "UTF-32")
            return F.when(gap_end >= gap_start, segment)

        return F.array_join(F.transform(spans, build_segment), "")

    masked_text = F.concat(
        F.left(text, spans[0]["start"]),
        let(F.encode(text, "UTF-32"), mask_from_first_span),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)
