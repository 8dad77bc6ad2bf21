"""Normalize titles, names and locations for display and matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_TITLE = "Unknown"
SHORT_TITLE_LENGTH = 12

# Latin letters that Unicode does not decompose into a base letter and an accent.
STROKED_LETTERS = {"ø": "o", "đ": "d", "ħ": "h", "ı": "i", "ł": "l", "ŧ": "t"}
LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe"}

# Code points of accented Latin, Greek and Cyrillic letters.
ACCENTED_RANGES = (range(0x00C0, 0x0250), range(0x0386, 0x0460), range(0x1E00, 0x1F00))


def sanitize_label(value: Column) -> Column:
    """Replace newlines and pipes for use in a pipe-delimited report; null becomes empty."""
    return F.translate(F.coalesce(value.cast("string"), F.lit("")), "\r\n|", "  ¦")


def title_or_unknown(title: Column) -> Column:
    """Return the title, or a placeholder if it is null."""
    return F.coalesce(title, F.lit(UNKNOWN_TITLE))


def short_title(title: Column, length: int = SHORT_TITLE_LENGTH) -> Column:
    """Truncate a title to ``length`` without trimming whitespace; null becomes a placeholder."""
    return title_or_unknown(F.substring(title, 1, length))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def normalize_name(name: Column) -> Column:
    """Lowercase, trim and collapse repeated spaces; return null if the result is empty."""
    return null_if_empty(F.lower(F.regexp_replace(F.trim(name), " +", " ")))


def country_of(location: Column) -> Column:
    """Extract the lowercase text after the last comma of ``town, region, country``, or null."""
    last_part = F.lower(F.trim(F.substring_index(location, ",", -1)))
    return F.when(location.contains(","), null_if_empty(last_part))


def fold_accents(text: Column) -> Column:
    """Lowercase text and strip accents, in both precomposed and combining form."""
    accent_map = _build_accent_map()
    folded = F.regexp_replace(F.lower(text), r"\p{InCombiningDiacriticalMarks}", "")
    folded = F.translate(folded, "".join(accent_map), "".join(accent_map.values()))
    for ligature, letters in LIGATURES.items():
        folded = F.replace(folded, F.lit(ligature), F.lit(letters))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        folded
    )


def _build_accent_map() -> dict[str, str]:
    letters = (
        chr(code) for codes in ACCENTED_RANGES for code in codes if chr(code).islower()
    )
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    return {
        letter: base for letter, base in bases.items() if base != letter
    } | STROKED_LETTERS
