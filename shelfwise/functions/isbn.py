"""Normalize and validate user-entered ISBNs as ISBN-10."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISBN characters ordered by numeric value, and the ISBN-10 and ISBN-13 checksum weights.
ISBN_CHARACTERS = "0123456789X"
ISBN10_WEIGHTS = (10, 9, 8, 7, 6, 5, 4, 3, 2, 1)
ISBN13_WEIGHTS = (1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1)


def repair_isbn(typed: Column) -> Column:
    """Normalize a raw value to a valid ISBN-10, or return null if that is not possible.

    Separators, prefixes and letter case are ignored, a 978 ISBN-13 is converted, and leading
    zeros lost to a numeric column are restored. Incorrect digits are never corrected.
    """
    # Wrap the value in a one-element array so each step evaluates the previous step only once.
    value = F.array(F.translate(F.regexp_replace(typed, "[^0-9xX]", ""), "x", "X"))
    for step in (_isbn13_to_isbn10, _pad_leading_zeros, _null_if_invalid):
        value = F.transform(value, step)
    return value[0]


def _weighted_sum(code: Column, weights: Iterable[int]) -> Column:
    return sum(
        (F.position(F.substring(code, position, 1), F.lit(ISBN_CHARACTERS)) - 1)
        * weight
        for position, weight in enumerate(weights, start=1)
    )


def _isbn13_to_isbn10(code: Column) -> Column:
    is_convertible = code.rlike("^978[0-9]{10}$") & (
        _weighted_sum(code, ISBN13_WEIGHTS) % 10 == 0
    )
    body = F.substring(code, 4, 9)
    check_digit = F.pmod(-_weighted_sum(body, ISBN10_WEIGHTS[:-1]), F.lit(11))
    converted = F.concat(body, F.substring(F.lit(ISBN_CHARACTERS), check_digit + 1, 1))
    return F.when(is_convertible, converted).otherwise(code)


def _pad_leading_zeros(code: Column) -> Column:
    return F.when(F.length(code).between(7, 9), F.lpad(code, 10, "0")).otherwise(code)


def _null_if_invalid(code: Column) -> Column:
    is_valid = code.rlike("^[0-9]{9}[0-9X]$") & (
        _weighted_sum(code, ISBN10_WEIGHTS) % 11 == 0
    )
    return F.when(is_valid, code)
