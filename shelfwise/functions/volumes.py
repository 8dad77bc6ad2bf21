"""Parse volume numbers (digits, Roman numerals or English words) from lowercase titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CARDINALS = (
    """one two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen""".split()
)
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_ORDINALS = """first second third fourth fifth sixth seventh eighth ninth tenth eleventh
    twelfth""".split()
_ROMAN_UNITS = ["", *"i ii iii iv v vi vii viii ix".split()]
_ROMAN_TENS = ["", *"x xx xxx xl l lx lxx lxxx xc".split()]

_NUMERAL_VALUES = {
    **{_ROMAN_TENS[n // 10] + _ROMAN_UNITS[n % 10]: n for n in range(1, 100)},
    **{
        word: n
        for words in (_CARDINALS, _ORDINALS)
        for n, word in enumerate(words, start=1)
    },
    **{_TENS[n // 10 - 2] + ["", *_CARDINALS][n % 10]: n for n in range(20, 100)},
}

_ROMAN_PATTERN = r"(?=[ivxl])(?:x[cl]|l?x{0,3})(?:i[xv]|v?i{0,3})(?<=[ivxlc])"
_NUMBER_WORD_PATTERN = "|".join(
    [
        rf"(?:{'|'.join(_TENS)})(?:[ -]?(?:{'|'.join(_CARDINALS[:9])}))?",
        *_CARDINALS,
        *_ORDINALS,
    ]
)
_VOLUME_KEYWORD_PATTERN = r"(?:vol|volume|book|bk|part|pt|tome|band)\b"
_VOLUME_PATTERN = (
    rf"(?:\b(?:{_VOLUME_KEYWORD_PATTERN}|n[or]\b)\.?|#)\s*+(\d+)"
    rf"|\b(?:{_VOLUME_KEYWORD_PATTERN}\.?|n[or]\.)\s*+({_ROMAN_PATTERN}|{_NUMBER_WORD_PATTERN})(?!\w)"
    rf"|\b(?:(\d+)(?:st|nd|rd|th)|({'|'.join(_ORDINALS)}))\s++{_VOLUME_KEYWORD_PATTERN}"
    rf"|[(\[]\s*+(\d{{1,2}}|{_ROMAN_PATTERN})\s*+[)\]]"
)


def extract_volume_numbers(title: Column) -> Column:
    """Extract digit strings from markers like "vol. 2", "book ii", "second part" or "(2)"."""
    numeral_map = F.str_to_map(
        F.lit(",".join(f"{word}:{n}" for word, n in _NUMERAL_VALUES.items()))
    )

    def parse_number(marker: Column) -> Column:
        numeral = F.regexp_replace(
            F.regexp_replace(marker, _VOLUME_PATTERN, "$1$2$3$4$5"),
            r"[ -]|^0+(?=.)",
            "",
        )
        return F.coalesce(F.try_element_at(numeral_map, numeral), numeral)

    return F.transform(
        F.regexp_extract_all(title, F.lit(_VOLUME_PATTERN), 0), parse_number
    )


def strip_volume_markers(title: Column) -> Column:
    """Replace each volume marker with a space, unless it is at the start of the title."""
    return F.regexp_replace(title, rf"(?!\A)(?:{_VOLUME_PATTERN})", " ")
