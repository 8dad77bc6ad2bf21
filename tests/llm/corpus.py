"""Synthetic documents and helpers for testing the corpus operators."""

import os
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import create_literal_df
from tests.support import get_executed_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = (
    "an ber con de er fa ge hol in ker lo ment nor on per qui re son ter ul ver".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "one",
    " two  spaces   and\ttabs \t\r\n end ",
    "it's we'LL 'tis '' don't",
    "no\u00a0break \u00a0 wide\u3000 \u3000space \u2028line \x85next \x1cfield\x0b\x0c",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ ǅ ß \u212a e\u0301 \u0301x 日本語のテキスト、句読点。 🌙🌙 👩\u200d👩\u200d👧",
    "\ufeffmark \0 nul \ufffd",
    "<|endoftext|> a<|endoftext|>b 12345 3.14 ²³ ٣",
    "a ~ b ~~ c~ d, e.g.!\n\nf:\n g;h?",
    "a" * 3_000,
    "=" * 700 + " " * 600 + "ab" * 900,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random words, varied enough that no word trigram repeats by chance."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of id, text and optional source."""
    return create_literal_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, operator-internal names and a dotted name."""
    names = (*names, "row", "key_hash", "count", "a.b")
    return df.select("*", *(F.lit("own").alias(name) for name in names))


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_jvm_only_plan(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|InArrow|ExistingRDD", get_executed_plan(df))
