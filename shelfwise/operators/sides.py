"""Helpers for applying the same logic to the user side and the book side of a rating."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Side:
    """The report label, id column and dense index column of one side (user or book)."""

    kind: str
    key: str
    index: str

    @property
    def other(self) -> "Side":
        """The opposite side."""
        return BOOK if self == USER else USER

    @property
    def text_id(self) -> Column:
        """The id cast to a string column named ``id``, so that both sides share a schema."""
        return F.col(self.key).cast("string").alias("id")


USER = Side("user", "user_id", "user_index")
BOOK = Side("book", "isbn", "book_index")
SIDES = (USER, BOOK)
PAIR_KEY = [USER.key, BOOK.key]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_both_sides(build_df: Callable[[Side], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for users and books, with a leading ``kind`` column."""
    return union_all(
        build_df(side).select(F.lit(side.kind).alias("kind"), "*") for side in SIDES
    )


def explode_by_side(ratings: DataFrame) -> DataFrame:
    """Explode each rating into one row per side, adding ``kind``, ``id`` and ``partner``."""
    side_structs = (
        F.struct(
            F.lit(side.kind).alias("kind"),
            side.text_id,
            side.other.text_id.alias("partner"),
        )
        for side in SIDES
    )
    return ratings.select("*", F.inline(F.array(*side_structs)))


def count_by(df: DataFrame, key: str, output_col: str = "n") -> DataFrame:
    """Count the rows for each non-null key."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(output_col))
    )


def activity_counts(ratings: DataFrame) -> DataFrame:
    """Return ``kind``, ``id`` and the row count ``n`` for every user and book."""
    return union_both_sides(
        lambda side: count_by(ratings, side.key).select(side.text_id, "n")
    )
