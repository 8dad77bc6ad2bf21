"""Clean the source tables: repair ISBNs, deduplicate keys and enforce referential integrity.

Every source row gets a ``status``: ``kept``, or the first reason it was quarantined.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.isbn import repair_isbn
from shelfwise.operators.joins import skew_join
from shelfwise.operators.quality import HIGHEST_RATING, audit_integrity
from shelfwise.operators.sides import BOOK, PAIR_KEY, USER, Side, union_all
from shelfwise.sources.scratch import materialize

KEPT, REPEATED = "kept", "repeated"
TABLES = ("book_ratings", "book_users", "books")


class IntegrityError(ValueError):
    """Raised when cleaned tables have a duplicate key, orphaned reference or invalid rating."""


@dataclass(frozen=True)
class SortedDatabase:
    """All source rows with their ``status``; ``isbn`` is repaired and ``typed_isbn`` is raw."""

    book_ratings: DataFrame
    book_users: DataFrame
    books: DataFrame

    @classmethod
    def of(
        cls, ratings: DataFrame, users: DataFrame, books: DataFrame
    ) -> "SortedDatabase":
        """Classify rows, keeping the most complete per user and book and each pair's max rating."""
        users = _keep_most_complete_per_id(users, USER, "null_user")
        books = _keep_most_complete_per_id(
            _with_repaired_isbn(books, _build_isbn_repairs(books)), BOOK, "bad_isbn"
        )

        def with_exists_flag(
            df: DataFrame, side: Side, dimension: DataFrame
        ) -> DataFrame:
            valid_keys = dimension.filter(F.col("status") == KEPT).select(
                side.key, F.lit(1).alias(side.kind)
            )
            return skew_join(df, valid_keys, side.key, "left")

        # Look up books once per distinct raw ISBN to avoid a shuffle of the ratings.
        isbn_lookup = with_exists_flag(_build_isbn_repairs(ratings), BOOK, books)
        validated = _with_repaired_isbn(
            with_exists_flag(ratings, USER, users), isbn_lookup
        )
        in_range = F.col("book_rating").between(0, HIGHEST_RATING).eqNullSafe(True)
        reject_reason = (
            F.when(F.isnull(USER.kind), "unknown_user")
            .when(F.isnull(BOOK.kind), "unknown_book")
            .when(~in_range, "bad_rating")
        )
        validated = validated.select(
            *ratings.columns, "typed_isbn", reject_reason.alias("status")
        )
        return cls(
            materialize(
                _deduplicate_by_score(validated, PAIR_KEY, F.col("book_rating"))
            ),
            users,
            books,
        )

    def clean_tables(self) -> dict[str, DataFrame]:
        """Return the kept rows, keyed by source table name and with the source columns."""
        return {
            name: df.filter(F.col("status") == KEPT).drop("status", "typed_isbn")
            for name, df in vars(self).items()
        }

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with their original values, ``table_name`` and ``reason``."""

        def get_rejected_rows(name: str, df: DataFrame) -> DataFrame:
            if "typed_isbn" in df.columns:
                df = df.withColumn("isbn", F.col("typed_isbn")).drop("typed_isbn")
            labels = F.lit(name).alias("table_name"), F.col("status").alias("reason")
            return df.filter(F.col("status") != KEPT).select(
                *labels, *df.drop("status").columns
            )

        return union_all(get_rejected_rows(*table) for table in vars(self).items())


def validate_integrity(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` unless all three tables pass the audit. Null titles are allowed."""
    audit = audit_integrity(*(tables[name] for name in TABLES))
    if failed := audit.filter("n_failed > 0 and check_name != 'null_title'").collect():
        raise IntegrityError(
            ", ".join(f"{row.table_name}: {row.check_name}" for row in failed)
        )


def _build_isbn_repairs(df: DataFrame) -> DataFrame:
    """Build a lookup from ``typed_isbn`` to ``isbn``, repairing each distinct value only once."""
    raw_isbns = df.select(F.col("isbn").alias("typed_isbn")).distinct()
    return materialize(raw_isbns.withColumn("isbn", repair_isbn(F.col("typed_isbn"))))


def _with_repaired_isbn(df: DataFrame, repairs: DataFrame) -> DataFrame:
    renamed = df.withColumnRenamed("isbn", "typed_isbn")
    repaired = skew_join(renamed, repairs, "typed_isbn", "left")
    return repaired.select(*df.columns, *repairs.drop("isbn").columns)


def _keep_most_complete_per_id(
    df: DataFrame, side: Side, null_id_status: str
) -> DataFrame:
    n_non_null = sum(F.isnotnull(column).cast("int") for column in df.columns)
    validated = df.withColumn("status", F.when(F.isnull(side.key), null_id_status))
    return materialize(_deduplicate_by_score(validated, [side.key], n_non_null))


def _deduplicate_by_score(df: DataFrame, key: list[str], score: Column) -> DataFrame:
    """Among rows with a null ``status``, mark each key's top scorer kept and the rest repeated.

    The top rows are selected with an aggregate and joined back by row id, so the rows of a hot
    key are never shuffled to a single task.
    """
    with_row_id = materialize(df.withColumn("row_no", F.monotonically_increasing_id()))
    sort_key = F.struct(
        score.alias("merit"), *df.drop(*key, "status").columns, "row_no"
    )
    top_rows = (
        with_row_id.filter(F.isnull("status"))
        .groupBy(*key)
        .agg(F.max(sort_key).alias("best"))
    )
    top_rows = top_rows.select("best.row_no", F.lit(KEPT).alias("won"))
    flagged = with_row_id.join(top_rows, "row_no", "left")
    status = F.coalesce("status", "won", F.lit(REPEATED))
    return flagged.withColumn("status", status).select(*df.columns)
