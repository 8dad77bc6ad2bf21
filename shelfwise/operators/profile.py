"""Profile table sizes and activity distributions on the raw data, with no cleaning or filtering.

A histogram of counts has fewer than ``sqrt(2 * rows)`` bins, so the window functions over
histograms in this module are safe at any scale.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import sanitize_label
from shelfwise.operators.joins import skew_join
from shelfwise.operators.sides import (
    BOOK,
    USER,
    Side,
    activity_counts,
    count_by,
    union_all,
)

TOP_N = 10


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``label``, row count ``n`` and position in the mapping (``place``)."""
    return union_all(
        table.agg(
            F.lit(position).alias("place"),
            F.lit(label).alias("label"),
            F.count("*").alias("n"),
        )
        for position, (label, table) in enumerate(tables.items(), start=1)
    )


def activity_histogram(ratings: DataFrame, side: Side) -> DataFrame:
    """Count the users or books (``n``) with exactly ``bin`` rows. Null ids form one group."""
    counts = ratings.groupBy(side.key).agg(F.count("*").alias("bin"))
    return counts.groupBy("bin").agg(F.count("*").alias("n"))


def top_books(ratings: DataFrame, books: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the most rated catalogue books, counting editions with the same title separately.

    Both tables are aggregated before the join. The product of the counts equals the row count of
    a row-level join, so duplicate catalogue rows multiply a book's rating count.
    """
    catalogue_counts = books.groupBy("isbn", "book_title").agg(
        F.count("*").alias("n_listings")
    )
    joined = skew_join(catalogue_counts, count_by(ratings, "isbn"), "isbn")
    counts = joined.select(
        "isbn", "book_title", (F.col("n") * F.col("n_listings")).alias("n")
    )
    return counts.orderBy(F.desc("n"), "book_title", "isbn").limit(n)


def top_users(ratings: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the users with the most rows. Rows with a null ``user_id`` form one group."""
    counts = ratings.groupBy("user_id").agg(F.count("*").alias("n"))
    return counts.orderBy(F.desc("n"), "user_id").limit(n)


def build_profile_report(
    users: DataFrame, books: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build the full profile report, with columns ``section``, ``place``, ``label`` and ``n``."""
    row_counts = count_table_rows({"users": users, "books": books, "ratings": ratings})
    count_desc = F.desc("n")
    return union_all(
        [
            _build_section("totals", row_counts, "label", "place"),
            _build_section(
                "user_histogram", activity_histogram(ratings, USER), "bin", "bin"
            ),
            _build_section(
                "book_histogram", activity_histogram(ratings, BOOK), "bin", "bin"
            ),
            _build_section(
                "top_books",
                top_books(ratings, books),
                "book_title",
                count_desc,
                "book_title",
            ),
            _build_section(
                "top_users", top_users(ratings), "user_id", count_desc, "user_id"
            ),
        ]
    )


def compute_activity_concentration(ratings: DataFrame) -> DataFrame:
    """Compute the share of ratings from the top p% of users or books, for p from 1 to 100."""
    histogram = (
        activity_counts(ratings).groupBy("kind", "n").agg(F.count("*").alias("ids"))
    )
    bin_size = F.col("ids")
    ratings_per_id = F.col("n")
    kind_window = Window.partitionBy("kind")
    cumulative_window = kind_window.orderBy(ratings_per_id.desc())
    cumulative = histogram.withColumns(
        {
            "all_ids": F.sum(bin_size).over(kind_window),
            "all_ratings": F.sum(bin_size * ratings_per_id).over(kind_window),
            "ids_so_far": F.sum(bin_size).over(cumulative_window),
            "ratings_so_far": F.sum(bin_size * ratings_per_id).over(cumulative_window),
        }
    )
    # Each histogram bin covers the percentages whose cutoff id falls in that bin.
    min_percent = F.expr("100 * (ids_so_far - ids) div all_ids") + 1
    max_percent = F.expr("100 * ids_so_far div all_ids")
    cutoffs = cumulative.filter(min_percent <= max_percent).withColumn(
        "top_percent", F.explode(F.sequence(min_percent, max_percent))
    )
    n_ids = F.expr("(top_percent * all_ids + 99) div 100")
    n_ratings = F.col("ratings_so_far") - (F.col("ids_so_far") - n_ids) * ratings_per_id
    return cutoffs.select(
        "kind",
        F.col("top_percent").cast("int"),
        n_ids.alias("n_ids"),
        n_ratings.alias("n_ratings"),
        ratings_per_id.alias("min_count"),
        (n_ratings / F.col("all_ratings")).alias("rating_share"),
    )


def _build_section(
    name: str, df: DataFrame, label_col: str, *order: Column | str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        F.row_number().over(Window.orderBy(*order)).alias("place"),
        sanitize_label(F.col(label_col)).alias("label"),
        "n",
    )
