"""Data quality checks for the source tables, and reports on the effect of cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from shelfwise.operators.joins import skew_join
from shelfwise.operators.sides import (
    BOOK,
    PAIR_KEY,
    SIDES,
    USER,
    Side,
    count_by,
    union_all,
)
from shelfwise.sources.scratch import materialize

LOWEST_RATING, HIGHEST_RATING = 1, 10
SUPPORT_THRESHOLDS = (1, 2, 5, 10, 25)


def audit_integrity(
    ratings: DataFrame, users: DataFrame, books: DataFrame
) -> DataFrame:
    """Return one row per table and check, with the total and failing row counts."""
    is_out_of_range = ~F.col("book_rating").between(0, HIGHEST_RATING)
    checks = {
        "book_ratings": [
            _count_failing_rows(
                ratings,
                null_user=F.isnull("user_id"),
                null_isbn=F.isnull("isbn"),
                null_rating=F.isnull("book_rating"),
                rating_off_scale=is_out_of_range,
            ),
            _count_orphan_rows(ratings, users, USER),
            _count_orphan_rows(ratings, books, BOOK),
            _count_duplicate_keys(ratings, PAIR_KEY),
        ],
        "book_users": [
            _count_failing_rows(users, null_user=F.isnull("user_id")),
            _count_duplicate_keys(users, ["user_id"]),
        ],
        "books": [
            _count_failing_rows(
                books, null_isbn=F.isnull("isbn"), null_title=F.isnull("book_title")
            ),
            _count_duplicate_keys(books, ["isbn"]),
            _count_conflicting_titles(books),
        ],
    }
    results = union_all(
        counts.unpivot([], counts.columns, "check_name", "n").withColumn(
            "table_name", F.lit(table_name)
        )
        for table_name, table_checks in checks.items()
        for counts in table_checks
    )
    is_row_count = F.col("check_name") == "n_rows"
    return results.select(
        "table_name",
        "check_name",
        F.max(F.when(is_row_count, F.col("n")))
        .over(Window.partitionBy("table_name"))
        .alias("n_rows"),
        F.coalesce("n", F.lit(0)).alias("n_failed"),
    ).filter(~is_row_count)


def _count_failing_rows(df: DataFrame, **conditions: Column) -> DataFrame:
    failure_counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return df.agg(F.count("*").alias("n_rows"), *failure_counts)


def _count_orphan_rows(
    ratings: DataFrame, dimension: DataFrame, side: Side
) -> DataFrame:
    orphans = count_by(ratings, side.key).join(
        count_by(dimension, side.key), side.key, "left_anti"
    )
    return orphans.agg(F.sum("n").alias(f"unknown_{side.kind}"))


def _count_duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    key_counts = df.dropna(subset=key).groupBy(*key).count()
    return key_counts.agg(F.sum(F.col("count") - 1).alias("repeated_key"))


def _count_conflicting_titles(books: DataFrame) -> DataFrame:
    n_conflicting = F.when(F.min("book_title") != F.max("book_title"), F.count("*"))
    by_isbn = books.dropna(subset="isbn").groupBy("isbn").agg(n_conflicting.alias("n"))
    return by_isbn.agg(F.sum("n").alias("conflicting_title"))


def reconcile(raw: DataFrame, filtered: DataFrame) -> DataFrame:
    """Count the user-book pairs of both tables by state in ``raw`` and presence in ``filtered``."""
    source_flag = F.lit(1)
    combined = union_all(
        [
            raw.select(*PAIR_KEY, "book_rating", source_flag.alias("raw")),
            filtered.select(*PAIR_KEY, source_flag.alias("filtered")),
        ]
    )
    raw_state = (
        F.when(F.max("book_rating") > 0, "rated")
        .when(F.count("raw") > 0, "unrated")
        .otherwise("absent")
    )
    pairs = combined.groupBy(*PAIR_KEY).agg(
        raw_state.alias("raw_state"),
        F.count("raw").alias("raw"),
        F.count("filtered").alias("filtered"),
    )
    return pairs.groupBy("raw_state", (F.col("filtered") > 0).alias("in_filtered")).agg(
        F.count("*").alias("n_pairs"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("isbn").alias("n_books"),
        F.sum("raw").alias("raw_rows"),
        F.sum("filtered").alias("filtered_rows"),
    )


def build_cleaning_funnel(
    ratings: DataFrame, min_count: int = cleaning.MIN_SUPPORT
) -> DataFrame:
    """Report row, user, book and low-support id counts and the mean rating per cleaning step."""
    pairs = materialize(cleaning.get_max_ratings(ratings))
    stages = {
        "raw": ratings,
        "explicit": cleaning.filter_explicit_ratings(ratings),
        "deduplicated": pairs,
        "supported": cleaning.filter_by_min_support(pairs, min_count, min_count),
    }
    combined = union_all(
        stage_df.withColumnRenamed("book_rating", "rating").withColumn(
            "step", F.lit(step)
        )
        for step, stage_df in enumerate(stages.values())
    )
    per_id = combined.groupingSets(
        [["step", "user_id"], ["step", "isbn"]], "step", *PAIR_KEY
    ).agg(
        (F.grouping("isbn") == 1).alias("by_user"),
        F.count("*").alias("n"),
        F.count("rating").alias("n_rated"),
        F.sum(F.col("rating").cast("double")).alias("total"),
    )
    # Add a placeholder row per step so that steps with no remaining rows still appear.
    placeholders = ratings.sparkSession.range(0, len(stages), 1, 1).selectExpr(
        "int(id) AS step"
    )

    def sum_over_users(col_name: str) -> Column:
        return F.sum(F.when(F.col("by_user"), F.col(col_name)).otherwise(0))

    is_low_support = F.col("n") < min_count
    stage_name = F.lit(list(stages))[F.col("step")].alias("stage")
    return (
        union_all([per_id, placeholders])
        .groupBy("step", stage_name)
        .agg(
            sum_over_users("n").alias("n_rows"),
            F.count("user_id").alias("n_users"),
            F.count("isbn").alias("n_books"),
            F.count(F.when(is_low_support, F.col("user_id"))).alias("n_thin_users"),
            F.count(F.when(is_low_support, F.col("isbn"))).alias("n_thin_books"),
            F.try_divide(sum_over_users("total"), sum_over_users("n_rated")).alias(
                "mean_rating"
            ),
        )
    )


def sweep_support_thresholds(
    ratings: DataFrame, thresholds: Sequence[int] = SUPPORT_THRESHOLDS
) -> DataFrame:
    """Count what the support filter retains for each combination of user and book thresholds.

    To avoid running the filter per combination, each pair, user and book is tagged with the
    strictest combination it passes. Only the counts per tag are exploded to the looser ones.
    """
    thresholds_desc = sorted(set(thresholds), reverse=True)
    pairs = materialize(cleaning.get_max_ratings(ratings).select(*PAIR_KEY))
    tagged = pairs
    for side in SIDES:
        max_threshold = F.coalesce(
            *(
                F.when(F.col("support") >= threshold, threshold)
                for threshold in thresholds_desc
            )
        )
        supported_ids = cleaning.get_supported_ids(pairs, side, thresholds_desc[-1])
        tagged = skew_join(
            tagged,
            supported_ids.select(side.key, max_threshold.alias(side.kind)),
            side.key,
        )

    with_tag_struct = tagged.withColumn("mark", F.struct("user", "book"))
    grouped = with_tag_struct.groupingSets(
        [["mark"], ["user_id"], ["isbn"]], "mark", *PAIR_KEY
    )
    strictest = grouped.agg(
        F.max("user").alias("user"),
        F.max("book").alias("book"),
        F.count("*").alias("n"),
    )
    counts = strictest.groupBy("user", "book").agg(
        F.sum(F.when(F.col("mark").isNotNull(), F.col("n"))).alias("n_ratings"),
        F.count("user_id").alias("n_users"),
        F.count("isbn").alias("n_books"),
    )
    # Add a placeholder row at the strictest combination so that empty combinations still appear.
    placeholder = ratings.sparkSession.range(0, 1, 1, 1)
    exploded = union_all(
        [
            counts,
            placeholder.select(
                *(F.lit(thresholds_desc[0]).alias(s.kind) for s in SIDES)
            ),
        ]
    )
    for side in SIDES:
        exploded = exploded.withColumn(
            f"min_{side.kind}", F.explode(F.lit(thresholds_desc))
        )
        exploded = exploded.filter(F.col(f"min_{side.kind}") <= F.col(side.kind))
    count_cols = ["n_ratings", "n_users", "n_books"]
    by_thresholds = exploded.fillna(0, count_cols).groupBy("min_user", "min_book")
    matrix_size = F.col("n_users").cast("double") * F.col("n_books")
    return by_thresholds.agg(
        *(F.sum(col_name).alias(col_name) for col_name in count_cols)
    ).withColumn("density", F.try_divide("n_ratings", matrix_size))
