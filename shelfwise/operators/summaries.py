"""Rating aggregates by book, user, country, age, author and work.

``pairs`` always holds one explicit rating per non-null user and book. Where the metric allows, it
is pre-aggregated to one row per id before being joined to a dimension table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import country_of, normalize_name
from shelfwise.operators.catalog import with_titles
from shelfwise.operators.joins import balanced_join, skew_join, estimate_task_count
from shelfwise.operators.ranking import top_k
from shelfwise.operators.sides import PAIR_KEY, union_all
from shelfwise.sources.scratch import materialize

# Ages and publication years outside these ranges are treated as data entry errors.
VALID_AGE_RANGE = (5, 109)
VALID_YEAR_RANGE = (1450, 2025)


def summarize_books(
    pairs: DataFrame, books: DataFrame, damping: float = 5
) -> DataFrame:
    """Compute each rated book's rating count, mean, median, standard deviation and damped mean.

    The damped mean (Bayesian average) adds ``damping`` ratings at the global mean, so that a single
    10 does not outrank a thousand nines. The median only buffers one counter per rating value.
    """
    rating = F.col("rating").cast("double")
    per_book = materialize(
        pairs.groupBy("isbn").agg(
            F.count("*").alias("n_ratings"),
            F.avg(rating).alias("mean_rating"),
            F.median(rating).alias("median_rating"),
            F.stddev_pop(rating).alias("stddev_rating"),
            F.sum(rating).alias("total"),
        )
    )
    global_mean = per_book.agg(F.sum("total") / F.sum("n_ratings")).scalar()
    damped_mean = (F.col("total") + damping * global_mean) / (
        F.col("n_ratings") + damping
    )
    return with_titles(per_book.withColumn("damped_mean", damped_mean), books).select(
        "isbn",
        "title",
        "n_ratings",
        "mean_rating",
        "median_rating",
        "stddev_rating",
        "damped_mean",
    )


def build_user_profiles(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each user's book counts and rating statistics.

    ``peer_mean`` is the average of other users' mean ratings for the books that the user rated.
    """
    rating = F.col("rating")
    max_rating = F.max(F.when(F.col("book_rating") > 0, F.col("book_rating")))
    user_books = ratings.dropna(subset="user_id").groupBy(*PAIR_KEY)
    user_books = materialize(
        user_books.agg(F.when(F.col("isbn").isNotNull(), max_rating).alias("rating"))
    )
    per_book = user_books.filter(rating.isNotNull()).groupBy("isbn")
    per_book = per_book.agg(
        F.count("*").alias("n"), F.sum(rating.cast("double")).alias("total")
    )
    others_mean = F.try_divide(F.col("total") - rating, F.col("n") - 1)
    enriched = skew_join(user_books, per_book, "isbn", "left").withColumn(
        "others_mean", others_mean
    )
    accounts = users.select("user_id", F.lit(1).alias("account")).dropna()
    return (
        union_all([enriched, accounts])
        .groupBy("user_id")
        .agg(
            (F.count("account") > 0).alias("registered"),
            F.count("isbn").alias("n_books"),
            F.count(rating).alias("n_rated"),
            F.avg(rating).alias("mean_rating"),
            F.min(rating).alias("lowest_rating"),
            F.max(rating).alias("highest_rating"),
            F.avg("others_mean").alias("peer_mean"),
        )
    )


def top_books_by_country(
    pairs: DataFrame, users: DataFrame, books: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` most rated books among each country's users."""
    countries = _min_value_per_key(
        users, "user_id", country_of(F.col("location")), "country"
    )
    book_stats = (
        skew_join(pairs, countries, "user_id")
        .groupBy("country", "isbn")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )
    top_books = top_k(book_stats, ["country"], [F.desc("n_ratings"), "isbn"], n)
    return with_titles(top_books, books).select(
        "country", "place", "isbn", "title", "n_ratings", "mean_rating"
    )


def parse_publication_year(year_str: Column) -> Column:
    """Parse a four-digit year, returning null if it is malformed or out of range."""
    year = F.when(year_str.rlike(r"\A[0-9]{4}\z"), year_str.try_cast("int"))
    return F.when(year.between(*VALID_YEAR_RANGE), year)


def age_and_decade_cube(
    pairs: DataFrame, users: DataFrame, books: DataFrame
) -> DataFrame:
    """Aggregate ratings by reader age and publication decade, with subtotals labelled ``all``."""
    age = F.when(F.col("age").between(*VALID_AGE_RANGE), F.col("age"))
    year = parse_publication_year(F.col("year_of_publication"))
    age_bands = _min_value_per_key(users, "user_id", age - age % 10, "age_band")
    decades = _min_value_per_key(books, "isbn", year - year % 10, "decade")
    dims = ["age_band", "decade"]
    enriched = skew_join(
        skew_join(pairs, age_bands, "user_id", "left"), decades, "isbn", "left"
    )
    enriched = enriched.withColumns(
        {dim: F.coalesce(F.col(dim).cast("string"), F.lit("unknown")) for dim in dims}
    )

    # Pre-aggregate to one row per cell and id so that the cube does not replicate every rating.
    per_id = enriched.groupingSets(
        [[*dims, "user_id"], [*dims, "isbn"]], *dims, *PAIR_KEY
    ).agg(F.count("*").alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
    is_user_row = F.col("user_id").isNotNull()
    cubed = per_id.groupingSets(
        [[*PAIR_KEY, *subset] for subset in (dims, dims[:1], dims[1:], [])],
        *PAIR_KEY,
        *dims
    ).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    # A placeholder row ensures that the grand total is present even when there are no ratings.
    placeholder = pairs.sparkSession.range(0, 1, 1, 1).select()
    n_ratings = F.sum(F.when(is_user_row, F.col("n")).otherwise(0))
    return (
        union_all([cubed, placeholder])
        .fillna("all", dims)
        .groupBy(*dims)
        .agg(
            n_ratings.alias("n_ratings"),
            F.count("user_id").alias("n_users"),
            F.count("isbn").alias("n_books"),
            F.try_divide(F.sum(F.when(is_user_row, F.col("total"))), n_ratings).alias(
                "mean_rating"
            ),
        )
    )


def summarize_authors(pairs: DataFrame, books: DataFrame) -> DataFrame:
    """Compute each author's book, rating and reader counts, mean rating and most rated book."""
    pairs = materialize(pairs)
    author = normalize_name(F.col("book_author"))
    authors = materialize(_min_value_per_key(books, "isbn", author, "author"))
    per_book = pairs.groupBy("isbn").agg(
        F.count("*").alias("n"), F.sum(F.col("rating").cast("double")).alias("total")
    )
    most_rated = F.min(F.when(F.col("n") > 0, F.struct(-F.col("n"), "isbn")))["isbn"]
    author_stats = (
        authors.join(per_book, "isbn", "left")
        .groupBy("author")
        .agg(
            F.count("*").alias("n_books"),
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
            most_rated.alias("top_isbn"),
        )
    )
    reader_counts = _aggregate_per_user(pairs, authors, "author").groupBy("author")
    reader_counts = reader_counts.agg(F.count("user_id").alias("n_readers"))
    return (
        author_stats.join(reader_counts, "author", "left")
        .fillna(0, ["n_ratings", "n_readers"])
        .select(
            "author", "n_books", "n_ratings", "n_readers", "mean_rating", "top_isbn"
        )
    )


def summarize_works(pairs: DataFrame, editions: DataFrame) -> DataFrame:
    """Roll ratings up to works, counting each reader once. ``editions`` maps ISBNs to works."""
    editions = materialize(editions.select("isbn", "work_isbn"))
    per_reader = _aggregate_per_user(materialize(pairs), editions, "work_isbn")
    return (
        union_all([editions, per_reader])
        .groupBy("work_isbn")
        .agg(
            F.count("isbn").alias("n_editions"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
            F.count("user_id").alias("n_readers"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def _aggregate_per_user(
    pairs: DataFrame, books: DataFrame, group_col: str
) -> DataFrame:
    """Compute count ``n`` and max ``rating`` per user and book group, with bounded task sizes."""
    n_tasks = estimate_task_count(pairs)
    return (
        balanced_join(pairs, books, "isbn", "user_id", n_tasks)
        .repartition(n_tasks, group_col, "user_id")
        .groupBy(group_col, "user_id")
        .agg(F.count("*").alias("n"), F.max("rating").alias("rating"))
    )


def _min_value_per_key(
    df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    """Deduplicate to the minimum value per key, dropping null keys and keys with no value."""
    return (
        df.select(key, value.alias(output_col))
        .groupBy(key)
        .agg(F.min(output_col).alias(output_col))
        .dropna()
    )
