"""Content-based rating prediction for unrated (cold-start) books, using catalog metadata."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import fold_accents, normalize_name
from shelfwise.operators.joins import skew_join
from shelfwise.operators.quality import HIGHEST_RATING, LOWEST_RATING
from shelfwise.operators.summaries import parse_publication_year
from shelfwise.sources.scratch import materialize

CONTENT_FEATURES = ("author", "publisher", "period", "work", "word")


def predict_unrated_books(
    books: DataFrame, pairs: DataFrame, damping: float = 2, reg_param: float = 0.001
) -> DataFrame:
    """Return ``predicted_rating`` and ``overall_mean`` for each catalog ISBN with no rated pair.

    Author, publisher, period, title words and work are target-encoded as the mean-centered rating
    of the other books with the same value, damped for rare values. Leave-one-out encoding avoids
    target leakage, so rated and unrated books have comparable features. A ridge regression is then
    fitted on the rated books. It has one coefficient per feature, regardless of the number of
    authors or words, and each book's sample weight saturates so that no bestseller dominates.
    """
    book_stats = materialize(
        pairs.groupBy("isbn").agg(
            F.count("*").alias("n"), F.avg("rating").alias("mean")
        )
    )
    n, mean = F.col("n"), F.col("mean")
    overall_mean = F.lit(book_stats.agg(F.sum(n * mean) / F.sum(n)).first()[0]).cast(
        "double"
    )
    book_stats = book_stats.select(
        "isbn",
        (n / (n + damping)).alias("weight"),
        (mean - overall_mean).alias("label"),
    )
    labeled = materialize(
        skew_join(_extract_features(books), book_stats, "isbn", "left").fillna(0.0)
    )

    weight = F.col("weight")
    weighted_label = F.col("weight") * F.col("label")
    totals = labeled.groupBy("trait", "value")
    totals = totals.agg(
        F.sum(weight).alias("weights"), F.sum(weighted_label).alias("votes")
    )
    leave_one_out_mean = (F.col("votes") - weighted_label) / (
        F.col("weights") - weight + damping
    )
    features = (
        skew_join(labeled, totals, ["trait", "value"], "left")
        .groupBy("isbn", "weight", "label")
        .agg(
            *(
                F.avg(F.when(F.col("trait") == name, leave_one_out_mean)).alias(name)
                for name in CONTENT_FEATURES
            )
        )
    )
    features = materialize(features.fillna(0.0))

    baseline = F.coalesce(overall_mean, F.lit((LOWEST_RATING + HIGHEST_RATING) / 2))
    prediction = baseline + _fit_offset(features.filter(weight > 0), reg_param)
    clipped = F.greatest(
        F.lit(LOWEST_RATING), F.least(prediction, F.lit(HIGHEST_RATING))
    )
    return features.filter(weight == 0).select(
        "isbn", clipped.alias("predicted_rating"), overall_mean.alias("overall_mean")
    )


def _extract_features(books: DataFrame) -> DataFrame:
    """Return distinct ``isbn``, ``trait`` and ``value`` rows; missing values are null."""
    title, author, publisher = (
        normalize_name(fold_accents(F.col(column)))
        for column in ("book_title", "book_author", "publisher")
    )
    year = parse_publication_year(F.col("year_of_publication"))
    catalog = books.dropna(subset="isbn").select(
        "isbn",
        title.alias("title"),
        author.alias("author"),
        publisher.alias("publisher"),
        (year - year % 5).cast("string").alias("period"),
    )
    catalog = catalog.withColumn("work", F.concat("title", F.lit("\n"), "author"))

    def make_feature(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("trait"), value.alias("value"))

    words = F.regexp_extract_all(
        F.coalesce("title", F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    features = F.concat(
        F.array(
            *(
                make_feature(name, F.col(name))
                for name in CONTENT_FEATURES
                if name != "word"
            )
        ),
        F.transform(words, lambda word: make_feature("word", word)),
    )
    return catalog.select("isbn", F.inline(features)).distinct()


def _fit_offset(training_data: DataFrame, reg_param: float) -> Column:
    """Fit the offset from the overall mean and return it as an expression over the features."""
    if not training_data.agg(F.stddev_pop("label")).first()[0]:
        return F.lit(0.0)
    # Disable standardization so that the penalty also suppresses near-constant features, whose
    # only signal would be label leakage from the leave-one-out encoding.
    regression = LinearRegression(
        weightCol="weight", regParam=reg_param, standardization=False, solver="normal"
    )
    assembler = VectorAssembler(inputCols=list(CONTENT_FEATURES), outputCol="features")
    model = regression.fit(assembler.transform(training_data))
    terms = (
        F.col(name) * float(coef)
        for name, coef in zip(CONTENT_FEATURES, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
