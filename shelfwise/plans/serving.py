"""Jobs that serve recommendations from the saved models and handle cold-start users and books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, least_squares
from shelfwise.operators.catalog import with_titles
from shelfwise.operators.content import predict_unrated_books
from shelfwise.operators.factors import Factors
from shelfwise.operators.recommend import (
    most_popular_unseen,
    recommend,
    similar_books,
    title_grid,
)
from shelfwise.operators.segments import cluster_users
from shelfwise.operators.shortlists import approx_recommend
from shelfwise.operators.sides import BOOK, USER, Side, count_by
from shelfwise.operators.specs import HIGH_RANK, LOW_RANK
from shelfwise.plans.inputs import load_rated_pairs, load_raw_ratings
from shelfwise.sources.scratch import materialize
from shelfwise.sources.store import Store
from shelfwise.sources.tables import read_table, read_tables


def recommend_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requesting user's top ten books from the requested model, with titles."""
    requests, books = read_tables(spark, data_dir, "rec_requests", "books")
    recs = recommend(
        Factors.read(spark, data_dir), requests.select("model_name", "user_id")
    )
    return with_titles(recs, books)


def recommendation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot recommendations to one row of ten short titles per requesting user and model."""
    requests, books = read_tables(spark, data_dir, "rec_requests", "books")
    recs = recommend(Factors.read(spark, data_dir), requests.select("user_id"))
    return title_grid(with_titles(recs, books, short=True))


def recommend_unseen_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top ten unseen books for every user in the low-rank model."""
    model = Factors.read(spark, data_dir).only(LOW_RANK.name)
    recs = recommend(model, seen=load_raw_ratings(spark, data_dir)).drop("model_name")
    return Store(spark, output_dir).publish_table("recommendations", recs)


def approx_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top ten books for every user in the high-rank model from a candidate set."""
    return approx_recommend(Factors.read(spark, data_dir).only(HIGH_RANK.name))


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the most rated unseen books to requesting users who are not in any model."""
    requests, user_factors, ratings, books = read_tables(
        spark, data_dir, "rec_requests", "user_factors", "book_ratings", "books"
    )
    cold_users = (
        requests.select("user_id")
        .dropna()
        .distinct()
        .join(user_factors, "user_id", "left_anti")
    )
    popularity = count_by(cleaning.get_rated_pairs(ratings), "isbn", "popularity")
    fallback_cols = {"model_name": F.lit("most_rated")}
    recs = most_popular_unseen(
        materialize(cold_users).withColumns(fallback_cols),
        popularity.withColumns(fallback_cols),
        ratings,
    )
    return with_titles(
        recs.drop("model_name").withColumnRenamed("popularity", "n_raters"), books
    )


def similar_books_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's ten nearest neighbors in the low-rank model, for "more like this" lists."""
    book_factors = read_table(spark, data_dir, "book_factors")
    return similar_books(book_factors.filter(F.col("model_name") == LOW_RANK.name))


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latent factors for users missing from the low-rank model, without retraining."""
    return _fold_in(spark, data_dir, USER)


def fold_in_new_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latent factors for books missing from the low-rank model so it can recommend them."""
    return _fold_in(spark, data_dir, BOOK)


def warm_start_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the low-rank model from its current factors, save it and return loss per iteration."""
    factors = Factors.read(spark, data_dir)
    refreshed, loss_history = least_squares.refresh_factors(
        load_rated_pairs(spark, data_dir), factors, LOW_RANK
    )
    refreshed.publish(Store(spark, output_dir))
    return loss_history


def cold_book_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for unrated books from their catalog metadata."""
    return predict_unrated_books(
        read_table(spark, data_dir, "books"), load_rated_pairs(spark, data_dir)
    )


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by their latent factors in the low-rank model."""
    user_factors = read_table(spark, data_dir, "user_factors")
    return cluster_users(user_factors.filter(F.col("model_name") == LOW_RANK.name))


def _fold_in(spark: SparkSession, data_dir: str, side: Side) -> DataFrame:
    factors = Factors.read(spark, data_dir)
    new_factors = least_squares.fold_in(
        load_rated_pairs(spark, data_dir), factors, LOW_RANK, side
    )
    weights = new_factors.select(
        "*", F.posexplode("features").alias("dimension", "weight")
    )
    return weights.select(side.key, "dimension", "n_ratings", "weight")
