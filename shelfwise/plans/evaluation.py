"""Jobs that evaluate the saved models on ratings received after training."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import utc_week
from shelfwise.functions.numeric import TIE_DECIMALS, squared_error
from shelfwise.operators import accuracy, list_quality
from shelfwise.operators.cleaning import cast_ratings_to_float
from shelfwise.operators.events import filter_rate_events
from shelfwise.operators.factors import Factors
from shelfwise.operators.recommend import recommend
from shelfwise.operators.specs import HIGH_RANK, LOW_RANK
from shelfwise.plans.inputs import new_ratings, load_rated_pairs, load_raw_ratings
from shelfwise.sources.tables import read_tables

LIKED_FROM = 8
BLEND_CUTOFF = datetime(2025, 3, 15, tzinfo=UTC)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new rating with every model that has factors for its user and book."""
    predictions = _predict_new_ratings(spark, data_dir).withColumn(
        "squared_error", squared_error()
    )
    return cast_ratings_to_float(predictions)


def rmse_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE and MAE on the new ratings, and count cold-start ratings."""
    return accuracy.overall_errors(
        new_ratings(spark, data_dir), Factors.read(spark, data_dir)
    )


def rmse_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE per user, to identify users with poor predictions."""
    return accuracy.user_errors(_predict_new_ratings(spark, data_dir))


def rmse_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each model's weekly per-user RMSE, with 20 bins from 0 to 5."""
    factors = Factors.read(spark, data_dir)
    ratings = new_ratings(spark, data_dir, "received_at")
    predictions = factors.predict(ratings.withColumn("week", utc_week("received_at")))
    errors = accuracy.user_errors(predictions, "week").withColumn(
        "rmse", F.round("rmse", TIE_DECIMALS)
    )
    return accuracy.error_histogram(errors, factors.model_names()).drop("n_errors")


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models' RMSE by user activity level, weighted by rating and by user."""
    return accuracy.errors_by_activity(
        _predict_new_ratings(spark, data_dir), load_rated_pairs(spark, data_dir)
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per prediction band, with raw and clipped RMSE."""
    return accuracy.calibration(_predict_new_ratings(spark, data_dir))


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate simple mean predictors on the new ratings, as baselines for the models."""
    return accuracy.baseline_errors(
        new_ratings(spark, data_dir), load_rated_pairs(spark, data_dir)
    )


def model_blend(
    spark: SparkSession, data_dir: str, cutoff: datetime = BLEND_CUTOFF
) -> DataFrame:
    """Fit a linear blend of the two models on ratings before ``cutoff`` and test it on the rest."""
    predictions = _predict_new_ratings(spark, data_dir, "received_at")
    return accuracy.blend(predictions, HIGH_RANK.name, LOW_RANK.name, cutoff)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-10 ranking metrics on later liked books, per model and popularity baseline."""
    history, events = read_tables(spark, data_dir, "book_ratings", "rating_events")
    liked = filter_rate_events(events).filter(F.col("book_rating") >= LIKED_FROM)
    return list_quality.compute_ranking_metrics(
        Factors.read(spark, data_dir), history, liked
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's catalogue coverage and the Gini coefficient of its recommendations."""
    factors = Factors.read(spark, data_dir)
    history = load_raw_ratings(spark, data_dir)
    return list_quality.coverage(recommend(factors), factors, history)


def model_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the two models' top-10 recommendations for each user."""
    return list_quality.compute_list_overlap(
        Factors.read(spark, data_dir), HIGH_RANK.name, LOW_RANK.name
    )


def _predict_new_ratings(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return Factors.read(spark, data_dir).predict(new_ratings(spark, data_dir, *extra))
