"""Prediction error of the saved models on incoming ratings, over sliding weekly windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.dates import utc_day
from shelfwise.functions.numeric import squared_error
from shelfwise.operators.events import new_ratings
from shelfwise.operators.factors import Factors
from shelfwise.operators.sides import union_all
from shelfwise.sources.changelog import Changelog, ChangelogTable
from shelfwise.sources.store import Store, Version
from shelfwise.streaming.running import write_stream_to_changelog

ERROR_TOTALS = ChangelogTable(
    "error_totals",
    "model_name string, window_start date, n_ratings bigint, n_scored bigint, squares double",
    key=("model_name", "window_start"),
)


def start(
    events: DataFrame,
    factors: Factors,
    store: Store,
    every: str | None = None,
    days: int = 7,
) -> list[StreamingQuery]:
    """Score each new rating once and aggregate errors over sliding windows of ``days`` UTC days."""
    changelog = Changelog(store, [ERROR_TOTALS])
    model_names = F.lit([name for (name,) in factors.model_names().collect()]).cast(
        "array<string>"
    )
    window = F.window("rated_at", f"{days} days", "1 day")

    def process_batch(ratings: DataFrame, version: Version) -> None:
        rating_counts = ratings.groupBy(window).agg(F.count("*").alias("n_ratings"))
        scored = factors.predict(ratings).groupBy("model_name", window)
        scored = scored.agg(
            F.count("*").alias("n_scored"), F.sum(squared_error()).alias("squares")
        )
        deltas = union_all(
            [rating_counts.withColumn("model_name", F.explode(model_names)), scored]
        )
        deltas = deltas.withColumn("window_start", utc_day("window.start"))
        version.write(ERROR_TOTALS.name, changelog.added_to(ERROR_TOTALS, deltas))

    return write_stream_to_changelog(
        new_ratings(events.dropna(subset="rated_at"), "rated_at"),
        changelog,
        process_batch,
        every,
    )


def read(store: Store) -> DataFrame:
    """Return the counts of received and scored ratings and the RMSE per model and window."""
    totals = Changelog(store, [ERROR_TOTALS]).read(ERROR_TOTALS).fillna({"n_scored": 0})
    return totals.withColumn("rmse", F.sqrt(F.try_divide("squares", "n_scored"))).drop(
        "squares"
    )
