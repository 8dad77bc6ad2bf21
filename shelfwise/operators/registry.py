"""Model registry: track each model's serving version and decide whether to promote a new one."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import rmse
from shelfwise.operators.factors import Factors
from shelfwise.sources.store import Store, Version
from shelfwise.sources.tables import create_literal_df


def compare_models(
    old_factors: Factors,
    new_factors: Factors,
    ratings: DataFrame,
    model_names: Sequence[str],
) -> DataFrame:
    """Compare each model's old and new versions by number of ratings scored and by RMSE.

    RMSE is computed on the ratings that both versions can score. The new version is ``promoted``
    if its RMSE is lower.
    """
    model_ratings = ratings.withColumn(
        "model_name", F.explode(F.lit(list(model_names)))
    )
    scored_by_both = F.isnotnull("old") & F.isnotnull("new")
    scores_by_model = new_factors.score(
        old_factors.score(model_ratings, "old"), "new"
    ).groupBy("model_name")
    metrics = scores_by_model.agg(
        *(F.count(version).alias(f"n_{version}") for version in ("old", "new")),
        F.count_if(scored_by_both).alias("n_both"),
        *(
            rmse(F.when(scored_by_both, F.col(version))).alias(f"{version}_rmse")
            for version in ("old", "new")
        ),
    )
    metrics = metrics.withColumn("promoted", F.col("new_rmse") < F.col("old_rmse"))
    all_models = create_literal_df(
        ratings.sparkSession, zip(model_names), "model_name string"
    )
    defaults = {"n_old": 0, "n_new": 0, "n_both": 0, "promoted": False}
    return all_models.join(metrics, "model_name", "left").fillna(defaults)
