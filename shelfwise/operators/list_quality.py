"""Evaluate recommendation lists: ranking metrics, catalogue coverage and overlap between models."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import get_interactions
from shelfwise.operators.factors import Factors
from shelfwise.operators.joins import counted_join
from shelfwise.operators.recommend import LIST_LENGTH, most_popular_unseen, recommend
from shelfwise.operators.sides import PAIR_KEY, count_by, union_all
from shelfwise.session import run_concurrently
from shelfwise.sources.scratch import materialize

_MODEL_USER_KEY = ["model_name", "user_id"]


def compute_ranking_metrics(
    factors: Factors, history: DataFrame, liked: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall, hit rate and NDCG for each model and a popularity baseline.

    Both rank the model's books, excluding those in the user's ``history``. A recommendation is a
    hit if the user-book pair is in ``liked``. Users for whom no hit is possible are excluded.
    """
    liked = materialize(
        factors.predict(get_interactions(liked)).select(*_MODEL_USER_KEY, "isbn")
    )
    users_with_likes = materialize(liked.select("user_id").distinct())
    # Popularity uses the full history, but excluding seen books only needs users with likes.
    seen = counted_join(
        history.select(*PAIR_KEY),
        users_with_likes,
        users_with_likes.count(),
        "user_id",
        "left_semi",
    )
    seen = materialize(get_interactions(seen))
    relevant = materialize(liked.join(seen, PAIR_KEY, "left_anti"))
    eval_users = relevant.groupBy(*_MODEL_USER_KEY).agg(
        F.count("*").alias("n_relevant")
    )
    books = factors.books.select("model_name", "isbn")
    popularity = count_by(get_interactions(history), "isbn", "popularity")
    books = books.join(popularity, "isbn", "left").fillna(0)
    rankers = {
        "factors": lambda: recommend(
            factors, eval_users.select(*_MODEL_USER_KEY), seen, n
        ),
        "popularity": lambda: most_popular_unseen(eval_users, books, seen, n),
    }

    def run_ranker(ranker: str) -> DataFrame:
        return rankers[ranker]().select(
            *_MODEL_USER_KEY, "isbn", "place", F.lit(ranker).alias("ranker")
        )

    recommendations = union_all(
        run_concurrently(history.sparkSession, run_ranker, rankers)
    )
    hits = recommendations.join(relevant, [*_MODEL_USER_KEY, "isbn"]).groupBy(
        *_MODEL_USER_KEY, "ranker"
    )
    hits = hits.agg(
        F.count("*").alias("hits"), F.sum(1 / F.log2(F.col("place") + 1)).alias("gain")
    )
    ideal_dcgs = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    ideal_dcg = F.lit(ideal_dcgs)[F.least("n_relevant", F.lit(n)) - 1]
    return (
        eval_users.withColumn("ranker", F.explode(F.lit(list(rankers))))
        .join(hits, [*_MODEL_USER_KEY, "ranker"], "left")
        .fillna(0, ["hits", "gain"])
        .groupBy("model_name", "ranker")
        .agg(
            F.count("*").alias("n_users"),
            F.avg(F.col("hits") / n).alias(f"precision_at_{n}"),
            F.avg(F.col("hits") / F.col("n_relevant")).alias(f"recall_at_{n}"),
            F.avg(F.signum("hits")).alias("hit_rate"),
            F.avg(F.col("gain") / ideal_dcg).alias(f"ndcg_at_{n}"),
        )
    )


def coverage(
    recommendations: DataFrame, factors: Factors, history: DataFrame
) -> DataFrame:
    """Compute each model's catalogue coverage, exposure Gini and mean recommendation popularity.

    The Gini coefficient requires books sorted by exposure. Books with equal exposure are grouped
    first, so only a histogram has to be sorted.
    """
    book_key = ["model_name", "isbn"]
    exposure = F.col("exposure")
    bin_size = F.col("size")
    histogram = (
        factors.books.select(*book_key)
        .join(
            recommendations.groupBy(*book_key).agg(F.count("*").alias("exposure")),
            book_key,
            "left",
        )
        .join(count_by(history, "isbn", "popularity"), "isbn", "left")
        .fillna(0)
        .groupBy("model_name", "exposure")
        .agg(F.count("*").alias("size"), F.sum("popularity").alias("popularity"))
    )
    model_window = Window.partitionBy("model_name")
    # Mean of the Gini weight 2i - n - 1 over the ranks i that a bin spans among all n books.
    gini_weight = (
        2 * F.sum(bin_size).over(model_window.orderBy(exposure))
        - bin_size
        - F.sum(bin_size).over(model_window)
    )
    bin_exposure = exposure.cast("double") * bin_size
    n_recommended = F.sum(F.when(exposure > 0, bin_size).otherwise(0))
    mean_popularity = F.try_divide(
        F.sum(exposure * 1.0 * F.col("popularity")), F.sum(bin_exposure)
    )
    metrics = histogram.withColumn("lean", gini_weight).groupBy("model_name")
    metrics = metrics.agg(
        F.sum(bin_size).alias("n_books"),
        n_recommended.alias("n_recommended"),
        (n_recommended / F.sum(bin_size)).alias("coverage"),
        F.try_divide(
            F.sum(F.col("lean") * bin_exposure), F.sum(bin_size) * F.sum(bin_exposure)
        ).alias("gini"),
        mean_popularity.alias("mean_popularity"),
    )
    return count_by(factors.users, "model_name", "n_users").join(metrics, "model_name")


def compute_list_overlap(
    factors: Factors, model_a: str, model_b: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Count the users common to both models by how many books (0 to ``n``) their lists share."""
    models = Factors.combine([factors.only(model_a), factors.only(model_b)])
    common_users = materialize(
        count_by(models.users, "user_id").filter(F.col("n") == 2).select("user_id")
    )
    by_pair = recommend(models, common_users, n=n).groupBy(*PAIR_KEY)
    shared = by_pair.agg(F.count("*").alias("n"), F.max("place").alias("place")).filter(
        "n = 2"
    )
    per_user = union_all([common_users, shared]).groupBy("user_id")
    per_user = per_user.agg(
        F.count("isbn").cast("int").alias("n_shared"), F.min("place").alias("place")
    )
    overlap_sizes = common_users.sparkSession.range(0, n + 1, 1, 1).selectExpr(
        "int(id) AS n_shared"
    )
    return (
        union_all([per_user, overlap_sizes])
        .groupBy("n_shared")
        .agg(
            F.count("user_id").alias("n_users"),
            F.count_if(F.col("place") == 1).alias("n_same_first"),
        )
    )
