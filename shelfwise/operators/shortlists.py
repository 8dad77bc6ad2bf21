"""Approximate top-N recommendations that avoid scoring every book for every user.

Users with similar factor directions prefer the same books. Users are clustered by direction, each
cluster shortlists books by an optimistic score estimate, and its users are scored exactly against
that shortlist only. The number of clusters scales with the square root of the user count, and the
shortlist length with the square root of the book count.

If many recommendations come from the lower half of a shortlist, good candidates probably lie past
its cutoff, so the cluster is retried with a longer one. A model with weak cluster structure
therefore gets longer shortlists rather than worse recommendations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import unit_vector
from shelfwise.operators.arrays import to_list_array, to_matrix
from shelfwise.operators.book_blocks import BookBlocks, rough_clusters
from shelfwise.operators.factors import Factors
from shelfwise.operators.recommend import LIST_LENGTH
from shelfwise.operators.sides import union_all
from shelfwise.operators.top_scores import top_scores
from shelfwise.sources.scratch import materialize
from shelfwise.sources.tables import create_literal_df

# Books are shortlisted by their mean score in the cluster plus this many standard deviations.
_OPTIMISM = 2.5
_LENGTHENING = 4


def approx_recommend(
    model: Factors,
    n: int = LIST_LENGTH,
    max_lower_share: float = 0.08,
    first_length: int | None = None,
) -> DataFrame:
    """Return the approximate top ``n`` books, with exact scores, for every user of one model.

    ``max_lower_share`` is the maximum fraction of a cluster's recommendations that may come from
    the lower half of its shortlist. The fraction of true top books missed is usually much lower.
    """
    n_users = model.users.count()
    mean_features = Summarizer.mean(array_to_vector("features"))
    book_stats = (
        model.books.groupBy("model_name").agg(F.count("*"), mean_features).first()
    )
    if not n_users or not book_stats:
        return top_scores(model.users, model.books, "user_id", n).drop("model_name")
    _, n_books, mean_book_vector = book_stats

    is_nonzero = F.exists("features", lambda weight: weight != 0)
    direction = F.when(is_nonzero, unit_vector("features")).otherwise(F.col("features"))
    users = model.users.withColumn("direction", direction)
    users = rough_clusters(users, "direction", math.isqrt(n_users) // 8)
    users = materialize(users.select("cluster", "user_id", "features"))
    centres, covariance = _compute_cluster_stats(users)
    books = BookBlocks.of(
        _append_score_stddev(model.books, mean_book_vector.toArray(), covariance), "all"
    )

    results = []
    length = max(2 * n, first_length or 8 * math.isqrt(n_books))
    while centres:
        shortlists = _shortlists(centres, books, length).join(model.books, "isbn")
        shortlists = materialize(
            shortlists.select("cluster", "place", "isbn", "features")
        )
        pending_users = users.filter(F.col("cluster").isin(list(centres)))
        recommendations = materialize(
            top_scores(pending_users, shortlists, "user_id", n, group="cluster")
        )
        shares = (
            _compute_lower_half_shares(recommendations, shortlists, length)
            if length < n_books
            else {}
        )
        centres = {
            cluster: centres[cluster]
            for cluster in shares
            if shares[cluster] > max_lower_share
        }
        results.append(recommendations.filter(~F.col("cluster").isin(list(centres))))
        length *= _LENGTHENING
    return union_all(results).drop("cluster")


def _compute_cluster_stats(
    users: DataFrame,
) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Return each cluster's mean direction and the pooled within-cluster covariance."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["features"])
            clusters = batch["cluster"].to_numpy()
            directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
                1e-300
            )
            cluster_ids, inverse, counts = np.unique(
                clusters, return_inverse=True, return_counts=True
            )
            sums = np.zeros((len(cluster_ids), vectors.shape[1]))
            np.add.at(sums, inverse, directions)
            gram = (directions.T @ directions).ravel()
            keys = pa.array([*cluster_ids, None], pa.int32())
            yield pa.record_batch(
                {"cluster": keys, "n": [*counts, 0], "sums": [*sums, gram]}
            )

    # The null-cluster row holds the Gram matrix: the sum of the outer products of all directions.
    partial_sums = users.mapInArrow(
        compute_partial_sums, "cluster int, n long, sums array<double>"
    )
    totals = partial_sums.groupBy("cluster").agg(
        F.sum("n"), vector_to_array(Summarizer.sum(array_to_vector("sums")))
    )
    totals = {
        cluster: (size, np.array(sums)) for cluster, size, sums in totals.collect()
    }
    _, gram = totals.pop(None)
    between_scatter = sum(np.outer(sums, sums) / size for size, sums in totals.values())
    covariance = (gram.reshape(between_scatter.shape) - between_scatter) / sum(
        size for size, _ in totals.values()
    )
    return {
        cluster: sums / size for cluster, (size, sums) in totals.items()
    }, covariance


def _append_score_stddev(
    books: DataFrame, mean_vector: np.ndarray, covariance: np.ndarray
) -> DataFrame:
    """Append to each vector the within-cluster stddev of its score minus the mean book's score."""

    @F.arrow_udf("array<double>")
    def append_stddev(features: pa.Array) -> pa.Array:
        vectors = to_matrix(features)
        variances = (
            (vectors - mean_vector) @ covariance * (vectors - mean_vector)
        ).sum(axis=1)
        return to_list_array(np.column_stack([vectors, np.sqrt(variances.clip(0))]))

    return books.select(
        F.lit(0).alias("all"), "isbn", append_stddev("features").alias("features")
    )


def _shortlists(
    centres: dict[int, np.ndarray], books: BookBlocks, length: int
) -> DataFrame:
    """Return each cluster's top ``length`` candidate books by optimistic score.

    The book vectors end with their standard deviation, so this score is a single dot product.
    """
    rows = [(0, cluster, [*centre, _OPTIMISM]) for cluster, centre in centres.items()]
    schema = "all int, cluster int, features array<double>"
    queries = create_literal_df(books.blocks.sparkSession, rows, schema)
    return top_scores(queries, books, "cluster", length, group="all")


def _compute_lower_half_shares(
    recommendations: DataFrame, shortlists: DataFrame, length: int
) -> dict[int, float]:
    book_counts = (
        recommendations.groupBy("cluster", "isbn")
        .count()
        .join(shortlists, ["cluster", "isbn"])
    )
    lower_half_count = F.when(F.col("place") > length // 2, F.col("count")).otherwise(0)
    return dict(
        book_counts.groupBy("cluster")
        .agg(F.sum(lower_half_count) / F.sum("count"))
        .collect()
    )
