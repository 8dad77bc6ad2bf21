"""Cluster users into segments by their factor vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import DEFAULT_SEED
from shelfwise.functions.numeric import squared_distance
from shelfwise.sources.scratch import materialize
from shelfwise.sources.tables import create_literal_df

N_SEGMENTS = 8


def cluster_users(
    users: DataFrame, n_segments: int = N_SEGMENTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each user's k-means ``segment``, its size and the squared distance to its centroid.

    When most users share a few vectors, k-means may find fewer segments than requested. Each empty
    segment is then seeded with the vector farthest from its centroid, unless all distances are 0.
    """
    users = users.select("user_id", "features")
    assignments = users.withColumn("segment", F.lit(0))
    if not users.isEmpty():
        points = users.withColumn("point", array_to_vector("features"))
        k_means = KMeans(
            k=n_segments,
            seed=seed,
            maxIter=30,
            tol=0,
            featuresCol="point",
            predictionCol="segment",
        )
        assignments = materialize(k_means.fit(points).transform(points).drop("point"))

    with_stats, used_segments = _compute_segment_stats(assignments)
    for empty_segment in sorted(set(range(n_segments)) - used_segments):
        farthest = with_stats.orderBy(F.desc("squared_distance"), "user_id").first()
        if farthest is None or farthest["squared_distance"] == 0:
            break
        should_reassign = F.col("features") == F.lit(farthest["features"])
        assignments = assignments.withColumn(
            "segment",
            F.when(should_reassign, empty_segment).otherwise(F.col("segment")),
        )
        with_stats, _ = _compute_segment_stats(assignments)
    return with_stats.select("user_id", "segment", "segment_size", "squared_distance")


def _compute_segment_stats(assignments: DataFrame) -> tuple[DataFrame, set[int]]:
    """Return users with segment size and squared centroid distance, and the non-empty segments."""
    by_dimension = assignments.select("segment", F.posexplode("features")).groupBy(
        "segment", "pos"
    )
    means = by_dimension.agg(F.count("*").alias("size"), F.avg("col").alias("mean"))
    centroid = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"]
    segments = means.groupBy("segment").agg(F.max("size"), centroid).collect()
    centroids = create_literal_df(
        assignments.sparkSession,
        segments,
        "segment int, segment_size bigint, centre array<double>",
    )
    with_stats = assignments.join(F.broadcast(centroids), "segment")
    with_stats = with_stats.withColumn(
        "squared_distance", squared_distance("features", "centre")
    )
    return with_stats, {segment["segment"] for segment in segments}
