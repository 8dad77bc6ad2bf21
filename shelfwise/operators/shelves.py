"""Find users with similar sets of books, using MinHash LSH and an exact Jaccard check."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import DEFAULT_SEED
from shelfwise.operators.joins import skew_join
from shelfwise.operators.overlap import overlapping_pairs
from shelfwise.operators.sides import count_by
from shelfwise.sources.scratch import materialize

_BOOKS_PER_SIGNATURE = 3
_BOOKS_PER_SLICE = 50_000


def find_similar_shelves(
    shelves: DataFrame,
    min_jaccard: float = 0.5,
    min_books: int = 10,
    false_negative_rate: float = 0.002,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find pairs of users whose shelves have a Jaccard similarity of at least ``min_jaccard``.

    ``shelves`` must hold distinct (``user_id``, ``isbn``) rows. All reported values are exact.
    A pair right at the threshold is missed with a probability of about ``false_negative_rate``,
    and more similar pairs are missed far less often.
    """
    shelves = materialize(shelves)
    shelf_sizes = materialize(
        count_by(shelves, "user_id").filter(F.col("n") >= min_books)
    )
    band_miss_probability = max(
        1 - min_jaccard**_BOOKS_PER_SIGNATURE, false_negative_rate
    )
    n_bands = math.ceil(math.log(false_negative_rate, band_miss_probability))
    # Partition by user, salting very large shelves, so signatures are aggregated map-side.
    salt = F.pmod(F.hash("isbn"), F.ceil(F.col("n") / _BOOKS_PER_SLICE))
    partitioned = skew_join(shelves, shelf_sizes, "user_id").repartition(
        "user_id", salt
    )
    buckets = materialize(_assign_lsh_buckets(partitioned, n_bands, seed))

    candidates = overlapping_pairs(buckets, "user_id", "bucket", min_common=1).select(
        F.least("a", "b").alias("user_a"), F.greatest("a", "b").alias("user_b")
    )
    for suffix in "ab":
        candidates = skew_join(
            candidates,
            shelf_sizes.toDF(f"user_{suffix}", f"n_{suffix}"),
            f"user_{suffix}",
        )
    candidates = candidates.filter(
        F.least("n_a", "n_b") / F.greatest("n_a", "n_b") >= min_jaccard
    )

    user_a_books = skew_join(candidates, shelves.toDF("user_a", "isbn"), "user_a")
    shared_books = skew_join(
        user_a_books, shelves.toDF("user_b", "isbn"), ["user_b", "isbn"]
    )
    shared_counts = shared_books.groupBy(*candidates.columns).agg(
        F.count("*").alias("n_shared")
    )
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    similarities = shared_counts.select(
        "user_a", "user_b", "n_shared", jaccard.alias("jaccard")
    )
    return similarities.filter(F.col("jaccard") >= min_jaccard)


def _assign_lsh_buckets(shelves: DataFrame, n_bands: int, seed: int) -> DataFrame:
    """Assign each user one LSH bucket per band.

    Each band hashes the catalogue into three bins, and a shelf's signature is its minimum hash in
    each bin. Unlike three independent MinHashes, these always come from different books, so a
    popular book determines at most one of the three.
    """
    hashed = shelves.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(n_bands))).alias("band")
    )
    hashed = hashed.withColumn("hash", F.xxhash64(F.lit(seed), "band", "isbn"))
    hash_bin = F.pmod("hash", F.lit(_BOOKS_PER_SIGNATURE))
    min_hashes = (
        F.min(F.when(hash_bin == i, F.col("hash"))) for i in range(_BOOKS_PER_SIGNATURE)
    )
    signatures = hashed.groupBy("user_id", "band").agg(
        F.xxhash64(*min_hashes).alias("bucket")
    )
    return signatures.select("user_id", "bucket")
