"""Group near-duplicate texts within each host, using only built-in Spark functions.

Texts that match on a band of their smallest shingle hashes share an LSH bucket. Each text is
compared only with the first member of each of its buckets, so the cost stays linear regardless of
group size. Candidate pairs are linked based on the similarity of their full shingle sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import let, index_range
from shelfwise.operators.graph import find_component_roots
from shelfwise.operators.joins import counted_join, skew_join
from shelfwise.sources.scratch import materialize

_SHINGLE_WORDS = 3
_N_BANDS = 12
_HASHES_PER_BAND = 3
# Keep enough of each text's smallest hashes to fill nearly every band.
_SKETCH_HASHES = 96


def group_near_duplicates(
    docs: DataFrame, min_similarity: float, rank: Column
) -> DataFrame:
    """Return each ``content`` that has a near-duplicate, with its ``group`` and a ``leads`` flag.

    ``docs`` must contain ``doc_id``, ``host``, ``text`` and ``content`` (a hash of host and text).
    Texts are linked if their three-word shingles, ignoring case and punctuation, have a Jaccard
    similarity of at least ``min_similarity``. ``leads`` marks the group's representative: the text
    with the lowest ``rank``, with ties broken by the lowest id.
    """
    pairs = materialize(_find_candidate_pairs(docs))
    candidate_keys = pairs.select(
        F.explode(F.array("content", "first")).alias("content")
    )
    texts = counted_join(
        docs, candidate_keys, 2 * pairs.count(), "content", "left_semi"
    )
    texts = texts.groupBy("content", "text").agg(F.min("doc_id").alias("doc_id"))
    sort_key = F.struct(
        rank.alias("rank"),
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        "content",
    )
    texts = materialize(
        texts.select(
            "content",
            sort_key.alias("order"),
            _shingle_hashes(F.col("text")).alias("windows"),
        )
    )

    shingles = texts.select("content", "windows")
    shingle_pairs = skew_join(pairs, shingles, "content")
    shingle_pairs = skew_join(
        shingle_pairs, shingles.toDF("first", "first_windows"), "first"
    )
    similarity = let(
        F.size(F.array_intersect("windows", "first_windows")),
        lambda n_shared: n_shared
        / (F.size("windows") + F.size("first_windows") - n_shared),
    )
    roots = find_component_roots(
        shingle_pairs.filter(similarity >= min_similarity).select("content", "first")
    )

    members = (
        roots.union(roots.select("root", "root")).toDF("content", "group").distinct()
    )
    members = skew_join(members, texts.select("content", "order"), "content")
    leaders = members.groupBy("group").agg(F.min("order")["content"].alias("leader"))
    is_leader = (F.col("content") == F.col("leader")).alias("leads")
    return materialize(
        skew_join(members, leaders, "group").select("content", "group", is_leader)
    )


def _find_candidate_pairs(docs: DataFrame) -> DataFrame:
    """Pair each ``content`` with the ``first`` member of its LSH buckets, excluding self-pairs."""
    buckets = F.explode(_lsh_buckets(F.col("host"), _shingle_hashes(F.col("text"))))
    members = materialize(docs.select("content", buckets.alias("bucket")))
    bucket_bounds = members.groupBy("bucket").agg(
        F.min("content").alias("first"), F.max("content").alias("last")
    )
    pairs = skew_join(
        members, bucket_bounds.filter(F.col("first") != F.col("last")), "bucket"
    )
    return (
        pairs.filter(F.col("content") != F.col("first"))
        .select("content", "first")
        .distinct()
    )


def _lsh_buckets(host: Column, shingles: Column) -> Column:
    def hash_bands(sketch: Column) -> Column:
        def get_band(band_index: Column) -> Column:
            band_hashes = F.filter(
                sketch, lambda shingle: F.pmod(shingle, F.lit(_N_BANDS)) == band_index
            )
            return F.slice(band_hashes, 1, _HASHES_PER_BAND)

        bands = F.transform(index_range(F.lit(_N_BANDS)), get_band)
        non_empty_bands = F.filter(bands, lambda hashes: F.size(hashes) > 0)
        return F.transform(non_empty_bands, lambda hashes: F.xxhash64(host, hashes))

    return let(F.slice(F.sort_array(shingles), 1, _SKETCH_HASHES), hash_bands)


def _shingle_hashes(text: Column) -> Column:
    """Return the distinct shingle hashes. A text shorter than a shingle yields a single hash."""

    def hash_shingles(words: Column) -> Column:
        starts = index_range(F.greatest(F.size(words) - (_SHINGLE_WORDS - 1), F.lit(1)))
        return F.transform(
            starts,
            lambda start: F.hash(
                *(F.get(words, start + offset) for offset in range(_SHINGLE_WORDS))
            ),
        )

    normalized_words = F.regexp_extract_all(
        F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_distinct(let(normalized_words, hash_shingles))
