"""Near-duplicate clustering with ProbMinHash sketches, LSH banding and exact verification.

1. Deduplicate documents that have identical weighted shingles.
2. Bucket together documents whose sketches match in a band.
3. Compare each document with the first member of each of its buckets. This connects most of a
   group of duplicates in linear time.
4. If a bucket still spans several clusters, compare the cross-cluster pairs, each in the first band
   it shares. Bucket sizes are not capped.

Each comparison first estimates similarity from the sketches. Texts are fetched only for candidate
pairs that may reach the threshold, and an edge is created only if their exact similarity does.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import DEFAULT_SEED
from shelfwise.llm.batches import strings_to_buffers, slice_batches
from shelfwise.llm.columns import text_or_empty
from shelfwise.llm.linking import (
    find_connected_components,
    get_tile_pairs,
    assign_tiles,
)
from shelfwise.llm.prob_minhash import Shingles
from shelfwise.operators.joins import counted_join, skew_join
from shelfwise.sources.scratch import materialize

_SKETCH_SLICE_BYTES = 1 << 19
_ROUNDING = 1e-9
# One ID can map to several texts, so the join key also includes the text hash (``wording``).
_TEXT_KEY = ["doc_id", "wording"]


@dataclass(frozen=True)
class NearDuplicateOptions:
    """Similarity settings and per-task block size limits for near-duplicate detection.

    For a pair exactly at ``threshold``, LSH banding and the sketch estimate each have a false
    negative probability of at most ``miss_chance``. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-5
    block_bytes: int = 2 << 20
    block_docs: int = 512
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1")

    @property
    def band_registers(self) -> int:
        """Registers per band, targeting a 30% per-band collision probability at the threshold."""
        return min(16, max(1, int(math.log(0.3, self.threshold))))

    @property
    def n_bands(self) -> int:
        """Number of bands needed to keep the false negative probability within ``miss_chance``."""
        return math.ceil(
            math.log(self.miss_chance, 1 - self.threshold**self.band_registers)
        )

    @property
    def min_equal_registers(self) -> int:
        """Minimum number of matching registers for a candidate pair.

        A pair at the threshold has fewer matches with probability at most ``miss_chance``.
        """
        n = self.n_bands * self.band_registers
        p = self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)


def cluster_near_duplicates(
    docs: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Return each ``doc_id`` with ``class_id``, the smallest ID in its cluster, and a ``kept`` flag.

    Clusters are connected components in which two documents share an edge if the similarity of
    their :class:`Shingles` reaches the threshold. Null, empty and blank texts are duplicates of
    each other. Rows that share an ID are treated as one document that can match through any of its
    texts, and ``n_rows`` counts them. Rows with a null ID are never compared and produce a single
    output row marked ``kept``. All other columns are dropped.
    """
    normalized_docs = docs.select(
        docs["doc_id"].cast("long"), text_or_empty().alias("text")
    )
    texts = normalized_docs.filter(F.col("doc_id").isNotNull()).withColumn(
        "wording", F.xxhash64("text")
    )
    sketches = materialize(_compute_sketches(texts, options))
    distinct_sketches = sketches.groupBy("digest", "sketch").agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("wording", "doc_id").alias("wording"),
        F.max("load").alias("load"),
    )
    has_duplicate_rows = (
        not sketches.groupBy(_TEXT_KEY).count().filter("count > 1").isEmpty()
    )
    search = _SearchInputs(
        texts, has_duplicate_rows, materialize(distinct_sketches), options
    )

    members = search.bucket_members()
    star_members = members.filter(
        "doc_id != first_id or wording = first_wording"
    ).select(
        F.xxhash64("first_id", "first_wording").alias("bucket"),
        F.lit(0).alias("band"),
        *_TEXT_KEY,
        "load",
        (F.col("doc_id") == F.col("first_id")).cast("long").alias("part"),
    )
    star_edges = search.links_across_parts(star_members.distinct())

    roots = find_connected_components(star_edges).toDF("doc_id", "root")
    large_bucket_members = counted_join(
        members.filter("n_members > 2"), roots, roots.count(), "doc_id", "left"
    )
    part = F.coalesce("root", "doc_id").alias("part")
    large_bucket_members = large_bucket_members.select(
        "bucket", "band", *_TEXT_KEY, "load", part
    )
    cross_cluster_edges = search.links_across_parts(large_bucket_members)

    canonical_ids = search.sketches.select("digest", F.col("doc_id").alias("original"))
    duplicate_edges = skew_join(sketches, canonical_ids, "digest").filter(
        "doc_id != original"
    )
    duplicate_edges = materialize(duplicate_edges.select("doc_id", "original"))
    roots = find_connected_components(
        roots.union(cross_cluster_edges).union(duplicate_edges)
    ).toDF("doc_id", "root")

    row_counts = normalized_docs.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
    return row_counts.join(roots, "doc_id", "left").select(
        "doc_id",
        F.coalesce("root", "doc_id").alias("class_id"),
        F.col("root").isNull().alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Keep one row per :func:`cluster_near_duplicates` cluster, plus all rows with a null ID."""
    clusters = cluster_near_duplicates(docs, options).filter("doc_id is not null")
    affected_ids = materialize(
        clusters.filter("not kept or n_rows > 1").select("doc_id", "kept")
    )
    n_affected, n_repeated_ids = affected_ids.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    rows = docs.select(docs["doc_id"].cast("long"), F.struct("*").alias("row"))
    deduplicated = counted_join(rows, affected_ids, n_affected, "doc_id", "left_anti")
    if n_repeated_ids:
        repeated_id_rows = counted_join(
            rows, affected_ids.filter("kept"), n_repeated_ids, "doc_id", "left_semi"
        )
        canonical_row = F.min_by("row", text_or_empty("row.text"))
        deduplicated = deduplicated.union(
            repeated_id_rows.groupBy("doc_id").agg(canonical_row)
        )
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    """Compute each text's ``digest``, ``sketch`` and ``load`` (bytes counted toward a block)."""
    n_registers = options.n_bands * options.band_registers

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SKETCH_SLICE_BYTES):
            shingles = Shingles.of(batch["text"], options.shingle_words)
            sketches = [
                row.tobytes() for row in shingles.sketch(n_registers, options.seed)
            ]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["wording"],
                    batch["load"],
                    shingles.digests(),
                    sketches,
                ],
                [*_TEXT_KEY, "load", "digest", "sketch"],
            )

    min_load = F.lit(math.ceil(options.block_bytes / options.block_docs))
    texts_with_load = texts.withColumn(
        "load", F.greatest(F.octet_length("text"), min_load)
    )
    schema = "doc_id long, wording long, load int, digest binary, sketch binary"
    return texts_with_load.mapInArrow(sketch_partition, schema)


@dataclass(frozen=True)
class _SearchInputs:
    """LSH search inputs: all texts, whether any row is duplicated, and the distinct sketches."""

    texts: DataFrame
    has_repeats: bool
    sketches: DataFrame
    options: NearDuplicateOptions

    def bucket_members(self) -> DataFrame:
        """Return the members of non-singleton LSH buckets, with ``n_members`` and ``first_id``."""
        band = F.col("band")
        band_bytes = 2 * self.options.band_registers
        banded = self.sketches.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(self.options.n_bands - 1)))
        )
        band_hash = F.xxhash64(
            F.substring("sketch", band * band_bytes + 1, F.lit(band_bytes))
        )
        band_bits = self.options.n_bands.bit_length() + 1
        bucket = F.shiftleft(band.cast("long"), 64 - band_bits) + F.shiftrightunsigned(
            band_hash, band_bits
        )
        members = banded.select(bucket.alias("bucket"), "band", *_TEXT_KEY, "load")
        buckets = members.groupBy("bucket").agg(
            F.count("*").alias("n_members"),
            F.min("doc_id").alias("first_id"),
            F.min_by("wording", "doc_id").alias("first_wording"),
            F.bit_xor(F.xxhash64(*_TEXT_KEY)).alias("roster"),
        )
        # Deduplicate buckets with identical members; only the earliest band yields new pairs.
        candidate_buckets = buckets.filter("n_members > 1").groupBy(
            "roster", "n_members", "first_id"
        )
        min_aggs = (F.min(name).alias(name) for name in ("bucket", "first_wording"))
        candidate_buckets = materialize(candidate_buckets.agg(*min_aggs).drop("roster"))
        return materialize(
            counted_join(
                members, candidate_buckets, candidate_buckets.count(), "bucket"
            )
        )

    def links_across_parts(self, members: DataFrame) -> DataFrame:
        """Return enough edges to connect all similar ``bucket`` members that differ in ``part``."""
        options = self.options
        min_equal = self.options.min_equal_registers

        def filter_candidates(tile: pa.Table) -> pa.Table:
            is_candidate = np.zeros(tile.num_rows, bool)
            for row, others in _iter_candidates(
                tile, options.band_registers, min_equal
            ):
                is_candidate[row] = is_candidate[others] = True
            return tile.filter(is_candidate)

        def verify_candidates(tile: pa.Table) -> pa.Table:
            shingles = Shingles.of(tile["text"].combine_chunks(), options.shingle_words)
            threshold = options.threshold - _ROUNDING
            cluster_ids = np.arange(tile.num_rows)
            edges = []
            for row, others in _iter_candidates(
                tile, options.band_registers, min_equal
            ):
                others = others[cluster_ids[others] != cluster_ids[row]]
                for other in others[shingles.ceilings(row, others) >= threshold]:
                    if (
                        cluster_ids[other] != cluster_ids[row]
                        and shingles.similarity(row, other) >= threshold
                    ):
                        cluster_ids[cluster_ids == cluster_ids[other]] = cluster_ids[
                            row
                        ]
                        edges.append((row, other))
            endpoints = tile["doc_id"].to_numpy()[np.array(edges, int).reshape(-1, 2)]
            return pa.table({"doc_id": endpoints[:, 0], "other_id": endpoints[:, 1]})

        tiles = self._tiles(members)
        candidates = materialize(
            tiles.groupBy("bucket", "tile").applyInArrow(
                filter_candidates, tiles.schema
            )
        )
        texts = counted_join(
            self.texts,
            candidates.select(_TEXT_KEY),
            candidates.count(),
            _TEXT_KEY,
            "left_semi",
        )
        texts = texts.dropDuplicates(_TEXT_KEY) if self.has_repeats else texts
        tiles_with_text = candidates.join(texts, _TEXT_KEY).groupBy("bucket", "tile")
        return materialize(
            tiles_with_text.applyInArrow(
                verify_candidates, "doc_id long, other_id long"
            )
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles covering all pairs except those within the largest part, which is unbounded."""
        load = F.col("load")
        block_bytes = self.options.block_bytes
        parts = members.groupBy("bucket", "part").agg(F.sum(load).alias("load"))
        n_largest_part_blocks = F.when(
            F.sum(load) > block_bytes, F.ceil(F.max(load) / block_bytes)
        ).otherwise(0)
        buckets = parts.groupBy("bucket").agg(
            F.max(F.struct(load, "part"))["part"].alias("settled_part"),
            F.ceil((F.sum(load) - F.max(load)) / block_bytes).alias("n_open"),
            n_largest_part_blocks.alias("n_settled"),
        )
        members = skew_join(members, buckets.filter("n_open > 0"), "bucket")
        members = members.join(self.sketches.select(*_TEXT_KEY, "sketch"), _TEXT_KEY)

        n_other_blocks = F.col("n_open")
        n_largest_part_blocks = F.col("n_settled")
        id_hash = F.xxhash64("doc_id")
        in_largest_part = (F.col("part") == F.col("settled_part")) & (
            n_largest_part_blocks > 0
        )
        block = F.when(
            in_largest_part, n_other_blocks + F.pmod(id_hash, n_largest_part_blocks)
        ).otherwise(F.pmod(id_hash, n_other_blocks))
        tiles = assign_tiles(
            members,
            block,
            F.when(in_largest_part, n_other_blocks).otherwise(
                n_other_blocks + n_largest_part_blocks
            ),
        )
        return tiles.select(
            "bucket", "tile", "side", "band", "part", *_TEXT_KEY, "sketch"
        )


def _iter_candidates(
    tile: pa.Table, band_registers: int, min_equal: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the indices of its candidate matches.

    Candidates are in a different part, match on at least ``min_equal`` registers and share no
    earlier band with the row.
    """
    registers = (
        strings_to_buffers(tile["sketch"].combine_chunks())[0]
        .view("<u2")
        .reshape(tile.num_rows, -1)
    )
    parts = tile["part"].to_numpy()
    band = tile["band"][0].as_py()
    left, right, pair_mask = get_tile_pairs(tile)
    pair_mask &= parts[left, None] != parts[right]
    for i in np.flatnonzero(pair_mask.any(axis=1)):
        others = right[pair_mask[i]]
        register_matches = registers[others] == registers[left[i]]
        is_similar = register_matches.sum(axis=1) >= min_equal
        earlier_band_matches = register_matches[
            is_similar, : band * band_registers
        ].reshape(is_similar.sum(), band, band_registers)
        others = others[is_similar][~earlier_band_matches.all(axis=2).any(axis=1)]
        if len(others):
            yield left[i], others
