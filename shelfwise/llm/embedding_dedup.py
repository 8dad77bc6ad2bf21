"""Find near-duplicate embeddings using binary codes, then verify them in double precision.

Identical vectors are deduplicated first. The rest are assigned to LSH buckets by bands of their
code bits; labels with more rows use wider bands to keep buckets small. Only the codes are shuffled
to the buckets. If a pair's estimated similarity and confidence bound do not rule out a match, the
full vectors are joined back in to compute the exact cosine similarity. Each pair is counted only in
the first band it shares, and bucket sizes are not capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.draws import DEFAULT_SEED
from shelfwise.llm.batches import strings_to_buffers
from shelfwise.llm.binary_codes import LshBands, Quantizer
from shelfwise.llm.linking import (
    find_connected_components,
    find_local_roots,
    get_tile_pairs,
    assign_tiles,
)
from shelfwise.operators.arrays import to_list_array, to_matrix
from shelfwise.operators.joins import counted_join, skew_join
from shelfwise.sources.scratch import materialize

_MIN_BAND_BITS = 4
_ROWS_PER_SLICE = 1_024
_BUCKET_KEY = ["cohort", "band", "key"]
_DIGEST_FIELD = "digest struct<high: long, low: long>"


@dataclass(frozen=True)
class EmbeddingOptions:
    """Settings for the similarity threshold, average bucket size and rows per tile side.

    For a pair exactly at ``min_cosine``, LSH banding and the confidence bound each have a false
    negative probability of at most ``miss_chance``. More similar pairs are missed far less often.
    """

    min_cosine: float = 0.98
    miss_chance: float = 1e-6
    bucket_rows: int = 256
    block_rows: int = 1_024
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine < 1:
            raise ValueError("The least cosine must lie between 0 and 1")


def find_embedding_duplicates(
    embeddings: DataFrame, options: EmbeddingOptions = EmbeddingOptions()
) -> DataFrame:
    """Link rows that have the same ``label`` and a similar ``embedding``.

    Returns one row per input row with its ``vec_id``, ``n_links``, ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether the row has that id). A row has no links if
    its id, label or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite element. Vectors of different lengths are never linked. Repeated rows are treated
    like any other duplicate.
    """
    vector = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < float("inf"))
        & F.exists(vector, lambda value: value != 0)
    )
    digest_parts = (
        F.xxhash64(F.lit(part), "label", vector).alias(part) for part in ("high", "low")
    )
    hashed_rows = embeddings.select(
        embeddings["vec_id"].cast("long"),
        F.when(is_valid, F.struct(*digest_parts)).alias("digest"),
        F.xxhash64("label", F.size(vector)).alias("cohort"),
        vector,
    )
    unique_vectors = hashed_rows.filter(F.col("digest").isNotNull()).groupBy(
        "digest", "cohort", "embedding"
    )
    unique_vectors = materialize(
        unique_vectors.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    tile_links = materialize(_link_similar_vectors(unique_vectors, _Coding(options)))
    link_counts = tile_links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    roots = find_connected_components(
        tile_links.filter("node != root").select("node", "root")
    )
    assignments = unique_vectors.join(link_counts, "digest", "left").join(
        roots, "node", "left"
    )
    assignments = assignments.select(
        "digest",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return skew_join(hashed_rows, assignments, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _link_similar_vectors(unique_vectors: DataFrame, coding: "_Coding") -> DataFrame:
    """Return each vector's link count and local ``root`` for every tile in which it has links."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = coding.doubtful_pairs(tile)
        return tile.take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        left, right, is_linked = coding.doubtful_pairs(tile)
        unit_vectors = _to_normalized_matrix(tile["embedding"])
        copies = tile["copies"].to_numpy()
        for row in np.flatnonzero(is_linked.any(axis=1)):
            cols = np.flatnonzero(is_linked[row])
            is_linked[row, cols] = (
                unit_vectors[right[cols]] @ unit_vectors[left[row]]
                >= coding.options.min_cosine
            )
        n_links = np.zeros(tile.num_rows, np.int64)
        n_links[left] += is_linked @ copies[right]
        n_links[right] += copies[left] @ is_linked
        left_indices, right_indices = np.nonzero(is_linked)
        roots = find_local_roots(
            tile.num_rows, left[left_indices], right[right_indices]
        )
        columns = [tile["digest"], tile["node"], tile["node"].take(roots), n_links]
        return pa.table(columns, ["digest", "node", "root", "n_links"]).filter(
            n_links > 0
        )

    tiles = _tiles(unique_vectors, coding)
    candidates = tiles.groupBy(*_BUCKET_KEY, "tile").applyInArrow(
        filter_candidates, tiles.schema
    )
    grouped_vectors = candidates.join(unique_vectors.drop("cohort"), "digest").groupBy(
        *_BUCKET_KEY, "tile"
    )
    return grouped_vectors.applyInArrow(
        verify_candidates, f"{_DIGEST_FIELD}, node long, root long, n_links long"
    )


def _tiles(unique_vectors: DataFrame, coding: "_Coding") -> DataFrame:
    """Assign each vector's code to its buckets' tiles. Only oversized buckets get multiple tiles."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.stack(
                [batch["n_dims"].to_numpy(), batch["band_bits"].to_numpy()], axis=1
            )
            for shape in np.unique(shapes, axis=0):
                shape_batch = batch.filter((shapes == shape).all(axis=1))
                quantizer, bands = coding.tools(*shape.tolist())
                for start in range(0, shape_batch.num_rows, _ROWS_PER_SLICE):
                    chunk = shape_batch.slice(start, _ROWS_PER_SLICE)
                    codes = quantizer.encode(_to_normalized_matrix(chunk["embedding"]))
                    encoded_chunk = chunk.append_column(
                        "code", pa.array(map(np.void.tobytes, codes))
                    )
                    encoded_chunk = encoded_chunk.append_column(
                        "keys", to_list_array(bands.keys(codes))
                    )
                    yield encoded_chunk.drop_columns("embedding")

    target_bits = F.ceil(F.log2(F.col("count") / coding.options.bucket_rows)).cast(
        "int"
    )
    band_bits = F.greatest(target_bits, F.lit(_MIN_BAND_BITS)).alias("band_bits")
    cohort_sizes = unique_vectors.groupBy("cohort").count().filter("count > 1")
    encoder_input = skew_join(unique_vectors, cohort_sizes, "cohort").select(
        "digest", "cohort", F.size("embedding").alias("n_dims"), band_bits, "embedding"
    )
    schema = f"{_DIGEST_FIELD}, cohort long, n_dims int, band_bits int, code binary, keys array<long>"
    encoded = materialize(encoder_input.mapInArrow(encode_batches, schema))
    members = encoded.select("*", F.posexplode("keys").alias("band", "key")).drop(
        "keys"
    )

    oversized_buckets = (
        members.groupBy(*_BUCKET_KEY)
        .count()
        .filter(F.col("count") > coding.options.block_rows)
    )
    oversized_buckets = materialize(oversized_buckets)
    members = counted_join(
        members, oversized_buckets, oversized_buckets.count(), _BUCKET_KEY, "left"
    )
    n_blocks = F.ceil(F.coalesce("count", F.lit(1)) / coding.options.block_rows)
    return assign_tiles(members, F.pmod("digest.low", n_blocks), n_blocks).drop("count")


class _Coding:
    """Per-task cache of lazily created quantizers and LSH bands."""

    def __init__(self, options: EmbeddingOptions) -> None:
        self.options = options
        self._quantizers = {}
        self._bands = {}

    def tools(self, n_dims: int, band_bits: int) -> tuple[Quantizer, LshBands]:
        options = self.options
        if n_dims not in self._quantizers:
            self._quantizers[n_dims] = Quantizer(n_dims, options.seed)
        shape = self._quantizers[n_dims].n_bits, band_bits
        if shape not in self._bands:
            recall_params = options.min_cosine, options.miss_chance
            self._bands[shape] = LshBands(*shape, *recall_params, options.seed)
        return self._quantizers[n_dims], self._bands[shape]

    def doubtful_pairs(
        self, tile: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate pairs from :func:`get_tile_pairs`.

        Excludes pairs that are ruled out by their codes or already covered by an earlier band.
        """
        left, right, pair_mask = get_tile_pairs(tile)
        if pair_mask.any():
            quantizer, bands = self.tools(
                tile["n_dims"][0].as_py(), tile["band_bits"][0].as_py()
            )
            codes = strings_to_buffers(tile["code"].combine_chunks())[0].view(
                quantizer.record
            )
            min_cosine = self.options.min_cosine
            side_codes = (codes[left], codes[right])
            margins = quantizer.margins(
                *side_codes, min_cosine, self.options.miss_chance
            )
            pair_mask &= quantizer.estimates(*side_codes) + margins >= min_cosine
            for keys in bands.keys(codes, tile["band"][0].as_py() * pair_mask.any()).T:
                pair_mask &= keys[left, None] != keys[right]
        return left, right, pair_mask


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
