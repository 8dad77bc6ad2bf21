"""Tiled pairwise comparison within buckets, and connected components over the resulting edges.

A bucket that is too large for one task is split into blocks. Each tile covers one block or a pair
of blocks, which bounds its size. A tile emits at most one edge per member, never a row per pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.columns import index_range
from shelfwise.operators.graph import find_component_roots

EDGES_PER_TASK = 1_000_000


def assign_tiles(members: DataFrame, block: Column, n_partners: Column) -> DataFrame:
    """Replicate each member to every ``tile`` pairing its block with a block below ``n_partners``.

    ``side`` is -1 for the tile's lower block, 1 for its upper block and 0 for a single-block tile.
    """
    paired = members.withColumn("block", block.cast("int"))
    paired = paired.withColumn(
        "partner", F.explode(index_range(n_partners.cast("int")))
    )
    tile_fields = F.least("block", "partner").alias("lower"), F.greatest(
        "block", "partner"
    ).alias("upper")
    side = F.signum(F.col("block") - F.col("partner")).cast("int")
    return paired.select(
        *members.columns, F.struct(*tile_fields).alias("tile"), side.alias("side")
    )


def get_tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's left and right row indices, and a mask that selects each pair once."""
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    return left, right, (side[left, None] < 0) | (left[:, None] < right)


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, for nodes numbered from 0."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Run :func:`find_component_roots` on a materialized edge list with integer node IDs.

    Each partition is first contracted to star graphs, so few distributed iterations are needed.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if endpoints:
            nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = find_local_roots(len(nodes), *node_indices.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "root": nodes[roots]})

    coalesced = edges.coalesce(max(1, math.ceil(edges.count() / links_per_task)))
    return find_component_roots(
        coalesced.mapInArrow(contract_partition, "node long, root long")
    )
