"""Compute the k-core of the rating graph by iterative peeling.

The edges are written once, sorted by node, with the neighbor's degree stored on each edge. Each
iteration looks up the edges of the users and books that just fell below ``k`` and writes updated
degrees for their neighbors only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import MIN_SUPPORT, filter_by_min_support
from shelfwise.operators.joins import counted_join, skew_join
from shelfwise.operators.sides import SIDES, Side, count_by, union_all
from shelfwise.sources.scratch import materialize

# Up to this many nodes are matched with an IN filter, so predicate pushdown can skip pages.
_LISTED_NODES = 256
_DELTAS_PER_MERGE = 4


def k_core(pairs: DataFrame, k: int = MIN_SUPPORT) -> DataFrame:
    """Return the largest subset of pairs in which every user and book has at least ``k`` pairs.

    An initial support filter does most of the pruning. Peeling then runs until convergence, with
    no iteration limit.
    """
    pairs = materialize(filter_by_min_support(materialize(pairs), k, k))
    edges = union_all(
        pairs.select(_node_id(side), _node_id(side.other)).toDF("node", "partner")
        for side in SIDES
    )
    degrees = materialize(count_by(edges, "node", "degree"))
    adjacency = skew_join(edges, degrees.toDF("partner", "degree"), "partner")
    adjacency = materialize(adjacency.orderBy("node", "partner"))

    degree, deltas = F.col("degree"), _DegreeDeltas()
    frontier = initial_frontier = degrees.filter(degree < k)
    while (removed_edges := _filter_by_nodes(adjacency, frontier)) is not None:
        decrements = removed_edges.select(
            F.col("partner").alias("node"), degree, F.lit(1).alias("lost")
        )
        prior_deltas = (
            [_filter_by_nodes(union_all(deltas.tables), decrements)]
            if deltas.tables
            else []
        )
        # Degrees only decrease, so a node's current degree is the minimum recorded.
        old_degree = F.min(degree)
        new_degree = F.min(degree) - F.sum("lost")
        changes = union_all([decrements, *prior_deltas]).groupBy("node")
        changes = changes.agg(new_degree.alias("degree"), old_degree.alias("before"))
        delta = materialize(changes.filter(F.col("before") >= k).drop("before"))
        deltas.add(delta)
        frontier = delta.filter(degree < k)

    core = pairs
    removed_nodes = union_all([initial_frontier, *deltas.tables]).filter(degree < k)
    for side in SIDES:
        core = skew_join(
            core.withColumn("node", _node_id(side)), removed_nodes, "node", "left_anti"
        )
    return core.select(*pairs.columns)


def _node_id(side: Side) -> Column:
    return F.concat(F.lit(side.kind[0]), F.col(side.key).cast("string"))


def _filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame | None:
    """Return the rows whose ``node`` is in ``nodes``, or None if ``nodes`` is empty."""
    nodes = nodes.select("node")
    node_ids = [node for (node,) in nodes.take(_LISTED_NODES + 1)]
    if len(node_ids) > _LISTED_NODES:
        return counted_join(df, nodes, nodes.count(), "node", "left_semi")
    return df.filter(F.col("node").isin(node_ids)) if node_ids else None


class _DegreeDeltas:
    """Per-iteration degree updates, compacted in tiers to keep the number of tables small."""

    def __init__(self) -> None:
        self.tables, self._n_added = [], 0

    def add(self, delta: DataFrame) -> None:
        self.tables.append(delta)
        self._n_added = carry = self._n_added + 1
        while carry % _DELTAS_PER_MERGE == 0:
            recent_deltas = union_all(self.tables[-_DELTAS_PER_MERGE:]).groupBy("node")
            merged = materialize(recent_deltas.agg(F.min("degree").alias("degree")))
            self.tables[-_DELTAS_PER_MERGE:] = [merged]
            carry //= _DELTAS_PER_MERGE
