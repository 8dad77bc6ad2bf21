"""Connected components of the bipartite user-book rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import skew_join
from shelfwise.operators.sides import BOOK, SIDES, USER, union_both_sides
from shelfwise.sources.scratch import materialize


def find_rating_components(pairs: DataFrame) -> DataFrame:
    """Label each user and book with its component's id (the minimum user id) and size."""
    pairs = materialize(pairs.select("user_id", "isbn"))
    # Represent each book by its minimum user id, which reduces the graph to user nodes only.
    books = materialize(pairs.groupBy("isbn").agg(F.min("user_id").alias("node")))
    roots = find_component_roots(
        skew_join(pairs, books, "isbn").select("user_id", "node")
    )

    nodes = {
        USER: pairs.select("user_id", F.col("user_id").alias("node")).distinct(),
        BOOK: books,
    }
    members = union_both_sides(lambda side: nodes[side].select(side.text_id, "node"))
    component = F.coalesce("root", "node").alias("component")
    members = materialize(
        skew_join(members, roots, "node", "left").select("kind", "id", component)
    )
    sizes = members.groupBy("component").agg(
        *(
            F.count_if(F.col("kind") == side.kind).alias(f"n_{side.kind}s")
            for side in SIDES
        )
    )
    return skew_join(members, sizes, "component").select(
        *members.columns, "n_users", "n_books"
    )


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node, the ``root``.

    The roots themselves are omitted. Large-star and small-star steps alternate until the graph is
    a star forest, which takes a logarithmic number of iterations even on a long chain (Kiveris et
    al., "Connected Components in MapReduce and Beyond", SoCC 2014). Each step is an aggregate and
    a join, so the edges of a high-degree node are never collected in a single task.
    """
    node, root = F.col("node"), F.col("root")
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = materialize(edges.filter(node != root).distinct())
    while not _is_star_forest(edges):
        large_star = skew_join(
            edges, _min_root_per_node(edges).toDF("root", "smallest"), "root", "left"
        )
        large_star = materialize(
            large_star.select(node, F.coalesce("smallest", root).alias("root"))
        )
        relinked_node = (
            F.when(root == F.col("smallest"), node).otherwise(root).alias("node")
        )
        joined = skew_join(large_star, _min_root_per_node(large_star), "node")
        edges = materialize(
            joined.select(relinked_node, F.col("smallest").alias("root")).distinct()
        )
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")))
    degrees = endpoints.groupBy("col").agg(
        F.min("pos").alias("pos"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("pos") == 0) & (F.col("n") > 1)).isEmpty()
