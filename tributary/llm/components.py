"""Distributed connected components for graphs that may not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from tributary.session import materialize, materialize_counting, release


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with ``root``, the smallest node in its connected component.

    ``edges_df`` holds undirected edges between ``a`` and ``b``. Roots are omitted from the output.
    Each iteration hooks every node to its smallest neighbour, shortcuts it to that neighbour's
    parent, and rewires its other edges to the parents, halving path lengths (after Liu and Tarjan,
    2019). The smallest neighbours are computed with partial aggregation. Both sides of the joins
    are materialized, which lets adaptive query execution split skewed partitions for high-degree
    nodes and truncates lineage. Each iteration releases the previous iteration's tables.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("target")
    current_edges = materialize(edges_df.select(*endpoints).filter("node != target"))
    target_parent = coalesce("beyond", "target")
    is_parent_edge = col("target") == col("root")
    while True:
        edges = current_edges.select("node", "target")
        parents = materialize(edges.groupBy("node").agg(F.min("target").alias("root")))
        rewired_edges = (
            edges.join(parents.toDF("target", "beyond"), "target", "left")
            .join(parents, "node")
            .select(
                when(is_parent_edge, col("node"))
                .otherwise(greatest("root", target_parent))
                .alias("node"),
                least("root", target_parent).alias("target"),
                (~is_parent_edge | isnotnull("beyond")).alias("moved"),
            )
        )
        # Drop self-loops: their original endpoints are already in the same tree.
        remaining_edges = rewired_edges.filter("node != target").distinct()
        next_edges, counts = materialize_counting(remaining_edges, moved=col("moved"))
        if not counts["moved"]:
            release(current_edges, next_edges)
            return parents
        release(current_edges, parents)
        current_edges = next_edges
