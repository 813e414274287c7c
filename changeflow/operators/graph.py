"""Chain resolution and connected components in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from changeflow.operators.skew import lookup_join
from changeflow.sources.scratch import materialize, release


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each link to the end of its chain using pointer jumping (path doubling).

    Args:
        links: Rows with a unique ``link``, its ``successor`` (null at the end of a chain) and a
            ``value``. Chains may merge but must not contain cycles.

    Returns:
        Each ``link``, the ``value`` of its chain's terminal link, and ``hops``, the number of
        links on the path, including both endpoints.
    """
    has_successor = col("successor").isNotNull()
    active = materialize(links.withColumn("hops", lit(1).cast("bigint")))
    resolved = active.limit(0)
    while not active.where(has_successor).isEmpty():
        successor_lookup = active.unionByName(resolved).select(
            col("link").alias("successor"),
            struct("successor", "value", "hops").alias("ahead"),
        )
        next_active = lookup_join(
            active.where(has_successor), successor_lookup, ["successor"], "inner"
        ).select(
            "link",
            "ahead.successor",
            "ahead.value",
            (col("hops") + col("ahead.hops")).alias("hops"),
        )
        resolved = resolved.unionByName(active.where(~has_successor))
        active = materialize(next_active)
    return resolved.unionByName(active).select("link", "value", "hops")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its connected ``component``.

    The output omits isolated nodes and each component's minimum node. The algorithm
    alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which never increase the number of edges.

    Args:
        edges: Two integer columns with the endpoints of each undirected edge.
    """
    src_col, dst_col = edges.columns
    current_edges = materialize(
        edges.where(col(src_col) != col(dst_col)).select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("neighbour"),
        )
    )
    while not _is_star_forest(current_edges):
        prev_edges = current_edges
        large_star_edges = materialize(_large_star(current_edges))
        current_edges = materialize(_small_star(large_star_edges))
        release(prev_edges, large_star_edges)
    return current_edges.withColumnRenamed("neighbour", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Find each node's minimum neighbour. Edges point to lower IDs, so local minima are omitted."""
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = lookup_join(edges, min_neighbours, ["neighbour"])
    return joined.select("node", coalesce("least", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], "inner")
    node = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return joined.select(node.alias("node"), col("least").alias("neighbour")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.where((col("side") == 0) & (col("degree") > 1)).isEmpty()
