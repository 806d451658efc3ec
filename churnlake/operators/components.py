"""Compute connected components with the alternating large-star/small-star algorithm.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations grows logarithmically with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from churnlake.operators.joins import lookup_join
from churnlake.session import materialize, materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component, ignoring self-loop edges."""
    node = col("node")
    neighbour = col("neighbour")
    smallest = col("smallest")
    edges = edges.where(node != neighbour).select(
        greatest(node, neighbour).alias("node"),
        least(node, neighbour).alias("neighbour"),
    )
    while True:
        edges = materialize(edges.distinct())
        symmetric_edges = edges.union(edges.select(neighbour, node))
        nodes = symmetric_edges.groupBy(node).agg(
            least(node, F.min(neighbour)).alias("smallest"), count("*").alias("degree")
        )
        # At convergence each component is a star: every other node is adjacent only to the centre.
        unconverged_count = count_if((smallest < node) & (col("degree") > 1))
        nodes, n_unconverged = materialize_with_metric(nodes, unconverged_count)
        if n_unconverged == 0:
            return nodes.select(node, smallest.alias("component"))
        edges = _small_star(_large_star(edges, nodes))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the smallest node in that endpoint's neighbourhood."""
    neighbour_minimums = nodes.select(col("node").alias("neighbour"), "smallest")
    joined = lookup_join(edges, neighbour_minimums, ["neighbour"], "inner")
    return joined.select("node", col("smallest").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its lower neighbours to the smallest of those neighbours."""
    neighbour = col("neighbour")
    smallest = col("smallest")
    min_neighbours = edges.groupBy("node").agg(F.min(neighbour).alias("smallest"))
    return lookup_join(edges, min_neighbours, ["node"], "inner").select(
        when(neighbour == smallest, col("node")).otherwise(neighbour).alias("node"),
        smallest.alias("neighbour"),
    )
