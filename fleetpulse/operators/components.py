"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations grows logarithmically with the longest path. Each step is an aggregation
and an equi-join, so a node's adjacency list is never collected into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from fleetpulse.functions.columns import ColumnOrName
from fleetpulse.operators.groups import with_group_aggregates
from fleetpulse.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every node in the (``node``, ``peer``) edges, ignoring self-loops.

    The component ID is the smallest node ID in the component.
    """
    non_loop_edges = edges.filter("node != peer")
    current_edges = materialize(
        _distinct_edges(non_loop_edges, greatest("node", "peer"), least("node", "peer"))
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    endpoints = explode(array("node", "peer"))
    return current_edges.select(endpoints, "peer").toDF("node", "component").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum of the node and its neighbors."""
    larger_neighbors = _with_min_neighbor(_symmetrize_edges(edges)).filter(
        "peer > node"
    )
    return _distinct_edges(larger_neighbors, "peer", least("node", "smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbors to its minimum neighbor."""
    source_node = when(col("peer") == col("smallest"), col("node")).otherwise(
        col("peer")
    )
    return _distinct_edges(_with_min_neighbor(edges), source_node, "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(count("*").alias("edges"), F.min("peer").alias("smallest"))
    return degrees.filter("smallest < node AND edges > 1").isEmpty()


def _distinct_edges(df: DataFrame, node: ColumnOrName, peer: ColumnOrName) -> DataFrame:
    return df.select(node, peer).toDF("node", "peer").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "node", F.min("peer").alias("smallest"))
