"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, a chain of n nodes takes about log n iterations, and no adjacency list is ever collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from rollbook.operators.skew import salted_join
from rollbook.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, label each `node` with its connected `component`.

    A component is identified by its smallest node, which has no row of its own in the result.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = stage(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges), like=edges).distinct())
    return edges.selectExpr("high AS node", "low AS component")


def _smallest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(edges, _smallest_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its smallest neighbour."""
    joined = salted_join(edges, _smallest_neighbours(edges, "high"), "high", like=like)
    return joined.selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return not degrees.filter("is_high AND degree > 1").count()
