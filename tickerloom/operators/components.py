"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

The number of steps is logarithmic in the path length. Each step is an aggregation and a join, so
adjacency lists are never collected. The aggregate is materialized before the join because adaptive
query execution cannot otherwise split the skewed partition of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from tickerloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component.

    ``edges`` has the same two columns, with the smaller endpoint of each edge as ``root``.
    """
    edges = materialize(edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    new_root = coalesce("least", "root").alias("root")
    return edges.join(materialize(min_neighbours), "root", "left").select(
        "node", new_root
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        edges.join(materialize(min_neighbours), "node")
        .select(
            explode(array("node", "root")).alias("node"), col("least").alias("root")
        )
        .filter(col("node") != col("root"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()
