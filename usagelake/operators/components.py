"""Connected components by star contraction.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size rather than with its diameter.
Neighbours are only aggregated to their minimum and joined back, so no task collects a full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from usagelake.operators.joins import skew_join
from usagelake.storage import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node id in its component. Roots have no row of their own.

    ``input_edges`` has two columns of node ids. Edge direction, duplicate edges and self-loops are ignored.
    """
    id_columns = input_edges.columns
    oriented_edges = input_edges.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_join(edges, min_neighbours, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _get_min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    return (
        nodes.groupBy("id")
        .agg(expr("any(is_leaf) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
