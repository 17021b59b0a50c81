"""Connected components by star contraction (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and no node's adjacency list is ever collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from salesmill.operators.joins import lookup_join
from salesmill.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in a two-column edge list with the smallest node in its component."""
    endpoints = [
        greatest(*edges.columns).alias("high"),
        least(*edges.columns).alias("low"),
    ]
    current_edges = checkpoint(
        edges.select(*endpoints).filter("high != low").distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(_large_star(current_edges)))
    roots = current_edges.select("low", "low").distinct()
    return current_edges.union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined = lookup_join(edges, _min_neighbours(edges), {"low": "node"})
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), {"high": "node"}, "inner")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    needs_contraction = (count_if(col("end") == "high") > 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(needs_contraction.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
