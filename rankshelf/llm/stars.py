"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Each step rewires edges to the minimum node in a neighbourhood, until every component is a star centred on its
minimum node. A step is a min aggregation and a join, so the neighbours of a high-degree node are never
collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.sources.scratch import materialize


def star_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of a two-column undirected edge list as (`node`, `component`) rows.

    Each component is identified by its minimum node, which has no row of its own. Self-loops and edges with a
    null endpoint are ignored.
    """
    edges = edges.toDF("a", "b").where("a != b")
    edges = materialize(
        edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        ).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["high"], F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node itself."""
    joined = edges.join(
        _find_min_neighbours(edges).toDF("low", "lowest"), "low", "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = edges.join(_find_min_neighbours(edges), "high")
    return joined.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), count("*").alias("degree")
    )
    return degrees.where("has_lower = 1 AND degree > 1").count() == 0
