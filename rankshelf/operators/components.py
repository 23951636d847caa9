"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node to the neighbour with the lowest hash and contracts the resulting
groups into single nodes. This removes a constant fraction of the nodes, so even a path graph needs only
a logarithmic number of iterations, each on a smaller graph. A node's neighbours are only aggregated,
never collected into a list, so high-degree nodes and giant components cost no more than other nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of a two-column DataFrame of undirected edges.

    Returns `node`, `component` (the component's lowest node) and `component_size` for every node that
    is linked to another.
    """
    edges = materialize(_deduplicate_edges(edges.toDF("a", "b")))
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
        edges = materialize(
            _deduplicate_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders), "b", leaders
                )
            )
        )
        leader_mappings.append(leaders)

    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        roots = _replace_with_leaders(leaders, "leader", roots)
    roots = materialize(roots) if leader_mappings else roots
    agg_exprs = F.min("node").alias("component"), count("*").alias("component_size")
    return roots.join(
        aggregate_for_skew_join(roots, ["leader"], *agg_exprs), "leader"
    ).drop("leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in "ab")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("candidate"),
        least(hash_a, hash_b).alias("order"),
    )
    return candidates.groupBy("node").agg(min_by("candidate", "order").alias("leader"))


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    joined = df.join(leaders.toDF(node_col, "next"), node_col, "left")
    return joined.withColumn(node_col, coalesce("next", node_col)).select(*df.columns)
