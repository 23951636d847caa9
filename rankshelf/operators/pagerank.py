"""Weighted PageRank, using one join and one aggregation per iteration.

The score that is distributed uniformly over all nodes (the teleport mass and the scores of dangling
nodes) would normally need a global sum in every iteration. Instead it is stored in a virtual teleport
node, whose out-links are the mean of all nodes' out-links. That makes each iteration a plain sparse
matrix product, so several iterations run as one query that shuffles the transitions only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.sources.scratch import materialize

TELEPORT_NODE_ID = -1
ITERATIONS_PER_QUERY = 10


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank from an edge list of `source`, `target` and `weight`. Returns `node` and `score`.

    A zero-weight edge only adds its nodes to the graph. Scores are initialized uniformly and always sum to 1.
    """
    endpoints = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(0))
    )
    out_weights = endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    nodes = materialize(out_weights.withColumn("id", monotonically_increasing_id()))
    uniform_prob = 1 / max(nodes.count(), 1)
    # Spark infers this filter for all but the last iteration. Adding it makes the scans identical, so they are reused.
    transitions = materialize(
        _build_transitions(edges, nodes, damping, uniform_prob)
    ).where("to_id is not null")

    ranks = edges.sparkSession.range(
        TELEPORT_NODE_ID, TELEPORT_NODE_ID + 1, numPartitions=1
    ).withColumn("held", lit(1.0))
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(ranks, "id").selectExpr(
            "to_id as id", "held * share as handed"
        )
        ranks = aggregate_for_skew_join(
            contributions, ["id"], expr("sum(handed) as held")
        )
        if iteration % ITERATIONS_PER_QUERY == 0 or iteration == iterations:
            ranks = materialize(ranks)

    teleport_mass = (
        ranks.where(col("id") == TELEPORT_NODE_ID).agg(F.sum("held")).scalar()
    )
    score = coalesce("held", lit(0.0)) + teleport_mass * uniform_prob
    return nodes.join(ranks, "id", "left").select("node", score.alias("score"))


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Return the transition probability (`share`) from `id` to `to_id`, including the teleport node."""
    edge_transitions = (
        edges.where("weight > 0")
        .join(nodes.withColumnRenamed("node", "source"), "source")
        .join(
            nodes.select(col("node").alias("target"), col("id").alias("to_id")),
            "target",
        )
        .select(
            "id", "to_id", (col("weight") / col("out_weight") * damping).alias("share")
        )
    )
    to_teleport = nodes.select(
        "id",
        lit(TELEPORT_NODE_ID),
        when(col("out_weight") > 0, 1 - damping).otherwise(1.0),
    )
    from_nodes = edge_transitions.union(to_teleport)
    from_teleport = from_nodes.groupBy("to_id").agg(
        (F.sum("share") * uniform_prob).alias("share")
    )
    return from_nodes.unionByName(from_teleport.withColumn("id", lit(TELEPORT_NODE_ID)))
