"""Exact link counts within dense vector clusters (the `crowd` column), where listing every link would be quadratic.

A cluster's *core* lies within half the threshold angle of its centroid. By the triangle inequality the core is a
clique, so its link counts follow from its size, and a cluster of near-duplicates takes linear time. The remaining
members, the *rim*, are compared with the whole cluster in tiles of two blocks. A tile emits one row per vector
rather than one per pair.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    when,
)

from rankshelf.llm.cosines import LINK_COUNT_SCHEMA, CosineScorer, normalize_vectors
from rankshelf.llm.stars import star_components
from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.sources.scratch import materialize


def find_dense_clusters(dense_pairs: DataFrame) -> DataFrame:
    """Find the connected components of `dense_pairs`. Each `node` gets its component's lowest node as its `crowd`."""
    non_roots = star_components(dense_pairs.select("node", "other")).toDF(
        "node", "crowd"
    )
    return materialize(
        non_roots.union(non_roots.selectExpr("crowd AS node", "crowd").distinct())
    )


def drop_intra_cluster_pairs(pairs: DataFrame, clusters: DataFrame | None) -> DataFrame:
    """Drop pairs whose `node` and `other` belong to the same dense cluster."""
    if clusters is None:
        return pairs
    joined = pairs.join(clusters, "node", "left").join(
        clusters.toDF("other", "other_crowd"), "other", "left"
    )
    return joined.where("(crowd = other_crowd) IS NOT TRUE").select(*pairs.columns)


def count_intra_cluster_links(
    members: DataFrame, scorer: CosineScorer, block_size: int
) -> DataFrame:
    """Count all links within dense clusters, as `LINK_COUNT_SCHEMA` rows.

    `members` must have the columns `node`, `crowd`, `vector` and `copies`.
    """

    def count_tile_links(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return scorer.within_tile(tile, key[1].as_py(), key[2].as_py())

    members = materialize(_with_core_flag(members, scorer, block_size))
    in_core = col("in_core")
    cluster_stats = aggregate_for_skew_join(
        members,
        ["crowd"],
        F.min(when(in_core, col("node"))).alias("core_node"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        ceil(count_if(in_core) / block_size).alias("core_blocks"),
        ceil(count_if(~in_core) / block_size).alias("rim_blocks"),
    )
    members = members.join(cluster_stats, "crowd")
    core_counts = members.where(in_core).selectExpr(
        "node", "core_node AS other", "core_copies - copies AS linked"
    )

    # Rim blocks are numbered from 0 upwards, and core blocks from -1 downwards.
    block = expr(
        "if(in_core, -1 - pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), rim_blocks))"
    )
    paired_block = explode(
        expr("sequence(if(in_core, 0, -core_blocks), rim_blocks - 1)")
    ).alias("met")
    tiles = members.where("rim_blocks > 0").select(
        "crowd", "node", "vector", "copies", block.alias("block"), paired_block
    )
    tiles = tiles.withColumns(
        {"low": least("block", "met"), "high": greatest("block", "met")}
    )
    partial_counts = core_counts.union(
        tiles.groupBy("crowd", "low", "high").applyInArrow(
            count_tile_links, LINK_COUNT_SCHEMA
        )
    )
    return materialize(
        partial_counts.groupBy("node", "other").agg(F.sum("linked").alias("linked"))
    )


def _with_core_flag(
    members: DataFrame, scorer: CosineScorer, block_size: int
) -> DataFrame:
    """Add `in_core`. The choice of centroid does not affect the links, so it is estimated from a single block."""

    def compute_centroid(block: pa.Table) -> pa.Table:
        return pa.table(
            {
                "crowd": block["crowd"][:1],
                "centre": [normalize_vectors(block["vector"]).mean(axis=0)],
            }
        )

    @arrow_udf("boolean")
    def in_core_udf(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        return scorer.in_core(vectors, centroids)

    block_counts = aggregate_for_skew_join(
        members, ["crowd"], ceil(count("*") / block_size).alias("blocks")
    )
    sample_block = members.join(block_counts, "crowd").where(
        "pmod(xxhash64(node), blocks) = pmod(xxhash64(crowd), blocks)"
    )
    centroids = sample_block.select("crowd", "vector").groupBy("crowd")
    centroids = centroids.applyInArrow(
        compute_centroid, "crowd long, centre array<double>"
    )
    joined = members.join(centroids, "crowd")
    return joined.select(
        "crowd",
        "node",
        "vector",
        "copies",
        in_core_udf("vector", "centre").alias("in_core"),
    )
