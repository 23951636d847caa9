"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, WWW 2011).

NN-descent assumes that a neighbour's neighbour is likely a neighbour. Neighbour lists are initialized from the
leaves of random-projection trees. Each iteration joins every vector to the lists of some of its neighbours, scores
the new candidates and keeps the top k. Links (pairs at or above the threshold) are never evicted and do not count
towards k. Once an iteration gives no vector its first close neighbour, only vectors that already have one stay
active, to complete their clusters. When an iteration finds no new links, recall is audited by comparing a sample
of each label's vectors with all vectors of that label. If recall is too low, k is doubled, more trees are added,
and the descent continues. A label whose recall is still too low, or whose sample has no links to estimate it from,
falls back to exact blockwise comparison.

Identical vectors are deduplicated into one node. The trees and the descent shuffle vectors quantized to one byte
per dimension, and the links they find are verified afterwards (see `codes`). Neighbour lists are stored as one row
per entry and processed in chunks that each cover one block of vectors, so neither a large label nor a dense cluster
ever has to fit in a task's memory. When initialization detects a dense cluster, whose lists would each grow to the
size of the cluster, its internal links are counted exactly instead of being enumerated (see `crowds`). The descent
still finds the links that leave the cluster.
"""

from dataclasses import dataclass
from math import ceil, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    arrow_udf,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    flatten,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    log2,
    mode,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode_outer,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rankshelf.llm.codes import (
    quantize_vectors,
    verify_candidate_pairs,
    widen_threshold,
)
from rankshelf.llm.cosines import SCORED_PAIR_SCHEMA, CosineScorer
from rankshelf.llm.crowds import (
    count_intra_cluster_links,
    find_dense_clusters,
    drop_intra_cluster_pairs,
)
from rankshelf.llm.frames import broadcast_if_small
from rankshelf.llm.stars import star_components
from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.sources.scratch import materialize

# Fraction of pairs exactly at the threshold that the trees may miss, leaving them for the descent to find.
SEED_MISS_RATE = 0.002
# Two trees give overlapping neighbour lists, which is enough to start the descent. More trees only add close pairs.
NUM_INIT_TREES = 2
# At least one in this many of a label's vectors is audited, however large the label is.
AUDIT_SAMPLE_INTERVAL = 50


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for NN-descent and its recall audits.

    `neighbours` is the neighbour list size (k), excluding links. `audits` limits how often the search is widened.
    A vector with more than `max_links` links in one leaf forms a dense cluster with its neighbours; no links are
    lost as a result. Each audit samples at least about `audited_vectors` vectors per label, and `min_recall`
    applies to each label separately.
    """

    threshold: float = 0.98
    neighbours: int = 6
    max_links: int = 64
    leaf_size: int = 64
    block_size: int = 2048
    audited_vectors: int = 1000
    min_recall: float = 0.99
    audits: int = 4
    trees: int | None = None


def embedding_duplicates(
    vectors: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return the id, `n_links`, `component_id`, `kept` and the run's `audited_recall` for each row of `vectors`.

    Two vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    the threshold. `component_id` is the minimum id in the row's connected component, and `kept` is true if that is
    the row's own id. A row is never linked if its id, label or vector is null, or if its vector is zero or contains
    a null or non-finite value. Duplicate rows are linked to each other, and rows that share only an id each have
    their own links. Tied links all count. Ids must be integers, other columns are ignored, and empty input
    produces empty output.
    """
    vector = col(embedding_col)
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        col(id_col).isNotNull()
        & col(label_col).isNotNull()
        & is_finite
        & exists(vector, lambda v: v != 0)
    )
    group_key = when(is_valid, xxhash64(label_col, F.size(vector)))
    rows = vectors.select(
        col(id_col).cast("long").alias("id"),
        group_key.alias("group"),
        vector.alias("vector"),
    )

    nodes = rows.where("group IS NOT NULL").groupBy("group", "vector")
    nodes = nodes.agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    ).withColumn("content", _vector_fingerprint())
    nodes = materialize(
        nodes.sortWithinPartitions("content").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    links, recall = find_links(nodes, config)

    components = star_components(links.where("node > other").select("node", "other"))
    nodes = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    min_ids = aggregate_for_skew_join(
        nodes, ["component"], F.min("first_id").alias("lowest_id")
    )
    nodes = nodes.join(_compute_degrees(links), "node", "left").join(
        min_ids, "component"
    )
    component_id = coalesce("lowest_id", "id")
    return (
        rows.select("id", _vector_fingerprint().alias("content"))
        .join(nodes, "content", "left")
        .select(
            col("id").alias(id_col),
            (zeroifnull("linked") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
            lit(recall).alias("audited_recall"),
        )
    )


def find_links(nodes: DataFrame, config: NNDescentConfig) -> tuple[DataFrame, float]:
    """Return the links between vectors in each `group`, as `cosines.LINK_COUNT_SCHEMA` rows, and the audited recall."""
    group_sizes = materialize(nodes.groupBy("group").agg(count("*").alias("size")))
    depth = greatest(F.ceil(log2(col("size") / config.leaf_size)), lit(0)).cast("int")
    block_id = xxhash64(
        "group", pmod(xxhash64("node"), F.ceil(col("size") / config.block_size))
    )
    nodes_with_size = nodes.join(broadcast_if_small(group_sizes), "group")
    quantized_nodes = materialize(
        quantize_vectors(
            nodes_with_size.select(
                "node", "group", "vector", block_id.alias("block"), depth.alias("depth")
            )
        )
    )
    num_nodes, max_depth, max_error = quantized_nodes.agg(
        count("*"), zeroifnull(F.max("depth")), zeroifnull(F.max("slack"))
    ).first()

    exact_scorer = CosineScorer(config.threshold, config.neighbours, config.max_links)
    graph = None
    dense_clusters = None
    cluster_links = None
    iteration = 0
    for audit_round in range(config.audits):
        scorer = CosineScorer(
            widen_threshold(config.threshold, max_error),
            config.neighbours << audit_round,
            config.max_links,
        )
        num_trees = config.trees or ceil(
            log(SEED_MISS_RATE)
            / log(max(1 - scorer.same_side**max_depth, SEED_MISS_RATE))
        )
        leaf_members = _assign_leaves(
            quantized_nodes,
            scorer,
            range(audit_round * num_trees, (audit_round + 1) * num_trees),
        )
        part_counts = aggregate_for_skew_join(
            leaf_members,
            ["leaf"],
            F.ceil(count("*") / (4 * config.leaf_size)).alias("parts"),
        )
        large_leaves = broadcast_if_small(materialize(part_counts.where("parts > 1")))
        seed_pairs = _find_leaf_neighbours(
            leaf_members.join(large_leaves, "leaf", "left"),
            num_nodes * num_trees // config.block_size + 1,
            scorer,
        )
        graph = _merge_neighbour_lists(
            graph, drop_intra_cluster_pairs(seed_pairs, dense_clusters), scorer
        )
        if dense_clusters is None and not graph.where("crowded").isEmpty():
            dense_clusters = broadcast_if_small(
                find_dense_clusters(graph.where("crowded"))
            )
            cluster_links = count_intra_cluster_links(
                nodes.join(dense_clusters, "node"), exact_scorer, config.block_size
            )
            graph = materialize(drop_intra_cluster_pairs(graph, dense_clusters))
        if not large_leaves.isEmpty():
            graph = _merge_neighbour_lists(
                graph,
                _find_leaf_links(
                    leaf_members.join(large_leaves, "leaf"),
                    dense_clusters,
                    scorer,
                    config,
                ),
                scorer,
            )
        found_links = search_all_nodes = True
        while found_links:
            iteration += 1
            scored_pairs = _score_two_hop_neighbours(
                graph, quantized_nodes, scorer, iteration, search_all_nodes
            )
            graph = _merge_neighbour_lists(
                graph, drop_intra_cluster_pairs(scored_pairs, dense_clusters), scorer
            )
            found_links, search_all_nodes = _check_progress(graph, scorer)
        links = verify_candidate_pairs(
            graph.where(col("cosine") >= scorer.threshold),
            nodes,
            config.threshold,
            max_error,
        )
        links = materialize(
            links.join(nodes.selectExpr("node AS other", "copies AS linked"), "other")
        )
        links = links if cluster_links is None else links.unionByName(cluster_links)
        ground_truth = _sample_ground_truth(
            nodes_with_size, exact_scorer, config, audit_round
        )
        group_recalls = (
            _compute_sample_recall(ground_truth, links)
            .groupBy("group")
            .agg(avg("share").alias("recall"))
        )
        fails_audit = col("recall").isNull() | (col("recall") < config.min_recall)
        failed_groups = materialize(
            group_sizes.join(group_recalls, "group", "left").where(fails_audit)
        )
        if failed_groups.where("recall IS NOT NULL").isEmpty():
            break
    if not failed_groups.isEmpty():
        fallback_nodes = nodes.join(
            broadcast_if_small(failed_groups), "group", "left_semi"
        ).withColumn("crowd", col("group"))
        accepted_links = links.join(fallback_nodes, "node", "left_anti")
        links = materialize(
            accepted_links.unionByName(
                count_intra_cluster_links(
                    fallback_nodes, exact_scorer, config.block_size
                )
            )
        )
    recall = (
        _compute_sample_recall(ground_truth, links)
        .agg(F.sum(col("share") * col("weight")) / F.sum("weight"))
        .first()[0]
    )
    # If the sample has no links, every label fell back to exact comparison.
    return links, 1.0 if recall is None else recall


def _vector_fingerprint() -> Column:
    """Return a 128-bit hash of `group` and `vector`, used to join rows to nodes without shuffling the vectors."""
    return array(*[xxhash64(lit(seed), "group", "vector") for seed in range(2)])


def _compute_degrees(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("linked").alias("linked"))


def _assign_leaves(
    nodes: DataFrame, scorer: CosineScorer, tree_ids: range
) -> DataFrame:
    """Return one row per vector and `tree`, with the vector's `leaf` in that tree."""

    @arrow_udf("array<long>")
    def compute_leaf_ids(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        return scorer.leaves(vectors, depths, tree_ids)

    leaf_members = nodes.select(
        "*", posexplode_outer(compute_leaf_ids("vector", "depth")).alias("tree", "leaf")
    )
    return leaf_members.withColumn("leaf", xxhash64("group", "leaf"))


def _find_leaf_neighbours(
    leaf_members: DataFrame, num_batches: int, scorer: CosineScorer
) -> DataFrame:
    """Find each vector's nearest neighbours within its leaves, scoring leaves in batches of about one block.

    Large leaves are randomly split into `parts`. This is enough to fill the neighbour lists and detect dense
    clusters; `_find_leaf_links` finds the remaining links.
    """

    def score_batch(batch: pa.Table) -> pa.Table:
        return scorer.within_leaves(batch)

    leaf_members = leaf_members.select(
        "node",
        "block",
        "vector",
        xxhash64("leaf", pmod(xxhash64("leaf", "node"), "parts")).alias("leaf"),
        (col("tree") < NUM_INIT_TREES).alias("fills_lists"),
    )
    return (
        leaf_members.withColumn("bundle", pmod("leaf", num_batches))
        .groupBy("bundle")
        .applyInArrow(score_batch, SCORED_PAIR_SCHEMA)
    )


def _find_leaf_links(
    leaf_members: DataFrame,
    dense_clusters: DataFrame | None,
    scorer: CosineScorer,
    config: NNDescentConfig,
) -> DataFrame:
    """Find all links within leaves of any size, except those already counted in dense clusters.

    Each leaf is split into parts, and each tile compares two parts. The parts of a leaf's largest dense cluster
    are numbered from -1 downwards and need not be compared with each other.
    """

    def score_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return scorer.across_parts(tile, key[1].as_py(), key[2].as_py())

    if dense_clusters is None:
        leaf_members = leaf_members.withColumns(
            {"crowd": col("node"), "inside": lit(False)}
        )
    else:
        largest_clusters = aggregate_for_skew_join(
            leaf_members.join(dense_clusters, "node"),
            ["leaf"],
            mode("crowd", True).alias("largest"),
        )
        leaf_members = leaf_members.join(dense_clusters, "node", "left").join(
            broadcast_if_small(materialize(largest_clusters)), "leaf", "left"
        )
        leaf_members = leaf_members.withColumns(
            {"crowd": nvl("crowd", "node"), "inside": expr("(crowd = largest) IS TRUE")}
        )
    inner_parts, outer_parts = (
        F.ceil(count_if(condition) / config.block_size)
        for condition in (col("inside"), ~col("inside"))
    )
    part_counts = materialize(
        aggregate_for_skew_join(
            leaf_members,
            ["leaf"],
            inner_parts.alias("inner_parts"),
            outer_parts.alias("outer_parts"),
        )
    )
    leaf_members = leaf_members.join(
        broadcast_if_small(part_counts.where("outer_parts > 0")), "leaf"
    )
    part = expr(
        "if(inside, -1 - pmod(xxhash64(node), inner_parts), pmod(xxhash64(node), outer_parts))"
    )
    other_part = explode(expr("sequence(if(inside, 0, -inner_parts), outer_parts - 1)"))
    tiles = leaf_members.select(
        "leaf",
        "node",
        "block",
        "vector",
        "crowd",
        part.alias("part"),
        other_part.alias("met"),
    )
    tiles = tiles.withColumns(
        {"low": least("part", "met"), "high": greatest("part", "met")}
    )
    return tiles.groupBy("leaf", "low", "high").applyInArrow(
        score_tile, SCORED_PAIR_SCHEMA
    )


def _merge_neighbour_lists(
    graph: DataFrame | None, scored_pairs: DataFrame, scorer: CosineScorer
) -> DataFrame:
    """Merge each scored pair into the neighbour lists of both endpoints, flagging new entries as `fresh`."""
    forward = struct("node", "block", "other", "other_block")
    backward = expr(
        "struct(other AS node, other_block AS block, node AS other, block AS other_block)"
    )
    candidates = scored_pairs.select(
        inline(array(forward, backward)), "cosine", "crowded", lit(True).alias("fresh")
    )
    if graph is not None:
        candidates = candidates.unionByName(
            graph.withColumn("fresh", lit(False)).drop("place")
        )
    entries = candidates.groupBy("node", "block", "other", "other_block")
    entries = entries.agg(
        *[F.max(name).alias(name) for name in ("cosine", "crowded")],
        F.min("fresh").alias("fresh")
    )
    # Links need no ranking, so partition them by block instead of sorting all of a node's links in one partition.
    is_link = col("cosine") >= scorer.threshold
    rank_window = Window.partitionBy("node", when(is_link, col("other_block"))).orderBy(
        desc("cosine"), "other"
    )
    entries = entries.withColumn("place", row_number().over(rank_window))
    return materialize(entries.where(is_link | (col("place") <= scorer.neighbours)))


def _score_two_hop_neighbours(
    graph: DataFrame,
    nodes: DataFrame,
    scorer: CosineScorer,
    iteration: int,
    search_all_nodes: bool,
) -> DataFrame:
    """Score each vector against the two-hop neighbours that are not yet in its neighbour list.

    Each vector samples up to k of its neighbours to expand, links first. All vectors use the same random order,
    reseeded every iteration, so members of a dense cluster expand the same few nodes and find each other at once.
    If `search_all_nodes` is false, only vectors that have a close neighbour are used as queries.
    """
    is_link = col("cosine") >= scorer.threshold
    sample_window = Window.partitionBy("node").orderBy(
        ~is_link, xxhash64("other", lit(iteration))
    )
    sampled_neighbours = graph.withColumn(
        "place", row_number().over(sample_window)
    ).where(col("place") <= scorer.neighbours)
    if not search_all_nodes:
        max_cosine = F.max("cosine").over(Window.partitionBy("node"))
        sampled_neighbours = sampled_neighbours.withColumn("best", max_cosine).where(
            col("best") >= scorer.close
        )
    neighbours_by_block = graph.groupBy("node", "other_block").agg(
        collect_list("other").alias("others")
    )
    neighbours_by_block = materialize(neighbours_by_block)

    candidates = sampled_neighbours.select("node", "other").join(
        neighbours_by_block.withColumnRenamed("node", "other"), "other"
    )
    candidates = candidates.groupBy("node", "other_block").agg(
        flatten(collect_list("others")).alias("offered")
    )
    known_ids = array_append(
        coalesce("others", array().cast("array<long>")), col("node")
    )
    new_candidates = candidates.join(
        neighbours_by_block, ["node", "other_block"], "left"
    ).select(
        "node",
        col("other_block").alias("target"),
        array_except("offered", known_ids).alias("wanted"),
    )
    score_cutoffs = graph.where(
        ~is_link & (col("place") == scorer.neighbours)
    ).selectExpr("node", "cosine AS floor")
    node_vectors = nodes.select("node", "block", "vector")
    requests = (
        new_candidates.where("size(wanted) > 0")
        .join(node_vectors, "node")
        .join(score_cutoffs, "node", "left")
    )
    scorer_input = node_vectors.withColumn("target", col("block")).unionByName(
        requests, allowMissingColumns=True
    )
    scorer_input = scorer_input.repartition("target").sortWithinPartitions(
        "target", col("wanted").isNotNull(), "node"
    )
    return scorer_input.mapInArrow(scorer.answer_requests, SCORED_PAIR_SCHEMA)


def _check_progress(graph: DataFrame, scorer: CosineScorer) -> tuple[bool, bool]:
    """Return whether the last iteration found a new link, and whether any vector got its first close neighbour."""
    is_new_link = col("fresh") & (col("cosine") >= scorer.threshold)
    node_progress = graph.where(col("cosine") >= scorer.close).groupBy("node")
    node_progress = node_progress.agg(
        bool_or(is_new_link).alias("gained"), bool_and("fresh").alias("arrived")
    )
    return tuple(
        node_progress.agg(count_if("gained") > 0, count_if("arrived") > 0).first()
    )


def _sample_ground_truth(
    nodes: DataFrame, scorer: CosineScorer, config: NNDescentConfig, seed: int
) -> DataFrame:
    """Count `true_links` by brute force for a sample of vectors, omitting those with no links.

    Each sampled vector represents `weight` vectors of its group.
    """

    def count_true_links(tile: pa.Table) -> pa.Table:
        return scorer.true_links(tile)

    sample_weight = least(
        greatest(floor(col("size") / config.audited_vectors), lit(1)),
        lit(AUDIT_SAMPLE_INTERVAL),
    )
    vector_counts = {
        "blocks": col("size"),
        "sampled_blocks": col("size") / sample_weight,
    }
    nodes = nodes.withColumns(
        {name: F.ceil(size / config.block_size) for name, size in vector_counts.items()}
    )
    nodes = nodes.withColumn("weight", sample_weight)
    common_cols = ("group", "node", "vector", "copies", "weight")
    queries = nodes.where(pmod(xxhash64("node", lit(seed)), "weight") == 0).selectExpr(
        *common_cols,
        "true AS asks",
        "pmod(xxhash64(node), sampled_blocks) AS one",
        "explode(sequence(0, blocks - 1)) met"
    )
    candidates = nodes.selectExpr(
        *common_cols,
        "false AS asks",
        "explode(sequence(0, sampled_blocks - 1)) AS one",
        "pmod(xxhash64(node), blocks) met"
    )
    tiles = queries.unionByName(candidates).groupBy("group", "one", "met")
    link_counts = tiles.applyInArrow(
        count_true_links, "group long, node long, weight long, linked long"
    )
    return materialize(
        link_counts.groupBy("group", "node", "weight").agg(
            F.sum("linked").alias("true_links")
        )
    )


def _compute_sample_recall(ground_truth: DataFrame, links: DataFrame) -> DataFrame:
    """Add each sampled vector's recall as `share`: the fraction of its true links found in `links`."""
    return ground_truth.join(_compute_degrees(links), "node", "left").withColumn(
        "share", zeroifnull("linked") / col("true_links")
    )
