"""Near-duplicate text detection with MinHash: LSH banding, signature check, full-set check, connected components.

Texts with identical shingle sets are deduplicated first. The remaining texts that share an LSH bucket with
another are the candidates. A bucket may hold a large part of the corpus, so its pairs are never enumerated.
Instead, candidates are partitioned into blocks of bounded size. Each task compares one pair of blocks (a tile)
and emits only enough edges to connect the duplicates it found. There are two passes:

1. Candidates are grouped by the blocking key `family`, the minimum node hash across all their buckets, so near
   duplicates usually get the same key. Each block is compared with the next block of its family. This takes
   linear work and connects almost all duplicates.
2. Wherever a bucket still spans multiple components, their members are compared. A large component becomes its
   own family and is not compared with itself again. After this pass, every pair within a bucket is resolved.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rankshelf.llm.frames import broadcast_if_small, unique_column_name
from rankshelf.llm.signatures import MinHash
from rankshelf.llm.spans import map_slices
from rankshelf.llm.stars import star_components
from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.sources.scratch import materialize

# Per-text overhead added to a block's load, in shingles. This also bounds the number of texts in a block.
LOAD_PER_TEXT = 2000


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    text_col: str = "text",
    id_col: str = "doc_id",
    block_load: int = 1_000_000,
) -> DataFrame:
    """Cluster near duplicates, returning the id, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the minimum id in the row's connected component of near duplicates, and `kept` is true if
    that is the row's own id. Letters A to Z are lowercased, and words are split on ASCII whitespace. Null texts
    and texts without words never match. Rows with a null id never match either, and are kept. Duplicate rows
    get the same result. Other columns are ignored, and empty input produces empty output.

    Each task holds two blocks of about `block_load` shingles each; the block size does not affect the result.
    """

    @arrow_udf("n_shingles long, fingerprint binary, buckets array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return map_slices(minhash.sketch, texts)

    docs = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    sketches = materialize(
        docs.select("id", compute_sketches("text").alias("sketch")).select(
            "id", "sketch.*"
        )
    )
    unique_sketches = materialize(
        sketches.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("id").alias("node"), first("buckets").alias("buckets"))
    )
    components = _find_duplicate_components(docs, unique_sketches, minhash, block_load)
    fingerprint_components = unique_sketches.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component")
    )
    component_id = when(col("id").isNotNull(), coalesce("component", "id"))
    return sketches.join(fingerprint_components, "fingerprint", "left").select(
        col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all columns, deduplicated on non-null id and text."""
    key_col = unique_column_name(docs, "listed")
    results = near_duplicates(docs, minhash, text_col, id_col).where(
        col(id_col).isNotNull()
    )
    id_stats = results.groupBy(col(id_col).alias(key_col)).agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicate_ids = materialize(id_stats.where("NOT kept OR n_rows > 1"))
    join_condition = col(id_col) == col(key_col)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select(key_col)), join_condition, "anti"
    )
    repeated_docs = docs.join(
        broadcast_if_small(duplicate_ids.where("kept").select(key_col)),
        join_condition,
        "semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates([id_col, text_col]))


def _find_duplicate_components(
    docs: DataFrame, unique_sketches: DataFrame, minhash: MinHash, block_load: int
) -> DataFrame:
    """Return `node` and `component` for each node in `unique_sketches` that is connected to a lower node id."""

    @arrow_udf("signature binary, shingles binary")
    def compute_features(texts: pa.Array) -> pa.Array:
        return map_slices(minhash.describe, texts)

    load = (col("n_shingles") + LOAD_PER_TEXT).alias("load")
    bucket_members = unique_sketches.select(
        "node", load, explode("buckets").alias("bucket")
    )
    bucket_stats = aggregate_for_skew_join(
        bucket_members,
        ["bucket"],
        F.min(xxhash64("node")).alias("first"),
        count("*").alias("size"),
    )
    bucket_members = materialize(
        bucket_members.join(bucket_stats.where("size > 1"), "bucket")
    )
    candidates = materialize(
        bucket_members.groupBy("node").agg(
            F.min("first").alias("family"), F.max("load").alias("load")
        )
    )
    texts = (
        docs.toDF("node", "text")
        .join(broadcast_if_small(candidates.select("node")), "node", "semi")
        .distinct()
    )
    features = materialize(
        texts.select("node", compute_features("text").alias("set")).select(
            "node", "set.*"
        )
    )
    id_type = docs.schema["id"].dataType.simpleString()

    def find_edges(tiles: DataFrame) -> DataFrame:
        def find_tile_edges(tile: pa.Table) -> pa.Table:
            return minhash.link(tile)

        return (
            tiles.join(features, "node")
            .groupBy("tile")
            .applyInArrow(find_tile_edges, f"a {id_type}, b {id_type}")
        )

    initial_components = star_components(
        find_edges(_assign_intra_family_tiles(candidates, block_load))
    )
    labelled_candidates = candidates.join(
        initial_components, "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    missed_edges = materialize(
        find_edges(
            _assign_cross_component_tiles(
                materialize(labelled_candidates), bucket_members, block_load
            )
        )
    )
    return (
        initial_components
        if missed_edges.isEmpty()
        else star_components(initial_components.union(missed_edges))
    )


def _assign_blocks(candidates: DataFrame, block_load: int) -> DataFrame:
    """Hash-partition each family, adding its block count (`blocks`) and each candidate's block index (`block`)."""
    block_counts = aggregate_for_skew_join(
        candidates, ["family"], ceil(F.sum("load") / block_load).alias("blocks")
    )
    return candidates.join(block_counts, "family").withColumn(
        "block", pmod(xxhash64("node"), "blocks")
    )


def _assign_intra_family_tiles(candidates: DataFrame, block_load: int) -> DataFrame:
    adjacent_blocks = array_distinct(array("block", (col("block") + 1) % col("blocks")))
    tiles = _assign_blocks(candidates, block_load).withColumn(
        "block", explode(adjacent_blocks)
    )
    return tiles.select(
        "node",
        col("node").alias("component"),
        xxhash64("family", "block").alias("tile"),
    )


def _assign_cross_component_tiles(
    candidates: DataFrame, bucket_members: DataFrame, block_load: int
) -> DataFrame:
    """Pair each candidate with all blocks of every family that has a different component in one of its buckets."""
    size_flags = aggregate_for_skew_join(
        candidates, ["component"], (F.sum("load") > block_load).alias("is_large")
    )
    blocking_key = when(col("is_large"), xxhash64("component", "is_large")).otherwise(
        col("family")
    )
    candidates = materialize(
        _assign_blocks(
            candidates.join(size_flags, "component").withColumn("family", blocking_key),
            block_load,
        )
    )

    bucket_members = materialize(
        bucket_members.select("node", "bucket").join(candidates, "node")
    )
    component_bounds = F.min("component").alias("lowest"), F.max("component").alias(
        "highest"
    )
    other_family_cols = col("family").alias("other"), col("blocks").alias(
        "other_blocks"
    )
    bucket_families = bucket_members.groupBy("bucket", *other_family_cols).agg(
        *component_bounds
    )
    comparisons = (
        bucket_members.join(bucket_families, "bucket")
        .where("component != lowest OR component != highest")
        .select("node", "component", "family", "block", "other", "other_blocks")
        .distinct()
        .withColumn("other_block", explode(sequence(lit(0), col("other_blocks") - 1)))
    )
    tile_id = _hash_unordered_pair(
        xxhash64("family", "block"), xxhash64("other", "other_block")
    )
    return comparisons.select("node", "component", tile_id.alias("tile"))


def _hash_unordered_pair(left: Column, right: Column) -> Column:
    return xxhash64(least(left, right), greatest(left, right))
