"""Pairwise similarity and clustering of phrases that return the same products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct

from rankshelf.model import PRODUCT_KEY
from rankshelf.operators.components import connected_components
from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.operators.set_joins import find_overlapping_sets
from rankshelf.sources.scratch import materialize

MIN_SHARED_PRODUCTS = 5


def compute_phrase_overlap(
    cards: DataFrame, min_shared: int = MIN_SHARED_PRODUCTS
) -> DataFrame:
    """Return phrase pairs sharing at least `min_shared` products across all runs, with their Jaccard `overlap`."""
    phrase_products = cards.select("query", *PRODUCT_KEY).dropna().distinct()
    memberships = materialize(
        phrase_products.select(
            col("query").alias("owner"), struct(*PRODUCT_KEY).alias("item")
        )
    )
    set_sizes = aggregate_for_skew_join(memberships, ["owner"], count("*"))
    return (
        find_overlapping_sets(memberships, min_shared)
        .toDF("query_a", "query_b", "shared")
        .join(set_sizes.toDF("query_a", "size_a"), "query_a", "left")
        .join(set_sizes.toDF("query_b", "size_b"), "query_b", "left")
        .select("query_a", "query_b", "shared", "size_a", "size_b")
        .withColumn("overlap", expr("shared / (size_a + size_b - shared)"))
    )


def cluster_phrases(phrases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each distinct phrase to its connected component in `pairs`, labeled by the phrase that sorts first."""
    components = connected_components(
        pairs.select("query_a", "query_b")
    ).withColumnRenamed("node", "query")
    return (
        phrases.select("query")
        .distinct()
        .join(components, "query", "left")
        .selectExpr(
            "query",
            "coalesce(component, query) as cluster",
            "coalesce(component_size, 1) as cluster_size",
        )
    )
