"""Recommend search phrases for a product based on the products it co-occurs with.

This is neighbourhood collaborative filtering with phrases as the items. If many products returned for
phrase A also appear for phrase B, a product seen only for A is a candidate for B. Its expected rank is
estimated from B's mean log position and the product's relative rank for its current phrases. Only
overlapping phrases are compared, which avoids a cross join of products and phrases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    expr,
    greatest,
    lit,
    ln,
    struct,
)

from rankshelf.model import PRODUCT_KEY
from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.operators.picking import top_per_group
from rankshelf.operators.set_joins import join_in_blocks, find_overlapping_sets
from rankshelf.operators.stacking import union_by_name
from rankshelf.plans.phrases.overlap import MIN_SHARED_PRODUCTS
from rankshelf.sources.scratch import materialize

# Smoothing term added to a phrase's product count to shrink similarities based on few products.
PRIOR_PRODUCTS = 5


def compute_product_levels(*sources: DataFrame) -> DataFrame:
    """Compute the `level` (mean log position) per product and phrase from impressions and ranked cards."""
    observations = union_by_name(*sources).dropna(subset=[*PRODUCT_KEY, "query"])
    return observations.groupBy(*PRODUCT_KEY, "query").agg(
        avg(ln("position")).alias("level")
    )


def recommend_phrases(
    levels: DataFrame,
    brands: DataFrame,
    per_product: int = 5,
    min_shared: int = MIN_SHARED_PRODUCTS,
) -> DataFrame:
    """Return the top phrases for each tracked product, excluding those it already has in `levels`.

    `affinity` (0 to 1) increases with the share of co-occurring products that appear for the phrase.
    `expected_position` is the predicted rank. `score` is the affinity discounted by the log of that rank.
    `because_of` is the product's existing phrase that contributes most to the recommendation.
    """
    levels = materialize(levels)
    phrase_stats = aggregate_for_skew_join(
        levels,
        ["query"],
        count("*").alias("products"),
        avg("level").alias("shelf_level"),
    )
    centered_levels = levels.join(phrase_stats, "query").withColumn(
        "standing", expr("coalesce(level - shelf_level, 0)")
    )
    memberships = levels.select(
        col("query").alias("owner"), struct(*PRODUCT_KEY).alias("item")
    )
    phrase_pairs = find_overlapping_sets(memberships, min_shared).selectExpr(
        "stack(2, owner_a, owner_b, owner_b, owner_a) as (source, query)", "shared"
    )

    tracked = centered_levels.join(brands, "brand", "left_semi").withColumnRenamed(
        "query", "source"
    )
    key_counts = aggregate_for_skew_join(
        tracked, ["source"], count("*").alias("frequency")
    )
    candidates = (
        join_in_blocks(
            tracked.join(key_counts, "source"),
            phrase_pairs.join(key_counts, "source"),
            ["source"],
            deal_by="name",
        )
        .withColumn("strength", col("shared") / (col("products") + PRIOR_PRODUCTS))
        .groupBy(*PRODUCT_KEY, "query")
        .agg(
            expr("-expm1(sum(log1p(-strength))) as affinity"),
            expr("sum(standing * strength) / sum(strength) as standing"),
            expr("min_by(source, struct(-strength, source)) as because_of"),
        )
        .join(levels, [*PRODUCT_KEY, "query"], "left_anti")
    )
    expected_level = col("shelf_level") + col("standing") * _intraclass_correlation(
        centered_levels
    )
    scored = (
        candidates.join(phrase_stats.dropna(), "query")
        .withColumn("expected_position", greatest(exp(expected_level), lit(1)))
        .withColumn("score", expr("affinity / log2(1 + expected_position)"))
    )
    top_phrases = top_per_group(
        scored, PRODUCT_KEY, [desc("score"), "query"], per_product
    )
    return top_phrases.select(
        *PRODUCT_KEY,
        "place",
        "query",
        "score",
        "affinity",
        "expected_position",
        "because_of",
    )


def _intraclass_correlation(centered_levels: DataFrame) -> Column:
    """Estimate how consistent a product's relative rank is across phrases, as an intraclass correlation."""
    product_stats = centered_levels.groupBy(*PRODUCT_KEY).agg(
        expr("count(*) as n"),
        expr("sum(standing) as total"),
        expr("sum(standing * standing) as squares"),
    )
    correlation = "try_divide(sum((total * total - squares) / (n - 1)), sum(squares))"
    return (
        product_stats.where("n > 1").agg(expr(f"greatest({correlation}, 0)")).scalar()
    )
