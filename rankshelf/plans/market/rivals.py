"""Brand competition reports. `results` has one row per search with its `cards` (see `build_search_results`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    posexplode,
    struct,
    when,
)

from rankshelf.model import SEARCH_KEY
from rankshelf.operators.pagerank import pagerank
from rankshelf.operators.picking import top_per_group
from rankshelf.plans.ingest.cards import mark_tracked
from rankshelf.sources.scratch import materialize


def competitors_ranked_above(
    results: DataFrame, brands: DataFrame, per_brand: int = 5
) -> DataFrame:
    """Return the untracked brands that most often outrank each tracked brand.

    The explode stays small: each search has few tracked brands and at most two pages of competitors,
    and the resulting pairs are partially aggregated before they are shuffled.
    """
    ranked_brands = array_distinct(array_remove("cards.brand", ""))
    brand_ranks = results.select(
        *SEARCH_KEY, posexplode(ranked_brands).alias("order", "brand")
    ).dropna(subset="brand")
    entry = struct("order", "brand")
    searches = (
        mark_tracked(brand_ranks, brands)
        .groupBy(*SEARCH_KEY)
        .agg(
            collect_list(when(col("tracked"), entry)).alias("own"),
            collect_list(when(~col("tracked"), entry)).alias("rivals"),
        )
    )
    # Append a null sentinel so the same aggregation also counts each brand's searches.
    competitors_above = expr(
        "array_append(filter(rivals, rival -> rival.order < order).brand, string(null))"
    )
    counts = materialize(
        searches.select("rivals", inline("own"))
        .select("brand", explode(competitors_above).alias("rival"))
        .groupBy("brand", "rival")
        .count()
    )

    search_counts = counts.where("rival is null").select(
        "brand", col("count").alias("searches")
    )
    competitor_counts = counts.where("rival is not null").withColumnRenamed(
        "count", "times_above"
    )
    top_competitors = top_per_group(
        competitor_counts, ["brand"], [desc("times_above"), "rival"], per_brand
    )
    return top_competitors.join(search_counts, "brand").select(
        "brand", "place", "rival", "times_above", "searches"
    )


def compute_dominance_scores(
    results: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on a brand graph in which each card links its brand to that of the card directly above it."""
    adjacent_brands = results.selectExpr(
        "inline(arrays_zip(cards.brand, array_prepend(cards.brand, string(null)))) as (source, above)"
    ).where("source != ''")
    # Cards without a valid link add a zero-weight self-loop, which keeps their brand in the graph.
    is_valid_link = expr("above != '' and above != source")
    edges = materialize(
        adjacent_brands.groupBy(
            "source",
            when(is_valid_link, col("above")).otherwise(col("source")).alias("target"),
        ).agg(count_if(is_valid_link).alias("weight"))
    )
    incoming_weights = edges.groupBy(col("target").alias("brand")).agg(
        F.sum("weight").alias("votes")
    )
    scores = pagerank(edges, iterations, damping).withColumnRenamed("node", "brand")
    return scores.join(incoming_weights, "brand", "left").selectExpr(
        "brand", "coalesce(votes, 0) as votes", "score"
    )
