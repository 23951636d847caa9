"""Single-pass quantile and heavy hitter estimates over the history."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from rankshelf.model import PRODUCT_KEY

PERCENTILES = {"price": (10, 50, 90), "position": (50, 90)}

# A KLL sketch of this size retains about 3,000 values and has a rank error below 0.3% with 99% confidence.
# `percentile_approx` would buffer up to 50,000 values per group in each task.
KLL_SIZE = 1000

# A frequent-items sketch with k counters overestimates by at most FREQUENT_ITEMS_ERROR * row count / k.
FREQUENT_ITEMS_ERROR = 3.5


def estimate_price_rank_quantiles(positions: DataFrame) -> DataFrame:
    """Estimate price and position percentiles per brand and city. Estimates are observed values, not interpolated."""
    valid_positions = positions.dropna(subset=["brand", "city", "position"]).where(
        "price >= 0"
    )
    sketches = [
        kll_sketch_agg_bigint(column, KLL_SIZE).alias(column) for column in PERCENTILES
    ]
    estimates = [
        kll_sketch_get_quantile_bigint(column, lit(percentile / 100))
        .cast("int")
        .alias(f"{column}_p{percentile}")
        for column, percentiles in PERCENTILES.items()
        for percentile in percentiles
    ]
    aggregated = valid_positions.groupBy("brand", "city").agg(
        count("*").alias("n"), *sketches
    )
    return aggregated.select("brand", "city", "n", *estimates)


def find_dominant_products(
    positions: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the products with at least `min_share` of a city's impressions, with estimated counts.

    There are no false negatives, and any false positive has a share within `tolerance` of `min_share`.
    """
    max_error = tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    num_counters = math.ceil(FREQUENT_ITEMS_ERROR / max_error)
    # The sketch takes a single string, so length-prefix the brand to split it from the name afterwards.
    item_expr = "concat(length(brand), ' ', brand, name) as item"
    items = positions.dropna(subset=["city", *PRODUCT_KEY]).selectExpr(
        "city", item_expr
    )
    city_stats = items.groupBy("city").agg(
        count("*").alias("city_impressions"),
        expr(f"approx_top_k(item, {top_k}, {num_counters}) as top"),
    )
    return (
        city_stats.select("city", "city_impressions", inline("top"))
        .where(col("count") >= col("city_impressions") * (min_share - max_error))
        .selectExpr(
            "*",
            "int(substring_index(item, ' ', 1)) as cut",
            "substr(item, instr(item, ' ') + 1) as text",
        )
        .selectExpr(
            "city",
            "left(text, cut) as brand",
            "substr(text, cut + 1) as name",
            "count as impressions",
            "city_impressions",
        )
    )
