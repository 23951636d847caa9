"""Price level reports: daily statistics, competitor comparison and spread across sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    percentile,
    try_divide,
    when,
)

from rankshelf.functions.clock import truncate_to_day
from rankshelf.model import PRODUCT_KEY, SEARCH_KEY, SLOT_KEY
from rankshelf.plans.ingest.cards import mark_tracked


def daily_known_price(positions: DataFrame) -> DataFrame:
    """Summarize valid prices per day and brand, plus the dashboard mean, which the missing-price sentinel lowers."""
    priced = positions.dropna(subset=["created_at", "brand", "price"])
    return (
        priced.withColumn("known", when(col("price") >= 0, col("price")))
        .groupBy(truncate_to_day("created_at").alias("day"), "brand")
        .agg(
            count("known").alias("priced"),
            count_if(col("price") < 0).alias("unpriced"),
            avg("known").alias("avg_known_price"),
            F.min("known").alias("min_price"),
            F.max("known").alias("max_price"),
            avg("price").alias("avg_dashboard_price"),
        )
        .orderBy("day", "brand")
    )


def price_against_market(cards: DataFrame, brands: DataFrame) -> DataFrame:
    """Compare each tracked card's price with the prices of untracked cards in the same search.

    `cards` must be ranked cards. Each search has one attempt per page, so a window partition spans at most two pages.
    """
    search_window = Window.partitionBy(*SEARCH_KEY).orderBy("price")
    full_window = search_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_price_window = search_window.rangeBetween(Window.unboundedPreceding, -1)
    competitor_price = when(~col("tracked"), col("price"))
    compared = mark_tracked(cards.where("price >= 0"), brands).select(
        *SLOT_KEY,
        *PRODUCT_KEY,
        "price",
        "tracked",
        count(competitor_price).over(full_window).cast("int").alias("rivals"),
        count(competitor_price)
        .over(lower_price_window)
        .cast("int")
        .alias("cheaper_rivals"),
        percentile(competitor_price, 0.5).over(full_window).alias("market_median"),
    )
    return (
        compared.where("tracked")
        .drop("tracked")
        .withColumn("price_index", try_divide("price", "market_median"))
    )


def size_price_spread(cards: DataFrame) -> DataFrame:
    """Summarize price variation across sizes per brand. The history stores only the first size's price.

    `cards` must be ranked cards with a `size_prices` column.
    """
    valid_prices = F.filter("size_prices", lambda price: price > 0)
    price_ranges = cards.select(
        "brand",
        get("size_prices", 0).alias("first"),
        array_min(valid_prices).alias("lowest"),
        array_max("size_prices").alias("highest"),
    )
    return (
        price_ranges.where("brand is not null and first > 0")
        .groupBy("brand")
        .agg(
            count("*").alias("cards"),
            expr("count_if(lowest < highest) as varied"),
            expr("count_if(lowest < first) as first_not_cheapest"),
            expr("avg(highest / lowest) as avg_spread"),
        )
    )
