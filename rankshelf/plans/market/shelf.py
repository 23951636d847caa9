"""Share of shelf and search result churn. `cards` refers to ranked cards throughout this module."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    posexplode,
    size,
    when,
)

from rankshelf.functions.clock import truncate_to_hour
from rankshelf.model import (
    LOOKUP_KEY,
    PLACEMENT_KEY,
    PRODUCT_KEY,
    SEARCH_KEY,
    SLOTS_PER_SEARCH,
    TOP_TEN,
)
from rankshelf.plans.ingest.cards import mark_tracked
from rankshelf.sources.scratch import materialize


def measured_presence_share(cards: DataFrame, brands: DataFrame) -> DataFrame:
    """Compute tracked cards as a share of received cards and of assumed slots, per hour and city."""
    conditions = {
        "searches": "position = 1",
        "cards": "true",
        "tracked_cards": "tracked",
    }
    count_exprs = [
        expr(f"count_if({condition}) as {name}")
        for name, condition in conditions.items()
    ]
    per_run = mark_tracked(cards, brands).groupBy(*LOOKUP_KEY).agg(*count_exprs)
    per_hour = per_run.groupBy(
        truncate_to_hour("created_at").alias("hour"), "city"
    ).agg(*[F.sum(name).alias(name) for name in conditions])
    return per_hour.selectExpr(
        "*",
        "tracked_cards / cards as measured_share",
        f"tracked_cards / (searches * {SLOTS_PER_SEARCH}) as assumed_share",
    )


def share_of_shelf(cards: DataFrame, brands: DataFrame) -> DataFrame:
    """Compute each brand's card count, share of cards and rank for each phrase.

    Share and rank depend only on the card count, so the windows run over distinct counts. A phrase with
    n cards has fewer than sqrt(2n) distinct counts, regardless of the number of brands.
    """
    top_ten_count = count_if(col("position") <= TOP_TEN)
    brand_counts = materialize(
        cards.groupBy("query", "brand").agg(
            count("*").alias("cards"), top_ten_count.alias("top_ten")
        )
    )
    rank_window = Window.partitionBy("query").orderBy(desc("cards"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_counts = (
        brand_counts.groupBy("query", "cards")
        .agg(count("*").alias("tied"))
        .withColumn(
            "share", col("cards") / F.sum(col("cards") * col("tied")).over(total_window)
        )
        .withColumn(
            "place", (F.sum("tied").over(rank_window) - col("tied") + 1).cast("int")
        )
    )
    ranked_brands = mark_tracked(
        brand_counts.join(ranked_counts, ["query", "cards"]), brands
    )
    return ranked_brands.select(*brand_counts.columns, "share", "place", "tracked")


def result_churn(results: DataFrame) -> DataFrame:
    """Compute retained, new and dropped product counts and the mean rank shift between consecutive searches.

    `results` has one row per search with its `cards` (see `build_search_results`). It is shuffled once by
    city and phrase, with one search per run for each key, and all later steps reuse that partitioning.
    """
    search_window = Window.partitionBy("city", "query").orderBy("created_at")
    valid_cards = F.filter(
        "cards", lambda card: card["brand"].isNotNull() & card["name"].isNotNull()
    )
    searches = results.where(size(valid_cards) > 0).withColumn(
        "previous_run", lag("created_at").over(search_window)
    )
    products = (
        searches.select(
            *SEARCH_KEY, "previous_run", posexplode("cards").alias("index", "card")
        )
        .select("*", "card.*")
        .dropna(subset=PRODUCT_KEY)
        .groupBy(*PLACEMENT_KEY, "created_at", "previous_run")
        .agg(F.min("index").alias("index"))
    )

    placement_window = Window.partitionBy(*PLACEMENT_KEY).orderBy("created_at")
    is_retained = lag("created_at").over(placement_window) == col("previous_run")
    shifts = products.withColumn(
        "shift",
        when(is_retained, F.abs(col("index") - lag("index").over(placement_window))),
    )
    search_stats = shifts.groupBy(*SEARCH_KEY, "previous_run").agg(
        count("*").cast("int").alias("products"),
        count("shift").cast("int").alias("stayed"),
        avg("shift").alias("avg_shift"),
    )
    return search_stats.select(
        *SEARCH_KEY,
        "previous_run",
        "stayed",
        expr("products - stayed as entered"),
        (lag("products").over(search_window) - col("stayed")).alias("dropped"),
        "avg_shift",
    ).where("previous_run is not null")
