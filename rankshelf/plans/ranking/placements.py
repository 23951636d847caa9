"""Placement-level reports. A placement is one product for one search query in one city.

Each report first aggregates impressions to one row per placement and run or day, so a placement's window
partition is bounded by the number of periods regardless of its row count. The aggregated rows use a surrogate
key instead of the placement's four string columns, which are joined back only for the output.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    desc,
    lag,
    min_by,
    row_number,
    struct,
    when,
)

from rankshelf.functions import ColumnOrName
from rankshelf.functions.clock import truncate_to_day
from rankshelf.model import PLACEMENT_KEY, PRODUCT_KEY, TOP_TEN
from rankshelf.operators.key_codes import KeyCodes
from rankshelf.operators.picking import top_per_group
from rankshelf.operators.repeats import aggregate_duplicates
from rankshelf.operators.timeline import index_timestamps


def sightings(positions: DataFrame) -> DataFrame:
    """Drop impressions with a null placement key column, timestamp or position. The price may be null."""
    return positions.dropna(subset=[*PLACEMENT_KEY, "created_at", "position"])


def get_best_positions(
    positions: DataFrame, period: ColumnOrName = "created_at"
) -> tuple[DataFrame, KeyCodes]:
    """Return the minimum `position` per `placement` and period (run by default), plus the placement key mapping.

    The same title can appear on multiple cards. The result is partitioned by `placement`.
    """
    impressions = sightings(positions).select(*PLACEMENT_KEY, "position", period)
    placement_codes = KeyCodes.of(impressions, PLACEMENT_KEY, "placement")
    # The surrogate key and position vary from row to row. Keeping them adjacent improves shuffle compression.
    encoded = placement_codes.encode(impressions).select(
        "placement", *impressions.drop(*PLACEMENT_KEY).columns
    )
    return (
        aggregate_duplicates(encoded, {"position": F.min}, ["placement"]),
        placement_codes,
    )


def daily_rank_movers(positions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the placements with the largest day-over-day change in best position, per brand and day."""
    daily_best, placement_codes = get_best_positions(
        positions, truncate_to_day("created_at").alias("day")
    )
    window = Window.partitionBy("placement").orderBy("day")
    prev_best = when(
        lag("day").over(window) == date_sub("day", 1), lag("position").over(window)
    )
    changes = placement_codes.decode(
        daily_best.select(
            "placement",
            "day",
            prev_best.alias("previous_position"),
            col("position").alias("best_position"),
        )
        .withColumn("gain", col("previous_position") - col("best_position"))
        .where("gain != 0")
    )
    movers = top_per_group(
        changes,
        ["brand", "day"],
        [F.abs("gain").desc(), "name", "query", "city"],
        top_n,
    )
    return movers.select(
        "brand",
        "day",
        "place",
        "name",
        "query",
        "city",
        "previous_position",
        "best_position",
        "gain",
    )


def top_products_per_query(positions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the products that rank in the top ten most often, per query and city."""
    best_positions, placement_codes = get_best_positions(positions)
    placement_stats = placement_codes.decode(
        best_positions.groupBy("placement").agg(
            count_if(col("position") <= TOP_TEN).alias("top_ten"),
            count("*").alias("searches"),
            F.min("position").alias("best_position"),
        )
    )
    sort_order = [desc("top_ten"), desc("searches"), "best_position", *PRODUCT_KEY]
    top_products = top_per_group(placement_stats, ["query", "city"], sort_order, top_n)
    return top_products.select(
        "query", "city", "place", *PRODUCT_KEY, "top_ten", "searches", "best_position"
    )


def visibility_spells(positions: DataFrame) -> DataFrame:
    """Return each placement's streaks of consecutive runs (gaps and islands). An hour with no run is not a gap."""
    best_positions, placement_codes = get_best_positions(positions)
    indexed = best_positions.join(
        index_timestamps(positions, "created_at"), "created_at"
    )
    streak_id = col("tick") - row_number().over(
        Window.partitionBy("placement").orderBy("tick")
    )
    return placement_codes.decode(
        indexed.withColumn("spell", streak_id)
        .groupBy("placement", "spell")
        .agg(
            F.min("created_at").alias("first_run"),
            F.max("created_at").alias("last_run"),
            count("*").alias("runs"),
            F.min("position").alias("best_position"),
            bool_or(col("tick") == col("last_tick")).alias("ongoing"),
        )
        .drop("spell")
    )


def city_rank_gaps(positions: DataFrame) -> DataFrame:
    """Return the best and worst city by mean position for each product and query seen in multiple cities."""
    means = (
        positions.dropna(subset=[*PLACEMENT_KEY, "position"])
        .groupBy(*PLACEMENT_KEY)
        .agg(avg("position").alias("mean"))
    )
    return (
        means.groupBy(*PRODUCT_KEY, "query")
        .agg(
            count("*").cast("int").alias("cities"),
            min_by("city", struct("mean", "city")).alias("best_city"),
            F.min("mean").alias("best_avg"),
            min_by("city", struct(-col("mean"), "city")).alias("worst_city"),
            F.max("mean").alias("worst_avg"),
        )
        .where("cities >= 2")
    )
