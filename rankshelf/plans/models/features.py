"""End-of-day features and next-day labels for each placement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    hour,
    lead,
    stddev_pop,
    unix_date,
    when,
)

from rankshelf.functions.clock import truncate_to_day
from rankshelf.model import PLACEMENT_KEY, TOP_TEN
from rankshelf.plans.ranking.placements import sightings


def build_daily_features(positions: DataFrame) -> DataFrame:
    """Build one feature row per placement and day on which it was observed.

    A *level* is a mean log position. All columns use only data up to and including that day, except
    the labels `next_avg` and `next_best`, which are null if the placement was not observed the next day.
    """
    daily_stats = (
        sightings(positions)
        .withColumns(
            {
                "log_position": expr("ln(greatest(position, 1))"),
                "hour": hour("created_at"),
            }
        )
        .groupBy(*PLACEMENT_KEY, truncate_to_day("created_at").alias("day"))
        .agg(
            count("*").alias("impressions"),
            avg("position").alias("avg_position"),
            F.min("position").alias("best_position"),
            F.max("hour").alias("last_hour"),
            expr(f"avg(int(position <= {TOP_TEN})) as top_ten_share"),
            avg("log_position").alias("level"),
            stddev_pop("log_position").alias("volatility"),
            _time_decayed_level(half_life_hours=1).alias("closing_level"),
            _time_decayed_level(half_life_hours=4).alias("evening_level"),
        )
        .withColumn("day_number", unix_date("day"))
    )
    placement_window = Window.partitionBy(*PLACEMENT_KEY).orderBy("day_number")
    window_7d = placement_window.rangeBetween(-6, 0)
    window_28d = placement_window.rangeBetween(-27, 0)
    seen_next_day = lead("day_number").over(placement_window) == col("day_number") + 1
    return daily_stats.withColumns(
        {
            "usual_level": avg("level").over(window_28d),
            "days_seen": count("*").over(window_7d),
            "days_in_top_ten": count_if(col("best_position") <= TOP_TEN).over(
                window_7d
            ),
            "next_avg": when(
                seen_next_day, lead("avg_position").over(placement_window)
            ),
            "next_best": when(
                seen_next_day, lead("best_position").over(placement_window)
            ),
        }
    ).drop("day_number")


def _time_decayed_level(half_life_hours: float) -> Column:
    weight = f"pow(2, hour / {half_life_hours})"
    return expr(f"sum(log_position * {weight}) / sum({weight})")
