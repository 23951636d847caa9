"""Entry points that run the ranking reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.plans.ranking import brands, levels, placements
from rankshelf.sources.inputs import Inputs


def daily_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest day-over-day rank changes per brand and day."""
    return placements.daily_rank_movers(Inputs.tuned(spark, data_dir).positions)


def top_products_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three tracked products that rank in the top ten most often, per query and city."""
    return placements.top_products_per_query(Inputs.tuned(spark, data_dir).positions)


def visibility_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each product entered and left the search results, per query and city."""
    return placements.visibility_spells(Inputs.tuned(spark, data_dir).positions)


def city_rank_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities where each product ranks best and worst for each query."""
    return placements.city_rank_gaps(Inputs.tuned(spark, data_dir).positions)


def brand_visibility_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly impressions by rank band and rank-weighted visibility per brand."""
    return brands.compute_weekly_visibility(Inputs.tuned(spark, data_dir).positions)


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's impressions and mean rank by weekday and hour."""
    return brands.build_hour_of_week_profile(Inputs.tuned(spark, data_dir).positions)


def hourly_impression_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a brand's impressions drop or spike relative to its trailing 24-hour median."""
    return brands.detect_impression_anomalies(Inputs.tuned(spark, data_dir).positions)


def brand_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranks of each pair of tracked brands across the searches in which both appear."""
    return brands.compute_head_to_head(Inputs.tuned(spark, data_dir).positions)


def rank_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each placement's rank history into stable segments, each with its starting run."""
    return levels.detect_level_shifts(Inputs.tuned(spark, data_dir).positions)
