"""Entry points that run the approximate reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.plans.sketches import distributions, reach
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.warehouse import Warehouse


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per brand and day, and estimate weekly and total reach from the sketches alone."""
    table = reach.merge_into_daily_reach(
        Inputs.tuned(spark, data_dir).positions, "history", Warehouse.temporary(spark)
    )
    return reach.estimate_brand_reach(table.read())


def approx_price_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and rank quantiles, which are robust to outliers, per brand and city."""
    return distributions.estimate_price_rank_quantiles(
        Inputs.tuned(spark, data_dir).positions
    )


def approx_dominant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for at least 0.5% of a city's impressions."""
    return distributions.find_dominant_products(Inputs.tuned(spark, data_dir).positions)
