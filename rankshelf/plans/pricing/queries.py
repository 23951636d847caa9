"""Entry points that run the pricing reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.plans.ingest.unpacked import read_cards
from rankshelf.plans.pricing import changes, levels
from rankshelf.sources.inputs import Inputs


def daily_known_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean price per brand, with and without the missing-price sentinel."""
    return levels.daily_known_price(Inputs.tuned(spark, data_dir).positions)


def price_against_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tracked card's price with competitor prices in the same search."""
    inputs = Inputs.tuned(spark, data_dir)
    cards = read_cards(inputs, ["brand", "name", "price"])
    return levels.price_against_market(cards, inputs.watch_brands)


def size_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the first size's price represents all sizes, per brand."""
    cards = read_cards(Inputs.tuned(spark, data_dir), ["brand", "size_prices"])
    return levels.size_price_spread(cards)


def price_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history per city as validity periods."""
    return changes.compute_price_periods(Inputs.tuned(spark, data_dir).positions)


def price_change_rank_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a product's mean rank over the 24 hours before and after each price change."""
    return changes.compare_rank_around_price_changes(
        Inputs.tuned(spark, data_dir).positions
    )


def price_rank_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of rank with respect to a product's own price, per brand."""
    return changes.price_rank_elasticity(Inputs.tuned(spark, data_dir).positions)
