"""Entry points that run the product reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.plans.ingest.unpacked import read_cards
from rankshelf.plans.products import identity
from rankshelf.sources.inputs import Inputs


def product_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each title a product id that is stable across title edits and shared by colour variants."""
    cards = read_cards(Inputs.tuned(spark, data_dir), ["card_id", "brand", "name"])
    return identity.resolve_product_ids(cards)


def similar_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles in the history that likely belong to the same product."""
    return identity.find_similar_titles(Inputs.tuned(spark, data_dir).positions)
