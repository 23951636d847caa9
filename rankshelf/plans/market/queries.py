"""Market reports over a data directory. Reports use all landed runs, including rejected ones."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.model import PRODUCT_KEY
from rankshelf.plans.ingest.unpacked import read_cards, read_results
from rankshelf.plans.market import rivals, shelf, spellings
from rankshelf.sources.inputs import Inputs


def measured_presence_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return presence share per hour and city, relative to the number of cards actually received."""
    inputs = Inputs.tuned(spark, data_dir)
    return shelf.measured_presence_share(
        read_cards(inputs, ["brand"]), inputs.watch_brands
    )


def share_of_shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's share of result slots per search query."""
    inputs = Inputs.tuned(spark, data_dir)
    return shelf.share_of_shelf(read_cards(inputs, ["brand"]), inputs.watch_brands)


def result_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run-to-run churn in each search query's results."""
    return shelf.result_churn(read_results(Inputs.tuned(spark, data_dir), PRODUCT_KEY))


def competitors_ranked_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five untracked brands that most often outrank each tracked brand."""
    inputs = Inputs.tuned(spark, data_dir)
    return rivals.competitors_ranked_above(
        read_results(inputs, ["brand"]), inputs.watch_brands
    )


def brand_dominance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each brand by the brands it outranks, giving more weight to outranking stronger brands."""
    return rivals.compute_dominance_scores(
        read_results(Inputs.tuned(spark, data_dir), ["brand"])
    )


def missed_brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants of tracked brands that the exact-match filter misses."""
    inputs = Inputs.tuned(spark, data_dir)
    return spellings.find_missed_brand_spellings(
        read_cards(inputs, ["brand"]), inputs.watch_brands
    )
