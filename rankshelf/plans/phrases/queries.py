"""Phrase report entry points for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.model import PRODUCT_KEY
from rankshelf.plans.ingest.unpacked import read_cards
from rankshelf.plans.phrases import budget, overlap
from rankshelf.sources.inputs import Inputs


def silent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag phrases that have no impressions, have become inactive or are no longer on the watchlist."""
    inputs = Inputs.tuned(spark, data_dir)
    return budget.silent_phrases(inputs.positions, inputs.watch_queries)


def phrase_budget_cover(
    spark: SparkSession, data_dir: str, max_phrases: int = 10
) -> DataFrame:
    """Greedily select up to `max_phrases` phrases to maximize coverage of tracked products."""
    return budget.greedy_max_coverage(
        Inputs.tuned(spark, data_dir).positions, max_phrases
    )


def phrase_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phrase pairs that share at least five products."""
    return overlap.compute_phrase_overlap(
        read_cards(Inputs.tuned(spark, data_dir), PRODUCT_KEY)
    )


def phrase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each searched phrase to a cluster (market niche) based on shared products."""
    return overlap.cluster_phrases(
        Inputs.tuned(spark, data_dir).search_responses, phrase_overlap(spark, data_dir)
    )
