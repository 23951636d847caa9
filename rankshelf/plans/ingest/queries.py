"""Ingestion jobs over a data directory. Jobs that write use a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.plans.ingest import cards, loading, screening
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.runs import Runs
from rankshelf.sources.scratch import materialize
from rankshelf.sources.warehouse import Warehouse


def ranked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product cards of all brands in the landed pages, ranked within each search."""
    return cards.ranked_cards(Inputs.tuned(spark, data_dir).search_responses)


def page_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the pages that would cause a run to be rejected and return them with their failure reasons."""
    inputs = Inputs.tuned(spark, data_dir)
    quarantined = loading.quarantine_pages(
        inputs.search_responses, inputs.watch_brands, Warehouse.temporary(spark)
    )
    return quarantined.drop("body", "error")


def rejected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected run with its rejection reason and the number of valid impressions lost."""
    inputs = Inputs.tuned(spark, data_dir)
    return screening.rejected_runs(
        screening.validate_pages(inputs.search_responses, inputs.watch_brands)
    )


def ingest_landed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new history table from all landed pages and read it back."""
    inputs = Inputs.tuned(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    pages = materialize(
        screening.validate_pages(inputs.search_responses, inputs.watch_brands)
    )
    loading.store_runs(pages, Runs.found_in(pages), warehouse)
    return warehouse.history().read()


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed runs into a new history table and return their audit records."""
    inputs = Inputs.tuned(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    loading.load_runs(inputs.search_responses, inputs.watch_brands, warehouse)
    return warehouse["run_audit"].read()
