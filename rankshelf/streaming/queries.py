"""Run each streaming job to completion on a table replayed from a data folder, writing to a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.session import apply_defaults
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.warehouse import Warehouse
from rankshelf.streaming import alerts, pages, ranks, trends
from rankshelf.streaming.plumbing import replay


def stream_ingest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw search responses as a stream and return the resulting position history."""
    inputs, warehouse = _create_inputs_and_warehouse(spark, data_dir)
    pages.start_ingest(
        replay(inputs, "search_responses"), inputs.watch_brands, warehouse
    ).awaitTermination()
    return warehouse.history().read()


def stream_search_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each search as 'complete', 'cut_short', 'ranks_shifted' or 'lost'."""
    inputs, warehouse = _create_inputs_and_warehouse(spark, data_dir)
    pages.start_search_completeness(
        replay(inputs, "search_responses", without=["body"]), warehouse
    ).awaitTermination()
    return warehouse["search_completeness"].read().drop(*pages.PAGE_COLUMNS.values())


def stream_fetch_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search service failure and throttling metrics per city over a 30-minute sliding window."""
    inputs, warehouse = _create_inputs_and_warehouse(spark, data_dir)
    trends.start_failure_rates(
        replay(inputs, "search_responses", without=["body"]), warehouse
    ).awaitTermination()
    return warehouse["fetch_failure_rates"].read()


def stream_hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly impressions and mean price, computed incrementally."""
    inputs, warehouse = _create_inputs_and_warehouse(spark, data_dir)
    trends.start_hourly_trends(
        replay(inputs, "positions"), warehouse
    ).awaitTermination()
    return warehouse["hourly_trends"].read()


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest rank and price per phrase and city."""
    inputs, warehouse = _create_inputs_and_warehouse(spark, data_dir)
    ranks.start_latest_positions(
        replay(inputs, "positions"), warehouse
    ).awaitTermination()
    return warehouse["latest_positions"].read()


def stream_rank_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every drop out of the top ten."""
    inputs, warehouse = _create_inputs_and_warehouse(spark, data_dir)
    alerts.start_rank_drop_alerts(
        replay(inputs, "positions"), warehouse
    ).awaitTermination()
    return warehouse["rank_drop_alerts"].read()


def _create_inputs_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Inputs, Warehouse]:
    return Inputs(
        apply_defaults(spark, for_streams=True), data_dir
    ), Warehouse.temporary(spark)
