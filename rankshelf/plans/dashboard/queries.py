"""Dashboard card queries over a data directory. Pass `Selection()` to query the full history."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rankshelf.plans.dashboard import cards, matrix
from rankshelf.plans.dashboard.refresh import (
    publish_history,
    summarize_published_tables,
    refresh_dashboard,
)
from rankshelf.plans.dashboard.selection import Selection
from rankshelf.plans.history.maintenance import upsert_slots
from rankshelf.plans.history.totals import to_totals
from rankshelf.plans.ingest.loading import extract_accepted_impressions
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.scratch import materialize, scratch_folder
from rankshelf.sources.table import PARTITION_BY_DAY
from rankshelf.sources.warehouse import Warehouse

# Default dashboard filters.
SAVED_SELECTION = Selection(
    datetime(2025, 2, 24), datetime(2025, 3, 10), ("Альтоград", "Нижний Тавель")
)
SAVED_BRAND = "Tavrelio"


def hourly_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions of tracked brands per hour."""
    return _load_trend(spark, data_dir, "impressions")


def hourly_presence_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked brands' hourly share of the first two result pages."""
    return _load_trend(spark, data_dir, "presence_share")


def hourly_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded average price across each hour's impressions."""
    return _load_trend(spark, data_dir, "avg_price")


def filtered_positions(
    spark: SparkSession, data_dir: str, selection: Selection = SAVED_SELECTION
) -> DataFrame:
    """Return the impressions that match the dashboard filters."""
    return selection.read(Inputs.tuned(spark, data_dir).snapshot("positions"))


def daily_impressions_price(
    spark: SparkSession, data_dir: str, selection: Selection = SAVED_SELECTION
) -> DataFrame:
    """Return the impression count and average price per day."""
    return cards.daily_impressions_price(_load_totals(spark, data_dir, selection))


def brand_impression_share(
    spark: SparkSession, data_dir: str, selection: Selection = SAVED_SELECTION
) -> DataFrame:
    """Return each brand's impression count and share of total impressions."""
    return cards.brand_impression_share(_load_totals(spark, data_dir, selection))


def brand_avg_position(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SAVED_SELECTION,
    brand: str = SAVED_BRAND,
) -> DataFrame:
    """Return the average search position for `brand`."""
    return cards.compute_brand_average(
        _load_totals(spark, data_dir, selection), brand, "position"
    )


def brand_avg_price(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SAVED_SELECTION,
    brand: str = SAVED_BRAND,
) -> DataFrame:
    """Return the average price for `brand`."""
    return cards.compute_brand_average(
        _load_totals(spark, data_dir, selection), brand, "price"
    )


def running_avg_position(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the daily running average position per product and search query."""
    return matrix.compute_running_avg_position(_load_totals(spark, data_dir, selection))


def product_query_position(
    spark: SparkSession, data_dir: str, selection: Selection = SAVED_SELECTION
) -> DataFrame:
    """Return the mean of the daily running average positions per product and search query."""
    return matrix.product_query_position(_load_totals(spark, data_dir, selection))


def product_query_pivot(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SAVED_SELECTION,
    phrases: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return one row per product with its position for each search query.

    Also writes all cells, and the wide table for `phrases` if given, to the warehouse at `output` or a temporary one.
    """
    warehouse = Warehouse(spark, output) if output else Warehouse.temporary(spark)
    cells = product_query_position(spark, data_dir, selection)
    return matrix.build_sparse_matrix(matrix.publish_matrix(cells, warehouse, phrases))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs by brand, city and day, with all subtotals."""
    return cards.kpi_cube(_load_totals(spark, data_dir, Selection()))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SAVED_SELECTION,
    brand: str = SAVED_BRAND,
) -> DataFrame:
    """Publish every card to a temporary warehouse and return the published values in long format."""
    history = Inputs.tuned(spark, data_dir).snapshot("positions")
    return refresh_dashboard(
        history, selection, brand, Warehouse.temporary(spark)
    ).long_form()


def publish_sql_tables(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SAVED_SELECTION,
    brand: str = SAVED_BRAND,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the history and cards to the catalog and summarize them, before and after upserting the landed runs.

    Tables are written to the warehouse at `output` and registered in `database`; by default both are new and temporary.
    """
    inputs = Inputs.tuned(spark, data_dir)
    database_name = database or f"rankshelf_{uuid.uuid4().hex}"
    warehouse = Warehouse(
        spark,
        output or scratch_folder(spark, "warehouse"),
        PARTITION_BY_DAY,
        database_name,
    )
    history = warehouse.history()

    def publish_and_summarize(state: int) -> DataFrame:
        publish_history(warehouse, selection, brand)
        return materialize(
            summarize_published_tables(spark, database_name).select(
                lit(state).alias("state"), "*"
            )
        )

    try:
        history.overwrite(inputs.positions)
        summary_before = publish_and_summarize(1)
        upsert_slots(
            history,
            extract_accepted_impressions(inputs.search_responses, inputs.watch_brands),
        )
        return summary_before.union(publish_and_summarize(2))
    finally:
        if not database:
            spark.sql(f"DROP DATABASE {database_name} CASCADE")


def _load_trend(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    return cards.select_trend(
        cards.hourly_trends(
            *cards.trend_totals(Inputs.tuned(spark, data_dir).positions)
        ),
        measure,
    )


def _load_totals(spark: SparkSession, data_dir: str, selection: Selection) -> DataFrame:
    return to_totals(filtered_positions(spark, data_dir, selection))
