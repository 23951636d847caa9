"""Recompute the dashboard cards and publish each as a table for BI tools to query in the warehouse's `database`."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rankshelf.functions.clock import format_hour, moscow_now
from rankshelf.model import PRODUCT_KEY, RUN_KEY
from rankshelf.operators.stacking import union_by_name
from rankshelf.plans.dashboard import cards, matrix
from rankshelf.plans.dashboard.selection import Selection
from rankshelf.plans.history.totals import to_totals, roll_up
from rankshelf.session import run_concurrently
from rankshelf.sources.inputs import Snapshot
from rankshelf.sources.scratch import materialize
from rankshelf.sources.warehouse import Warehouse

LABEL_COLUMNS = ("hour", "day", "brand", "product")
PUBLISHED_MEASURES = {
    "positions": ("position", "price"),
    "hourly_impressions": ("impressions",),
    "hourly_presence_share": ("presence_share",),
    "hourly_avg_price": ("avg_price",),
    "daily_impressions_price": ("impressions", "avg_price"),
    "brand_impression_share": ("impressions", "share"),
    "brand_avg_position": ("avg_position",),
    "brand_avg_price": ("avg_price",),
    "product_query_position": ("avg_position",),
}


@dataclass(frozen=True)
class Dashboard:
    """Published cards read back from the warehouse, keyed by name, and the single-row refresh timestamp card."""

    cards: dict[str, DataFrame]
    clock: DataFrame

    def long_form(self) -> DataFrame:
        """Unpivot all cards into rows of `card`, `label`, `query`, `measure` and `value`."""
        return union_by_name(
            *[_unpivot(name, card) for name, card in self.cards.items()]
        )


def refresh_dashboard(
    history: Snapshot, selection: Selection, brand: str, warehouse: Warehouse
) -> Dashboard:
    """Overwrite the warehouse tables under `dashboard/`. Filters do not apply to the hourly trends.

    All cards use the same `history` snapshot, even during concurrent appends. Filtered cards read only the files
    for the selected days, and trends read only files added since the last refresh. The clock table is written
    last to mark the refresh as complete.
    """
    spark = warehouse.spark
    filtered_totals = roll_up(
        to_totals(selection.read(history)), "day", *PRODUCT_KEY, "query"
    )
    trends, totals = run_concurrently(
        spark,
        [
            partial(_refresh_trends, history, warehouse),
            partial(materialize, filtered_totals),
        ],
    )
    computed_cards = {
        "hourly_impressions": trends.select("hour", "impressions"),
        "hourly_presence_share": trends.select("hour", "presence_share"),
        "hourly_avg_price": trends.select("hour", "avg_price"),
        "daily_impressions_price": cards.daily_impressions_price(totals),
        "brand_impression_share": cards.brand_impression_share(totals),
        "brand_avg_position": cards.compute_brand_average(totals, brand, "position"),
        "brand_avg_price": cards.compute_brand_average(totals, brand, "price"),
        "product_query_position": matrix.product_query_position(totals),
    }
    writes = [
        partial(warehouse[f"dashboard/{name}"].overwrite, card)
        for name, card in computed_cards.items()
    ]
    published_cards = dict(zip(computed_cards, run_concurrently(spark, writes)))
    refresh_time = spark.range(1, numPartitions=1).select(
        moscow_now().alias("moscow_time")
    )
    return Dashboard(
        published_cards, warehouse["dashboard/clock"].overwrite(refresh_time)
    )


def publish_history(
    warehouse: Warehouse, selection: Selection, brand: str
) -> Dashboard:
    """Publish the history view and the cards for its current snapshot to the warehouse's `database`."""
    history = warehouse.history()
    history.update_view()
    return refresh_dashboard(
        Snapshot(table=history, version=history.version()), selection, brand, warehouse
    )


def summarize_published_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, non-null count and sum per published table and measure, using SQL as a BI tool would."""
    statements = [
        f"SELECT '{table}' AS table_name, '{measure}' AS measure, count(*) AS n_rows, count({measure}) AS n_values, "
        f"CAST(sum({measure}) AS DOUBLE) AS total FROM {database}.{table}"
        for table, measures in PUBLISHED_MEASURES.items()
        for measure in measures
    ]
    return spark.sql(" UNION ALL ".join(statements))


def _refresh_trends(history: Snapshot, warehouse: Warehouse) -> DataFrame:
    """Compute hourly trends. For a table-backed history, save the totals and source version for incremental refresh."""
    if not history.table:
        return materialize(cards.hourly_trends(*cards.trend_totals(history.read())))
    totals_table = warehouse["dashboard/trend_totals"]
    source_path = history.table.path
    last_refresh = (
        totals_table.exists()
        and totals_table.read().select("source", "version").first()
    )
    can_reuse_totals = (
        last_refresh
        and last_refresh.source == source_path
        and last_refresh.version <= history.version
    )
    appended_rows = (
        history.table.appended_between(last_refresh.version, history.version)
        if can_reuse_totals
        else None
    )
    partial_totals = (
        cards.trend_totals(history.read())
        if appended_rows is None
        else (*cards.trend_totals(appended_rows), totals_table.read())
    )
    merged_totals = roll_up(union_by_name(*partial_totals), *RUN_KEY, "city", "query")
    totals = totals_table.overwrite(
        merged_totals.withColumns(
            {"source": lit(source_path), "version": lit(history.version)}
        )
    )
    return materialize(
        cards.hourly_trends(totals.where("impressions is not null"), totals)
    )


def _unpivot(name: str, card: DataFrame) -> DataFrame:
    null_string = lit(None).cast("string")
    labels = [
        format_hour(key) if key == "hour" else col(key)
        for key in LABEL_COLUMNS
        if key in card.columns
    ]
    measures = list(PUBLISHED_MEASURES[name])
    normalized_card = card.select(
        lit(name).alias("card"),
        (labels[0] if labels else null_string).alias("label"),
        (col("query") if "query" in card.columns else null_string).alias("query"),
        *[col(measure).cast("double") for measure in measures],
    )
    return normalized_card.unpivot(
        ["card", "label", "query"], measures, "measure", "value"
    )
