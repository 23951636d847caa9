"""Impression counts and sums. Unlike averages they are additive, so summaries can be rolled up or merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, try_divide

from rankshelf.functions import ColumnOrName
from rankshelf.functions.clock import truncate_to_day
from rankshelf.sources.table import Table
from rankshelf.sources.warehouse import Warehouse

# Per-impression expression for each measure. The NO_PRICE sentinel is counted as a price.
MEASURES = {
    "impressions": "1",
    "position_count": "int(position is not null)",
    "position_sum": "coalesce(position, 0)",
    "price_count": "int(price is not null)",
    "price_sum": "coalesce(price, 0)",
}
SUMMARY_KEY = ("day", "city", "brand", "query")


def to_totals(positions: DataFrame) -> DataFrame:
    """Add `day` and the additive measure columns to each impression."""
    measures = {name: expr(expression) for name, expression in MEASURES.items()}
    return positions.withColumns({"day": truncate_to_day("created_at"), **measures})


def sum_measures() -> list[Column]:
    """Return a sum expression for each measure."""
    return [expr(f"sum({measure}) as {measure}") for measure in MEASURES]


def roll_up(totals: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Group `totals` by `keys` and sum the measures."""
    return totals.groupBy(*keys).agg(*sum_measures())


def mean_of(column: str) -> Column:
    """Return the average `position` or `price` of a summary row, or null if it has no values."""
    return try_divide(f"{column}_sum", f"{column}_count")


def merge_into_daily_summary(
    batch: DataFrame, batch_id: str, warehouse: Warehouse
) -> Table:
    """Merge a batch of impressions into `daily_summary`, rewriting only the affected day partitions.

    Idempotent per `batch_id`. Rows with a null `created_at` are skipped.
    """
    batch_totals = to_totals(batch.where("created_at is not null")).select(
        *SUMMARY_KEY, *MEASURES
    )
    summary = warehouse.table(
        "daily_summary", roll_up(batch_totals, *SUMMARY_KEY).schema, partition_by="day"
    )
    summary.rewrite(
        batch_totals,
        lambda existing: roll_up(existing.unionByName(batch_totals), *SUMMARY_KEY),
        batch_id,
    )
    return summary
