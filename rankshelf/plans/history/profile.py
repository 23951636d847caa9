"""Profiling and data quality metrics for the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit

from rankshelf.functions.clock import truncate_to_day
from rankshelf.model import (
    IMPRESSION_COLUMNS,
    NO_PRICE,
    PLACEMENT_KEY,
    PRODUCT_KEY,
    RUN_KEY,
    SLOT_KEY,
    SLOTS_PER_SEARCH,
)
from rankshelf.operators.stacking import union_by_name
from rankshelf.plans.ingest.cards import mark_tracked


def history_totals(positions: DataFrame) -> DataFrame:
    """Return one row with the row count, exact distinct counts, and first and last run timestamps.

    Multiple distinct counts in one aggregation would expand every input row, so runs and placements,
    which share no columns, are pre-aggregated separately.
    """
    run_counts = positions.groupBy(*RUN_KEY).count()
    placements = positions.select(*PLACEMENT_KEY).distinct()
    return union_by_name(run_counts, placements).agg(
        coalesce(F.sum("count"), lit(0)).alias("n_rows"),
        count("created_at").alias("n_runs"),
        count_distinct("city").alias("n_cities"),
        count_distinct("query").alias("n_queries"),
        count_distinct("brand").alias("n_brands"),
        count_distinct(*PRODUCT_KEY).alias("n_products"),
        F.min("created_at").alias("first_run"),
        F.max("created_at").alias("last_run"),
    )


def build_quality_report(positions: DataFrame, brands: DataFrame) -> DataFrame:
    """Count rows with nulls, duplicates, slot conflicts, missing prices, out-of-range values and untracked brands per day."""
    checks = {
        "n_rows": "true",
        "with_null": " or ".join(f"{column} is null" for column in IMPRESSION_COLUMNS),
        "no_price": f"price = {NO_PRICE}",
        "out_of_range": f"position not between 1 and {SLOTS_PER_SEARCH} or price < {NO_PRICE}",
        "unwatched_brand": "brand is not null and not tracked",
    }
    distinct_rows = mark_tracked(
        positions.groupBy(*IMPRESSION_COLUMNS).agg(count("*").alias("copies")), brands
    )
    slot_metrics = distinct_rows.groupBy(*SLOT_KEY).agg(
        count("*").alias("variants"),
        *[
            expr(f"sum(if({check}, copies, 0)) as {name}")
            for name, check in checks.items()
        ],
    )
    conflict_predicate = " and ".join(
        ["variants > 1", *[f"{column} is not null" for column in SLOT_KEY]]
    )
    daily_metrics = slot_metrics.groupBy(
        truncate_to_day("created_at").alias("day")
    ).agg(
        expr("sum(n_rows - variants) as repeats"),
        expr(f"count_if({conflict_predicate}) as conflicting_slots"),
        *[F.sum(name).alias(name) for name in checks],
    )
    return daily_metrics.select(
        "day",
        "n_rows",
        "with_null",
        "repeats",
        "conflicting_slots",
        "no_price",
        "out_of_range",
        "unwatched_brand",
    )
