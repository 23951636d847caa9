"""Dashboard trends and metrics.

The filtered cards take totals (see `history.totals`), so they can be served from impression-level rows
or any aggregate that retains their grouping keys. All mean prices include the missing-price sentinel -1
to stay comparable with previously published metrics; see `pricing.levels` for the mean without it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, try_divide

from rankshelf.functions.clock import format_day, truncate_to_hour
from rankshelf.functions.numbers import round_to_int
from rankshelf.model import RUN_KEY, SLOTS_PER_SEARCH
from rankshelf.plans.history.totals import sum_measures, to_totals, mean_of, roll_up


def trend_totals(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the inputs for `hourly_trends`: per-run totals and distinct (city, query) pairs."""
    return (
        roll_up(to_totals(positions), *RUN_KEY),
        positions.select("city", "query").distinct(),
    )


def hourly_trends(
    run_totals: DataFrame, searches: DataFrame, slots_per_search: int = SLOTS_PER_SEARCH
) -> DataFrame:
    """Compute hourly `impressions`, `presence_share` and `avg_price` from the output of `trend_totals`.

    The share's denominator counts slots for all cities and queries in the full history, so adding a
    city also lowers the share for every past hour. Only the selected columns are computed.
    """
    n_searches = searches.agg(count_distinct("city") * count_distinct("query")).scalar()
    hourly_totals = roll_up(run_totals, truncate_to_hour("created_at").alias("hour"))
    return hourly_totals.select(
        "hour",
        "impressions",
        try_divide("impressions", n_searches * slots_per_search).alias(
            "presence_share"
        ),
        round_to_int(mean_of("price")).alias("avg_price"),
    )


def select_trend(trends: DataFrame, measure: str) -> DataFrame:
    """Select one measure from `hourly_trends`, ordered by hour."""
    return trends.select("hour", measure).orderBy(asc_nulls_last("hour"))


def daily_impressions_price(
    totals: DataFrame, chronological: bool = False
) -> DataFrame:
    """Compute daily impressions and unrounded mean price, ordered by day label, or by date if `chronological`."""
    daily_totals = roll_up(totals, "day").withColumn("label", format_day("day"))
    ordered = daily_totals.orderBy(asc_nulls_last("day" if chronological else "label"))
    return ordered.select(
        col("label").alias("day"), "impressions", mean_of("price").alias("avg_price")
    )


def brand_impression_share(totals: DataFrame) -> DataFrame:
    """Compute each brand's impression count and share of total impressions."""
    brand_totals = totals.groupBy("brand").agg(
        F.sum("impressions").alias("impressions")
    )
    return brand_totals.withColumn(
        "share", col("impressions") / brand_totals.agg(F.sum("impressions")).scalar()
    )


def compute_brand_average(totals: DataFrame, brand: str, column: str) -> DataFrame:
    """Return one row with the brand's rounded mean `position` or `price`, which is null if there are no values."""
    brand_totals = roll_up(totals.where(col("brand") == brand))
    return brand_totals.select(round_to_int(mean_of(column)).alias(f"avg_{column}"))


def kpi_cube(totals: DataFrame) -> DataFrame:
    """Compute KPIs by day, city and brand with all subtotals. A null dimension means "all".

    The cube expands each input row into eight, so the input is pre-aggregated by these dimensions and query.
    """
    dimensions = ("day", "city", "brand")
    query_totals = roll_up(totals.dropna(subset=dimensions), *dimensions, "query")
    cube = query_totals.cube(*dimensions).agg(
        *sum_measures(), count_distinct("query").alias("n_queries")
    )
    return cube.select(
        *dimensions,
        "impressions",
        "n_queries",
        round_to_int(mean_of("position")).alias("avg_position"),
        round_to_int(mean_of("price")).alias("avg_price"),
    )
