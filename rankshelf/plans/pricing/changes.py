"""Price changes over time and their effect on rank."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    try_divide,
    var_pop,
    when,
)

from rankshelf.functions.clock import SECONDS_PER_HOUR, epoch_micros
from rankshelf.model import PLACEMENT_KEY, PRODUCT_KEY
from rankshelf.operators.key_codes import KeyCodes
from rankshelf.operators.repeats import aggregate_duplicates

OFFER_KEY = (*PRODUCT_KEY, "city")
SLOPE_TOLERANCE = 1e-9


def compute_price_periods(positions: DataFrame) -> DataFrame:
    """Return price validity periods per product and city. Runs that omit the product do not end a period."""
    offer_runs, offer_codes = _aggregate_offer_runs(positions.where("price >= 0"))
    offer_window = Window.partitionBy("offer").orderBy("created_at")
    full_window = offer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = offer_runs.withColumns(
        {
            "previous_price": lag("price").over(offer_window),
            "number": row_number().over(offer_window),
            "beyond_last": F.count("*").over(full_window) + 1,
        }
    )
    periods = numbered.where("not price <=> previous_price").select(
        "offer",
        col("created_at").alias("valid_from"),
        lead("created_at").over(offer_window).alias("valid_to"),
        "price",
        "previous_price",
        (
            coalesce(lead("number").over(offer_window), "beyond_last") - col("number")
        ).alias("runs"),
    )
    return offer_codes.decode(periods)


def compare_rank_around_price_changes(
    positions: DataFrame, hours: int = 24
) -> DataFrame:
    """Return a product's mean position in a city over the `hours` before and after each price change.

    Both intervals are computed as differences of cumulative sums over the product's runs. This avoids
    joining price changes to impressions and needs only one sort.
    """
    interval_micros = hours * SECONDS_PER_HOUR * 1_000_000
    offer_window = Window.partitionBy("offer").orderBy("micros")

    def window_before(offset: int):
        return offer_window.rangeBetween(Window.unboundedPreceding, offset - 1)

    def sum_between(metric: str, start: int, end: int) -> Column:
        start_sum, end_sum = (
            coalesce(F.sum(metric).over(window_before(offset)), lit(0))
            for offset in (start, end)
        )
        return end_sum - start_sum

    metrics = []
    for side, bounds in {
        "before": (-interval_micros, 0),
        "after": (0, interval_micros),
    }.items():
        count = sum_between("position_count", *bounds)
        mean = try_divide(sum_between("position_sum", *bounds), count)
        metrics += [count.alias(f"n_{side}"), mean.alias(f"avg_{side}")]

    offer_runs, offer_codes = _aggregate_offer_runs(positions)
    compared = offer_runs.withColumn("micros", epoch_micros("created_at")).select(
        "offer",
        col("created_at").alias("changed_at"),
        last("price", ignorenulls=True).over(window_before(0)).alias("previous_price"),
        "price",
        *metrics,
    )
    return offer_codes.decode(compared.where("price != previous_price"))


def price_rank_elasticity(positions: DataFrame) -> DataFrame:
    """Return each brand's least-squares slope of log position on log price, with placement fixed effects.

    With one intercept per placement, the slope is the ratio of the placements' summed co-moments, so two
    aggregations replace a regression with millions of dummy variables.
    """
    placement_stats = (
        positions.dropna(subset=PLACEMENT_KEY)
        .where("position >= 1 and price >= 1")
        .selectExpr(*PLACEMENT_KEY, "price", "ln(price) as x", "ln(position) as y")
        .groupBy(*PLACEMENT_KEY)
        .agg(
            F.count("*").alias("n"),
            expr("min(price) < max(price) as repriced"),
            covar_pop("x", "y").alias("covariance"),
            var_pop("x").alias("variance"),
        )
    )
    slope = expr(
        "sum(n * covariance) filter (where repriced) / sum(n * variance) filter (where repriced)"
    )
    return placement_stats.groupBy("brand").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("placements"),
        when(F.abs(slope) < SLOPE_TOLERANCE, 0.0).otherwise(slope).alias("elasticity"),
    )


def _aggregate_offer_runs(positions: DataFrame) -> tuple[DataFrame, KeyCodes]:
    """Return the lowest valid price across queries and the position totals per `offer` and run, plus the key mapping.

    `offer` is a surrogate key for a product in a city. The result is partitioned by `offer`.
    """
    impressions = positions.dropna(subset=[*OFFER_KEY, "created_at"]).selectExpr(
        *OFFER_KEY,
        "created_at",
        "if(price >= 0, price, null) as price",
        "bigint(position is not null) as position_count",
        "bigint(position) as position_sum",
    )
    offer_codes = KeyCodes.of(impressions, OFFER_KEY, "offer")
    aggregations = {"price": F.min, "position_count": F.sum, "position_sum": F.sum}
    return (
        aggregate_duplicates(offer_codes.encode(impressions), aggregations, ["offer"]),
        offer_codes,
    )
