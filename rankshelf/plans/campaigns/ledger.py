"""Daily advertising ledger per brand: spend alongside paid and organic visibility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
)

from rankshelf.functions.clock import add_hours, truncate_to_day, seconds_between
from rankshelf.functions.numbers import sum_or_zero
from rankshelf.operators.periods import Span
from rankshelf.operators.stacking import union_by_name
from rankshelf.plans.campaigns import matching
from rankshelf.plans.history.totals import to_totals, roll_up
from rankshelf.sources.scratch import materialize

COUNT_COLUMNS = ("impressions", "position_count", "position_sum")


def build_daily_ledger(campaigns: DataFrame, positions: DataFrame) -> DataFrame:
    """Return one row per brand and day with impressions or an active campaign.

    A campaign's spend is prorated across its days by active time; an open-ended campaign runs until an hour after
    the latest run. An impression is paid if a campaign for its product, phrase and city was active.
    """
    totals = to_totals(positions.dropna(subset=["brand", "created_at"]))
    targeting = matching.Targeting.of(campaigns, totals)
    placement_runs = materialize(
        roll_up(
            targeting.in_scopes(totals, "brand"),
            "scope",
            *matching.PLACEMENT_RUN_KEY,
            "brand",
            "day",
        )
    )
    paid_runs = matching.aggregate_active_campaigns(
        placement_runs, targeting, F.max, lit(True), "covered"
    )
    entries = union_by_name(
        totals.select("brand", "day", *COUNT_COLUMNS),
        paid_runs.select(
            "brand", "day", *[col(name).alias(f"paid_{name}") for name in COUNT_COLUMNS]
        ),
        _prorate_daily_spend(campaigns, Span.of(positions)),
    )
    paid_sums = {name: sum_or_zero(f"paid_{name}") for name in COUNT_COLUMNS}
    organic_sums = {name: sum_or_zero(name) - paid_sums[name] for name in COUNT_COLUMNS}
    return entries.groupBy("brand", "day").agg(
        count("campaign_id").alias("campaigns"),
        (count("campaign_id") - count("share")).alias("unbilled"),
        coalesce(F.sum("share"), lit(0.0)).alias("spend"),
        paid_sums["impressions"].alias("paid"),
        organic_sums["impressions"].alias("organic"),
        try_divide(paid_sums["position_sum"], paid_sums["position_count"]).alias(
            "paid_avg_position"
        ),
        try_divide(organic_sums["position_sum"], organic_sums["position_count"]).alias(
            "organic_avg_position"
        ),
    )


def _prorate_daily_spend(campaigns: DataFrame, span: Span) -> DataFrame:
    """Return each campaign's prorated spend (`share`) for each day on which it is active."""
    day_start = col("day").cast("timestamp_ntz")
    active_seconds = seconds_between(
        greatest("starts_at", day_start), least("until", add_hours(day_start, 24))
    )
    return (
        campaigns.withColumn("until", coalesce("ends_at", add_hours(span.last, 1)))
        .where("until > starts_at")
        .withColumn(
            "day",
            explode(sequence(truncate_to_day("starts_at"), truncate_to_day("until"))),
        )
        .where(day_start < col("until"))
        .withColumn(
            "share",
            col("spend") * (active_seconds / seconds_between("starts_at", "until")),
        )
        .select("brand", "day", "campaign_id", "share")
    )
