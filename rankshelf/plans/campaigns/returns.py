"""Observed rank lift and cost metrics per campaign. See `effect` for causal estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, struct, try_divide

from rankshelf.functions.clock import add_hours
from rankshelf.model import TOP_TEN
from rankshelf.operators.periods import Span, join_periods
from rankshelf.plans.campaigns import matching
from rankshelf.sources.scratch import materialize


def compute_rank_lift(campaigns: DataFrame, positions: DataFrame) -> DataFrame:
    """Compare the mean position during each campaign with the preceding period of equal length.

    Open-ended campaigns are measured up to an hour after the latest run. `lift` is above 1 if rank improved.
    """
    span = Span.of(positions)
    start = col("starts_at")
    end = coalesce("ends_at", add_hours(span.last, 1))
    targeting = matching.Targeting.of(campaigns, positions)
    run_totals = (
        targeting.in_scopes(positions.dropna(subset=["created_at", "position"]))
        .groupBy(*matching.SCOPE_RUN_KEY)
        .agg(F.count("*").alias("n"), F.sum("position").alias("total"))
    )

    agg_exprs = []
    for period, condition in {
        "before": "created_at < starts_at",
        "during": "created_at >= starts_at",
    }.items():
        count, total = (
            f"sum({column}) filter (where {condition})" for column in ("n", "total")
        )
        agg_exprs += [
            expr(f"{count} as n_{period}"),
            expr(f"{total} / {count} as avg_{period}"),
        ]

    campaign_runs = join_periods(
        run_totals, targeting.campaigns, ["scope"], start - (end - start), end, span
    )
    return (
        campaigns.select("campaign_id")
        .join(
            campaign_runs.groupBy("campaign_id").agg(*agg_exprs), "campaign_id", "left"
        )
        .fillna(0, ["n_before", "n_during"])
        .withColumn("lift", try_divide("avg_before", "avg_during"))
    )


def cost_per_impression(campaigns: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute each campaign's spend per impression, attributing overlaps to the campaign that started last."""
    targeting = matching.Targeting.of(campaigns, positions)
    counts = materialize(
        targeting.in_scopes(positions)
        .groupBy("scope", *matching.PLACEMENT_RUN_KEY)
        .agg(
            F.count("*").alias("impressions"),
            count_if(col("position") <= TOP_TEN).alias("top_ten"),
        )
    )
    attributed = (
        matching.aggregate_active_campaigns(
            counts, targeting, F.max, struct("starts_at", "campaign_id"), "winner"
        )
        .groupBy("winner.campaign_id")
        .agg(
            F.sum("impressions").alias("impressions"), F.sum("top_ten").alias("top_ten")
        )
    )
    return (
        campaigns.select("campaign_id", "spend")
        .join(attributed, "campaign_id", "left")
        .fillna(0, ["impressions", "top_ten"])
        .withColumn("cost_per_impression", try_divide("spend", "impressions"))
        .withColumn("cost_per_top_ten", try_divide("spend", "top_ten"))
    )
