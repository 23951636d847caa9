"""A campaign's causal effect on rank, estimated from the step change in log position when it starts and ends.

Confounders are removed first:

- market drift is measured on never-advertised control placements in the same run and city;
- price effects are removed with a slope fitted on consecutive runs with no campaign switch in between;
- daily seasonality is each placement's mean per hour of day, estimated from its unadvertised runs.

`step_model` then separates the step from the product's random drift and from other campaigns, using every run in
which the product was observed. Sparse or distant observations widen the confidence interval rather than being
dropped. Only placements that were also observed without advertising can be compared, so the gain is underestimated
for a product that only became visible through advertising.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    expm1,
    expr,
    hour,
    isnull,
    lag,
    lit,
    ln,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from rankshelf.functions.clock import SECONDS_PER_HOUR, epoch_micros
from rankshelf.model import LOOKUP_KEY
from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.operators.key_codes import KeyCodes
from rankshelf.plans.campaigns import matching
from rankshelf.plans.campaigns.step_model import ESTIMATE_SCHEMA, estimate_steps
from rankshelf.plans.ranking.placements import sightings
from rankshelf.sources.scratch import materialize

# An estimate is confounded if more than this fraction of other campaigns' effects leaks into it.
MAX_LEAKAGE = 0.25
# Positions are integers, so even a constant series is uncertain by about this variance.
MIN_VARIANCE = 1e-4
# Fallback for when no placement was observed twice without a campaign switch in between.
DEFAULT_VARIANCE = 1.0
Z_95 = 1.96
MAX_BROADCAST_LOOKUPS = 500_000


def causal_effect(campaigns: DataFrame, positions: DataFrame) -> DataFrame:
    """Estimate each campaign's effect on rank, returning one row per campaign.

    `log_gain` is the estimated decrease in log position, with its `std_error`. `rank_gain` is the same effect in
    positions: the counterfactual position minus the observed `promoted_position`. `gain_low` and `gain_high`
    are its 95% confidence interval. `verdict` is 'helped', 'hurt' or 'inconclusive'. There is no estimate
    if the product was not observed both during and outside the campaign ('unmeasurable'), or if another
    campaign was always switched at the same time ('confounded').
    """
    observations = sightings(positions).where("position >= 1")
    targeting = matching.Targeting.of(campaigns, observations)
    placement_series = materialize(
        _build_placement_series(campaigns, observations, targeting)
    )
    price_slope, pooled_variance = _fit_price_slope_and_variance(placement_series)

    @arrow_udf(ESTIMATE_SCHEMA)
    def estimate(series: pa.Array) -> pa.Array:
        return estimate_steps(series, pooled_variance)

    def is_campaign_active(run: Column) -> Column:
        timestamp = run["created_at"]
        return (timestamp >= col("starts_at")) & (
            isnull("ends_at") | (timestamp < col("ends_at"))
        )

    def add_treatment_fields(run: Column) -> Column:
        treatment = is_campaign_active(run).cast("double")
        return run.withField("own", treatment).withField(
            "others", run["dose"] - treatment
        )

    log_positions = F.filter("runs", is_campaign_active)["level"]
    promoted_position = exp(
        try_divide(
            aggregate(log_positions, lit(0.0), lambda acc, x: acc + x),
            size(log_positions),
        )
    )
    estimates = (
        targeting.campaigns.join(
            _build_residual_series(placement_series, price_slope), "scope"
        )
        .withColumns(
            {
                "promoted_position": promoted_position,
                "estimate": estimate(transform("runs", add_treatment_fields)),
            }
        )
        .select("campaign_id", "promoted_position", "estimate.*")
    )

    no_estimate_reason = when(col("switches") == 0, "unmeasurable").when(
        F.abs("leak") > MAX_LEAKAGE, "confounded"
    )
    estimate_cols = {"log_gain": -col("step"), "std_error": col("std_error")}
    ci_lower, ci_upper = (col("log_gain") + col("std_error") * z for z in (-Z_95, Z_95))
    verdict = (
        no_estimate_reason.when(ci_lower > 0, "helped")
        .when(ci_upper < 0, "hurt")
        .otherwise("inconclusive")
    )
    count_cols = ["switches", "runs_during", "runs_outside"]
    return (
        campaigns.join(estimates, "campaign_id", "left")
        .fillna(0, count_cols)
        .withColumns(
            {
                name: when(no_estimate_reason.isNull(), value)
                for name, value in estimate_cols.items()
            }
        )
        .select(
            "campaign_id",
            *count_cols,
            *estimate_cols,
            "promoted_position",
            _log_gain_to_positions(col("log_gain")).alias("rank_gain"),
            _log_gain_to_positions(ci_lower).alias("gain_low"),
            _log_gain_to_positions(ci_upper).alias("gain_high"),
            verdict.alias("verdict"),
        )
    )


def _build_placement_series(
    campaigns: DataFrame, observations: DataFrame, targeting: matching.Targeting
) -> DataFrame:
    """Return market-adjusted log `rank` and `price` and active campaign count (`dose`) per scope, placement and run."""
    scoped = _add_log_columns(targeting.in_scopes(observations, "city"))
    placement_runs = materialize(
        scoped.groupBy("scope", *matching.PLACEMENT_RUN_KEY, "city").agg(
            *_avg_exprs("rank", "price")
        )
    )
    active_counts = matching.aggregate_active_campaigns(
        placement_runs.select("scope", *matching.PLACEMENT_RUN_KEY),
        targeting,
        F.sum,
        lit(1),
        "dose",
    )
    baseline = materialize(
        _compute_market_baseline(observations, campaigns, targeting.placements)
    )
    adjusted_exprs = (
        "rank as level",
        "rank - market_rank as rank",
        "price - market_price as price",
    )
    return (
        placement_runs.join(active_counts, list(matching.PLACEMENT_RUN_KEY), "left")
        .join(
            (
                broadcast(baseline)
                if baseline.count() <= MAX_BROADCAST_LOOKUPS
                else baseline
            ),
            list(LOOKUP_KEY),
            "left",
        )
        .fillna(0, ["dose", "market_rank", "market_price"])
        .selectExpr("scope", *matching.PLACEMENT_RUN_KEY, "dose", *adjusted_exprs)
    )


def _compute_market_baseline(
    observations: DataFrame, campaigns: DataFrame, placement_codes: KeyCodes
) -> DataFrame:
    """Compute the mean deviation of never-advertised placements from their own averages, per run and city."""
    controls = (
        placement_codes.listed()
        .join(campaigns, ["brand", "query"], "left_anti")
        .select("placement", "city")
    )
    encoded = placement_codes.encode(observations)
    mean_exprs = (avg("rank").alias("usual_rank"), avg("price").alias("usual_price"))
    control_means = materialize(
        _add_log_columns(encoded)
        .groupBy("placement")
        .agg(*mean_exprs)
        .join(controls, "placement")
    )
    return (
        _add_log_columns(encoded.join(control_means, "placement"))
        .groupBy(*LOOKUP_KEY)
        .agg(
            expr("avg(rank - usual_rank) as market_rank"),
            expr("avg(price - usual_price) as market_price"),
        )
    )


def _add_log_columns(df: DataFrame) -> DataFrame:
    """Add log position as `rank` and log-transform `price`. Applied after a shuffle, since integers compress better."""
    return df.withColumns({"rank": ln("position"), "price": ln("price")})


def _fit_price_slope_and_variance(placement_series: DataFrame) -> tuple[float, float]:
    """Fit the slope of rank on price and the per-run noise variance, using first differences with unchanged `dose`."""
    time_window = Window.partitionBy("placement", "scope").orderBy("created_at")
    diffs = placement_series.select(
        *[
            (col(name) - lag(name).over(time_window)).alias(name)
            for name in ("rank", "price", "dose")
        ]
    )
    second_moments = ("avg(price * price)", "avg(price * rank)", "avg(rank * rank)")
    xx, xy, yy = diffs.where("dose = 0").fillna(0).selectExpr(*second_moments).first()
    if yy is None:
        return 0.0, DEFAULT_VARIANCE
    slope = xy / xx if xx > 1e-12 else 0.0
    return slope, max((yy - slope * xy) / 2, MIN_VARIANCE)


def _build_residual_series(
    placement_series: DataFrame, price_slope: float
) -> DataFrame:
    """Collect each scope's `runs` in time order, with the mean residual (`value`) net of price and seasonality."""
    placement_window = Window.partitionBy("placement", "scope")
    hour_window = Window.partitionBy("placement", "scope", hour("created_at"))
    organic_value = when(col("dose") == 0, col("value"))
    # Leave-one-out hourly mean. One pseudo-observation shrinks it towards 0 when it is based on few days.
    leave_one_out_sum = zeroifnull(F.sum(organic_value).over(hour_window)) - zeroifnull(
        organic_value
    )
    seasonality = leave_one_out_sum / (
        count(organic_value).over(hour_window) + organic_value.isNull().cast("int")
    )
    centered_price = zeroifnull(col("price") - avg("price").over(placement_window))
    runs = (
        placement_series.withColumn("value", col("rank") - price_slope * centered_price)
        .withColumn("value", col("value") - avg(organic_value).over(placement_window))
        .withColumn("value", col("value") - seasonality)
        .where("value is not null")
        .groupBy(*matching.SCOPE_RUN_KEY)
        .agg(count("*").alias("placements"), *_avg_exprs("value", "dose", "level"))
        .withColumn("hours", epoch_micros("created_at") / 1e6 / SECONDS_PER_HOUR)
    )
    run_struct = struct("created_at", "hours", "placements", "value", "dose", "level")
    return aggregate_for_skew_join(
        runs, ["scope"], sort_array(collect_list(run_struct)).alias("runs")
    )


def _log_gain_to_positions(log_gain: Column) -> Column:
    return col("promoted_position") * expm1(log_gain)


def _avg_exprs(*columns: str) -> list[Column]:
    return [avg(column).alias(column) for column in columns]
