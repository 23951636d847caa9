"""Tests that the causal estimator recovers a simulated effect and avoids false positives."""

import math
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from rankshelf.plans.campaigns.effect import causal_effect
from rankshelf.plans.campaigns.queries import campaign_causal_effect
from rankshelf.sources.inputs import Inputs
from tests.building import make_df, make_impression

FIRST_RUN = datetime(2025, 1, 1)
START, END = 24 * 7 + 5, 24 * 11 + 17
TRUE_GAIN = 0.5


def generate_history(rng: Random) -> list[tuple]:
    """Generate hourly impressions with a market-wide shift and 40% off 'cheaper' products during the campaigns."""
    rows = []
    for group in ("promoted", "cheaper", "control", "twice"):
        for product in range(12):
            level = rng.uniform(4, 4.5)
            phase = rng.uniform(0, 6)
            list_price = 1000
            for hour in range(24 * 18):
                level += rng.gauss(0, 0.01)
                list_price = (
                    rng.randint(800, 1200) if rng.random() < 0.02 else list_price
                )
                in_campaign = START <= hour < END
                price = round(
                    list_price * (0.6 if in_campaign and group == "cheaper" else 1)
                )
                log_rank = (
                    level
                    + 0.2 * math.sin(hour * math.tau / 24 + phase)
                    + 0.8 * math.log(price / 1000)
                )
                log_rank -= in_campaign * (0.3 + TRUE_GAIN * (group == "promoted"))
                run_time = FIRST_RUN + timedelta(hours=hour, seconds=1)
                rows.append(
                    make_impression(
                        round(math.exp(log_rank + rng.gauss(0, 0.05))),
                        run_time,
                        price,
                        str(product),
                        group,
                    )
                )
    return rows


def test_separates_campaign_effect_from_price_cuts_and_market_drift(spark):
    period = [FIRST_RUN + timedelta(hours=hour) for hour in (START, END)]
    targets = [
        (group, str(product))
        for group in ("promoted", "cheaper")
        for product in range(12)
    ]
    # Duplicate campaigns confound each other, but barely affect a campaign covering all twelve of the brand's products.
    targets += [("absent", None), ("twice", "0"), ("twice", "0"), ("twice", None)]
    campaigns = [
        (campaign_id, *target, "hat", None, *period, 1)
        for campaign_id, target in enumerate(targets)
    ]
    positions_df = make_df(spark, "positions", generate_history(Random(0)))
    effects = (
        causal_effect(make_df(spark, "ad_campaigns", campaigns), positions_df)
        .orderBy("campaign_id")
        .collect()
    )

    promoted = effects[:12]
    discounted = effects[12:24]
    others = effects[24:]
    assert sum(row.log_gain for row in promoted) / 12 == pytest.approx(
        TRUE_GAIN, abs=0.05
    )
    assert sum(row.log_gain for row in discounted) / 12 == pytest.approx(0, abs=0.05)
    assert all(
        row.verdict == "helped" and 0 < row.gain_low < row.rank_gain < row.gain_high
        for row in promoted
    )
    assert sum(row.verdict == "inconclusive" for row in discounted) >= 10
    assert [row.verdict for row in others] == [
        "unmeasurable",
        "confounded",
        "confounded",
        "inconclusive",
    ]
    assert [row.rank_gain is None for row in others] == [True, True, True, False]


def test_placebo_campaigns_have_low_false_positive_rate(spark, large_dir):
    inputs = Inputs(spark, large_dir)
    campaigns_df = inputs.ad_campaigns
    unadvertised_df = inputs.positions.join(
        campaigns_df, ["brand", "query"], "left_anti"
    ).select("brand", "name", "query")
    placebo_df = (
        unadvertised_df.dropna()
        .distinct()
        .selectExpr(
            "-abs(xxhash64(brand, name, query)) as campaign_id",
            "*",
            "timestampadd(hour, pmod(hash(brand, name, query), 500), timestamp_ntz'2025-02-19') as starts_at",
            "timestampadd(hour, 75, starts_at) as ends_at",
        )
    )
    effects_df = causal_effect(
        campaigns_df.unionByName(placebo_df, allowMissingColumns=True), inputs.positions
    ).where("switches > 0")
    rates_df = effects_df.groupBy(col("campaign_id") > 0).agg(
        expr("avg(int(verdict != 'inconclusive'))")
    )
    detection_rates = dict(rates_df.collect())
    assert detection_rates[False] < 0.1
    assert detection_rates[True] > 0.4


def test_returns_one_row_per_campaign_on_edge_case_data(spark, awkward_dir):
    effects = campaign_causal_effect(spark, awkward_dir).collect()
    assert sorted(row.campaign_id for row in effects) == list(range(-5, 145))
    assert all(
        math.isfinite(value)
        for row in effects
        for value in row
        if isinstance(value, float)
    )


def test_separates_short_campaign_effect_from_daily_seasonality(spark):
    rng, rows, campaigns = Random(1), [], []
    scenarios = [(2, 0), (6, 0), (12, 0), (6, TRUE_GAIN)]
    for product in range(160):
        (duration, gain), start = scenarios[product % 4], rng.randrange(24 * 3, 24 * 10)
        level = rng.uniform(4, 4.5)
        phase = rng.uniform(0, math.tau)
        period = [
            FIRST_RUN + timedelta(hours=hour) for hour in (start, start + duration)
        ]
        campaigns.append((product, "Ours", str(product), "hat", None, *period, 1))
        for hour in range(24 * 14):
            level += rng.gauss(0, 0.01)
            log_rank = (
                level
                + 0.2 * math.sin(hour * math.tau / 24 + phase)
                - gain * (start <= hour < start + duration)
            )
            run_time = FIRST_RUN + timedelta(hours=hour, seconds=1)
            rows.append(
                make_impression(
                    round(math.exp(log_rank + rng.gauss(0, 0.05))),
                    run_time,
                    name=str(product),
                )
            )
    effects = causal_effect(
        make_df(spark, "ad_campaigns", campaigns), make_df(spark, "positions", rows)
    )
    effects = effects.orderBy("campaign_id").collect()

    for placebos in (effects[0::4], effects[1::4], effects[2::4]):
        assert sum(row.verdict != "inconclusive" for row in placebos) < 0.1 * len(
            placebos
        )
    assert all(
        row.verdict == "helped" and abs(row.log_gain - TRUE_GAIN) < 0.12
        for row in effects[3::4]
    )


def test_sparse_or_distant_observations_are_kept_and_widen_confidence_interval(spark):
    def make_impressions(name: str, position: int, hours) -> list[tuple]:
        return [
            make_impression(
                position + hour % 3, FIRST_RUN + timedelta(hours=hour), name=name
            )
            for hour in hours
        ]

    rows = make_impressions("often", 60, range(990, 1000)) + make_impressions(
        "often", 30, range(1000, 1010)
    )
    rows += (
        make_impressions("twice", 60, [999])
        + make_impressions("twice", 30, [1000])
        + make_impressions("far", 60, [0])
        + make_impressions("far", 30, [1000])
    )
    start = FIRST_RUN + timedelta(hours=1000)
    campaigns = [
        (n, "Ours", name, "hat", None, start, None, 1)
        for n, name in enumerate(("often", "twice", "far"))
    ]
    effects_df = causal_effect(
        make_df(spark, "ad_campaigns", campaigns), make_df(spark, "positions", rows)
    )
    dense, sparse, distant = effects_df.orderBy("campaign_id").collect()
    assert all(
        row.log_gain == pytest.approx(math.log(2), abs=0.1)
        for row in (dense, sparse, distant)
    )
    assert (
        dense.std_error < sparse.std_error < distant.std_error
        and distant.verdict == "inconclusive"
    )
