"""Evaluate the models on held-out data and check for leakage of future data."""

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from rankshelf.model import PRODUCT_KEY
from rankshelf.plans.ingest.cards import ranked_cards
from rankshelf.plans.models import queries
from rankshelf.plans.models.exit_risk import predict_exit_risk, risk_quality
from rankshelf.plans.models.forecast import forecast_errors, forecast_positions
from rankshelf.plans.models.recommendations import (
    recommend_phrases,
    compute_product_levels,
)
from rankshelf.plans.models.segments import FEATURES, segment_products
from rankshelf.session import create_local_df
from rankshelf.sources.inputs import Inputs
from tests.building import NEXT_RUN, make_df, make_impression
from tests.comparing import assert_same_rows, collect_rows, run_sql

CUTOFF = queries.TRAINING_CUTOFF
DAYS_SQL = """
    WITH days AS (
        SELECT brand, name, query, city, created_at::DATE AS day, min(position) AS best,
            avg(position) FILTER (position >= 1) AS mean
        FROM positions WHERE COLUMNS(* EXCLUDE (price)) IS NOT NULL GROUP BY ALL
    ), pairs AS (
        FROM days
        LEFT JOIN (SELECT brand, name, query, city, day - 1 AS day, best AS next_best, mean AS next_mean FROM days)
        USING (brand, name, query, city, day)
    )
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def scramble_positions_from(positions, start_date: str):
    scramble_expr = (
        f"if(date(created_at) >= date'{start_date}', position * 37 % 199, position)"
    )
    return positions.withColumn("position", expr(scramble_expr))


def test_forecasts_cover_exactly_days_with_previous_day_observation(spark, data_dir):
    forecasts = queries.position_forecast(spark, data_dir)
    expected_sql = f"{DAYS_SQL} SELECT brand, name, query, city, day + 1, mean, next_mean FROM pairs WHERE day + 1 >= '{CUTOFF}'"
    assert_same_rows(
        forecasts.drop("predicted_avg"),
        run_sql(f"{expected_sql} AND mean + next_mean IS NOT NULL", data_dir),
    )
    assert all(
        1 <= value < np.inf
        for (value,) in collect_rows(forecasts.select("predicted_avg"))
    )


def test_forecast_beats_previous_day_baseline(spark, sample_dir):
    overall = (
        queries.position_forecast_error(spark, sample_dir).where("day is null").first()
    )
    assert overall.forecasts >= 500
    assert overall.model_error < 0.95 * overall.repeat_error


def test_forecast_has_no_target_leakage(spark, sample_dir):
    positions = Inputs(spark, sample_dir).positions.where("position between 1 and 198")
    original_forecasts, scrambled_forecasts = (
        forecast_positions(df, CUTOFF).where(col("day") == CUTOFF).drop("actual_avg")
        for df in (positions, scramble_positions_from(positions, CUTOFF))
    )
    assert_same_rows(original_forecasts, scrambled_forecasts)


def test_models_fall_back_without_training_data(spark):
    positions = make_df(
        spark, "positions", [make_impression(4), make_impression(14, NEXT_RUN)]
    )
    assert forecast_errors(forecast_positions(positions, date(2025, 1, 1))).first()[
        1:
    ] == (1, 10.0, 10.0)
    assert collect_rows(
        predict_exit_risk(positions, date(2025, 1, 1)).select("exited", "risk")
    ) == [(True, 0.5)]


def test_models_handle_constant_history(spark):
    positions = make_df(
        spark,
        "positions",
        [make_impression(4, NEXT_RUN.replace(day=day)) for day in range(1, 9)],
    )
    assert forecast_positions(
        positions, date(2025, 11, 8)
    ).first().predicted_avg == pytest.approx(4)
    assert predict_exit_risk(positions, date(2025, 11, 7)).first().risk < 0.5
    assert collect_rows(segment_products(positions).select("segment")) == [(0,)]


def test_exit_risk_covers_exactly_top_ten_days_with_known_outcome(spark, data_dir):
    risks = queries.top_ten_exit_risk(spark, data_dir)
    expected_sql = f"""
        {DAYS_SQL} SELECT brand, name, query, city, day, best, coalesce(next_best > 10, true) FROM pairs
        WHERE best <= 10 AND day >= '{CUTOFF}' AND day < (SELECT max(day) FROM days)
    """
    assert_same_rows(risks.drop("risk"), run_sql(expected_sql, data_dir))
    assert all(0 <= value <= 1 for (value,) in collect_rows(risks.select("risk")))


def test_exit_risk_auc_and_calibration_on_holdout(spark, sample_dir):
    risks = queries.top_ten_exit_risk(spark, sample_dir)
    positive_scores, negative_scores = (
        np.array(collect_rows(risks.where(condition).select("risk")))
        for condition in ("exited", "not exited")
    )
    overall = risk_quality(risks).where("day is null").first()
    assert overall.roc_auc == pytest.approx(
        (positive_scores > negative_scores.T).mean(), abs=1e-3
    )
    assert overall.roc_auc > 0.85
    assert overall.mean_risk == pytest.approx(overall.exit_rate, abs=0.05)


def test_exit_risk_ignores_future_data(spark, sample_dir):
    positions = Inputs(spark, sample_dir).positions
    original_risks, scrambled_risks = (
        predict_exit_risk(df, CUTOFF).where(col("day") == CUTOFF).drop("exited")
        for df in (positions, scramble_positions_from(positions, "2025-03-11"))
    )
    assert_same_rows(original_risks, scrambled_risks)


def test_segments_are_compact_and_non_empty(spark, data_dir):
    products = queries.product_segments(spark, data_dir)
    features_sql = """
        SELECT brand, name, count(*), avg(position), avg(price) FROM positions
        WHERE (brand || name) IS NOT NULL AND position >= 1 AND price >= 1 GROUP BY ALL
    """
    assert_same_rows(products.drop("segment"), run_sql(features_sql, data_dir))

    labeled_features = np.array(collect_rows(products.select(*FEATURES, "segment")))
    log_features = np.log(labeled_features[:, :3])
    labels = labeled_features[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()


def test_recommendations_recover_held_out_phrases_and_ranks(spark, large_dir):
    inputs = Inputs(spark, large_dir)
    tracked_brands = {brand for (brand,) in collect_rows(inputs.watch_brands)}
    levels = sorted(
        collect_rows(
            compute_product_levels(
                inputs.positions, ranked_cards(inputs.search_responses, PRODUCT_KEY)
            ).dropna()
        )
    )
    levels_by_product = {}
    for brand, name, phrase, level in levels:
        levels_by_product.setdefault((brand, name), {})[phrase] = level
    rng = Random(0)
    held_out = {
        key: rng.choice(list(phrase_levels))
        for key, phrase_levels in levels_by_product.items()
        if key[0] in tracked_brands and len(phrase_levels) > 1
    }
    train_rows = [row for row in levels if held_out.get(row[:2]) != row[2]]

    train_df = create_local_df(
        spark, train_rows, "brand string, name string, query string, level double"
    )
    recommendations = recommend_phrases(train_df, inputs.watch_brands).collect()

    assert {row.brand for row in recommendations} <= tracked_brands
    assert not {(row.brand, row.name, row.query) for row in recommendations} & {
        row[:3] for row in train_rows
    }
    hits = [row for row in recommendations if held_out.get(row[:2]) == row.query]
    # Picking five of about 350 phrases at random would give a hit rate below 2%.
    assert len(hits) > 0.4 * len(held_out)
    log_ranks = np.array(
        [
            (np.log(row.expected_position), levels_by_product[row[:2]][row.query])
            for row in hits
        ]
    )
    assert np.corrcoef(log_ranks.T)[0, 1] > 0.6
