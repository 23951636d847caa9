"""Model entry points for a data directory. Days before `cutoff` are used for training and the rest for testing."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rankshelf.model import PRODUCT_KEY
from rankshelf.plans.ingest.unpacked import read_cards
from rankshelf.plans.models import exit_risk, forecast, recommendations, segments
from rankshelf.sources.inputs import Inputs

TRAINING_CUTOFF = date(2025, 3, 10)

log = logging.getLogger(__name__)


def position_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each placement's daily mean position, and log the model and naive baseline errors."""
    forecasts = forecast.forecast_positions(
        Inputs.tuned(spark, data_dir).positions, cutoff
    )
    return _log_quality_metrics(forecasts, forecast.forecast_errors)


def position_forecast_error(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compare daily forecast error with the naive baseline to show when the model needs retraining."""
    return forecast.forecast_errors(
        forecast.forecast_positions(Inputs.tuned(spark, data_dir).positions, cutoff)
    )


def top_ten_exit_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each top-ten placement's risk of dropping out the next day, and log the evaluation metrics."""
    risks = exit_risk.predict_exit_risk(Inputs.tuned(spark, data_dir).positions, cutoff)
    return _log_quality_metrics(risks, exit_risk.risk_quality)


def top_ten_exit_quality(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return daily discrimination and calibration metrics for the exit risk model."""
    return exit_risk.risk_quality(
        exit_risk.predict_exit_risk(Inputs.tuned(spark, data_dir).positions, cutoff)
    )


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracked products into five segments by visibility, rank and price."""
    return segments.segment_products(Inputs.tuned(spark, data_dir).positions)


def phrase_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new phrases per tracked product, based on position history and competitors' cards."""
    inputs = Inputs.tuned(spark, data_dir)
    levels = recommendations.compute_product_levels(
        inputs.positions, read_cards(inputs, PRODUCT_KEY)
    )
    return recommendations.recommend_phrases(levels, inputs.watch_brands)


def _log_quality_metrics(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    overall_metrics = evaluate(predictions).where("day is null").drop("day").first()
    log.info(
        "quality from the cut-off on: %s",
        overall_metrics.asDict() if overall_metrics else "no cases",
    )
    return predictions
