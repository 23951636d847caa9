"""Forecast each placement's next-day mean position.

The naive forecast (today's mean) is a strong baseline, so the model learns only a correction to it: a ridge
regression of the log ratio on end-of-day position, deviation from the placement's rolling average, and
intraday volatility.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from rankshelf.model import PLACEMENT_KEY
from rankshelf.plans.models.features import build_daily_features
from rankshelf.sources.scratch import materialize

FEATURES = (
    "closing_level - ln(avg_position)",
    "evening_level - ln(avg_position)",
    "usual_level - ln(avg_position)",
    "ln(avg_position)",
    "volatility",
)
RIDGE_PENALTY = 0.01


def forecast_positions(positions: DataFrame, cutoff: date) -> DataFrame:
    """Train on days before `cutoff` and forecast each remaining day whose previous day has observations.

    With no training data, the forecast falls back to the previous day's mean.
    """
    labeled_df = materialize(
        build_daily_features(positions.where("position >= 1"))
        .where("next_avg is not null")
        .selectExpr(
            *PLACEMENT_KEY,
            "date_add(day, 1) as day",
            "avg_position as previous_avg",
            "next_avg as actual_avg",
            "ln(next_avg / avg_position) as label",
            f"array({', '.join(FEATURES)}) as features",
        )
    ).withColumn("features", array_to_vector("features"))

    train_df = labeled_df.where(col("day") < cutoff)
    test_df = labeled_df.where(col("day") >= cutoff)
    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", lit(0.0))
    else:
        scored = (
            LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
    return scored.selectExpr(
        *PLACEMENT_KEY,
        "day",
        "previous_avg",
        "actual_avg",
        "greatest(previous_avg * exp(prediction), 1) as predicted_avg",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the naive baseline, per day and overall (null `day`)."""
    return forecasts.rollup("day").agg(
        count("*").alias("forecasts"),
        expr("avg(abs(predicted_avg - actual_avg)) as model_error"),
        expr("avg(abs(previous_avg - actual_avg)) as repeat_error"),
    )
