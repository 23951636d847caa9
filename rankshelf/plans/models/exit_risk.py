"""Logistic regression for the probability that a placement drops out of the top ten the next day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, lit

from rankshelf.model import PLACEMENT_KEY, TOP_TEN
from rankshelf.plans.models.features import build_daily_features
from rankshelf.sources.scratch import materialize

FEATURES = (
    "ln(greatest(best_position, 1))",
    "closing_level",
    "usual_level",
    "top_ten_share",
    "ln(impressions)",
    "days_seen",
    "days_in_top_ten",
    # Time since the last observation and, if still present, a hinge term for ranks near or past the top-ten boundary.
    "log1p(hours_unseen)",
    "int(hours_unseen = 0)",
    f"int(hours_unseen = 0) * greatest(closing_level - ln({TOP_TEN} - 2), 0)",
)
RIDGE_PENALTY = 0.005
RISK_DECIMALS = 4


def predict_exit_risk(positions: DataFrame, cutoff: date) -> DataFrame:
    """Train on rows before `cutoff` and predict the daily `risk` of each top-ten placement from `cutoff` onward.

    The last day of the history has no label yet and is omitted. The day before `cutoff` is excluded from
    training because its label would leak the cutoff day. With no training data, the risk defaults to 0.5.
    """
    daily_features = materialize(build_daily_features(positions))
    last_day = daily_features.agg(F.max("day")).scalar()
    # Measure absence up to the city's last run of the day, so a missed run does not inflate the risk.
    closing_hours = daily_features.groupBy("city", "day").agg(
        F.max("last_hour").alias("closing_hour")
    )
    labeled_df = materialize(
        daily_features.where(
            (col("best_position") <= TOP_TEN) & (col("day") < last_day)
        )
        .join(closing_hours, ["city", "day"])
        .withColumn("hours_unseen", expr("closing_hour - last_hour"))
        .selectExpr(
            *PLACEMENT_KEY,
            "day",
            "best_position",
            f"coalesce(next_best > {TOP_TEN}, true) as exited",
            f"array({', '.join(FEATURES)}) as features",
        )
    ).withColumn("features", array_to_vector("features"))

    train_df = labeled_df.where(date_add("day", 1) < cutoff).selectExpr(
        "features", "double(exited) as label"
    )
    test_df = labeled_df.where(col("day") >= cutoff)
    if train_df.isEmpty():
        scored = test_df.withColumn("risk", lit(0.5))
    else:
        model = LogisticRegression(
            family="binomial", regParam=RIDGE_PENALTY, maxIter=15
        ).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.select(*PLACEMENT_KEY, "day", "best_position", "exited", "risk")


def risk_quality(scored: DataFrame) -> DataFrame:
    """Compute exit rate, mean risk, Brier score and ROC AUC, per day and overall (null `day`).

    AUC is computed on risks rounded to four decimals, so at most 10,001 rows per day are sorted.
    """
    risk_bins = (
        scored.withColumns(
            {
                "level": F.round("risk", RISK_DECIMALS),
                "outcome": col("exited").cast("int"),
            }
        )
        .groupingSets([["day", "level"], ["level"]], "day", "level")
        .agg(
            count("*").alias("cases"),
            F.sum("outcome").alias("exits"),
            F.sum("risk").alias("expected_exits"),
            expr("sum(pow(risk - outcome, 2)) as squared_error"),
        )
        .withColumn("stays", col("cases") - col("exits"))
    )
    negatives_below = (
        F.sum("stays").over(Window.partitionBy("day").orderBy("level"))
        - col("stays") / 2
    )
    return (
        risk_bins.withColumn("stays_below", negatives_below)
        .groupBy("day")
        .agg(
            F.sum("cases").alias("cases"),
            expr("sum(exits) / sum(cases) as exit_rate"),
            expr("sum(expected_exits) / sum(cases) as mean_risk"),
            expr("sum(squared_error) / sum(cases) as brier_score"),
            expr(
                "try_divide(sum(exits * stays_below), double(sum(exits)) * sum(stays)) as roc_auc"
            ),
        )
    )
