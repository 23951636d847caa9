"""Change point detection on each placement's rank history, to separate lasting shifts from hourly noise."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, count, sort_array, struct

from rankshelf.model import PLACEMENT_KEY
from rankshelf.plans.ranking.placements import get_best_positions

SEGMENTATION_SCHEMA = (
    "cost double, levels array<struct<start int, runs bigint, mean double>>"
)

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def detect_level_shifts(
    positions: DataFrame, min_runs: int = 6, penalty: float = 2.0
) -> DataFrame:
    """Split each placement's log position series into minimum-cost segments (`levels`) of at least `min_runs` runs.

    The cost is `penalty` per segment plus the squared deviations from the segment means. Each segment reports its
    `first_run`, number of `runs` and geometric mean position. A series has one value per run in which the
    placement appears, so its length is bounded by the total number of runs.
    """

    @arrow_udf(SEGMENTATION_SCHEMA)
    def segment_series(batch: pa.Array) -> pa.Array:
        log_series = (np.log(ranks.values.to_numpy()) for ranks in batch)
        return pa.array(
            [
                find_optimal_segmentation(values, min_runs, penalty)
                for values in log_series
            ]
        )

    time_series = sort_array(collect_list(struct("created_at", "position"))).alias(
        "series"
    )
    level_expr = "struct(series[level.start].created_at as first_run, level.runs, exp(level.mean) as typical_position)"
    best_positions, placement_codes = get_best_positions(
        positions.where("position >= 1")
    )
    # Decode the keys before the UDF: joining after a Python step would reshuffle all the results.
    return (
        placement_codes.decode(
            best_positions.groupBy("placement").agg(
                count("*").alias("runs"), time_series
            )
        )
        .withColumn("cutting", segment_series("series.position"))
        .selectExpr(
            *PLACEMENT_KEY,
            "runs",
            "cutting.cost",
            f"transform(cutting.levels, level -> {level_expr}) as levels",
        )
    )


def find_optimal_segmentation(
    values: np.ndarray, min_runs: int, penalty: float
) -> dict:
    """Return the exact optimum as a `SEGMENTATION_SCHEMA` record, using PELT (Killick, Fearnhead and Eckley, 2012)."""
    centred = np.concatenate([[0.0], values - values.mean()])
    cum_sum = np.cumsum(centred)
    cum_sq = np.cumsum(centred**2)
    min_cost = np.full(len(centred), np.inf)
    last_start = np.zeros(len(centred), int)
    min_cost[0], min_length, starts = 0.0, min(min_runs, len(values)), np.array([], int)
    # Segments span at least `min_length` values, so that many consecutive ends are independent and can be vectorized.
    for first_end in range(min_length, len(centred), min_length):
        ends = np.arange(first_end, min(first_end + min_length, len(centred)))
        starts = np.concatenate([starts, ends - min_length])
        lengths = ends[:, None] - starts
        squared_error = (
            cum_sq[ends, None]
            - cum_sq[starts]
            - (cum_sum[ends, None] - cum_sum[starts]) ** 2 / lengths
        )
        costs = np.where(
            lengths >= min_length, min_cost[starts] + squared_error, np.inf
        )
        min_cost[ends], last_start[ends] = (
            costs.min(axis=1) + penalty,
            starts[costs.argmin(axis=1)],
        )
        starts = starts[(lengths[0] < min_length) | (costs[0] <= min_cost[first_end])]

    segments, end = [], len(values)
    while end:
        start = int(last_start[end])
        segments.append(
            {"start": start, "runs": end - start, "mean": values[start:end].mean()}
        )
        end = start
    return {"cost": min_cost[-1], "levels": segments[::-1]}
