"""Tests for ranking reports on cases that the sample tables do not cover."""

import math
from datetime import timedelta
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest

from rankshelf.plans.ranking.brands import BRANDS_PER_BLOCK, compute_head_to_head
from rankshelf.plans.ranking.levels import detect_level_shifts
from tests.building import NEXT_RUN, RUN, make_df, make_impression
from tests.comparing import assert_same_rows


def test_head_to_head_counts_each_brand_pair_once_across_blocks(spark):
    ranks = range(1, 2 * BRANDS_PER_BLOCK + 3)
    rows = [
        make_impression(rank, run, brand=f"{rank:03}")
        for rank in ranks
        for run in (RUN, NEXT_RUN)
    ]
    expected = [
        (f"{a:03}", f"{b:03}", 2, 2, 0, 0, float(b - a))
        for a, b in combinations(ranks, 2)
    ]
    assert_same_rows(compute_head_to_head(make_df(spark, "positions", rows)), expected)


def brute_force_min_cost(values: list[float]) -> float:
    """Return the minimum segmentation cost by trying every final segment of every prefix, without pruning."""
    min_costs = [0.0] + [math.inf] * len(values)
    for end in range(1, len(values) + 1):
        for start in range(end - min(6, len(values)) + 1):
            min_costs[end] = min(
                min_costs[end],
                min_costs[start] + 2 + np.var(values[start:end]) * (end - start),
            )
    return min_costs[-1]


def test_level_shifts_minimize_segmentation_cost(spark):
    rng, series = Random(0), {}
    for length in [*range(1, 26), *[rng.randrange(26, 120) for _ in range(25)]]:
        levels = accumulate(
            range(length),
            lambda level, _: rng.randint(2, 150) if rng.random() < 0.1 else level or 9,
        )
        series[str(len(series))] = [
            max(round(level * rng.lognormvariate(0, 0.4)), 1) for level in levels
        ]
    rows = [
        make_impression(position, RUN + timedelta(hours=2 * run_index), name=name)
        for name, ranks in series.items()
        for run_index, rank in enumerate(ranks)
        for position in (rank, rank + 5, 0, None)
    ]
    results = detect_level_shifts(make_df(spark, "positions", rows)).collect()
    assert len(results) == len(series) and max(len(row.levels) for row in results) > 3
    for row in results:
        log_ranks = [math.log(rank) for rank in series[row.name]]
        boundaries = [0, *accumulate(level.runs for level in row.levels)]
        segments = [
            log_ranks[start:end] for start, end in zip(boundaries, boundaries[1:])
        ]
        assert row.runs == boundaries[-1] == len(log_ranks) and min(
            map(len, segments)
        ) >= min(6, len(log_ranks))
        assert row.cost == pytest.approx(brute_force_min_cost(log_ranks))
        assert row.cost == pytest.approx(
            sum(2 + np.var(segment) * len(segment) for segment in segments)
        )
        assert [level.first_run for level in row.levels] == [
            RUN + timedelta(hours=2 * run_index) for run_index in boundaries[:-1]
        ]
        assert [level.typical_position for level in row.levels] == pytest.approx(
            [np.exp(np.mean(segment)) for segment in segments]
        )
