"""Estimate the step change that a campaign caused in a time series of log positions.

The series is modeled as a random walk with observation noise, plus a step while the campaign is active and a
step for each other campaign. A Kalman filter reduces this to a least-squares problem over all runs. Runs next
to an on/off transition carry the most weight, which decays as random-walk variance accumulates. The drift
rate is unknown, so estimates are averaged over a grid of rates, weighted by marginal likelihood.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

ESTIMATE_SCHEMA = "runs_during long, runs_outside long, switches long, step double, std_error double, leak double"
# Hourly random-walk variance, as multiples of the observation noise variance.
DRIFT_RATES = np.geomspace(1e-3, 10, 13)
# Number of pseudo-observations used to shrink each series' noise variance towards the pooled variance.
PRIOR_RUNS = 6
# Prior standard deviation of another campaign's effect on the log position.
OTHER_CAMPAIGNS_STEP = 0.7
SERIES_BATCH_SIZE = 128

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def estimate_steps(series: pa.Array, pooled_variance: float) -> pa.Array:
    """Return one `ESTIMATE_SCHEMA` struct per series.

    Each series is a time-ordered list of runs with `hours`, `placements`, `value`, `own` and `others` fields.
    `leak` is the fraction of other campaigns' effects that is confounded with this campaign's effect.
    """
    offsets = range(0, len(series), SERIES_BATCH_SIZE)
    return pa.concat_arrays(
        [
            _estimate_batch(series.slice(offset, SERIES_BATCH_SIZE), pooled_variance)
            for offset in offsets
        ]
    )


def _estimate_batch(series: pa.Array, pooled_variance: float) -> pa.Array:
    runs = series.flatten()
    lengths = series.value_lengths().to_numpy()
    observed_mask = np.arange(lengths.max()) < lengths[:, None]

    def pad_field(name: str) -> np.ndarray:
        values = np.zeros(observed_mask.shape)
        values[observed_mask] = runs.field(name).to_numpy()
        return values

    treatment = pad_field("own")
    columns = np.stack([pad_field("value"), treatment, pad_field("others")], axis=-1)
    cross_products, log_var_sum = _compute_whitened_cross_products(
        columns, pad_field("hours"), pad_field("placements"), observed_mask
    )
    (yy, yx, yu), (_, xx, xu), (_, _, uu) = cross_products.transpose(2, 3, 0, 1)

    ridge_penalty = pooled_variance / OTHER_CAMPAIGNS_STEP**2
    xx, uu = xx + 1e-9, uu + ridge_penalty
    determinant = xx * uu - xu * xu
    step = (yx * uu - yu * xu) / determinant
    others_step = (yu * xx - yx * xu) / determinant
    dof = np.maximum(lengths - 2, 0)[:, None] + PRIOR_RUNS
    sum_squares = (
        np.maximum(yy - step * yx - others_step * yu, 0) + PRIOR_RUNS * pooled_variance
    )
    log_evidence = -(log_var_sum + np.log(determinant) + dof * np.log(sum_squares)) / 2
    weights = np.exp(log_evidence - log_evidence.max(axis=1, keepdims=True))

    mean_step = np.average(step, axis=1, weights=weights)
    variance = (
        sum_squares / (dof - 2) * uu / determinant + (step - mean_step[:, None]) ** 2
    )
    estimates = {
        "runs_during": np.count_nonzero(treatment, axis=1),
        "runs_outside": lengths - np.count_nonzero(treatment, axis=1),
        "switches": np.count_nonzero(np.diff(treatment) * observed_mask[:, 1:], axis=1),
        "step": mean_step,
        "std_error": np.sqrt(np.average(variance, axis=1, weights=weights)),
        "leak": np.average(xu * ridge_penalty / determinant, axis=1, weights=weights),
    }
    return pa.StructArray.from_arrays(list(estimates.values()), list(estimates))


def _compute_whitened_cross_products(
    columns: np.ndarray,
    hours: np.ndarray,
    placements: np.ndarray,
    observed_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the whitened Kalman innovation cross products and log innovation variances per series and drift rate."""
    noise_var = 1 / np.maximum(placements, 1)
    level = np.repeat(columns[:, :1], len(DRIFT_RATES), axis=1)
    level_var = np.repeat(noise_var[:, :1], len(DRIFT_RATES), axis=1)
    cross_products = np.zeros((*level_var.shape, 3, 3))
    log_var_sum = np.zeros(level_var.shape)
    for run in range(1, observed_mask.shape[1]):
        is_observed = observed_mask[:, run, None]
        level_var += (
            DRIFT_RATES * (hours[:, run, None] - hours[:, run - 1, None]) * is_observed
        )
        innovation_var = level_var + noise_var[:, run, None]
        innovation = columns[:, run, None] - level
        cross_products += (
            (is_observed / innovation_var)[..., None, None]
            * innovation[..., None]
            * innovation[..., None, :]
        )
        log_var_sum += is_observed * np.log(innovation_var)
        level += (level_var / innovation_var)[..., None] * innovation
        level_var *= 1 - level_var / innovation_var
    return cross_products, log_var_sum
