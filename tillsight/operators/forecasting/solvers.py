"""Holt-Winters and ridge solvers that run on executors over batches of equal-length series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

# Search grid in the unit cube: alpha (level), beta (trend), and gamma (season) as a fraction of
# 1 - alpha. The first point is a plain trend-plus-seasonality regression, so no fit is worse.
SMOOTHING_GRID = np.array(
    [
        (alpha, beta, gamma_fraction)
        for alpha in (0.0, 0.1, 0.25, 0.4, 0.6, 0.8, 1.0)
        for beta in ((0.0, 0.1, 0.4) if alpha > 0 else (0.0,))
        for gamma_fraction in ((0.0, 0.3, 0.7) if alpha < 1 else (0.0,))
    ]
)

_BATCH_SIZE = 256
_ERROR_TOLERANCE = 1e-9
_MIN_DEVIATION = 1e-9
_FINITE_DIFFERENCE_STEP = 1e-6
_MIN_STEP_SIZE = 1e-3


def batch_by_length(series: pd.Series) -> Iterator[np.ndarray]:
    """Yield row indices in bounded batches of equal-length series, skipping null and empty ones."""
    lengths = np.array([0 if values is None else len(values) for values in series])
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        yield from np.split(indices, range(_BATCH_SIZE, len(indices), _BATCH_SIZE))


def smooth(values, weights, level, trend, season):
    """Run additive Holt-Winters over the first axis; return the errors and the final state."""
    alpha, beta, gamma = weights
    season = season.copy()
    errors = np.empty((len(values), *season.shape[1:]))
    for week, actual in enumerate(values):
        season_index = week % len(season)
        projected_level = level + trend
        errors[week] = error = actual - projected_level - season[season_index]
        level = projected_level + alpha * error
        trend = trend + alpha * beta * error
        season[season_index] += gamma * error
    return errors, level, trend, season


def fit_smoothing(values: np.ndarray, period: int, refinement_steps: int = 0):
    """Fit the smoothing weights and initial level, trend and season for each column of ``values``.

    For fixed weights the errors are linear in the initial state, with the same coefficients for
    all series of equal length, so one least-squares solve per grid point gives all initial states.
    Each series is then refined from its best grid point for up to ``refinement_steps`` iterations.
    """
    n_weeks, n_series = values.shape
    # Two all-zero series, initialized with unit trend and unit season, give those coefficients.
    padded_values = np.hstack([values - values[0], np.zeros((n_weeks, 2))])
    errors, responses = _initial_state_response(padded_values, SMOOTHING_GRID, period)
    states = -np.linalg.solve(responses @ responses.mT, responses @ errors)
    sse = np.nan_to_num(((errors + responses.mT @ states) ** 2).sum(axis=1), nan=np.inf)

    tolerance = _ERROR_TOLERANCE * n_weeks * values.var(axis=0)
    best_indices = (sse <= sse.min(axis=0) + tolerance).argmax(axis=0)
    params = SMOOTHING_GRID[best_indices]
    state = states[best_indices, :, np.arange(n_series)]
    if refinement_steps:
        _refine(values - values[0], params, state, tolerance, refinement_steps)
    level = state[:, :period].mean(axis=1)
    return (
        _to_smoothing_weights(params),
        values[0] + level,
        state[:, period],
        state[:, :period].T - level,
    )


def _to_smoothing_weights(params: np.ndarray) -> np.ndarray:
    alpha, beta, gamma_fraction = np.moveaxis(params, -1, 0)
    return np.array([alpha, beta, gamma_fraction * (1 - alpha)])


def _initial_state_response(padded_values: np.ndarray, params: np.ndarray, period: int):
    """Return, per parameter set, the errors at a zero initial state and their sensitivity to it."""
    n_weeks = len(padded_values)
    n_columns = padded_values.shape[-1]
    trend = np.zeros(n_columns)
    season = np.zeros((period, len(params), n_columns))
    trend[-2] = season[0, :, -1] = 1
    errors = smooth(
        padded_values, _to_smoothing_weights(params)[:, :, None], 0.0, trend, season
    )[0].swapaxes(0, 1)
    responses = np.zeros((len(params), period + 1, n_weeks))
    responses[:, period] = errors[:, :, -2]
    for season_index in range(period):
        responses[:, season_index, season_index:] = errors[
            :, : n_weeks - season_index, -1
        ]
    return np.ascontiguousarray(errors[:, :, :-2]), responses


def _refine(
    values: np.ndarray,
    params: np.ndarray,
    states: np.ndarray,
    tolerance: np.ndarray,
    steps: int,
) -> None:
    """Refine ``params`` and ``states`` in place by Levenberg-Marquardt within the unit cube.

    Iterations are vectorized across series. A step is accepted only if it lowers the error, and a
    series has converged once its step size is at most ``_MIN_STEP_SIZE``.
    """
    period = states.shape[1] - 1
    damping = np.full(len(params), 1e-3)
    sse, _, gradients, hessians = _linearise(values, params, period)
    for _ in range(steps):
        free_mask = np.where(gradients > 0, params > 0, params < 1)
        normal_matrix = hessians * free_mask[:, :, None] * free_mask[:, None, :]
        ridge = damping * np.trace(normal_matrix, axis1=1, axis2=2) + _MIN_DEVIATION
        normal_matrix += ridge[:, None, None] * np.eye(3)
        deltas = np.linalg.solve(normal_matrix, (gradients * free_mask)[:, :, None])[
            :, :, 0
        ]
        trial_params = np.clip(params - deltas, 0, 1)
        active_indices = np.flatnonzero(
            np.abs(trial_params - params).max(axis=1) > _MIN_STEP_SIZE
        )
        if not len(active_indices):
            return
        trial_results = (
            *_linearise(
                values[:, active_indices], trial_params[active_indices], period
            ),
            trial_params[active_indices],
        )
        improved = trial_results[0] < sse[active_indices] - tolerance[active_indices]
        for current, trial in zip(
            (sse, states, gradients, hessians, params), trial_results
        ):
            current[active_indices[improved]] = trial[improved]
        damping[active_indices] *= np.where(improved, 0.3, 30)


def _linearise(values: np.ndarray, params: np.ndarray, period: int):
    """Return each series' minimum SSE, optimal initial state, gradient and approximate Hessian at
    its own parameters, with the state eliminated by variable projection (Kaufman 1975).
    """
    errors, responses = _initial_state_response(
        np.pad(values[:, :, None], ((0, 0), (0, 0), (0, 2))), params, period
    )
    gram = responses @ responses.mT
    states = -np.linalg.solve(gram, responses @ errors)
    perturbed_weights = _to_smoothing_weights(
        params[:, None] + _FINITE_DIFFERENCE_STEP * np.eye(4, 3, -1)
    )
    season = np.repeat(states[:, :period].swapaxes(0, 1), 4, axis=2)
    errors = smooth(
        values[:, :, None], perturbed_weights, 0.0, states[:, period], season
    )[0].swapaxes(0, 1)
    residuals = np.ascontiguousarray(errors[:, :, :1])
    jacobian = (
        np.ascontiguousarray(errors[:, :, 1:] - residuals) / _FINITE_DIFFERENCE_STEP
    )
    jacobian -= responses.mT @ np.linalg.solve(gram, responses @ jacobian)
    return (
        (residuals.mT @ residuals)[:, 0, 0],
        states[:, :, 0],
        (jacobian.mT @ residuals)[:, :, 0],
        jacobian.mT @ jacobian,
    )


def ridge_lines(features: np.ndarray, targets: np.ndarray, penalty: float):
    """Fit ridge coefficients and intercept per series from features shaped (series, week, feature).

    The penalty applies to standardized features; constant features are ignored.
    """
    feature_mean = features.mean(axis=1, keepdims=True)
    feature_std = features.std(axis=1, keepdims=True)
    scale = np.divide(
        1,
        feature_std,
        out=np.zeros_like(feature_std),
        where=feature_std >= _MIN_DEVIATION,
    )
    standardized = (features - feature_mean) * scale
    target_mean = targets.mean(axis=1, keepdims=True)
    gram = standardized.mT @ standardized + penalty * np.eye(features.shape[2])
    coefficients = (
        np.linalg.solve(gram, standardized.mT @ (targets - target_mean)[:, :, None]).mT
        * scale
    )
    return (
        coefficients[:, 0],
        (target_mean - (coefficients * feature_mean).sum(axis=2))[:, 0],
    )
