"""Test forecast models against reference implementations, invariants and holdout accuracy."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import collect_by_key, collect_records
from tillsight.operators.forecasting import boosting, models, selection, series, solvers
from tillsight.plans.forecasts import queries
from tillsight.settings import ForecastSettings
from tillsight.sources.storage import materialize

WEEK = timedelta(weeks=1)
FIRST_MONDAY = date(2020, 11, 2)


def make_weekly_series(values):
    return [(FIRST_MONDAY + n * WEEK, float(value)) for n, value in enumerate(values)]


def seasonal_value(week, period):
    return 200 + 1.5 * week + 30 * ((week % period) ** 2 % 5)


def make_series_with_gaps(length):
    rng = random.Random(length)
    weeks = sorted(rng.sample(range(170), length))
    return [
        (FIRST_MONDAY + n * WEEK, round(rng.lognormvariate(3, 1), 2) + 1) for n in weeks
    ]


SERIES = {
    **{
        f"product:gaps {n}": make_series_with_gaps(n)
        for n in (1, 2, 3, 4, 5, 7, 8, 9, 20, 61, 130)
    },
    **{
        f"product:pattern {n}": make_weekly_series(
            seasonal_value(t, min(52, n // 2)) for t in range(n)
        )
        for n in (4, 11, 20, 156)
    },
    "product:constant": make_weekly_series([7.3] * 20),
    "product:line": make_weekly_series(10 + 2 * t for t in range(20)),
    "product:falling": make_weekly_series(200 - 10 * t for t in range(20)),
    "product:wandering": make_weekly_series(
        500 + np.random.default_rng(1).normal(0, 20, 150).cumsum()
    ),
}


def make_series_df(spark, points_by_key):
    rows = [
        (key, week, t, revenue)
        for key, points in points_by_key.items()
        for t, (week, revenue) in enumerate(points)
    ]
    return spark.createDataFrame(
        rows, "series_key string, week_start date, t int, revenue double"
    )


def collect_forecasts(forecast_rows, key="series_key"):
    forecasts = defaultdict(list)
    for row in sorted(collect_records(forecast_rows), key=lambda row: row["step"]):
        forecasts[row[key]].append(row["forecast_revenue"])
    return forecasts


def reference_moving_average(points, steps):
    return [statistics.fmean(revenue for _, revenue in points[-4:])] * steps


def reference_ridge(points, steps):
    def build_features(t, day):
        week = day.isocalendar().week
        quarter = (day.month + 2) // 3
        fourier_terms = [
            f(2 * math.pi * week / period)
            for period in (52, 26)
            for f in (math.sin, math.cos)
        ]
        return [t, day.month, quarter, week, quarter == 4, *fourier_terms]

    train_points = points[: len(points) * 4 // 5]
    if not train_points:
        return reference_moving_average(points, steps)
    x_train = np.array(
        [build_features(t, day) for t, (day, _) in enumerate(train_points)]
    )
    sunday = points[-1][0] + timedelta(days=13)
    x_future = np.array(
        [build_features(len(points) + n, sunday + n * WEEK) for n in range(steps)]
    )
    varying = x_train.std(axis=0) >= 1e-9
    mean = x_train.mean(axis=0)[varying]
    scale = x_train.std(axis=0)[varying]
    target = np.array([revenue for _, revenue in train_points])
    design = np.vstack([(x_train[:, varying] - mean) / scale, np.eye(varying.sum())])
    coefs = np.linalg.lstsq(
        design, np.append(target - target.mean(), [0] * varying.sum())
    )[0]
    return list(
        np.maximum((x_future[:, varying] - mean) / scale @ coefs + target.mean(), 0)
    )


def reference_holt_winters(fit, points, steps):
    level, trend, season = (
        fit["initial_level"],
        fit["initial_trend"],
        list(fit["initial_season"]),
    )
    sse = 0
    for t, (_, actual) in enumerate(points):
        error = actual - (level + trend + season[t % fit["period"]])
        sse += error**2
        level += trend + fit["alpha"] * error
        trend += fit["alpha"] * fit["beta"] * error
        season[t % fit["period"]] += fit["gamma"] * error
    horizons = ((h + 1, (len(points) + h) % fit["period"]) for h in range(steps))
    return sse, [
        max(0, level + h * trend + season[season_index]) for h, season_index in horizons
    ]


def collect_holt_winters_fits(df):
    return {
        row["series_key"]: row
        for row in collect_records(models.holt_winters_forecast(df))
    }


@pytest.fixture(scope="module")
def histories(spark):
    return materialize(series.collect_histories(make_series_df(spark, SERIES)))


@pytest.fixture(scope="module")
def fits(histories):
    return collect_holt_winters_fits(histories)


@pytest.fixture(scope="module")
def tested(histories):
    return materialize(selection.backtest(histories))


def test_ridge_matches_reference_implementation(histories):
    rows = collect_records(models.ridge_forecast(histories))
    for key, forecast in collect_forecasts(rows).items():
        assert forecast == pytest.approx(
            reference_ridge(SERIES[key], 8), rel=1e-9, abs=1e-9
        ), key
    fallback_keys = {
        row["series_key"] for row in rows if row["model_used"] != "regression"
    }
    assert (len(rows), fallback_keys) == (8 * len(SERIES), {"product:gaps 1"})


@pytest.mark.parametrize("key", SERIES)
def test_holt_winters_matches_reference_and_beats_mean_baseline(fits, key):
    fit, points = fits[key], SERIES[key]
    if len(points) < 4:
        assert (fit["model_used"], fit["period"], fit["sse"]) == (
            "moving_average",
            None,
            None,
        )
        assert fit["forecast"] == pytest.approx(reference_moving_average(points, 8))
        return
    sse, forecast = reference_holt_winters(fit, points, 8)
    assert fit["period"] == len(fit["initial_season"]) == min(52, len(points) // 2)
    assert all(0 <= fit[weight] <= 1 for weight in ("alpha", "beta", "gamma"))
    assert [fit["sse"], *fit["forecast"]] == pytest.approx(
        [sse, *forecast], rel=1e-9, abs=1e-9
    )
    assert fit["sse"] <= len(points) * statistics.pvariance(
        [revenue for _, revenue in points]
    )


@pytest.mark.parametrize("length", [4, 11, 20, 156])
def test_holt_winters_extrapolates_trend_and_seasonality(fits, length):
    expected = [seasonal_value(length + h, min(52, length // 2)) for h in range(8)]
    assert fits[f"product:pattern {length}"]["forecast"] == pytest.approx(expected)


def test_holt_winters_fits_high_alpha_for_random_walk(fits):
    assert fits["product:wandering"]["alpha"] >= 0.6


def test_optimiser_beats_grid_search_within_bounds_regardless_of_batch():
    def fit(values, steps):
        weights, *initial_state = solvers.fit_smoothing(values, 4, steps)
        return weights, (solvers.smooth(values, weights, *initial_state)[0] ** 2).sum(
            axis=0
        )

    # The level retains half of each shock, so the true alpha (0.5) lies between two grid points.
    shocks = np.random.default_rng(1).normal(size=(600, 40))
    values = np.column_stack(
        [shocks + 0.5 * (shocks.cumsum(axis=0) - shocks), np.ones(600)]
    )
    (_, grid_sse), (weights, refined_sse) = fit(values, 0), fit(
        values, ForecastSettings.smoothing_steps
    )
    assert (refined_sse <= grid_sse).all() and (refined_sse < grid_sse).mean() > 0.9
    assert ((0 <= weights) & (weights <= 1)).all()
    assert np.median(np.abs(weights[0] - 0.5)) < 0.05
    np.testing.assert_allclose(fit(values[:, 7:9], 3)[0], weights[:, 7:9], atol=1e-9)


def test_backtest_fits_models_on_training_weeks_only(spark, tested):
    train_series = {
        key: points[: len(points) * 4 // 5] for key, points in SERIES.items()
    }
    train_fits = collect_holt_winters_fits(
        series.collect_histories(make_series_df(spark, train_series))
    )
    for row in collect_records(tested):
        key = row["series_key"]
        scores = [row[f"mape_{name}"] for name in selection.CANDIDATE_MODELS]
        actual = np.array(
            [revenue for _, revenue in SERIES[key][len(train_series[key]) :]]
        )
        if row["n_weeks"] < 8:
            assert (scores, row["best_model"]) == ([None] * 3, "moving_average")
            continue
        predictions = [
            reference_moving_average(train_series[key], len(actual)),
            reference_holt_winters(train_fits[key], train_series[key], len(actual))[1],
            reference_ridge(train_series[key], len(actual)),
        ]
        expected = [
            np.mean(abs(forecast - actual) / actual) for forecast in predictions
        ]
        assert scores == pytest.approx(expected, abs=1e-9)
        assert (
            row["best_model"]
            == selection.CANDIDATE_MODELS[np.argmin(np.round(scores, 4))]
        )


def test_model_selection_breaks_ties_by_simplest_model(tested):
    best_models = collect_by_key(tested, "series_key", "best_model")
    assert best_models["product:constant"] == "moving_average"
    assert best_models["product:line"] == "exponential_smoothing"


def test_product_forecast_uses_best_model_over_horizon(tested, fits):
    rows = collect_records(
        selection.product_forecast(tested, ForecastSettings(horizon_weeks=3))
    )
    forecasts = collect_forecasts(rows, "stock_code")
    assert {row["best_model"] for row in rows} == {None, *selection.CANDIDATE_MODELS}
    for row in rows:
        key = f"product:{row['stock_code']}"
        points = SERIES[key]
        if len(points) < 8:
            assert (row["step"], row["status"], row["week_start"]) == (
                0,
                "insufficient_data",
                None,
            )
            assert forecasts[row["stock_code"]] == [None]
            continue
        expected = {
            "moving_average": reference_moving_average(points, 3),
            "exponential_smoothing": reference_holt_winters(fits[key], points, 3)[1],
            "regression": reference_ridge(points, 3),
        }
        assert forecasts[row["stock_code"]] == pytest.approx(
            expected[row["best_model"]], abs=0.0051
        )
        assert row["week_start"] == points[-1][0] + row["step"] * WEEK


@pytest.mark.parametrize(
    "key", ["product:gaps 1", "product:gaps 5", "product:wandering"]
)
def test_prediction_interval_uses_stddev_of_recent_weeks(tested, key):
    recent = [revenue for _, revenue in SERIES[key][-12:]]
    for row in selection.total_forecast(
        tested.filter(tested.series_key == key)
    ).collect():
        if len(recent) == 1:
            assert (row.recent_std, row.lower_bound, row.upper_bound) == (
                None,
                None,
                None,
            )
            continue
        margin = 1.96 * statistics.stdev(recent)
        interval = [
            max(0, row.forecast_revenue - margin),
            row.forecast_revenue + margin,
        ]
        assert [row.lower_bound, row.upper_bound] == pytest.approx(interval, abs=0.011)


def test_boosted_trees_beat_naive_baseline(spark, small_data):
    revenues = defaultdict(dict)
    for row in collect_records(queries.weekly_series(spark, small_data)):
        revenues[row["series_key"]][row["t"]] = row["revenue"]
    rows = collect_records(queries.boosted_forecast(spark, small_data))
    holdout_rows = [row for row in rows if row["kind"] == "holdout"]
    means = {key: statistics.fmean(values.values()) for key, values in revenues.items()}

    def compute_scaled_error(predict):
        return sum(
            abs(predict(row) - row["actual"]) / means[row["series_key"]]
            for row in holdout_rows
        )

    naive_error = compute_scaled_error(
        lambda row: revenues[row["series_key"]][row["t"] - 1]
    )
    assert len(holdout_rows) >= 200
    assert compute_scaled_error(lambda row: row["predicted"]) < naive_error
    assert len(rows) - len(holdout_rows) == 8 * len(revenues)
    assert all(0 <= row["predicted"] < math.inf for row in rows)


def test_boosted_trees_do_not_leak_holdout_weeks(spark):
    settings = ForecastSettings(boosted_trees=3, horizon_weeks=2, boosted_partitions=4)
    perturbed = {
        key: [*points[:-1], (points[-1][0], 1e6)] for key, points in SERIES.items()
    }

    def collect_predictions(df):
        rows = collect_records(boosting.boosted_forecast(df, settings))
        return {
            (row["kind"], row["series_key"], row["t"]): row["predicted"] for row in rows
        }

    before = collect_predictions(make_series_df(spark, SERIES))
    after = collect_predictions(make_series_df(spark, perturbed).repartition(3))
    holdout_keys = [key for key in before if key[0] == "holdout"]
    assert [after[key] for key in holdout_keys] == pytest.approx(
        [before[key] for key in holdout_keys]
    )
    assert sorted(t for _, key, t in holdout_keys if key == "product:line") == [
        16,
        17,
        18,
        19,
    ]
    single_point_predictions = {
        key: value for key, value in after.items() if key[1] == "product:gaps 1"
    }
    assert single_point_predictions == {
        ("forecast", "product:gaps 1", t): 1e6 for t in (1, 2)
    }
