"""Three forecast models, as column functions that map history arrays to weekly forecast arrays.

Forecasts are non-negative. A null series is not fitted and returns null.
"""

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.forecasting import solvers
from tillsight.operators.forecasting.series import (
    calendar_features,
    future_week,
    training_size,
)
from tillsight.session import get_fixed_partition_count
from tillsight.settings import ForecastSettings

# Pickle the solvers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(solvers)

DEFAULTS = ForecastSettings()

MOVING_AVERAGE = "moving_average"
SMOOTHING = "exponential_smoothing"
REGRESSION = "regression"

MIN_SMOOTHING_WEEKS = 4
SMOOTHING_FIT = {
    "period": "int",
    "alpha": "double",
    "beta": "double",
    "gamma": "double",
    "initial_level": "double",
    "initial_trend": "double",
    "initial_season": "array<double>",
    "sse": "double",
    "forecast": "array<double>",
}

_WEEK_COLUMNS = ("series_key", "step", "week_start", "week_end", "forecast_revenue")


def tail_values(revenues: Column, count: int) -> Column:
    """Return the last ``count`` values of a series, or the whole series if it is shorter."""
    return F.slice(revenues, F.greatest(F.size(revenues) - count + 1, F.lit(1)), count)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(values))


def moving_average(
    revenues: Column, horizon: Column, settings: ForecastSettings
) -> Column:
    """Repeat the mean of the last ``average_weeks`` observations over the forecast horizon."""
    return F.array_repeat(
        array_mean(tail_values(revenues, settings.average_weeks)), horizon
    )


def holt_winters(
    revenues: Column, horizon: Column, settings: ForecastSettings
) -> Column:
    """Fit additive Holt-Winters (Winters 1960) and return its parameters and ``forecast``.

    The seasonal period is half the series length, rounded down and capped at ``season_weeks``.
    The result is null for a series shorter than ``MIN_SMOOTHING_WEEKS``.
    """
    max_period = settings.season_weeks
    refinement_steps = settings.smoothing_steps

    @F.pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in SMOOTHING_FIT.items()))
    def fit_holt_winters(series: pd.Series, horizons: pd.Series) -> pd.DataFrame:
        results = [(None,) * len(SMOOTHING_FIT)] * len(series)
        for indices in solvers.batch_by_length(series):
            values = np.stack(series.values[indices], axis=1)
            period = min(max_period, len(values) // 2)
            weights, *initial_state = solvers.fit_smoothing(
                values, period, refinement_steps
            )
            errors, level, trend, season = solvers.smooth(
                values, weights, *initial_state
            )
            steps = np.arange(1, horizons.values[indices].max() + 1)
            forecasts = (
                level
                + steps[:, None] * trend
                + season[(len(values) + steps - 1) % period]
            )
            fits = zip(
                *weights,
                initial_state[0],
                initial_state[1],
                initial_state[2].T,
                (errors**2).sum(axis=0),
            )
            for index, fit, forecast in zip(indices, fits, np.maximum(forecasts, 0).T):
                results[index] = (period, *fit, forecast[: horizons.values[index]])
        return pd.DataFrame(results, columns=list(SMOOTHING_FIT))

    eligible_revenues = F.when(F.size(revenues) >= MIN_SMOOTHING_WEEKS, revenues)
    return _prevent_recomputation(fit_holt_winters)(eligible_revenues, horizon)


def ridge(
    weeks: Column, revenues: Column, horizon: Column, settings: ForecastSettings
) -> Column:
    """Forecast with ridge regression on the training split's time index and calendar features.

    Calendar features use the Monday of past weeks and the Sunday of future weeks. The result is
    null if the training split is empty.
    """
    penalty = settings.ridge_penalty

    @F.pandas_udf("array<double>")
    def fit_ridge(
        train_features: pd.Series, targets: pd.Series, future_features: pd.Series
    ) -> pd.Series:
        forecasts = [None] * len(targets)
        for indices in solvers.batch_by_length(targets):
            values = np.stack(targets.values[indices])
            features = np.stack(train_features.values[indices]).reshape(
                *values.shape, -1
            )
            fits = solvers.ridge_lines(features, values, penalty)
            for index, coefficients, intercept in zip(indices, *fits):
                forecast = (
                    future_features.values[index].reshape(-1, len(coefficients))
                    @ coefficients
                    + intercept
                )
                forecasts[index] = np.maximum(forecast, 0)
        return pd.Series(forecasts, dtype=object)

    def build_features(dates: Column, start_index: Column) -> Column:
        def build_feature_row(date: Column, offset: Column) -> Column:
            return F.array(start_index + offset, *calendar_features(date).values())

        return F.when(
            revenues.isNotNull(), F.flatten(F.transform(dates, build_feature_row))
        )

    n_train = training_size(F.size(weeks), settings)
    future_week_ends = F.transform(
        F.sequence(F.lit(1), horizon), lambda step: future_week(weeks, step) + 6
    )
    return _prevent_recomputation(fit_ridge)(
        build_features(F.slice(weeks, 1, n_train), F.lit(0)),
        F.slice(revenues, 1, n_train),
        build_features(future_week_ends, F.size(weeks)),
    )


def repartition_for_fitting(histories: DataFrame) -> DataFrame:
    """Repartition to use every core regardless of data size, and sort by length for batching."""
    n_partitions = get_fixed_partition_count(histories.sparkSession)
    partitioned = histories.repartition(n_partitions, "n_weeks", "series_key")
    return partitioned.sortWithinPartitions("n_weeks")


def explode_forecast(histories: DataFrame, forecast: Column) -> DataFrame:
    """Explode a forecast array into rows with ``step``, week dates and ``forecast_revenue``."""
    exploded = histories.select(
        "*", F.posexplode(forecast).alias("step", "forecast_revenue")
    )
    step = F.col("step") + 1
    week_start = future_week(F.col("weeks"), step)
    return exploded.withColumns(
        {"step": step, "week_start": week_start, "week_end": week_start + 6}
    )


def moving_average_forecast(
    histories: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Return the baseline moving-average forecast, one row per series and week."""
    forecast = moving_average(
        F.col("revenues"), F.lit(settings.horizon_weeks), settings
    )
    return explode_forecast(histories, forecast).select(*_WEEK_COLUMNS)


def holt_winters_forecast(
    histories: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Return one row per series with its fit and forecast; short series use the moving average."""
    revenues = F.col("revenues")
    horizon = F.lit(settings.horizon_weeks)
    fit = holt_winters(revenues, horizon, settings)
    fitted = repartition_for_fitting(histories).withColumn("fit", fit)
    forecast = F.col("fit.forecast")
    return fitted.select(
        "series_key",
        "n_weeks",
        F.when(forecast.isNull(), MOVING_AVERAGE)
        .otherwise(SMOOTHING)
        .alias("model_used"),
        *(f"fit.{name}" for name in SMOOTHING_FIT if name != "forecast"),
        F.coalesce(forecast, moving_average(revenues, horizon, settings)).alias(
            "forecast"
        ),
    )


def ridge_forecast(
    histories: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Return the ridge forecast per series and week; a single-week series repeats its value."""
    revenues = F.col("revenues")
    horizon = F.lit(settings.horizon_weeks)
    fitted = repartition_for_fitting(histories).withColumn(
        "path", ridge(F.col("weeks"), revenues, horizon, settings)
    )
    model_used = F.when(F.col("path").isNull(), MOVING_AVERAGE).otherwise(REGRESSION)
    forecast = F.coalesce("path", moving_average(revenues, horizon, settings))
    return explode_forecast(fitted, forecast).select(
        *_WEEK_COLUMNS, model_used.alias("model_used")
    )


def _prevent_recomputation(udf):
    """Mark an expensive UDF as nondeterministic so predicate pushdown does not duplicate it."""
    return udf.asNondeterministic()
