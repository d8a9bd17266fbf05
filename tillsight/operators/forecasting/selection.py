"""Per-series model selection on holdout weeks, and forecasting with the best model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import is_finite
from tillsight.operators.forecasting import models
from tillsight.operators.forecasting.models import MOVING_AVERAGE, REGRESSION, SMOOTHING
from tillsight.operators.forecasting.series import PRODUCT_PREFIX, training_size
from tillsight.settings import ForecastSettings

DEFAULTS = ForecastSettings()

FORECAST_DISCLOSURE = (
    "Forecasts are a model's projection of past weeks, and promise nothing."
)

# Ordered simplest first: errors that tie at SCORE_DIGITS decimals resolve to the simpler model.
CANDIDATE_MODELS = (MOVING_AVERAGE, SMOOTHING, REGRESSION)
SCORE_DIGITS = 4
FAILED_SCORE = 99.0
BAND_DEVIATIONS = 1.96

SCORE_COLUMNS = (
    "series_key",
    "n_weeks",
    *(f"mape_{name}" for name in CANDIDATE_MODELS),
    "best_model",
)

_ERROR_EPSILON = 1e-9


def backtest(histories: DataFrame, settings: ForecastSettings = DEFAULTS) -> DataFrame:
    """Add each model's MAPE on the series' holdout weeks, and select the ``best_model``.

    Models are fitted only on the weeks before the holdout. A series too short to backtest has
    null scores and defaults to the moving average.
    """
    has_enough_weeks = F.col("n_weeks") >= settings.min_backtest_weeks
    n_train = F.greatest(training_size(F.col("n_weeks"), settings), F.lit(1))
    split_histories = models.repartition_for_fitting(histories).withColumns(
        {
            "seen_weeks": F.slice("weeks", 1, n_train),
            "seen": F.when(has_enough_weeks, F.slice("revenues", 1, n_train)),
            "held_out": F.slice("revenues", n_train + 1, F.col("n_weeks")),
        }
    )
    train_revenues = F.col("seen")
    horizon = F.size("held_out")
    predictions = split_histories.withColumns(
        {
            MOVING_AVERAGE: models.moving_average(train_revenues, horizon, settings),
            SMOOTHING: models.holt_winters(train_revenues, horizon, settings)[
                "forecast"
            ],
            REGRESSION: models.ridge(
                F.col("seen_weeks"), train_revenues, horizon, settings
            ),
        }
    )
    scored = predictions.select(
        *histories.columns,
        *(
            F.when(has_enough_weeks, _relative_error(name)).alias(f"mape_{name}")
            for name in CANDIDATE_MODELS
        ),
    )
    scores = F.array(
        *(F.bround(f"mape_{name}", SCORE_DIGITS) for name in CANDIDATE_MODELS)
    )
    best_position = F.array_position(scores, F.array_min(scores)).cast("int")
    return scored.withColumn(
        "best_model",
        F.element_at(
            F.lit(list(CANDIDATE_MODELS)), F.coalesce(best_position, F.lit(1))
        ),
    )


def total_forecast(
    backtest_results: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Forecast the backtested total revenue series, with lower and upper bounds.

    The bounds reflect the variability of recent weeks; they are not a model confidence interval.
    """
    recent_revenues = models.tail_values(F.col("revenues"), settings.spread_weeks)
    squared_deviations = F.transform(
        recent_revenues, lambda x: (x - models.array_mean(recent_revenues)) ** 2
    )
    variance = F.try_divide(
        models.array_mean(squared_deviations) * F.size(recent_revenues),
        F.size(recent_revenues) - 1,
    )
    fitted = _with_best_model_forecast(backtest_results, settings).withColumn(
        "recent_std", F.sqrt(variance)
    )
    revenue = F.col("forecast_revenue")
    half_width = BAND_DEVIATIONS * F.col("recent_std")
    lower_bound = F.when(half_width > revenue, 0.0).otherwise(revenue - half_width)
    return models.explode_forecast(fitted, F.col("path")).select(
        "step",
        "week_start",
        "week_end",
        "best_model",
        F.bround(revenue, 2).alias("forecast_revenue"),
        "recent_std",
        F.bround(lower_bound, 2).alias("lower_bound"),
        F.bround(revenue + half_width, 2).alias("upper_bound"),
        F.lit(True).alias("is_model_projection"),
    )


def product_forecast(
    backtest_results: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Forecast every backtested product series.

    A stock code with too few weeks to backtest gets one ``insufficient_data`` row at step 0.
    """
    has_enough_weeks = F.col("n_weeks") >= settings.min_backtest_weeks
    fitted = _with_best_model_forecast(backtest_results, settings)
    forecast = F.when(has_enough_weeks, F.col("path")).otherwise(F.array(F.lit(None)))
    return models.explode_forecast(fitted, forecast).select(
        F.substr("series_key", F.lit(len(PRODUCT_PREFIX) + 1)).alias("stock_code"),
        F.when(has_enough_weeks, F.col("step")).otherwise(0).alias("step"),
        F.when(has_enough_weeks, "ok").otherwise("insufficient_data").alias("status"),
        "n_weeks",
        *(
            F.when(has_enough_weeks, F.col(name)).alias(name)
            for name in ("week_start", "week_end")
        ),
        F.when(has_enough_weeks, F.col("best_model")).alias("best_model"),
        F.bround("forecast_revenue", 2).alias("forecast_revenue"),
        F.lit(True).alias("is_model_projection"),
    )


def _relative_error(model_name: str) -> Column:
    """Compute MAPE, skipping weeks without positive revenue, which only relaxed cleaning allows."""

    def absolute_percentage_error(predicted: Column, actual: Column) -> Column:
        return F.when(actual > 0, F.abs(predicted - actual) / actual)

    mape = models.array_mean(
        F.array_compact(F.zip_with(model_name, "held_out", absolute_percentage_error))
    )
    score = F.when(mape < _ERROR_EPSILON, 0.0).when(is_finite(mape), mape)
    return score.otherwise(FAILED_SCORE)


def _with_best_model_forecast(
    backtest_results: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Refit only the best model of each series on its full history and add the forecast."""
    horizon = F.lit(settings.horizon_weeks)

    def revenues_if_selected(model_name: str) -> Column:
        return F.when(F.col("best_model") == model_name, F.col("revenues"))

    forecast = F.coalesce(
        models.holt_winters(revenues_if_selected(SMOOTHING), horizon, settings)[
            "forecast"
        ],
        models.ridge(
            F.col("weeks"), revenues_if_selected(REGRESSION), horizon, settings
        ),
        models.moving_average(F.col("revenues"), horizon, settings),
    )
    return backtest_results.withColumn("path", forecast)
