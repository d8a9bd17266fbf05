"""Jobs that forecast weekly revenue, in total and per stock code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.forecasting import boosting, models, selection, series
from tillsight.plans.inputs import (
    DEFAULT_SETTINGS,
    load_clean_lines,
    load_netted_lines,
    resolve_output_dir,
)
from tillsight.settings import Settings
from tillsight.sources.runs import publish_table


def weekly_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build weekly revenue time series, in total and per stock code."""
    return series.weekly_series(load_netted_lines(spark, data_dir, settings))


def calendar_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the weekly series with calendar features."""
    return series.with_calendar_features(weekly_series(spark, data_dir, settings))


def lag_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the weekly series with lagged revenue features."""
    return series.with_lag_features(weekly_series(spark, data_dir, settings))


def forecast_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the calendar and lag features used for model training."""
    return series.forecast_features(weekly_series(spark, data_dir, settings))


def moving_average_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a baseline forecast for each series as the mean of its last four observed weeks."""
    return models.moving_average_forecast(
        _load_series_histories(spark, data_dir, settings), settings.forecast
    )


def holt_winters_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the Holt-Winters fit and forecast for each series."""
    return models.holt_winters_forecast(
        _load_series_histories(spark, data_dir, settings), settings.forecast
    )


def ridge_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each series using ridge regression on trend and calendar features."""
    return models.ridge_forecast(
        _load_series_histories(spark, data_dir, settings), settings.forecast
    )


def boosted_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each series using boosted trees and report holdout accuracy."""
    return boosting.boosted_forecast(
        weekly_series(spark, data_dir, settings), settings.forecast
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest three models on the last 20% of each series and report the scores and best model."""
    backtest_results = selection.backtest(
        _load_series_histories(spark, data_dir, settings), settings.forecast
    )
    return backtest_results.select(*selection.SCORE_COLUMNS)


def total_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast total weekly revenue with the best model, saving the history and backtest scores."""
    weekly_revenue = series.weekly_series(
        load_clean_lines(spark, data_dir, settings), products=False
    )
    backtest_results = _save_backtest(
        weekly_revenue, "total_history_and_scores", settings
    )
    return selection.total_forecast(backtest_results, settings.forecast)


def product_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each stock code with its own best model, saving the history and backtest scores."""
    weekly_revenue = series.weekly_series(
        load_clean_lines(spark, data_dir, settings), total=False
    )
    backtest_results = _save_backtest(
        weekly_revenue, "product_history_and_scores", settings
    )
    return selection.product_forecast(backtest_results, settings.forecast)


def _load_series_histories(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return series.collect_histories(weekly_series(spark, data_dir, settings))


def _save_backtest(
    weekly_revenue: DataFrame, name: str, settings: Settings
) -> DataFrame:
    backtest_results = selection.backtest(
        series.collect_histories(weekly_revenue), settings.forecast
    )
    return publish_table(
        backtest_results,
        resolve_output_dir(weekly_revenue.sparkSession, settings),
        name,
        "parquet",
    )
