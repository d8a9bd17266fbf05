"""Jobs that analyze overall and per-product sales seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.exact import as_doubles
from tillsight.operators import seasonality
from tillsight.plans.inputs import DEFAULT_SETTINGS, load_clean_lines, publish_result
from tillsight.settings import Settings


def weekday_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute revenue, orders and a demand index by day of week."""
    return as_doubles(
        seasonality.compute_weekday_index(load_clean_lines(spark, data_dir, settings))
    )


def hour_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute revenue, orders and a demand index by hour of day."""
    return as_doubles(
        seasonality.compute_hour_index(load_clean_lines(spark, data_dir, settings))
    )


def month_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute revenue and a demand index by month of year, and flag peak months."""
    return as_doubles(
        seasonality.compute_month_index(load_clean_lines(spark, data_dir, settings))
    )


def product_peak_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the month of year with the highest sales for each stock code."""
    return as_doubles(
        seasonality.product_peak_month(load_clean_lines(spark, data_dir, settings))
    )


def seasonal_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the 30 most seasonal products, excluding those with low revenue."""
    return as_doubles(
        seasonality.find_seasonal_products(load_clean_lines(spark, data_dir, settings))
    )


def peak_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the Q4 uplift and the busiest and slowest sales periods."""
    peaks = seasonality.summarize_peak_periods(
        load_clean_lines(spark, data_dir, settings)
    )
    return as_doubles(peaks.drop("total_revenue"))


def daily_season_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save daily revenue and orders with calendar flags as CSV."""
    daily_features = seasonality.daily_season_features(
        load_clean_lines(spark, data_dir, settings)
    )
    return publish_result(daily_features, "daily_season_features", "csv", settings)
