"""Weekly revenue series and their model features. Weeks without sales are omitted."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillsight.functions.dates import week_start
from tillsight.functions.exact import decimal_lit, sum_money
from tillsight.settings import ForecastSettings

TOTAL_KEY = "total"
PRODUCT_PREFIX = "product:"

CYCLE_WEEKS = (52, 26)
LAGS = ("lag_1", "lag_2", "lag_3", "lag_4")
WEEKS_PER_LAG = 4


def weekly_series(
    lines: DataFrame, total: bool = True, products: bool = True
) -> DataFrame:
    """Aggregate revenue by series and week, with ``t`` as each series' zero-based time index."""
    series_keys = [F.lit(TOTAL_KEY)] if total else []
    series_keys += [F.concat(F.lit(PRODUCT_PREFIX), "stock_code")] if products else []
    weekly_revenue = (
        lines.withColumn("series_key", F.explode(F.array(*series_keys)))
        .groupBy("series_key", week_start(F.col("date")).alias("week_start"))
        .agg(sum_money("revenue").cast("double").alias("revenue"))
    )
    time_index = (F.row_number().over(_series_window()) - 1).alias("t")
    return weekly_revenue.select("series_key", "week_start", time_index, "revenue")


def collect_histories(series: DataFrame) -> DataFrame:
    """Return one row per series with ``n_weeks`` and chronological ``weeks`` and ``revenues``."""
    points = F.sort_array(F.collect_list(F.struct("week_start", "revenue")))
    histories = series.groupBy("series_key").agg(points.alias("points"))
    return histories.select(
        "series_key",
        F.size("points").alias("n_weeks"),
        F.col("points.week_start").alias("weeks"),
        F.col("points.revenue").alias("revenues"),
    )


def training_size(n_rows: Column, settings: ForecastSettings) -> Column:
    """Return the number of leading rows in a series' training split."""
    return F.floor(n_rows * decimal_lit(settings.train_share)).cast("int")


def future_week(weeks: Column, step: Column) -> Column:
    """Return the Monday ``step`` weeks after the last observed week."""
    return F.date_add(F.element_at(weeks, -1), step * 7)


def calendar_features(date: Column) -> dict[str, Column]:
    """Return calendar features, including annual and semiannual Fourier terms of the ISO week."""
    week = F.weekofyear(date)
    features = {
        "month": F.month(date),
        "quarter": F.quarter(date),
        "week_of_year": week,
        "is_q4": (F.quarter(date) == 4).cast("int"),
    }
    for period in CYCLE_WEEKS:
        angle = 2 * math.pi * week / period
        features |= {f"sin_{period}": F.sin(angle), f"cos_{period}": F.cos(angle)}
    return features


def with_calendar_features(series: DataFrame) -> DataFrame:
    """Add the calendar features of each ``week_start``."""
    return series.withColumns(calendar_features(F.col("week_start")))


def usable_lags(n_weeks: Column) -> Column:
    """Return the number of lags to use; short series get fewer, as each drops a training row."""
    return F.least(F.lit(len(LAGS)), F.floor(n_weeks / WEEKS_PER_LAG))


def with_lag_features(series: DataFrame) -> DataFrame:
    """Add revenue lags over observed weeks, and drop the leading rows with incomplete lags."""
    with_lag_count = series.withColumn(
        "n_lags", usable_lags(F.count("*").over(Window.partitionBy("series_key")))
    )
    lags = {
        name: F.when(
            F.col("n_lags") >= offset, F.lag("revenue", offset).over(_series_window())
        )
        for offset, name in enumerate(LAGS, start=1)
    }
    return (
        with_lag_count.withColumns(lags)
        .filter(F.col("t") >= F.col("n_lags"))
        .drop("n_lags")
    )


def forecast_features(series: DataFrame) -> DataFrame:
    """Build the training table of weekly revenue with calendar and lag features."""
    return with_lag_features(with_calendar_features(series))


def _series_window() -> WindowSpec:
    return Window.partitionBy("series_key").orderBy("week_start")
