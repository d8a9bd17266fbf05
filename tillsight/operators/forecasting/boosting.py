"""Gradient-boosted trees on calendar and lag features, with one global model for all series.

Each series is scaled by the mean of its own training weeks, so low- and high-revenue products
contribute comparable patterns and short series benefit from the pooled data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.forecasting import trees
from tillsight.operators.forecasting.series import (
    LAGS,
    calendar_features,
    training_size,
    usable_lags,
    with_lag_features,
)
from tillsight.operators.reports import union_by_name
from tillsight.session import get_fixed_partition_count
from tillsight.settings import ForecastSettings
from tillsight.sources.storage import materialize

DEFAULTS = ForecastSettings()

# The trees do not support nulls. Scaled revenue is positive, so a split can isolate this sentinel.
_MISSING_LAG = -1.0


def boosted_forecast(
    series: DataFrame, settings: ForecastSettings = DEFAULTS
) -> DataFrame:
    """Return each series' holdout predictions with actuals, plus its forecast for future weeks."""
    n_weeks = F.col("n_weeks")
    n_lags = usable_lags(n_weeks)
    holdout_start = n_lags + training_size(n_weeks - n_lags, settings)
    series_window = Window.partitionBy("series_key")
    # A single-week series has no training rows, so its only value is used as the scale.
    include_in_scale = F.col("is_training") | (F.col("t") == 0)
    lagged_series = materialize(
        with_lag_features(
            series.withColumn("n_weeks", F.count("*").over(series_window).cast("int"))
            .withColumn("is_training", F.col("t") < holdout_start)
            .withColumn(
                "scale",
                F.avg(F.when(include_in_scale, F.col("revenue"))).over(series_window),
            )
        )
    )
    model = _train(lagged_series.filter("is_training"), settings)
    holdout = lagged_series.filter(~F.col("is_training") & (n_weeks > 1)).select(
        "series_key",
        "week_start",
        "t",
        F.lit("holdout").alias("kind"),
        F.col("revenue").alias("actual"),
        _recursive_forecast(model, 1)[0].alias("predicted"),
    )
    forecast = _walk_forward(
        lagged_series.filter(F.col("t") == n_weeks - 1), model, settings.horizon_weeks
    )
    return union_by_name(holdout, forecast.withColumn("kind", F.lit("forecast")))


def _time_features(weeks_ahead: int = 0) -> dict[str, Column]:
    """Return the time index and calendar features ``weeks_ahead`` weeks after each row's week."""
    features = {
        "t": F.col("t") + weeks_ahead,
        **calendar_features(F.col("week_start") + 7 * weeks_ahead),
    }
    return {name: value.cast("double") for name, value in features.items()}


def _train(
    training_data: DataFrame, settings: ForecastSettings
) -> trees.BoostedTrees | None:
    """Fit the model on materialized rows with lag features, or return None if there are no rows."""
    n_rows = training_data.count()
    if not n_rows:
        return None
    scaled_lags = {
        lag: F.coalesce(F.try_divide(lag, "scale"), F.lit(_MISSING_LAG)) for lag in LAGS
    }
    features = [
        value.alias(name) for name, value in (_time_features() | scaled_lags).items()
    ]
    # Bin edges are sampled per partition, so partitioning and row order must be deterministic.
    n_partitions = settings.boosted_partitions or get_fixed_partition_count(
        training_data.sparkSession
    )
    partitioned = training_data.repartition(
        n_partitions, "series_key"
    ).sortWithinPartitions("series_key", "t")
    edges = trees.bin_edges(
        partitioned.select(*features), n_rows, settings.boosted_seed
    )
    label = F.coalesce(F.try_divide("revenue", "scale"), F.lit(0.0)).alias("label")
    labelled = training_data.select(*features, label)
    return trees.fit(labelled, edges, settings.boosted_trees, settings.boosted_depth)


def _recursive_forecast(model: trees.BoostedTrees | None, n_steps: int) -> Column:
    """Forecast from each row's week onward, feeding predictions back as lags without a shuffle."""
    fallback = F.array_repeat("scale", n_steps)
    if model is None:
        return fallback

    @F.arrow_udf("array<double>")
    def predict_steps(
        time_features: pa.Array, initial_lags: pa.Array, scales: pa.Array
    ) -> pa.Array:
        scale = scales.to_numpy(zero_copy_only=False)
        lags = (
            initial_lags.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(scale), -1)
            .T
        )
        valid_mask = ~np.isnan(lags) & (scale != 0)
        predictions = np.empty((len(scale), n_steps))
        step_features = (
            time_features.flatten().to_numpy().reshape(*predictions.shape, -1)
        )
        for step in range(n_steps):
            scaled_lags = np.divide(
                lags, scale, out=np.full(lags.shape, _MISSING_LAG), where=valid_mask
            )
            predictions[:, step] = (
                model.predict([*step_features[:, step].T, *scaled_lags]).clip(0) * scale
            )
            lags = np.vstack([predictions[:, step], lags[:-1]])
        return pa.ListArray.from_arrays(
            np.arange(len(predictions) + 1) * n_steps, predictions.ravel()
        )

    time_features = (
        value for step in range(n_steps) for value in _time_features(step).values()
    )
    forecast = predict_steps(F.array(*time_features), F.array(*LAGS), "scale")
    return F.when(F.col("n_weeks") > 1, forecast).otherwise(fallback)


def _walk_forward(
    last_weeks: DataFrame, model: trees.BoostedTrees | None, horizon: int
) -> DataFrame:
    """Return one forecast row for each of the ``horizon`` weeks after a series' last week."""
    shifted_lags = {
        name: F.when(usable_lags(F.col("n_weeks")) >= offset, F.col(source_column))
        for offset, (name, source_column) in enumerate(
            zip(LAGS, ("revenue", *LAGS)), start=1
        )
    }
    next_week_columns = {
        "week_start": F.col("week_start") + 7,
        "t": F.col("t") + 1,
        **shifted_lags,
    }
    forecasts = last_weeks.withColumns(next_week_columns).withColumn(
        "path", _recursive_forecast(model, horizon)
    )
    exploded = forecasts.select(
        "*", F.posexplode_outer("path").alias("ahead", "predicted")
    )
    return exploded.select(
        "series_key",
        (F.col("week_start") + F.col("ahead") * 7).alias("week_start"),
        (F.col("t") + F.col("ahead")).alias("t"),
        "predicted",
    )
