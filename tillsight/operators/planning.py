"""Self-contained planning reports. Each row is a nested document with its own ``notes``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators import whatif
from tillsight.operators.forecasting import selection
from tillsight.operators.forecasting.series import PRODUCT_PREFIX, TOTAL_KEY
from tillsight.operators.inventory import (
    STOCK_DISCLOSURE,
    WATCHLIST_FILTERS,
    inventory_watchlists,
)
from tillsight.operators.reports import union_by_name
from tillsight.settings import ForecastSettings

SCENARIO_ASSUMPTIONS = (
    "The estimated cost of a unit stays constant, whatever the volume or price.",
    "Price elasticity is ignored: a price or discount does not change the units sold.",
)

# Description template for each lever; %s is replaced with the affected stock codes.
LEVER_DESCRIPTIONS = {
    "volume": f"Sell {whatif.VOLUME_GAIN:.0%}% more of the high-margin product %s.",
    "bundle": f"Offer %s as a bundle, for {whatif.BUNDLE_GAIN:.0%}% more profit on both.",
    "clearance": f"Clear low-margin products to free {whatif.CLEARANCE_GAIN:.0%}% of their cost.",
    "gap": "No lever covers this remainder of the target.",
}

_METRIC_COLUMNS = ("revenue", "cost", "profit", "margin_pct")


def scenario_reports(economics: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one report per scenario, with baseline, scenario and delta metrics and assumptions."""
    sections = (
        F.struct(
            *(F.col(f"{section}_{name}").alias(name) for name in _METRIC_COLUMNS)
        ).alias(section)
        for section in ("baseline", "scenario", "delta")
    )
    notes = F.lit(list(SCENARIO_ASSUMPTIONS)).alias("notes")
    return whatif.compute_scenario_impact(economics, changes).select(
        "scenario_id", *sections, "confidence", notes
    )


def profit_plan_reports(economics: DataFrame, targets: DataFrame) -> DataFrame:
    """Build one report per profit target, with its ordered levers and a note for each.

    A target that needs no levers gets empty arrays.
    """
    steps = whatif.select_profit_levers(economics, targets)
    templates = F.map_from_arrays(
        F.lit(list(LEVER_DESCRIPTIONS)), F.lit(list(LEVER_DESCRIPTIONS.values()))
    )
    achieved_profit = F.try_element_at("levers", F.lit(-1))["achieved_profit"]
    notes = F.transform(
        "levers", lambda step: F.printf(templates[step.lever], step.subject)
    )
    return _with_nested_entries(targets, steps, "target_id", "levers").select(
        "target_id",
        "target_profit",
        F.coalesce(achieved_profit, F.lit(0.0)).alias("achieved_profit"),
        "levers",
        notes.alias("notes"),
    )


def forecast_reports(
    backtests: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Build one report per series from the materialized backtest results.

    Each report has the history and, where available, MAPE scores, best model and weekly forecast.
    """
    is_total = F.col("series_key") == TOTAL_KEY
    series_key = F.coalesce(
        F.concat(F.lit(PRODUCT_PREFIX), "stock_code"), F.lit(TOTAL_KEY)
    )
    forecasts = union_by_name(
        selection.total_forecast(backtests.filter(is_total), settings),
        selection.product_forecast(backtests.filter(~is_total), settings).filter(
            F.col("step") > 0
        ),
    ).select(
        series_key.alias("series_key"),
        "step",
        "week_start",
        "week_end",
        "forecast_revenue",
        "lower_bound",
        "upper_bound",
    )
    history = F.arrays_zip(
        F.col("weeks").alias("week_start"), F.col("revenues").alias("revenue")
    )
    scores = F.struct(
        *(F.col(f"mape_{name}").alias(name) for name in selection.CANDIDATE_MODELS)
    )
    return _with_nested_entries(backtests, forecasts, "series_key", "forecast").select(
        "series_key",
        history.alias("history"),
        F.when(F.col("n_weeks") >= settings.min_backtest_weeks, scores).alias("mape"),
        F.when(F.size("forecast") > 0, F.col("best_model")).alias("best_model"),
        "forecast",
        F.lit([selection.FORECAST_DISCLOSURE]).alias("notes"),
    )


def watchlist_reports(risk_df: DataFrame) -> DataFrame:
    """Build one report per watchlist, including empty ones, with its products in rank order."""
    watchlists = risk_df.sparkSession.range(1).select(
        F.explode(F.lit(list(WATCHLIST_FILTERS))).alias("watchlist")
    )
    reports = _with_nested_entries(
        watchlists, inventory_watchlists(risk_df), "watchlist", "products"
    )
    return reports.withColumn("notes", F.lit([STOCK_DISCLOSURE]))


def _with_nested_entries(
    documents: DataFrame, entries: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Nest each document's entries in an array, sorted by their first non-key column.

    Assumes a small number of entries per document.
    """
    entry = F.struct(*entries.drop(join_key).columns)
    nested = entries.groupBy(join_key).agg(
        F.sort_array(F.collect_list(entry)).alias(output_col)
    )
    return documents.join(nested, join_key, "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )
