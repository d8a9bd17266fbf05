"""Jobs for inventory planning based on demand and stock counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.exact import as_doubles
from tillsight.operators import inventory, reconciliation, reordering
from tillsight.plans.inputs import (
    DEFAULT_SETTINGS,
    load_clean_lines,
    load_clean_lines_partitioned_by,
    load_stock_risk,
    publish_result,
)
from tillsight.settings import Settings
from tillsight.sources.schemas import PRODUCT_KEY
from tillsight.sources.tables import read_table


def daily_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each product's average units and revenue per day with sales."""
    return as_doubles(_load_daily_demand(spark, data_dir, settings))


def stock_levels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each product's standard stock, safety stock and reorder point."""
    demand = _load_daily_demand(spark, data_dir, settings).select(
        *PRODUCT_KEY, "avg_daily_units"
    )
    return as_doubles(inventory.with_stock_levels(demand, settings.inventory))


def economic_order_quantity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each product's economic order quantity (EOQ)."""
    demand = _load_daily_demand(spark, data_dir, settings)
    eoq_inputs = demand.select(*PRODUCT_KEY, "avg_daily_units", "avg_unit_price")
    return as_doubles(inventory.with_order_quantity(eoq_inputs, settings.inventory))


def velocity_class(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each product's sales velocity as fast, moderate or slow based on daily demand."""
    demand = _load_daily_demand(spark, data_dir, settings).select(
        *PRODUCT_KEY, "avg_daily_units"
    )
    return as_doubles(inventory.with_velocity(demand))


def inventory_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save every product's demand, stock levels, order quantity and velocity as CSV."""
    model = inventory.inventory_model(
        load_clean_lines(spark, data_dir, settings), settings.inventory
    )
    return publish_result(model, "inventory_model", "csv", settings)


def stock_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assess each product's stockout and overstock risk from its latest stock count and demand."""
    return as_doubles(load_stock_risk(spark, data_dir, settings)).select(
        *PRODUCT_KEY,
        "total_revenue",
        "avg_daily_units",
        "velocity_label",
        "on_hand_units",
        "days_of_inventory_remaining",
        "stockout_risk",
        "overstock_risk",
    )


def inventory_watchlists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the ten highest-value products per watchlist: stockout, overstock, fast and slow movers."""
    return as_doubles(
        inventory.inventory_watchlists(load_stock_risk(spark, data_dir, settings))
    )


def reorder_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return order quantity and cost for products whose counted stock has reached the reorder point."""
    stock = load_stock_risk(spark, data_dir, settings)
    return as_doubles(inventory.reorder_plan(stock, settings.costs))


def reorder_policy_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest each product's stock and reorder policy against actual sales to find stockouts."""
    lines = load_clean_lines_partitioned_by(
        spark, data_dir, settings, "stock_code", "date"
    )
    return reordering.reorder_policy_backtest(lines, settings.inventory)


def _load_daily_demand(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return inventory.daily_demand(load_clean_lines(spark, data_dir, settings))


def stock_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each stock count, minus subsequent sales, with the next count and report discrepancies."""
    stock_counts = read_table(spark, data_dir, "stock_counts")
    return reconciliation.reconcile_stock(
        load_clean_lines(spark, data_dir, settings), stock_counts
    )
