"""Inventory planning from sales: demand, stock levels, order quantities, velocity and risk.

Demand is measured per day with sales, not per calendar day. A product with no stock count is
assumed to hold the configured number of days of stock.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import safe_divide, round_double, round_ratio
from tillsight.operators.economics import with_cost_ratio
from tillsight.operators.products import revenue_order, product_totals
from tillsight.operators.ranking import rank, top_n_per_group
from tillsight.operators.rollups import line_count
from tillsight.settings import CostSettings, InventorySettings
from tillsight.sources.schemas import PRODUCT_KEY
from tillsight.sources.storage import materialize

DEFAULTS = InventorySettings()

STOCK_DISCLOSURE = (
    "Days of stock are modelled from past demand per day with sales, and where no shelf count "
    "exists, so is the stock itself."
)

DAYS_PER_YEAR = 365
MIN_HOLDING_COST = 0.01
WATCHLIST_SIZE = 10

# The (column, value) filter that selects the products for each watchlist.
WATCHLIST_FILTERS = {
    "stockout": ("stockout_risk", "HIGH"),
    "overstock": ("overstock_risk", "HIGH"),
    "fast_movers": ("velocity_label", "fast_moving"),
    "slow_movers": ("velocity_label", "slow_moving"),
}


def daily_demand(lines: DataFrame) -> DataFrame:
    """Compute each product's units and revenue per active day, and its stock code's mean price."""
    # The set of dates is bounded by the calendar, and shuffles as one row instead of one per day.
    products = materialize(
        product_totals(
            lines,
            F.size(F.collect_set("date")).alias("n_days_active"),
            F.sum("unit_price").alias("summed_prices"),
            line_count(lines).alias("n_lines"),
        )
    )
    avg_prices = products.groupBy("stock_code").agg(
        safe_divide(F.sum("summed_prices"), F.sum("n_lines")).alias("avg_unit_price")
    )
    active_days = F.col("n_days_active")
    return products.join(avg_prices, "stock_code", "left").select(
        *PRODUCT_KEY,
        "total_units",
        "total_revenue",
        active_days,
        round_ratio(F.col("total_units"), active_days, 2).alias("avg_daily_units"),
        round_ratio(F.col("total_revenue"), active_days, 2).alias("avg_daily_revenue"),
        "avg_unit_price",
    )


def with_stock_levels(
    demand: DataFrame, settings: InventorySettings = DEFAULTS
) -> DataFrame:
    """Add the modelled stock level, safety stock and reorder point."""

    def units_for_days(days: int) -> Column:
        return F.bround(F.col("avg_daily_units") * days, 0).cast("bigint")

    return demand.withColumns(
        {
            "modelled_stock_units": units_for_days(settings.stock_days),
            "safety_stock_units": units_for_days(settings.safety_days),
            "reorder_point_units": units_for_days(
                settings.lead_time_days + settings.safety_days
            ),
        }
    )


def with_order_quantity(
    demand: DataFrame, settings: InventorySettings = DEFAULTS
) -> DataFrame:
    """Add the economic order quantity (EOQ), which balances ordering cost against holding cost."""
    annual_demand = F.greatest("avg_daily_units", F.lit(0.0)) * DAYS_PER_YEAR
    holding_cost = F.greatest(
        F.col("avg_unit_price") * settings.holding_rate, F.lit(MIN_HOLDING_COST)
    )
    eoq = F.sqrt(2 * settings.order_cost * annual_demand / holding_cost)
    return demand.withColumn(
        "recommended_reorder_qty", round_double(eoq, 0).cast("bigint")
    )


def with_velocity(demand: DataFrame) -> DataFrame:
    """Label the top demand quartile as fast-moving and the bottom quartile as slow-moving."""
    ranking = rank(demand, ["avg_daily_units", *PRODUCT_KEY])
    # No value lies between adjacent ranks, so an adjacent value can replace the interpolated
    # quartile without changing the labels.
    last_index = ranking.size - 1
    quartiles = ranking.at(
        [1 + math.floor(last_index * 0.25), 1 + math.ceil(last_index * 0.75)]
    )
    slow_threshold, fast_threshold = [row.avg_daily_units for row in quartiles] or [
        None,
        None,
    ]
    units = F.col("avg_daily_units")
    label = (
        F.when(units >= F.lit(fast_threshold), "fast_moving")
        .when(units <= F.lit(slow_threshold), "slow_moving")
        .otherwise("moderate")
    )
    return ranking.rows.drop("position").withColumn("velocity_label", label)


def with_risk(
    demand: DataFrame, on_hand: Column, settings: InventorySettings = DEFAULTS
) -> DataFrame:
    """Add the days of inventory remaining and the stockout and overstock risk levels."""
    # Scaling by 100 makes both operands whole numbers, so 14 days of stock divides to exactly 14.
    days_on_hand = safe_divide(
        on_hand.cast("double") * 100, F.col("avg_daily_units") * 100
    )
    days = F.coalesce(days_on_hand, F.lit(float(settings.stock_days)))

    def classify_risk(is_high: Column, is_medium: Column) -> Column:
        return F.when(is_high, "HIGH").when(is_medium, "MEDIUM").otherwise("LOW")

    return demand.withColumns(
        {
            "days_of_inventory_remaining": days,
            "stockout_risk": classify_risk(
                days <= settings.lead_time_days, days <= settings.reorder_days
            ),
            "overstock_risk": classify_risk(
                days > settings.overstock_days, days > settings.ample_days
            ),
        }
    )


def inventory_model(
    lines: DataFrame, settings: InventorySettings = DEFAULTS
) -> DataFrame:
    """Build the inventory planning table for all products from sales data alone."""
    return (
        daily_demand(lines)
        .transform(with_stock_levels, settings)
        .transform(with_order_quantity, settings)
        .transform(with_risk, F.lit(None), settings)
        .transform(with_velocity)
        .withColumn("is_demo_inventory", F.lit(True))
    )


def latest_counts(stock_counts: DataFrame) -> DataFrame:
    """Return the latest complete count for each stock code, from batch or streaming input.

    Ties on ``counted_at`` are broken by the highest ``count_id``, so recounts take precedence.
    """
    latest = F.max(F.struct("counted_at", "count_id", "on_hand_units"))
    return (
        stock_counts.dropna(subset=["stock_code", "counted_at", "on_hand_units"])
        .groupBy("stock_code")
        .agg(latest.alias("newest"))
        .select("stock_code", "newest.counted_at", "newest.on_hand_units")
    )


def stock_risk(
    model: DataFrame,
    stock_counts: DataFrame | None,
    settings: InventorySettings = DEFAULTS,
) -> DataFrame:
    """Add ``on_hand_units`` from any stock counts to the inventory model and recompute risk.

    A stock code's count applies to each of its descriptions.
    """
    if stock_counts is None:
        with_counts = model.withColumn("on_hand_units", F.lit(None).cast("bigint"))
    else:
        with_counts = model.join(
            latest_counts(stock_counts).drop("counted_at"), "stock_code", "left"
        )
    return with_risk(with_counts, F.col("on_hand_units"), settings)


def inventory_watchlists(risk_df: DataFrame, top_n: int = WATCHLIST_SIZE) -> DataFrame:
    """Return the top stockout, overstock, fast-moving and slow-moving products by revenue."""
    labels = (
        F.when(F.col(column) == value, name)
        for name, (column, value) in WATCHLIST_FILTERS.items()
    )
    exploded = risk_df.withColumn("watchlist", F.explode(F.array(*labels))).dropna(
        subset="watchlist"
    )
    return top_n_per_group(exploded, "watchlist", revenue_order(), top_n).select(
        "watchlist",
        "position",
        *PRODUCT_KEY,
        "total_revenue",
        "avg_daily_units",
        "on_hand_units",
        "days_of_inventory_remaining",
    )


def reorder_plan(
    risk_df: DataFrame, cost_settings: CostSettings = CostSettings()
) -> DataFrame:
    """Return products with a stock count at or below the reorder point, with the order cost."""
    to_reorder = risk_df.filter(F.col("on_hand_units") <= F.col("reorder_point_units"))
    unit_cost = F.col("avg_unit_price") * F.col("estimated_cost_ratio")
    return with_cost_ratio(to_reorder, cost_settings).select(
        *PRODUCT_KEY,
        "on_hand_units",
        "reorder_point_units",
        "days_of_inventory_remaining",
        "stockout_risk",
        "recommended_reorder_qty",
        (F.col("recommended_reorder_qty") * unit_cost).alias("estimated_order_cost"),
    )
