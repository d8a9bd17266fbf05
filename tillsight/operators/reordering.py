"""Backtest each product's modelled stock and reorder policy against historical demand."""

import sys
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import safe_divide
from tillsight.operators import inventory, rollups
from tillsight.settings import InventorySettings
from tillsight.sources.schemas import PRODUCT_KEY
from tillsight.sources.storage import materialize

# Pickle this module by value so executors can run the UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POLICY_COLUMNS = (
    "modelled_stock_units",
    "reorder_point_units",
    "recommended_reorder_qty",
)
_OUTCOME_COLUMNS = (
    "lost_units",
    "stockout_days",
    "first_stockout",
    "n_reorders",
    "closing_stock_units",
)


def reorder_policy_backtest(
    lines: DataFrame, settings: InventorySettings = InventorySettings()
) -> DataFrame:
    """Simulate lost sales and reorders from each product's first sale to the dataset's last date.

    Each day, due orders are received, demand is filled from available stock, and one order is placed
    if on-hand plus on-order stock is at or below the reorder point. Each product's demand is a small
    array with at most one entry per calendar day, and the simulation is vectorized across products.
    """
    daily_sales = materialize(rollups.product_days(lines))
    last_day = daily_sales.agg(F.unix_date(F.max("date"))).first()[0]
    lead_days = max(settings.lead_time_days, 1)
    product_key = F.struct(*PRODUCT_KEY).alias("product")
    sale = F.struct(F.unix_date("date").alias("day"), "quantity")
    demand = daily_sales.groupBy(product_key).agg(F.collect_list(sale).alias("sales"))
    policies = (
        inventory.daily_demand(daily_sales)
        .transform(inventory.with_stock_levels, settings)
        .transform(inventory.with_order_quantity, settings)
        .withColumnRenamed("total_units", "demand_units")
        .select(product_key, "demand_units", F.struct(*_POLICY_COLUMNS).alias("policy"))
    )

    @F.arrow_udf(", ".join(f"{name} bigint" for name in _OUTCOME_COLUMNS))
    def simulate_udf(sales: pa.Array, policy: pa.Array) -> pa.Array:
        return _simulate_reorders(sales, policy, last_day, lead_days)

    fulfilled_units = (F.col("demand_units") - F.col("outcome.lost_units")).cast(
        "double"
    )
    results = policies.join(demand, "product").withColumn(
        "outcome", simulate_udf("sales", "policy")
    )
    return results.select(
        "product.*",
        "demand_units",
        "outcome.lost_units",
        F.col("outcome.stockout_days").cast("int").alias("stockout_days"),
        F.date_from_unix_date("outcome.first_stockout").alias("first_stockout_date"),
        F.col("outcome.n_reorders").cast("int").alias("n_reorders"),
        "outcome.closing_stock_units",
        safe_divide(100 * fulfilled_units, F.col("demand_units")).alias(
            "fill_rate_pct"
        ),
    )


def _simulate_reorders(
    sales: pa.ListArray, policy: pa.StructArray, last_day: int, lead_days: int
) -> pa.Array:
    """Simulate a batch of products day by day, skipping days with no sales or reorders."""
    stock, reorder_point, order_size = (
        policy.field(name).to_numpy().copy() for name in _POLICY_COLUMNS
    )
    product_idx = np.repeat(np.arange(len(sales)), sales.value_lengths().to_numpy())
    days, units = (field.to_numpy() for field in sales.flatten().flatten())
    sort_idx = np.argsort(days)
    product_idx = product_idx[sort_idx]
    units = units[sort_idx]
    days = np.append(days[sort_idx], last_day + 1)
    lost_units, stockout_days, first_stockout, n_reorders, on_order = np.zeros(
        (5, len(sales)), np.int64
    )
    is_active = np.zeros(len(sales), bool)
    open_orders = deque()

    def receive_due_orders(day: int) -> None:
        while open_orders and open_orders[0][0] <= day:
            _, received_idx = open_orders.popleft()
            stock[received_idx] += order_size[received_idx]
            on_order[received_idx] -= order_size[received_idx]

    day, cursor = days[0], 0
    while day <= last_day:
        receive_due_orders(day)
        day_slice = slice(cursor, np.searchsorted(days, day, side="right"))
        demand_idx = product_idx[day_slice]
        cursor = day_slice.stop
        unmet_demand = np.maximum(units[day_slice] - stock[demand_idx], 0)
        stock[demand_idx] -= units[day_slice] - unmet_demand
        lost_units[demand_idx] += unmet_demand
        stockout_idx = demand_idx[unmet_demand > 0]
        first_stockout[stockout_idx[stockout_days[stockout_idx] == 0]] = day
        stockout_days[stockout_idx] += 1
        is_active[demand_idx] = True
        reorder_idx = np.flatnonzero(
            is_active & (stock + on_order <= reorder_point) & (order_size > 0)
        )
        on_order[reorder_idx] += order_size[reorder_idx]
        n_reorders[reorder_idx] += 1
        open_orders.append((day + lead_days, reorder_idx))
        day = day + 1 if len(reorder_idx) else days[cursor]
    receive_due_orders(last_day)
    outcome = [
        lost_units,
        stockout_days,
        pa.array(first_stockout, mask=stockout_days == 0),
        n_reorders,
        stock,
    ]
    return pa.StructArray.from_arrays(outcome, _OUTCOME_COLUMNS)
