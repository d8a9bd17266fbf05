"""Purchase metrics for known customers. Anonymous sales are excluded.

Distinct orders and products are counted by shuffling (customer, value) pairs, which avoids skew by
spreading very large accounts across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import full_days_between
from tillsight.functions.exact import sum_money, percent, round_ratio
from tillsight.operators.cleaning import is_known_customer
from tillsight.operators.reports import distinct_counts, join_reports


def customer_metrics(lines: DataFrame) -> DataFrame:
    """Compute revenue, order and product counts, average order value and lifespan per customer."""
    customer_lines = lines.filter(is_known_customer())
    group_keys = ["customer_id"]
    totals = customer_lines.groupBy(*group_keys).agg(
        sum_money("revenue").alias("total_revenue"),
        F.min("invoice_ts").alias("first_purchase"),
        F.max("invoice_ts").alias("last_purchase"),
    )
    counts = distinct_counts(
        customer_lines, group_keys, n_orders="invoice", n_products="stock_code"
    )
    customers = join_reports(totals, *counts, by=group_keys).select(
        *group_keys,
        "total_revenue",
        "n_orders",
        "n_products",
        "first_purchase",
        "last_purchase",
    )
    return with_order_value_and_lifespan(customers)


def with_order_value_and_lifespan(customers: DataFrame) -> DataFrame:
    """Add average order value and lifespan in days, derived from each customer's aggregates."""
    return customers.withColumns(
        {
            "avg_order_value": round_ratio(
                F.col("total_revenue"), F.col("n_orders"), 2
            ),
            "customer_lifespan_days": full_days_between(
                F.col("first_purchase"), F.col("last_purchase")
            ),
        }
    )


def repeat_rate(lines: DataFrame) -> DataFrame:
    """Return a single row with total, repeat and one-time customer counts and the repeat rate."""
    customers = (
        lines.filter(is_known_customer())
        .groupBy("customer_id")
        .agg((F.count_distinct("invoice") > 1).alias("came_back"))
    )
    counts = customers.agg(
        F.count("*").alias("total_customers"),
        F.count_if("came_back").alias("repeat_customers"),
        F.count_if(~F.col("came_back")).alias("one_time_customers"),
    )
    rate = percent(F.col("repeat_customers"), F.col("total_customers"))
    return counts.withColumn("repeat_rate_pct", rate)
