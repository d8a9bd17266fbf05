"""Monthly cohort retention, with customers grouped by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import year_month
from tillsight.functions.exact import sum_money, safe_divide
from tillsight.operators.cleaning import is_known_customer
from tillsight.operators.id_sets import id_sets, set_sizes
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.sources.storage import materialize

_COHORT_KEYS = ["cohort", "period"]


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute retention, revenue and cumulative revenue per customer for each cohort and active month.

    Only known customers are included. A customer who returns after a gap keeps their cohort.
    """
    orders = materialize(
        lines.filter(is_known_customer())
        .groupBy("customer_id", "invoice", F.trunc("date", "month").alias("period"))
        .agg(sum_money("revenue").alias("revenue"))
    )
    customers = materialize(
        orders.groupBy("customer_id").agg(
            F.min("period").alias("cohort"), F.count("*").alias("n")
        )
    )
    hot_customers = find_hot_keys(customers, ["customer_id"], "n")
    cohort_orders = salted_join(
        orders, customers, ["customer_id"], hot_customers, by=["invoice"]
    )
    cohort_metrics = cohort_orders.groupBy(*_COHORT_KEYS).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        sum_money("revenue").alias("revenue"),
    )
    # Each window partition has only one row per month. The whole cohort is active in its first month.
    cohort_window = Window.partitionBy("cohort").orderBy("period")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohort_metrics.join(
        set_sizes(id_sets(cohort_orders, _COHORT_KEYS, "invoice"), "orders"),
        _COHORT_KEYS,
    ).select(
        year_month(F.year("cohort"), F.month("cohort")).alias("cohort_month"),
        year_month(F.year("period"), F.month("period")).alias("year_month"),
        F.months_between("period", "cohort").cast("int").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        "orders",
        "revenue",
        safe_divide(F.col("active_customers") * 100, cohort_size).alias(
            "retention_pct"
        ),
        safe_divide(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "cumulative_revenue_per_customer"
        ),
    )
