"""Compute sales KPIs from clean lines, including revenue and orders by period and country.

An order is a distinct invoice and is counted in every period in which it has a line. Periods with
no sales are omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import (
    day_name,
    week_start,
    full_days_between,
    year_month,
)
from tillsight.functions.exact import (
    count_sum,
    sum_money,
    percent,
    safe_divide,
    round_ratio,
)
from tillsight.operators.customers import repeat_rate
from tillsight.operators.id_sets import id_sets, merge_sets, set_sizes
from tillsight.operators.products import revenue_order, product_totals
from tillsight.operators.reports import distinct_counts, join_reports
from tillsight.sources.schemas import PRODUCT_KEY
from tillsight.sources.storage import materialize

SUMMARY_PRODUCTS = 10


def total_revenue(lines: DataFrame) -> DataFrame:
    """Return total revenue, unrounded."""
    return lines.agg(sum_money("revenue").alias("total_revenue"))


def units_sold(lines: DataFrame) -> DataFrame:
    """Return total units sold."""
    return lines.agg(count_sum("quantity").alias("total_units_sold"))


def order_count(lines: DataFrame) -> DataFrame:
    """Count distinct orders."""
    return lines.agg(F.count_distinct("invoice").alias("total_orders"))


def average_order_value(lines: DataFrame) -> DataFrame:
    """Return average revenue per order, or 0 if there are no orders."""
    avg_order_value = _average(sum_money("revenue"), F.count_distinct("invoice"))
    return lines.agg(avg_order_value.alias("average_order_value"))


def average_basket_size(lines: DataFrame) -> DataFrame:
    """Return the mean number of distinct stock codes per order, including single-product orders."""
    basket_sizes = lines.groupBy("invoice").agg(
        F.count_distinct("stock_code").alias("n_codes")
    )
    return basket_sizes.agg(
        _average(F.sum("n_codes"), F.count("*")).alias("average_basket_size")
    )


def sales_by(lines: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate revenue and orders by the given columns."""
    return lines.groupBy(*group_cols).agg(
        sum_money("revenue").alias("revenue"),
        F.count_distinct("invoice").alias("orders"),
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and orders by date."""
    return sales_by(lines, "date")


def weekly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and orders by week (Monday to Sunday), labelled with start and end dates."""
    weekly_totals = sales_by(lines, week_start(F.col("date")).alias("week_start"))
    label = F.concat_ws("/", "week_start", F.date_add("week_start", 6))
    return weekly_totals.select(
        "week_start", label.alias("week_label"), "revenue", "orders"
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Return monthly revenue, orders, growth over the previous month with sales, and mean growth."""
    monthly_totals = _with_previous_month(sales_by(lines, "year", "month"))
    growth = safe_divide(
        (F.col("revenue") - F.col("previous")) * 100, F.col("previous")
    )
    return monthly_totals.select(
        year_month(F.col("year"), F.col("month")).alias("year_month"),
        "revenue",
        "orders",
        growth.alias("growth_mom"),
        F.avg(growth).over(Window.partitionBy()).alias("mean_growth_mom"),
    )


def mean_monthly_growth(lines: DataFrame) -> DataFrame:
    """Return mean month-over-month growth in percent, or null for fewer than two months."""
    return monthly_sales(lines).agg(F.avg("growth_mom").alias("mean_growth_mom"))


def yearly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and orders by calendar year."""
    return sales_by(lines, "year")


def weekday_sales(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and orders by day of week (Monday = 0)."""
    weekday_name = day_name(F.col("day_of_week")).alias("day_name")
    return sales_by(lines, "day_of_week").select(
        "day_of_week", weekday_name, "revenue", "orders"
    )


def hourly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and orders by hour of day."""
    return sales_by(lines, "hour")


def country_metrics(lines: DataFrame) -> DataFrame:
    """Return revenue, orders, customers and revenue share for each non-null country.

    All anonymous buyers in a country count as one customer.
    """
    country_lines = lines.dropna(subset="country")
    group_cols = ["country"]
    revenue = country_lines.groupBy(*group_cols).agg(
        sum_money("revenue").alias("revenue")
    )
    counts = distinct_counts(
        country_lines, group_cols, orders="invoice", customers="customer_id"
    )
    countries = materialize(join_reports(revenue, *counts, by=group_cols))
    revenue_share = percent(F.col("revenue"), F.col("whole"))
    with_grand_total = countries.withColumn("whole", total_revenue(countries).scalar())
    return with_grand_total.withColumn("revenue_pct", revenue_share).drop("whole")


def business_summary(lines: DataFrame) -> DataFrame:
    """Return a single row of KPIs, including the top ten products by revenue.

    The query is a single plan of narrow aggregates that run in parallel. Only the two that compute
    sums need deduplicated lines, and they reuse the same shuffle.
    """
    invoice_sets = id_sets(lines, ["stock_code"], "invoice")
    total_orders = set_sizes(merge_sets(invoice_sets), "total_orders")
    return _build_summary(
        lines,
        set_sizes(invoice_sets, "code_orders"),
        total_orders,
        _top_products(lines),
    )


def headline_metrics(orders: DataFrame, product_orders: DataFrame) -> DataFrame:
    """Return a single row of KPIs from a buyer-level rollup and per-product order counts."""
    code_orders = product_orders.groupBy("stock_code").agg(
        F.sum("code_orders").alias("code_orders")
    )
    return _build_summary(orders, code_orders, order_count(orders))


def _build_summary(
    lines: DataFrame,
    code_orders: DataFrame,
    total_orders: DataFrame,
    *extra_reports: DataFrame,
) -> DataFrame:
    metrics = join_reports(
        _period_metrics(lines),
        code_orders.agg(
            F.count("*").alias("total_products"), F.sum("code_orders").alias("n_items")
        ),
        total_orders,
        repeat_rate(lines),
        *extra_reports,
    )
    growth = percent(
        F.col("latest.revenue") - F.col("latest.previous"), F.col("latest.previous")
    )
    return metrics.select(
        F.to_date("first_sale").alias("period_start"),
        F.to_date("last_sale").alias("period_end"),
        full_days_between(F.col("first_sale"), F.col("last_sale")).alias("period_days"),
        F.bround("revenue", 2).alias("total_revenue"),
        "total_orders",
        "total_units_sold",
        "total_customers",
        "total_products",
        _average(F.col("revenue"), F.col("total_orders")).alias("average_order_value"),
        _average(F.col("n_items"), F.col("total_orders")).alias("average_basket_size"),
        "repeat_rate_pct",
        growth.alias("revenue_growth_mom_pct"),
        F.coalesce("leader.country", F.lit("N/A")).alias("top_country"),
        *(name for report in extra_reports for name in report.columns),
    )


def _average(total: Column, count: Column) -> Column:
    return F.coalesce(round_ratio(total, count, 2), F.lit(0))


def _with_previous_month(monthly_totals: DataFrame) -> DataFrame:
    """Add the previous month's revenue. The unpartitioned window has only one row per month."""
    return monthly_totals.withColumn(
        "previous", F.lag("revenue").over(Window.orderBy("year", "month"))
    )


def _period_metrics(lines: DataFrame) -> DataFrame:
    """Compute totals, the ``latest`` month and the top country (``leader``) from one aggregate."""
    first_sale_col = "first_sale" if "first_sale" in lines.columns else "invoice_ts"
    measures = (
        sum_money("revenue").alias("revenue"),
        count_sum("total_units_sold").alias("total_units_sold"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )
    country_months = (
        lines.selectExpr(
            *("country", "year", "month", "revenue", "quantity AS total_units_sold"),
            *(f"{first_sale_col} AS first_sale", "invoice_ts AS last_sale"),
        )
        .groupBy("country", "year", "month")
        .agg(*measures)
    )
    # Each window partition is small: one row per calendar month.
    country_sort_key = F.struct(
        -F.sum("revenue").over(Window.partitionBy("country")), "country"
    )
    top_country = F.min("leader").alias("leader")
    monthly_totals = (
        country_months.withColumn(
            "leader", F.when(F.col("country").isNotNull(), country_sort_key)
        )
        .groupBy("year", "month")
        .agg(*measures, top_country)
    )
    latest_month = F.max(F.struct("year", "month", "revenue", "previous")).alias(
        "latest"
    )
    return _with_previous_month(monthly_totals).agg(
        *measures, top_country, latest_month
    )


def _top_products(lines: DataFrame) -> DataFrame:
    """Return one row with the ``top_products`` array, counting orders only for those products."""
    top_products = (
        product_totals(lines).orderBy(*revenue_order()).limit(SUMMARY_PRODUCTS)
    )
    entry = F.struct(
        -F.col("total_revenue"), *PRODUCT_KEY, "total_revenue", "total_units"
    )
    # A scalar subquery computes the array once and lets the lines be filtered at the scan.
    top_entries = top_products.agg(F.sort_array(F.collect_list(entry))).scalar()
    matched_lines = lines.filter(
        F.array_contains(top_entries["stock_code"], F.col("stock_code"))
    )
    order_counts = matched_lines.groupBy(*PRODUCT_KEY).agg(
        F.count_distinct("invoice").alias("n_orders")
    )
    ranked = order_counts.select(
        "*", F.posexplode(top_entries).alias("at", "best")
    ).filter("stock_code = best.stock_code AND description <=> best.description")
    rank = (F.col("at") + 1).cast("bigint").alias("rank")
    product = F.struct(
        rank, *PRODUCT_KEY, "best.total_revenue", "best.total_units", "n_orders"
    )
    return ranked.agg(F.sort_array(F.collect_list(product)).alias("top_products"))
