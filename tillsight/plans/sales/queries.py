"""Jobs that report KPIs and sales by period and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.exact import as_doubles
from tillsight.operators import cancellations, sales, summaries
from tillsight.plans.inputs import (
    DEFAULT_SETTINGS,
    load_clean_lines,
    resolve_output_dir,
    load_raw_lines,
    materialize_clean_lines,
)
from tillsight.settings import Settings
from tillsight.sources.runs import publish_table


def business_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the business KPIs and top ten products in a single row."""
    return as_doubles(
        sales.business_summary(load_clean_lines(spark, data_dir, settings))
    )


def total_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return total revenue."""
    return as_doubles(sales.total_revenue(load_clean_lines(spark, data_dir, settings)))


def units_sold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return total units sold."""
    return as_doubles(sales.units_sold(load_clean_lines(spark, data_dir, settings)))


def order_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count distinct invoices."""
    return as_doubles(sales.order_count(load_clean_lines(spark, data_dir, settings)))


def average_order_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the average revenue per order."""
    return as_doubles(
        sales.average_order_value(load_clean_lines(spark, data_dir, settings))
    )


def average_basket_size(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the average number of distinct stock codes per order."""
    return as_doubles(
        sales.average_basket_size(load_clean_lines(spark, data_dir, settings))
    )


def daily_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate revenue and orders by date."""
    return as_doubles(sales.daily_sales(load_clean_lines(spark, data_dir, settings)))


def weekly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate revenue and orders by week (Monday to Sunday)."""
    return as_doubles(sales.weekly_sales(load_clean_lines(spark, data_dir, settings)))


def monthly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute revenue, orders and growth by month."""
    return as_doubles(sales.monthly_sales(load_clean_lines(spark, data_dir, settings)))


def mean_monthly_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mean month-over-month revenue growth."""
    return as_doubles(
        sales.mean_monthly_growth(load_clean_lines(spark, data_dir, settings))
    )


def yearly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate revenue and orders by calendar year."""
    return as_doubles(sales.yearly_sales(load_clean_lines(spark, data_dir, settings)))


def weekday_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate revenue and orders by day of week."""
    return as_doubles(sales.weekday_sales(load_clean_lines(spark, data_dir, settings)))


def hourly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate revenue and orders by hour of day."""
    return as_doubles(sales.hourly_sales(load_clean_lines(spark, data_dir, settings)))


def country_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute revenue, orders, customers and revenue share by country."""
    return as_doubles(
        sales.country_metrics(load_clean_lines(spark, data_dir, settings))
    )


def approx_period_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save compact daily summaries and compute approximate monthly and yearly KPIs from them."""
    daily_summaries = summaries.daily_summaries(
        load_clean_lines(spark, data_dir, settings)
    )
    saved_summaries = publish_table(
        daily_summaries,
        resolve_output_dir(spark, settings),
        "daily_summaries",
        "parquet",
    )
    return as_doubles(summaries.compute_approx_period_kpis(saved_summaries))


def exact_period_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save daily sets of orders, customers and stock codes, and compute exact period KPIs from them."""
    daily_summaries = summaries.exact_daily_summaries(
        load_clean_lines(spark, data_dir, settings)
    )
    saved_summaries = publish_table(
        daily_summaries,
        resolve_output_dir(spark, settings),
        "exact_daily_summaries",
        "parquet",
    )
    return as_doubles(summaries.compute_exact_period_kpis(saved_summaries))


def net_sales_after_cancellations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save each cancellation with its original purchase and return net sales per stock code."""
    lines = materialize_clean_lines(spark, data_dir, settings)
    output_dir = resolve_output_dir(spark, settings)
    matches = cancellations.match_cancellations(
        load_raw_lines(spark, data_dir), lines, settings.cleaning
    )
    saved_matches = publish_table(matches, output_dir, "cancellations", "parquet")
    return as_doubles(cancellations.net_sales(lines, saved_matches))
