"""Jobs that replay a stored table through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.exact import as_doubles
from tillsight.operators.baskets.rules import association_rules
from tillsight.operators.inventory import daily_demand
from tillsight.plans.inputs import (
    DEFAULT_SETTINGS,
    load_clean_lines,
    resolve_output_dir,
    load_valid_lines,
)
from tillsight.settings import Settings
from tillsight.streaming import jobs
from tillsight.streaming.deliveries import replay_table

# The sink table stores revenue exactly. In the returned DataFrame, values of 1e20 or more overflow to null.
REVENUE_OUTPUT_TYPE = "decimal(24,4)"


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean the point-of-sale feed as it arrives, appending each line exactly once."""
    output_dir = f"{resolve_output_dir(spark, settings)}/live_clean_transactions"
    feed = replay_table(spark, data_dir, "invoice_feed", output_dir)
    lines = jobs.clean_transactions(feed, output_dir, settings).catch_up()
    return lines.withColumn("revenue", lines.revenue.try_cast(REVENUE_OUTPUT_TYPE))


def stream_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain a running data quality report for the point-of-sale feed, grouped by date sent."""
    output_dir = f"{resolve_output_dir(spark, settings)}/live_quality_report"
    feed = replay_table(spark, data_dir, "invoice_feed", output_dir)
    return jobs.quality_report(feed, output_dir, settings).catch_up()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain daily revenue and order counts, updating past dates for late-arriving lines."""
    output_dir = f"{resolve_output_dir(spark, settings)}/live_daily_sales"
    feed = replay_table(spark, data_dir, "invoice_feed", output_dir)
    return as_doubles(jobs.daily_sales(feed, output_dir, settings).catch_up())


def stream_rfm_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain each customer's RFM values: last purchase, order count and spend."""
    output_dir = f"{resolve_output_dir(spark, settings)}/live_rfm_values"
    feed = replay_table(spark, data_dir, "invoice_feed", output_dir)
    return as_doubles(jobs.rfm_values(feed, output_dir, settings).catch_up())


def stream_basket_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match baskets, as their lines arrive, against association rules mined from the sales history."""
    output_dir = f"{resolve_output_dir(spark, settings)}/live_basket_offers"
    feed = replay_table(spark, data_dir, "invoice_feed", output_dir)
    rules = association_rules(
        load_valid_lines(spark, data_dir, settings), settings.baskets
    )
    return jobs.basket_offers(feed, rules, output_dir, settings).catch_up()


def stream_stock_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update stockout and overstock risks as stock counts arrive."""
    output_dir = f"{resolve_output_dir(spark, settings)}/live_stock_risk"
    stock_counts = replay_table(spark, data_dir, "stock_counts", output_dir)
    demand = daily_demand(load_clean_lines(spark, data_dir, settings))
    return as_doubles(
        jobs.stock_risk(stock_counts, demand, output_dir, settings).catch_up()
    )
