"""Jobs that rank products and track their sales trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.exact import as_doubles
from tillsight.operators import products
from tillsight.plans.inputs import (
    DEFAULT_SETTINGS,
    load_clean_lines,
    load_netted_lines,
    publish_result,
)
from tillsight.settings import Settings
from tillsight.sources.storage import materialize


def product_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all products by revenue, with units, orders, customers, price and revenue share."""
    return as_doubles(
        products.product_performance(load_netted_lines(spark, data_dir, settings))
    )


def product_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each stock code's monthly revenue trend, normalized by its revenue level."""
    trends = products.product_trends(load_clean_lines(spark, data_dir, settings))
    return trends.select("stock_code", "n_active_months", "monthly_revenue_trend")


def product_momentum(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each stock code's revenue in the last three months with the previous three."""
    trends = as_doubles(
        products.product_trends(load_clean_lines(spark, data_dir, settings))
    )
    return trends.select(
        "stock_code", "last_3m_revenue", "prev_3m_revenue", "revenue_change_pct"
    )


def product_lifecycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each stock code as new, growing, steady, declining or dormant, with supporting metrics."""
    trends = as_doubles(
        products.product_trends(load_clean_lines(spark, data_dir, settings))
    )
    return trends.drop("n_active_months", "revenue_change_pct")


def purchase_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each product's purchase frequency over its active sales period."""
    return as_doubles(
        products.purchase_frequency(load_clean_lines(spark, data_dir, settings))
    )


def product_intelligence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save each product's sales, trend, momentum, lifecycle stage and purchase frequency as CSV."""
    product_metrics = products.product_intelligence(
        load_netted_lines(spark, data_dir, settings)
    )
    return publish_result(product_metrics, "product_intelligence", "csv", settings)


def product_buckets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign products to seven overlapping strategic categories."""
    lines = load_clean_lines(spark, data_dir, settings)
    lifecycle_stages = products.product_trends(lines).select(
        "stock_code", "lifecycle_stage"
    )
    totals_with_stage = materialize(
        products.product_totals(lines).join(lifecycle_stages, "stock_code")
    )
    return as_doubles(products.product_buckets(totals_with_stage))
