"""Jobs for cost and profit estimation and what-if analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.exact import as_doubles
from tillsight.operators import economics, elasticity, whatif
from tillsight.operators.products import product_totals
from tillsight.plans.inputs import (
    DEFAULT_SETTINGS,
    load_clean_lines,
    load_netted_lines,
    publish_result,
    load_valid_lines,
)
from tillsight.settings import Settings
from tillsight.sources.schemas import RAW_LINE_SCHEMA
from tillsight.sources.storage import materialize
from tillsight.sources.tables import read_table


def cost_ratio(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the keyword-based cost ratio for each distinct description of a sold product."""
    descriptions = (
        load_valid_lines(spark, data_dir, settings).select("description").distinct()
    )
    return as_doubles(economics.with_cost_ratio(descriptions, settings.costs))


def line_economics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return clean invoice lines with estimated cost and profit."""
    lines = load_clean_lines(spark, data_dir, settings).select(
        *RAW_LINE_SCHEMA, "revenue"
    )
    return as_doubles(
        economics.line_economics(lines, settings.costs), keep=RAW_LINE_SCHEMA
    )


def product_economics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save each product's estimated cost, profit and margin as CSV."""
    return publish_result(
        _load_product_economics(spark, data_dir, settings),
        "product_economics",
        "csv",
        settings,
    )


def portfolio_economics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate cost, profit and margin for the whole product portfolio."""
    return as_doubles(
        economics.portfolio_economics(
            _load_product_economics(spark, data_dir, settings)
        )
    )


def profit_by_country_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate revenue, orders and estimated profit by country and month, with subtotals and a total."""
    lines = load_netted_lines(spark, data_dir, settings)
    return as_doubles(economics.profit_by_country_month(lines, settings.costs))


def cost_model_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the portfolio margin across the merchant's keyword-based cost models."""
    products = materialize(product_totals(load_clean_lines(spark, data_dir, settings)))
    cost_rules = read_table(spark, data_dir, "cost_rules")
    return as_doubles(
        economics.compare_cost_models(products, cost_rules, settings.costs)
    )


def scenario_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each scenario of volume, price and discount changes with the baseline."""
    products = materialize(_load_product_economics(spark, data_dir, settings))
    return whatif.compute_scenario_impact(
        products, read_table(spark, data_dir, "scenario_changes")
    )


def profit_levers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the business levers needed to reach each incremental profit target."""
    products = materialize(_load_product_economics(spark, data_dir, settings))
    return whatif.select_profit_levers(
        products, read_table(spark, data_dir, "profit_targets")
    )


def _load_product_economics(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    totals = product_totals(load_clean_lines(spark, data_dir, settings))
    return economics.product_economics(totals, settings.costs)


def price_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate price elasticity per stock code from weekly units, to inform scenario assumptions."""
    return as_doubles(
        elasticity.price_elasticity(load_clean_lines(spark, data_dir, settings))
    )
