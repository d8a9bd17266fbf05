"""Jobs that generate and prioritize recommended actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.exact import as_doubles
from tillsight.operators import recommendations as actions
from tillsight.operators.baskets.rules import LABEL_COLUMNS, top_rules
from tillsight.operators.economics import product_economics
from tillsight.operators.findings import Findings
from tillsight.operators.products import product_totals
from tillsight.operators.seasonality import summarize_peak_periods
from tillsight.operators.segments import compute_customer_segments, summarize_segments
from tillsight.plans.inputs import (
    DEFAULT_SETTINGS,
    load_clean_lines,
    load_stock_risk,
    load_enriched_rules,
    load_findings,
    resolve_output_dir,
    publish_result,
    load_raw_lines_with_feed,
)
from tillsight.session import run_concurrently
from tillsight.settings import Settings
from tillsight.sources.runs import is_output_published, publish_table, publishing
from tillsight.sources.schemas import PRODUCT_KEY
from tillsight.sources.tables import read_table

_CHANGES_OUTPUT = "recommendation_changes"


def priority_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute an explainable priority score for each action proposed by staff."""
    scored_df = actions.score_proposals(read_table(spark, data_dir, "proposed_actions"))
    return scored_df.select("action_id", "priority_score")


def bundle_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend product bundles from the strongest association rules."""
    top_rules_df = top_rules(
        load_enriched_rules(spark, data_dir, settings), settings.baskets
    )
    recommendations = actions.bundle_recommendations(top_rules_df)
    return _format_recommendations(
        recommendations, "rule_position", *LABEL_COLUMNS, *actions.BUNDLE.evidence
    )


def cross_sell_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend checkout cross-sells from high-confidence association rules."""
    top_rules_df = top_rules(
        load_enriched_rules(spark, data_dir, settings), settings.baskets
    )
    recommendations = actions.cross_sell_recommendations(top_rules_df)
    return _format_recommendations(
        recommendations, "rule_position", *LABEL_COLUMNS, *actions.CROSS_SELL.evidence
    )


def replenishment_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend restocking products that sell well and are at risk of a stockout."""
    stock = product_economics(
        load_stock_risk(spark, data_dir, settings), settings.costs
    )
    recommendations = actions.replenishment_recommendations(stock)
    return _format_recommendations(
        recommendations, *PRODUCT_KEY, "total_revenue", *actions.REPLENISHMENT.evidence
    )


def slow_stock_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend clearance for slow-moving products with more than 90 days of stock."""
    recommendations = actions.slow_stock_recommendations(
        load_stock_risk(spark, data_dir, settings)
    )
    return _format_recommendations(
        recommendations, *PRODUCT_KEY, "total_revenue", *actions.SLOW_STOCK.evidence
    )


def retention_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend win-back campaigns for customer segments at risk of churn."""
    customers = compute_customer_segments(
        load_clean_lines(spark, data_dir, settings), settings.rfm
    )
    recommendations = actions.retention_recommendations(summarize_segments(customers))
    return _format_recommendations(recommendations, *actions.RETENTION.evidence)


def seasonal_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend preparing for Q4 if it clearly outsells the rest of the year."""
    peaks = summarize_peak_periods(load_clean_lines(spark, data_dir, settings))
    return _format_recommendations(
        actions.seasonal_recommendations(peaks), *actions.SEASONAL.evidence
    )


def profit_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend promoting products with a high estimated margin and proven revenue."""
    totals = product_totals(load_clean_lines(spark, data_dir, settings))
    recommendations = actions.profit_recommendations(
        product_economics(totals, settings.costs)
    )
    return _format_recommendations(
        recommendations, *PRODUCT_KEY, *actions.PROFIT.evidence
    )


def _format_recommendations(
    recommendations: DataFrame, *context_cols: str
) -> DataFrame:
    return as_doubles(
        recommendations.select(
            *context_cols, *actions.ESTIMATE_COLUMNS, "title", "recommended_action"
        )
    )
