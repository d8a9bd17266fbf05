"""Market basket analysis jobs that find which products sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.exact import as_doubles
from tillsight.operators.baskets import (
    backtest,
    families,
    itemsets,
    maximal,
    offers,
    packing,
    quick_pairs,
    rules,
)
from tillsight.plans.inputs import (
    DEFAULT_SETTINGS,
    load_enriched_rules,
    load_netted_lines,
    publish_result,
    load_valid_lines,
)
from tillsight.settings import Settings


def baskets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the stock codes on each multi-product invoice."""
    return packing.list_baskets(load_valid_lines(spark, data_dir, settings))


def frequent_itemsets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find all itemsets of up to three stock codes with at least 1% support."""
    return itemsets.frequent_itemsets(
        load_valid_lines(spark, data_dir, settings), settings.baskets
    )


def approx_frequent_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find pairs with at least 1% support, searching only the most-ordered stock codes for speed."""
    lines = load_valid_lines(spark, data_dir, settings)
    return quick_pairs.approx_frequent_pairs(lines, settings.baskets)


def maximal_itemsets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find maximal frequent itemsets to use as bundle candidates."""
    return maximal.maximal_itemsets(
        load_valid_lines(spark, data_dir, settings), settings.baskets
    )


def association_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mine all association rules that meet the support, confidence, lift and count thresholds."""
    lines = load_valid_lines(spark, data_dir, settings)
    return rules.association_rules(lines, settings.baskets).drop("n_baskets")


def country_association_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mine association rules separately for each country."""
    lines = load_valid_lines(spark, data_dir, settings)
    country_rules = rules.country_association_rules(lines, settings.baskets)
    return country_rules.drop("antecedent_count", "consequent_count")


def long_tail_pair_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mine pairwise rules across all products, regardless of support."""
    return rules.long_tail_pair_rules(
        load_valid_lines(spark, data_dir, settings), settings.baskets
    )


def rule_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest rules mined from earlier weeks against later weeks."""
    return backtest.rule_backtest(
        load_valid_lines(spark, data_dir, settings), settings.baskets
    )


def rule_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return human-readable labels for each rule's antecedent and consequent."""
    return load_enriched_rules(spark, data_dir, settings).select(
        *rules.SIDE_COLUMNS, *rules.LABEL_COLUMNS
    )


def rule_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each rule's combined revenue and business score."""
    ranked_rules = rules.product_relationships(
        load_enriched_rules(spark, data_dir, settings)
    )
    return as_doubles(
        ranked_rules.select(*rules.SIDE_COLUMNS, "combined_revenue", "score")
    )


def product_relationships(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mine, label, score and rank the rules, and save them as CSV."""
    ranked_rules = rules.product_relationships(
        load_enriched_rules(spark, data_dir, settings)
    )
    return publish_result(ranked_rules, "product_relationships", "csv", settings)


def top_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top 30 rules, rounded for display."""
    return as_doubles(
        rules.top_rules(
            load_enriched_rules(spark, data_dir, settings), settings.baskets
        )
    )


def product_families(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group stock codes into families: the connected components of the pairwise rule graph."""
    pair_rules = long_tail_pair_rules(spark, data_dir, settings)
    return as_doubles(
        families.product_families(
            pair_rules, load_netted_lines(spark, data_dir, settings)
        )
    )


def customer_cross_sell_offers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend products to each customer by applying association rules to their purchase history."""
    lines = load_valid_lines(spark, data_dir, settings)
    return offers.customer_offers(
        lines, rules.association_rules(lines, settings.baskets)
    )
