"""Generate product recommendations by matching association rules against owned items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sets import contains_all
from tillsight.operators.baskets.rules import SIDE_COLUMNS
from tillsight.operators.cleaning import is_known_customer
from tillsight.operators.skew import find_hot_keys, salted_join

MIN_OFFER_CONFIDENCE = 0.5


def select_offer_rules(
    rules: DataFrame, min_confidence: float = MIN_OFFER_CONFIDENCE
) -> DataFrame:
    """Return the single-consequent rules that meet ``min_confidence``."""
    return rules.filter(
        (F.size("consequents") == 1) & (F.col("confidence") >= min_confidence)
    )


def collect_owned_items(
    lines: DataFrame, owner_col: str, rules: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Collect each owner's distinct ``items``, with any extra aggregates over the same lines.

    Only stock codes that occur in a rule are kept, which bounds the set size for large accounts.
    """
    rule_codes = _explode_rule_codes(rules)
    matched_lines = salted_join(
        lines,
        rule_codes,
        ["stock_code"],
        _best_sellers(rules),
        [owner_col],
        "left_semi",
    )
    return matched_lines.groupBy(owner_col).agg(
        F.collect_set("stock_code").alias("items"), *extra_aggs
    )


def match_offers(owned_items: DataFrame, owner_col: str, rules: DataFrame) -> DataFrame:
    """Return one row per owner and recommended product.

    A rule matches when the owner has all of its antecedents but not its consequent. Each row has
    the highest-confidence matching rule, with ties broken by highest transaction count, and the
    number of matching rules.
    """
    items = F.col("items")
    antecedents = F.col("antecedents")
    keyed_rules = rules.withColumns(
        {"item": antecedents[0], "stock_code": F.col("consequents")[0]}
    )
    exploded_items = owned_items.withColumn("item", F.explode(items))
    matches = salted_join(
        exploded_items, keyed_rules, ["item"], _best_sellers(rules), by=[owner_col]
    ).filter(
        ~F.array_contains(items, F.col("stock_code")) & contains_all(items, antecedents)
    )
    output_cols = ("antecedents", "confidence", "lift")
    best_rule = F.min(
        F.struct(-F.col("confidence"), -F.col("transaction_count"), *output_cols)
    )
    return matches.groupBy(owner_col, "stock_code").agg(
        *(best_rule[name].alias(name) for name in output_cols),
        F.count("*").alias("n_rules"),
    )


def customer_offers(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommend products to each known customer based on their full purchase history."""
    offer_rules = select_offer_rules(rules)
    owned_items = collect_owned_items(
        lines.filter(is_known_customer()), "customer_id", offer_rules
    )
    return match_offers(owned_items, "customer_id", offer_rules)


def _explode_rule_codes(rules: DataFrame) -> DataFrame:
    return rules.select(
        F.explode(F.concat(*SIDE_COLUMNS)).alias("stock_code"), "transaction_count"
    )


def _best_sellers(rules: DataFrame) -> DataFrame:
    """Find hot stock codes, using each code's highest rule count as a lower bound on its basket count."""
    code_counts = (
        _explode_rule_codes(rules)
        .groupBy("stock_code")
        .agg(F.max("transaction_count").alias("count"))
    )
    return find_hot_keys(code_counts, ["stock_code"])
