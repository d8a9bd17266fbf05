"""Backtest association rules on held-out weeks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import week_start
from tillsight.functions.exact import decimal_lit, safe_divide
from tillsight.functions.sets import contains_all
from tillsight.operators.baskets.offers import collect_owned_items
from tillsight.operators.baskets.rules import SIDE_COLUMNS, association_rules
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.settings import BasketSettings
from tillsight.sources.storage import materialize

TRAIN_SHARE = 0.8


def rule_backtest(
    lines: DataFrame,
    settings: BasketSettings = BasketSettings(),
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Mine rules on the earlier weeks that have baskets and evaluate them on the later weeks.

    A basket belongs to the week of its first line. A rule ``holds`` if it still meets the minimum
    confidence and lift used for mining. A metric is null when its denominator is zero.
    """
    train_lines, test_lines, n_test_baskets = _split_by_time(lines, train_share)
    rules = association_rules(train_lines, settings)
    itemset_by_count_col = {
        "test_antecedent_count": F.col("antecedents"),
        "test_consequent_count": F.col("consequents"),
        "test_count": F.sort_array(F.concat(*SIDE_COLUMNS)),
    }
    itemsets = rules.select(
        F.explode(F.array(*itemset_by_count_col.values())).alias("itemset")
    ).distinct()
    counts = _count_itemsets(
        collect_owned_items(test_lines, "invoice", rules), materialize(itemsets)
    )
    for name, itemset in itemset_by_count_col.items():
        joined = rules.withColumn("itemset", itemset).join(counts, "itemset", "left")
        rules = joined.withColumn(name, F.coalesce("count", F.lit(0))).drop(
            "itemset", "count"
        )
    n_antecedent, n_consequent, n_both = (
        F.col(name).cast("decimal(15,0)") for name in itemset_by_count_col
    )
    meets_thresholds = (
        (n_antecedent * n_consequent > 0)
        & (n_both >= n_antecedent * decimal_lit(settings.min_confidence))
        & (
            n_both * n_test_baskets
            >= n_antecedent * n_consequent * decimal_lit(settings.min_lift)
        )
    )
    return rules.select(
        *SIDE_COLUMNS,
        F.col("transaction_count").alias("train_count"),
        F.col("confidence").alias("train_confidence"),
        F.col("lift").alias("train_lift"),
        *itemset_by_count_col,
        safe_divide(n_both, n_antecedent).alias("test_confidence"),
        safe_divide(n_both * n_test_baskets, n_antecedent * n_consequent).alias(
            "test_lift"
        ),
        meets_thresholds.alias("holds"),
    )


def _split_by_time(
    lines: DataFrame, train_share: float
) -> tuple[DataFrame, DataFrame, int]:
    """Split baskets by week and return the train lines, test lines and number of test baskets."""
    code_hash = F.xxhash64("stock_code")
    baskets = materialize(
        lines.groupBy("invoice")
        .agg(
            F.unix_date(week_start(F.to_date(F.min("invoice_ts")))).alias("week"),
            (F.min(code_hash) < F.max(code_hash)).alias("is_basket"),
            F.count("*").alias("count"),
        )
        .filter("is_basket")
    )
    # Safe to collect: there is only one row per calendar week.
    weeks = sorted(baskets.groupBy("week").count().collect())
    test_weeks = weeks[int(len(weeks) * Decimal(str(train_share))) :]
    is_test = F.col("week") >= test_weeks[0].week if test_weeks else F.lit(False)
    entries = lines.select("invoice", "stock_code")
    hot_keys = find_hot_keys(baskets, ["invoice"])
    split_labels = baskets.select("invoice", is_test.alias("is_later"))
    labeled = materialize(
        salted_join(entries, split_labels, ["invoice"], hot_keys, by=["stock_code"])
    )
    n_test_baskets = sum(count for _, count in test_weeks)
    return labeled.filter("NOT is_later"), labeled.filter("is_later"), n_test_baskets


def _count_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Count the baskets whose ``items`` contain each ``itemset``, omitting unmatched itemsets."""
    distinct_baskets = materialize(
        baskets.groupBy(F.sort_array("items").alias("items")).count()
    )
    basket_items = distinct_baskets.withColumn("item", F.explode("items"))
    hot_keys = find_hot_keys(basket_items.groupBy("item").count(), ["item"])
    keyed_itemsets = itemsets.withColumn("item", F.col("itemset")[0])
    return materialize(
        salted_join(basket_items, keyed_itemsets, ["item"], hot_keys, by=["items"])
        .filter(contains_all(F.col("items"), F.col("itemset")))
        .groupBy("itemset")
        .agg(F.sum("count").alias("count"))
    )
