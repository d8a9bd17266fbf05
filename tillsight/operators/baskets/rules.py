"""Rules of the form "who buys these also buys those", with labels and a business score."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import decimal_lit, sum_money, safe_divide, round_ratio
from tillsight.functions.sets import proper_subsets
from tillsight.operators.baskets.itemsets import min_support_count, mine_itemsets
from tillsight.operators.baskets.packing import pack_baskets
from tillsight.operators.ranking import rank, top_n
from tillsight.settings import BasketSettings
from tillsight.sources.schemas import PRODUCT_KEY
from tillsight.sources.storage import materialize, release_materialized

DEFAULTS = BasketSettings()

SIDE_COLUMNS = ("antecedents", "consequents")
LABEL_COLUMNS = ("antecedent_label", "consequent_label")
MEASURES = ("support", "confidence", "lift")


def association_rules(
    lines: DataFrame, settings: BasketSettings = DEFAULTS, market: str | None = None
) -> DataFrame:
    """Every split of a frequent set into two sides that passes all thresholds, as a stored table.

    Thresholds are tested on whole counts, so a rule exactly at one is kept. With a ``market``
    column, each of its values is mined on its own, all in the same jobs.
    """
    needed = min_support_count(settings.min_support, settings.min_transactions)
    # When pairs are the last level, only those that can reach the confidence and lift matter.
    bounds = (
        (settings.min_confidence, settings.min_lift) if settings.max_items == 2 else ()
    )
    baskets = pack_baskets(lines, settings, market)
    itemsets = mine_itemsets(baskets, needed, settings.max_items, *bounds).withColumn(
        "itemset", F.sort_array("itemset")
    )
    release_materialized(*filter(None, (baskets.packed, baskets.bulk)))
    rules = (
        itemsets.filter(F.size("itemset") > 1)
        .withColumnRenamed("count", "transaction_count")
        .withColumn("antecedents", F.explode(proper_subsets(F.col("itemset"))))
        .withColumn("consequents", F.array_except("itemset", "antecedents"))
    )
    for side in ("antecedent", "consequent"):
        counts = itemsets.selectExpr(
            "market", f"itemset AS {side}s", f"count AS {side}_count"
        )
        rules = rules.join(counts, ["market", f"{side}s"])
    fractions = _measure_fractions()
    for name, minimum in (
        ("confidence", settings.min_confidence),
        ("lift", settings.min_lift),
    ):
        numerator, denominator = fractions[name]
        rules = rules.filter(numerator >= denominator * decimal_lit(minimum))
    return materialize(
        rules.select(
            *([F.col("market").alias(market)] if market else []),
            *SIDE_COLUMNS,
            "n_baskets",
            "antecedent_count",
            "consequent_count",
            "transaction_count",
            *(
                safe_divide(*fraction).alias(name)
                for name, fraction in fractions.items()
            ),
        )
    )


def country_association_rules(
    lines: DataFrame, settings: BasketSettings = DEFAULTS
) -> DataFrame:
    """The rules of each named country, measured within that country alone."""
    return association_rules(lines.dropna(subset="country"), settings, market="country")


def long_tail_pair_rules(
    lines: DataFrame, settings: BasketSettings = DEFAULTS
) -> DataFrame:
    """One-to-one rules with no minimum support, so that niche products get rules too."""
    rules = association_rules(lines, replace(settings, min_support=0, max_items=2))
    return rules.select(
        F.col("antecedents")[0].alias("antecedent"),
        F.col("consequents")[0].alias("consequent"),
        "transaction_count",
        *MEASURES,
    )


def enrich_rules(rules: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a readable label for each side, and the revenue of the rule's codes in clean lines."""
    members = rules.withColumn("stock_code", F.explode(F.concat(*SIDE_COLUMNS)))
    codes = _code_revenue_and_labels(
        lines.join(members.select("stock_code"), "stock_code", "left_semi")
    )

    def label(side: str) -> Column:
        on_side = F.array_contains(side, F.col("stock_code"))
        labels = F.collect_list(F.when(on_side, F.struct("stock_code", "label")))
        return F.array_join(F.sort_array(labels)["label"], " + ")

    return (
        members.join(codes, "stock_code")
        .groupBy(*rules.columns)
        .agg(
            *(
                label(side).alias(name)
                for side, name in zip(SIDE_COLUMNS, LABEL_COLUMNS)
            ),
            sum_money("revenue").alias("combined_revenue"),
        )
    )


def product_relationships(described: DataFrame) -> DataFrame:
    """Rank described rules by lift x confidence x their share of the best combined revenue."""
    ranked = rank(described, _score_order()).rows
    best_revenue = ranked.agg(F.max("combined_revenue")).scalar()
    score = (
        F.col("lift")
        * F.col("confidence")
        * safe_divide(F.col("combined_revenue"), best_revenue)
    )
    return ranked.select(
        *SIDE_COLUMNS,
        *LABEL_COLUMNS,
        *MEASURES,
        "transaction_count",
        "combined_revenue",
        score.alias("score"),
        "position",
    )


def top_rules(described: DataFrame, settings: BasketSettings = DEFAULTS) -> DataFrame:
    """The best described rules, chosen by exact score and then rounded for display."""
    return top_n(described, _score_order(), settings.top_rules).select(
        "position",
        *SIDE_COLUMNS,
        *LABEL_COLUMNS,
        *(
            round_ratio(*fraction, 4).alias(name)
            for name, fraction in _measure_fractions().items()
        ),
        "transaction_count",
        F.bround("combined_revenue", 2).alias("combined_revenue"),
    )


def _measure_fractions() -> dict[str, tuple[Column, Column]]:
    """Each measure of a rule as an exact numerator and denominator."""
    names = ("transaction_count", "antecedent_count", "consequent_count", "n_baskets")
    both, left, right, total = (F.col(name).cast("decimal(15,0)") for name in names)
    return {
        "support": (both, total),
        "confidence": (both, left),
        "lift": (both * total, left * right),
    }


def _score_order() -> list[Column | str]:
    """The order of the score, as one division of whole numbers so that equal scores tie."""
    names = ("transaction_count", "antecedent_count", "consequent_count")
    both, left, right = (F.col(name).cast("double") for name in names)
    revenue = (F.col("combined_revenue") * 10_000).cast("double")
    return [(both * both * revenue / (left * left * right)).desc(), *SIDE_COLUMNS]


def _code_revenue_and_labels(lines: DataFrame) -> DataFrame:
    """Each code's revenue, and its label with the description under which it first sold."""
    products = lines.groupBy(*PRODUCT_KEY).agg(
        F.min("invoice_ts").alias("first_seen"), sum_money("revenue").alias("revenue")
    )
    first_description = F.min(F.struct("first_seen", "description"))["description"]
    return products.groupBy("stock_code").agg(
        F.format_string("%s (%s)", "stock_code", first_description).alias("label"),
        sum_money("revenue").alias("revenue"),
    )
