"""Estimated cost and profit.

Invoices contain no cost data, so cost is estimated as a fraction of revenue based on keywords in
the description. Every result is flagged as an estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import year_month
from tillsight.functions.exact import (
    MONEY_TYPE,
    RATIO_TYPE,
    count_sum,
    decimal_lit,
    sum_money,
    percent,
    safe_divide,
)
from tillsight.operators.cleaning import is_known_customer
from tillsight.operators.reports import join_reports, union_by_name
from tillsight.operators.rollups import without_corrections
from tillsight.settings import CostSettings
from tillsight.sources.schemas import PRODUCT_KEY

DEFAULTS = CostSettings()

COST_DISCLOSURE = (
    "Costs are estimated from keywords in product descriptions; they are not the merchant's "
    "real costs."
)

# Length of the keyword prefix used as the join key.
_KEYWORD_PREFIX_LENGTH = 3


def with_cost_ratio(df: DataFrame, settings: CostSettings = DEFAULTS) -> DataFrame:
    """Add the cost ratio of the first configured keyword that is a substring of the description."""
    description = F.col("lowered")
    matches = (
        F.when(description.contains(keyword), decimal_lit(ratio))
        for keyword, ratio in settings.keywords
    )
    ratio = F.coalesce(*matches, decimal_lit(settings.default_ratio)).cast(RATIO_TYPE)
    lowercased = df.withColumn("lowered", F.lower("description"))
    return lowercased.withColumn("estimated_cost_ratio", ratio).drop("lowered")


def line_economics(lines: DataFrame, settings: CostSettings = DEFAULTS) -> DataFrame:
    """Add unrounded cost and profit to any DataFrame with ``description`` and ``revenue``."""
    cost = F.col("revenue") * F.col("estimated_cost_ratio")
    return with_cost_ratio(lines, settings).withColumns(
        {
            "estimated_cogs": cost,
            "gross_profit": F.col("revenue") - cost,
            "is_synthetic_cogs": F.lit(True),
        }
    )


def product_economics(
    products: DataFrame, settings: CostSettings = DEFAULTS
) -> DataFrame:
    """Add cost and profit, rounded to cents, and margin to products with a ``total_revenue``."""
    revenue = F.col("total_revenue")
    return (
        with_cost_ratio(products, settings)
        .withColumn("estimated_cogs", _product_cost(F.col("estimated_cost_ratio")))
        .withColumn(
            "gross_profit",
            F.bround(revenue - F.col("estimated_cogs"), 2).cast(MONEY_TYPE),
        )
        .withColumn("gross_margin_pct", percent(F.col("gross_profit"), revenue))
        .withColumn("is_synthetic_cogs", F.lit(True))
    )


def portfolio_economics(economics: DataFrame) -> DataFrame:
    """Aggregate cost, profit and margin across all products into a single row."""
    revenue = sum_money("total_revenue")
    cost = sum_money("estimated_cogs")
    return economics.agg(
        F.bround(revenue, 2).alias("total_revenue"),
        cost.alias("total_estimated_cogs"),
        F.bround(revenue - cost, 2).alias("total_gross_profit"),
        percent(revenue - cost, revenue).alias("portfolio_gross_margin_pct"),
        F.lit(COST_DISCLOSURE).alias("disclosure"),
    )


def profit_by_country_month(
    lines: DataFrame, settings: CostSettings = DEFAULTS
) -> DataFrame:
    """Aggregate profit, orders and known customers over a cube of country and month.

    ``level`` distinguishes subtotal rows from the group of lines with a null country.
    """
    dimensions = ("country", "month_start")
    lines_with_month = lines.withColumn("month_start", F.trunc("date", "month"))
    levels = F.lit(["country_month", "country", "month", "all"])

    def aggregate_cube(df: DataFrame, *measures: Column) -> DataFrame:
        level = F.get(levels, F.grouping_id().cast("int")).alias("level")
        return df.cube(*dimensions).agg(level, *measures)

    def count_distinct_by_level(df: DataFrame, column: str, alias: str) -> DataFrame:
        distinct_values = without_corrections(df).select(*dimensions, column).distinct()
        return aggregate_cube(distinct_values, F.count_distinct(column).alias(alias))

    # A cube replicates its input once per level, so pre-aggregate each measure to the finest grain.
    sums = (
        sum_money("revenue").alias("revenue"),
        F.sum("estimated_cogs").cast("decimal(34,8)").alias("estimated_cogs"),
    )
    aggregated = join_reports(
        aggregate_cube(
            line_economics(lines_with_month, settings).groupBy(*dimensions).agg(*sums),
            *sums,
        ),
        count_distinct_by_level(lines_with_month, "invoice", "orders"),
        count_distinct_by_level(
            lines_with_month.filter(is_known_customer()), "customer_id", "customers"
        ),
        by=("level", *dimensions),
    )
    month = F.col("month_start")
    profit = F.col("revenue") - F.col("estimated_cogs")
    return aggregated.select(
        "level",
        "country",
        F.when(month.isNotNull(), year_month(F.year(month), F.month(month))).alias(
            "year_month"
        ),
        "revenue",
        "estimated_cogs",
        profit.alias("gross_profit"),
        (100 * safe_divide(profit, F.col("revenue"))).alias("gross_margin_pct"),
        "orders",
        F.coalesce("customers", F.lit(0)).alias("customers"),
    )


def compare_cost_models(
    products: DataFrame, rules: DataFrame, settings: CostSettings = DEFAULTS
) -> DataFrame:
    """Compute the portfolio margin for each ``cost_model`` in a table of keyword rules.

    A model's cost is the cost at the default ratio, corrected for the products it matches. This
    avoids cross joining products with models or rules. ``products`` should be materialized.
    """
    default_cost = _product_cost(decimal_lit(settings.default_ratio))
    corrections = _first_matching_rules(products, rules).select(
        "cost_model",
        F.lit(1).alias("matched"),
        (_product_cost(F.col("cost_ratio")) - default_cost).alias("correction"),
    )
    model_totals = (
        union_by_name(rules.select("cost_model"), corrections)
        .groupBy("cost_model")
        .agg(
            count_sum("matched").alias("n_matched"),
            sum_money("correction").alias("correction"),
        )
    )
    portfolio_totals = F.struct(
        F.count("*").alias("size"),
        sum_money("total_revenue").alias("revenue"),
        sum_money(default_cost).alias("cost"),
    )
    revenue = F.col("range.revenue")
    cost = F.col("range.cost") + F.col("correction")
    return model_totals.withColumn(
        "range", products.agg(portfolio_totals).scalar()
    ).select(
        "cost_model",
        "n_matched",
        (F.col("range.size") - F.col("n_matched")).alias("n_default"),
        revenue.alias("total_revenue"),
        cost.alias("total_estimated_cogs"),
        (revenue - cost).alias("total_gross_profit"),
        percent(revenue - cost, revenue).alias("portfolio_gross_margin_pct"),
    )


def _product_cost(cost_ratio: Column) -> Column:
    return F.bround(F.col("total_revenue") * cost_ratio, 2).cast(MONEY_TYPE)


def _first_matching_rules(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the cost ratio of the lowest-id matching rule for each matched product and model.

    A keyword can only occur where its prefix does, so the text search becomes an equi-join
    between keyword prefixes and the character n-grams of each description.
    """
    rules = rules.withColumn("lead", F.substring("keyword", 1, _KEYWORD_PREFIX_LENGTH))
    prefix_lengths = rules.agg(F.collect_set(F.length("lead"))).first()[0] or [
        _KEYWORD_PREFIX_LENGTH
    ]
    ngram_patterns = (f"(?s)(?=(.{{{length}}}))" for length in prefix_lengths)
    ngrams = (
        F.regexp_extract_all("lowered", F.lit(pattern)) for pattern in ngram_patterns
    )
    return (
        products.withColumn("lowered", F.lower("description"))
        .withColumn("lead", F.explode(F.array_distinct(F.concat(*ngrams))))
        .join(rules, "lead")
        .filter(F.contains("lowered", "keyword"))
        .groupBy("cost_model", *PRODUCT_KEY, "total_revenue")
        .agg(F.min_by("cost_ratio", "rule_id").alias("cost_ratio"))
    )
