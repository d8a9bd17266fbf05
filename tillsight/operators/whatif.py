"""What-if analysis on product economics, evaluating tables of scenarios and targets in batch.

Price elasticity of demand is not modeled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exact import decimal_lit, is_finite, sum_money
from tillsight.operators.ranking import top_n
from tillsight.operators.reports import union_by_name
from tillsight.sources.schemas import PRODUCT_KEY

SCENARIO_CONFIDENCE = 0.7

# Product eligibility thresholds for the levers, and each lever's gain as a fraction of profit or cost.
MAX_PROMOTED_PRODUCTS = 5
PROMOTE_ABOVE_MARGIN_PCT = 50
PROMOTE_ABOVE_REVENUE = 100
CLEARANCE_BELOW_MARGIN_PCT = 30
VOLUME_GAIN = 0.20
BUNDLE_GAIN = 0.15
CLEARANCE_GAIN = 0.05


def compute_scenario_impact(economics: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each scenario's revenue, cost, profit and margin with the baseline.

    Only changed stock codes are joined; all other products are covered by the baseline totals.
    ``economics`` should already be materialized.
    """
    baseline = F.struct(
        sum_money("total_revenue").alias("revenue"),
        sum_money("estimated_cogs").alias("cost"),
        sum_money("gross_profit").alias("profit"),
    )
    scenarios = _compute_scenario_deltas(economics, changes).withColumn(
        "baseline", economics.agg(baseline).scalar()
    )

    def compute_new_total(metric: str) -> Column:
        unchanged_total = F.col("baseline")[metric] - F.col(f"old_{metric}")
        return unchanged_total.cast("double") + F.col(f"new_{metric}")

    def compute_margin_pct(profit: Column, revenue: Column) -> Column:
        return F.when(revenue > 0, 100 * profit / revenue).otherwise(0.0)

    revenue, profit = (
        F.col("baseline")[name].cast("double") for name in ("revenue", "profit")
    )
    new_revenue = compute_new_total("revenue")
    new_profit = compute_new_total("revenue") - compute_new_total("cost")
    old_margin = compute_margin_pct(profit, revenue)
    new_margin = compute_margin_pct(new_profit, new_revenue)
    # Compute deltas from the changes, because subtracting two large totals would lose precision.
    rounding_residual = F.expr(
        "baseline.revenue - baseline.cost - baseline.profit"
    ).cast("double")
    delta_profit = F.col("delta_revenue") - F.col("delta_cost") + rounding_residual
    delta_margin = F.when(
        (revenue > 0) & (new_revenue > 0),
        (100 * delta_profit - old_margin * F.col("delta_revenue")) / new_revenue,
    ).otherwise(new_margin - old_margin)
    return scenarios.select(
        "scenario_id",
        revenue.alias("baseline_revenue"),
        F.col("baseline.cost").cast("double").alias("baseline_cost"),
        profit.alias("baseline_profit"),
        old_margin.alias("baseline_margin_pct"),
        new_revenue.alias("scenario_revenue"),
        compute_new_total("cost").alias("scenario_cost"),
        new_profit.alias("scenario_profit"),
        new_margin.alias("scenario_margin_pct"),
        "delta_revenue",
        "delta_cost",
        delta_profit.alias("delta_profit"),
        delta_margin.alias("delta_margin_pct"),
        F.lit(SCENARIO_CONFIDENCE).alias("confidence"),
    )


def find_available_levers(economics: DataFrame) -> DataFrame:
    """Return up to seven profit levers, in the order they are applied.

    The levers increase volume for each of the most profitable high-margin products, bundle the top
    two, then clear low-margin stock.
    """
    margin = F.col("gross_margin_pct")
    profit = F.col("gross_profit")
    is_promotable = (margin > PROMOTE_ABOVE_MARGIN_PCT) & (
        F.col("total_revenue") > PROMOTE_ABOVE_REVENUE
    )
    top_products = top_n(
        economics.filter(is_promotable),
        [profit.desc(), *PRODUCT_KEY],
        MAX_PROMOTED_PRODUCTS,
    )

    def build_lever_columns(
        priority: Column, name: str, subject: Column, gain: Column
    ) -> list[Column]:
        columns_by_alias = {
            "turn": priority,
            "lever": F.lit(name),
            "subject": subject,
            "gain": gain,
        }
        return [column.alias(alias) for alias, column in columns_by_alias.items()]

    def get_stock_code_at(position: int) -> Column:
        return F.max(F.when(F.col("position") == position, F.col("stock_code")))

    bundle_label = F.concat(get_stock_code_at(1), F.lit(" + "), get_stock_code_at(2))
    volume_df = top_products.select(
        *build_lever_columns(
            F.col("position"),
            "volume",
            F.col("stock_code"),
            profit * decimal_lit(VOLUME_GAIN),
        )
    )
    bundle_df = top_products.filter(F.col("position") <= 2).agg(
        *build_lever_columns(
            F.lit(MAX_PROMOTED_PRODUCTS + 1),
            "bundle",
            bundle_label,
            F.sum(profit) * decimal_lit(BUNDLE_GAIN),
        )
    )
    clearance_gain = F.sum("estimated_cogs") * decimal_lit(CLEARANCE_GAIN)
    clearance_df = economics.filter(margin < CLEARANCE_BELOW_MARGIN_PCT).agg(
        *build_lever_columns(
            F.lit(MAX_PROMOTED_PRODUCTS + 2), "clearance", F.lit(None), clearance_gain
        )
    )
    levers = union_by_name(
        volume_df,
        bundle_df.dropna(subset="subject"),
        clearance_df.dropna(subset="gain"),
    )
    priority_window = Window.orderBy("turn")
    return levers.select(
        F.row_number().over(priority_window).alias("step"),
        "lever",
        "subject",
        "gain",
        F.sum("gain").over(priority_window).alias("achieved"),
    )


def select_profit_levers(economics: DataFrame, targets: DataFrame) -> DataFrame:
    """Select levers in order until each incremental profit target is met or exceeded.

    Any shortfall is reported as a final ``gap`` row. ``economics`` should already be materialized.
    """
    target = F.col("target_profit")

    def build_step(
        name: Column,
        subject: Column,
        profit_before: Column,
        gain: Column,
        profit_after: Column,
    ) -> Column:
        return F.struct(
            name.alias("lever"),
            subject.cast("string").alias("subject"),
            profit_before.cast("double").alias("before"),
            gain.cast("double").alias("profit_impact"),
            profit_after.cast("double").alias("achieved_profit"),
        )

    def lever_to_step(row: Column) -> Column:
        return build_step(
            row.lever, row.subject, row.achieved - row.gain, row.gain, row.achieved
        )

    levers = find_available_levers(economics).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("*"))), lever_to_step)
    )
    total_gain = F.coalesce(
        F.try_element_at("levers", F.lit(-1))["achieved_profit"], F.lit(0.0)
    )
    gap_step = build_step(
        F.lit("gap"), F.lit(None), total_gain, target - total_gain, target
    )
    return (
        targets.filter(is_finite(target) & (target > 0) & economics.exists())
        .withColumn("levers", levers.scalar())
        .select(
            "*", F.posexplode(F.array_append("levers", gap_step)).alias("at", "taken")
        )
        .filter(F.col("taken.before") < target)
        .select(
            "target_id",
            (F.col("at") + 1).alias("step"),
            "taken.lever",
            "taken.subject",
            "taken.profit_impact",
            "taken.achieved_profit",
            (F.col("taken.lever") == "gap").alias("is_gap_fill"),
        )
    )


def _compute_scenario_deltas(economics: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute old, new and delta revenue and cost over each scenario's changed stock codes."""
    change_cols = ("volume_change_pct", "price_change_pct", "discount_pct")
    sanitized_values = (
        F.when(is_finite(F.col(name)), F.col(name)).otherwise(0.0)
        for name in change_cols
    )
    latest_changes = changes.groupBy("scenario_id", "stock_code").agg(
        *(
            F.max_by(value, "seq").alias(name)
            for name, value in zip(change_cols, sanitized_values)
        )
    )
    stock_code_totals = economics.groupBy("stock_code").agg(
        sum_money("total_revenue").alias("revenue"),
        sum_money("estimated_cogs").alias("cost"),
    )
    volume, price, discount = map(F.col, change_cols)
    # Factors stay in percent until the end, so that +25% and -20% cancel exactly.
    factors = {
        "revenue": ((100 + volume) * (100 + price) * (100 - discount), 100**3),
        "cost": (100 + volume, 100),
    }
    agg_exprs = []
    for metric, (factor, scale) in factors.items():
        old_value = F.coalesce(F.col(metric).cast("double"), F.lit(0.0))
        agg_exprs += [
            sum_money(metric).alias(f"old_{metric}"),
            F.sum(old_value * factor / scale).alias(f"new_{metric}"),
            F.sum(old_value * (factor - scale) / scale).alias(f"delta_{metric}"),
        ]
    return (
        latest_changes.join(stock_code_totals, "stock_code", "left")
        .groupBy("scenario_id")
        .agg(*agg_exprs)
    )
