"""Generate recommendations with supporting evidence, an estimated impact and a priority score.

Each generator adds ``RECOMMENDATION_COLUMNS`` to its qualifying source rows, so the results can be
unioned into a single feed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import (
    MONEY_TYPE,
    RATIO_TYPE,
    decimal_lit,
    is_finite,
    round_double,
)
from tillsight.operators.baskets.rules import LABEL_COLUMNS, SIDE_COLUMNS
from tillsight.operators.ranking import rank
from tillsight.operators.reports import join_reports, union_by_name
from tillsight.sources.schemas import PRODUCT_KEY

# Revenue impact at which the impact score is capped, and the weights of the priority components.
MAX_SCORE_IMPACT = 1000
IMPACT_WEIGHT = 50
CONFIDENCE_WEIGHT = 30
ACTIONABILITY_WEIGHT = 20

CHURN_RISK_SEGMENTS = ("At Risk", "Needs Attention", "Hibernating")

ESTIMATE_COLUMNS = (
    "estimated_revenue_impact",
    "estimated_profit_impact",
    "confidence",
    "priority_score",
)
RECOMMENDATION_COLUMNS = (
    "id",
    "type",
    "subject",
    "title",
    "rationale",
    "recommended_action",
    "evidence",
    *ESTIMATE_COLUMNS,
    "assumptions",
    "source_modules",
)


@dataclass(frozen=True)
class ActionTemplate:
    """Shared settings for one recommendation type. ``%s`` is a placeholder for the subject.

    ``uplift`` is the assumed gain as a fraction of the revenue at stake. ``evidence`` maps source
    columns to their descriptions. ``turn`` is the tie-breaker between types of equal priority.
    """

    type: str
    id_prefix: str
    turn: int
    uplift: float
    actionability: float
    title: str
    rationale: str
    advice: str
    at_stake: str
    evidence: Mapping[str, str]
    sources: tuple[str, ...]


_RULE_EVIDENCE = {
    "rule_confidence": "Share of baskets with the first products that also hold the second",
    "transaction_count": "Baskets seen with all of these products",
}
_DAYS_LEFT_EVIDENCE = {
    "days_of_inventory_remaining": "Selling days that the counted stock covers"
}

BUNDLE = ActionTemplate(
    type="PRODUCT_BUNDLE",
    id_prefix="BNDL",
    turn=1,
    uplift=0.05,
    actionability=0.9,
    title="Sell as a set: %s",
    rationale="These products share a basket far more often than chance would have it.",
    advice="List %s as one item at a set price.",
    at_stake="the combined revenue of the products",
    evidence={
        "lift": "How many times more often than by chance they meet",
        **_RULE_EVIDENCE,
    },
    sources=("baskets",),
)
CROSS_SELL = ActionTemplate(
    type="CROSS_SELL",
    id_prefix="CRS",
    turn=2,
    uplift=0.10,
    actionability=0.8,
    title="Suggest at checkout: %s",
    rationale="Most buyers of the first products take the second as well.",
    advice="Add a checkout prompt for %s.",
    at_stake="the combined revenue of the products",
    evidence=_RULE_EVIDENCE,
    sources=("baskets",),
)
REPLENISHMENT = ActionTemplate(
    type="INVENTORY_REPLENISHMENT",
    id_prefix="INV",
    turn=3,
    uplift=0.10,
    actionability=0.9,
    title="Running out: %s",
    rationale="The product sells well, and its stock will not outlast a delivery.",
    advice="Place a supplier order for %s now.",
    at_stake="the revenue of the product",
    evidence={
        "stockout_risk": "Risk of an empty shelf before the next delivery",
        "avg_daily_units": "Units sold on a day with sales",
        **_DAYS_LEFT_EVIDENCE,
    },
    sources=("inventory", "economics"),
)
SLOW_STOCK = ActionTemplate(
    type="SLOW_MOVING_STOCK",
    id_prefix="SLW",
    turn=3,
    uplift=0.05,
    actionability=0.8,
    title="Piling up: %s",
    rationale="The product sells slowly, and its stock ties up money for months.",
    advice="Mark %s down to cost and stop reordering it.",
    at_stake="the revenue of the product",
    evidence={
        "velocity_label": "Daily demand against the rest of the range",
        **_DAYS_LEFT_EVIDENCE,
    },
    sources=("inventory",),
)
RETENTION = ActionTemplate(
    type="CUSTOMER_RETENTION",
    id_prefix="RET",
    turn=4,
    uplift=0.05,
    actionability=0.85,
    title="Slipping away: %s",
    rationale="These customers used to order and have been silent for longer than most.",
    advice="Send the %s segment a personal offer to come back.",
    at_stake="what the segment has spent",
    evidence={
        "segment": "Group by recency and frequency of orders",
        "n_customers": "Customers in the segment",
        "total_revenue": "What they have spent so far",
    },
    sources=("segments",),
)
SEASONAL = ActionTemplate(
    type="SEASONAL_OPPORTUNITY",
    id_prefix="SSN",
    turn=5,
    uplift=0.10,
    actionability=0.9,
    title="Get ready for %s",
    rationale="The fourth quarter sells clearly more than its even share of the year.",
    advice="Have stock, staff and campaigns in place before %s begins.",
    at_stake="the seasonal uplift",
    evidence={
        "q4_uplift_pct": "Percent by which the fourth quarter exceeds an even quarter",
        "busiest_month": "Month of the year with the most revenue",
    },
    sources=("seasonality",),
)
PROFIT = ActionTemplate(
    type="PROFIT_OPPORTUNITY",
    id_prefix="PRF",
    turn=6,
    uplift=0.15,
    actionability=0.8,
    title="Worth promoting: %s",
    rationale="The product has proven demand and keeps much of its price as estimated profit.",
    advice="Give %s a better place in the shop and in campaigns.",
    at_stake="the revenue of the product",
    evidence={
        "gross_margin_pct": "Estimated profit as a percentage of revenue",
        "total_revenue": "Revenue of the product so far",
    },
    sources=("economics",),
)


def compute_priority_score(
    impact: Column, confidence: Column, actionability: Column, impact_cap: Column
) -> Column:
    """Compute a weighted score out of 100 from capped impact, confidence and actionability."""
    impact_ratio = F.try_divide(impact, impact_cap)
    clamped_ratio = (
        F.when(impact_ratio > 1, 1).when(impact_ratio < 0, 0).otherwise(impact_ratio)
    )
    return (
        clamped_ratio * IMPACT_WEIGHT
        + confidence * CONFIDENCE_WEIGHT
        + actionability * ACTIONABILITY_WEIGHT
    )


def score_proposals(proposals: DataFrame) -> DataFrame:
    """Add ``priority_score`` to staff proposals; null if an estimate is missing or non-finite."""
    impact_cap = F.coalesce("impact_reference", F.lit(MAX_SCORE_IMPACT))
    score_inputs = (
        F.col("expected_revenue"),
        F.col("confidence"),
        F.col("actionability"),
        impact_cap,
    )
    score = compute_priority_score(
        *(F.when(is_finite(value), value) for value in score_inputs)
    )
    return proposals.withColumn("priority_score", round_double(score, 2))


def bundle_recommendations(top_rules: DataFrame) -> DataFrame:
    """Recommend product bundles from high-lift association rules."""
    rules = _rename_evidence_columns(top_rules).filter(
        "lift >= 2 AND rule_confidence >= 0.3 AND transaction_count >= 30"
    )
    return _recommend_for_rules(
        rules, BUNDLE, F.least(F.col("rule_confidence") + decimal_lit(0.2), F.lit(1))
    )


def cross_sell_recommendations(top_rules: DataFrame) -> DataFrame:
    """Recommend cross-selling the consequents of high-confidence association rules."""
    rules = _rename_evidence_columns(top_rules).filter(
        "rule_confidence >= 0.5 AND transaction_count >= 20"
    )
    return _recommend_for_rules(rules, CROSS_SELL, F.col("rule_confidence"))


def replenishment_recommendations(products: DataFrame) -> DataFrame:
    """Recommend restocking good sellers at high stockout risk, given stock risk and economics."""
    low_stock = products.filter(
        "stockout_risk = 'HIGH' AND velocity_label != 'slow_moving'"
    )
    return _recommend_for_products(
        low_stock, REPLENISHMENT, F.col("gross_margin_pct"), confidence=0.7
    )


def slow_stock_recommendations(products: DataFrame) -> DataFrame:
    """Recommend clearing overstocked slow movers at cost, given their stock risk."""
    counted_products = products.dropna(subset="on_hand_units")
    overstocked = counted_products.filter(
        "overstock_risk = 'HIGH' AND velocity_label = 'slow_moving'"
    )
    return _recommend_for_products(overstocked, SLOW_STOCK, F.lit(0), confidence=0.8)


def profit_recommendations(products: DataFrame) -> DataFrame:
    """Recommend promoting high-margin products with sufficient revenue, given their economics."""
    high_margin = products.filter("gross_margin_pct > 60 AND total_revenue > 500")
    return _recommend_for_products(
        high_margin, PROFIT, F.col("gross_margin_pct"), confidence=0.6
    )


def retention_recommendations(segments: DataFrame) -> DataFrame:
    """Recommend win-back campaigns for large enough churn-risk segments in a segment summary."""
    at_risk_segments = segments.filter(F.col("segment").isin(*CHURN_RISK_SEGMENTS))
    return _recommend(
        at_risk_segments.filter("n_customers > 10 AND total_revenue > 0"),
        RETENTION,
        subject=F.col("segment"),
        at_stake=F.col("total_revenue"),
        margin_pct=F.lit(30),
        confidence=decimal_lit(0.75),
    )


def seasonal_recommendations(peaks: DataFrame) -> DataFrame:
    """Recommend preparing for Q4 if the peak period summary shows an uplift above 15%."""
    uplift = (F.col("q4_uplift_pct") / 100).cast(RATIO_TYPE)
    return _recommend(
        peaks.filter("q4_uplift_pct > 15"),
        SEASONAL,
        subject=F.lit("Q4"),
        at_stake=F.col("total_revenue") * uplift,
        margin_pct=F.lit(40),
        confidence=decimal_lit(0.85),
    )


def recommendation_feed(
    products: DataFrame,
    segments: DataFrame,
    peaks: DataFrame,
    top_rules: DataFrame | None = None,
) -> DataFrame:
    """Union all recommendations and rank by descending priority, with no deduplication or limit.

    ``products`` must include both stock risk and economics columns. Bundle and cross-sell
    recommendations are skipped if ``top_rules`` is None.
    """
    feeds = [
        replenishment_recommendations(products),
        slow_stock_recommendations(products),
        retention_recommendations(segments),
        seasonal_recommendations(peaks),
        profit_recommendations(products),
    ]
    if top_rules is not None:
        feeds += [
            bundle_recommendations(top_rules),
            cross_sell_recommendations(top_rules),
        ]
    combined = union_by_name(
        *(feed.select(*RECOMMENDATION_COLUMNS, "turn", "precedence") for feed in feeds)
    )
    ranked = rank(
        combined, [F.desc("priority_score"), "turn", "precedence", "subject", "id"]
    ).rows
    return ranked.select("position", *RECOMMENDATION_COLUMNS).withColumnRenamed(
        "rationale", "description"
    )


def diff_feeds(old_feed: DataFrame, new_feed: DataFrame) -> DataFrame:
    """Classify each (type, subject) key in two feeds as added, dropped, changed or unchanged.

    Only estimates are compared; position changes are ignored. Duplicate keys within a feed are
    resolved by keeping the entry with the lowest position.
    """
    key = ("type", "subject")
    output_cols = ("position", "priority_score", "estimated_revenue_impact")
    first_entry = F.min(F.struct("position", *ESTIMATE_COLUMNS))
    feeds = {"old": old_feed, "new": new_feed}
    deduplicated = (
        feed.groupBy(*key).agg(first_entry.alias(side)) for side, feed in feeds.items()
    )
    old_estimates, new_estimates = (
        F.col(side).dropFields("position") for side in feeds
    )
    change_type = (
        F.when(old_estimates.isNull(), "added")
        .when(new_estimates.isNull(), "dropped")
        .when(old_estimates == new_estimates, "unchanged")
        .otherwise("changed")
    )
    metrics = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in output_cols
        for side in feeds
    )
    return join_reports(*deduplicated, by=key).select(
        *key, change_type.alias("change"), *metrics
    )


def _rename_evidence_columns(top_rules: DataFrame) -> DataFrame:
    column_mapping = {"position": "rule_position", "confidence": "rule_confidence"}
    return top_rules.withColumnsRenamed(column_mapping)


def _recommend_for_rules(
    rules: DataFrame, template: ActionTemplate, confidence: Column
) -> DataFrame:
    return _recommend(
        rules,
        template,
        subject=F.concat_ws(" => ", *LABEL_COLUMNS),
        at_stake=F.col("combined_revenue"),
        margin_pct=F.lit(45),
        confidence=confidence,
        key=SIDE_COLUMNS,
        precedence=F.col("rule_position"),
    )


def _recommend_for_products(
    products: DataFrame, template: ActionTemplate, margin_pct: Column, confidence: float
) -> DataFrame:
    return _recommend(
        products,
        template,
        subject=F.format_string("%s (%s)", *PRODUCT_KEY),
        at_stake=F.col("total_revenue"),
        margin_pct=margin_pct,
        confidence=decimal_lit(confidence),
        key=PRODUCT_KEY,
    )


def _recommend(
    source: DataFrame,
    template: ActionTemplate,
    *,
    subject: Column,
    at_stake: Column,
    margin_pct: Column,
    confidence: Column,
    key: Sequence[str] = ("subject",),
    precedence: Column | None = None,
) -> DataFrame:
    """Add the recommendation columns. The ID is a deterministic hash of the ``key`` columns.

    Priority ties are broken by ascending ``precedence``, or by descending ``at_stake`` by default.
    """
    revenue_impact = (at_stake * decimal_lit(template.uplift)).cast("decimal(28,8)")
    profit_impact = revenue_impact * (margin_pct / 100).cast("decimal(9,4)")
    with_estimates = source.withColumns(
        {
            "subject": subject,
            "estimated_revenue_impact": F.bround(revenue_impact, 2),
            "estimated_profit_impact": F.bround(profit_impact, 2),
            "confidence": confidence.cast(RATIO_TYPE),
            "precedence": (-at_stake if precedence is None else precedence).cast(
                MONEY_TYPE
            ),
        }
    )
    score = compute_priority_score(
        F.col("estimated_revenue_impact"),
        F.col("confidence"),
        decimal_lit(template.actionability),
        F.lit(MAX_SCORE_IMPACT),
    )
    evidence = (
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).cast("string").alias("value"),
            F.lit(interpretation).alias("interpretation"),
        )
        for name, interpretation in template.evidence.items()
    )
    key_hash = F.substring(F.sha2(F.to_json(F.struct(*key)), 256), 1, 32)
    assumption = f"Acting gains {template.uplift:.0%} of {template.at_stake}; this is an estimate."
    return with_estimates.withColumns(
        {
            "id": F.concat(F.lit(f"{template.id_prefix}-"), key_hash),
            "type": F.lit(template.type),
            "turn": F.lit(template.turn),
            "title": F.format_string(template.title, "subject"),
            "rationale": F.lit(template.rationale),
            "recommended_action": F.format_string(template.advice, "subject"),
            "evidence": F.array(*evidence),
            "priority_score": F.bround(score, 2),
            "assumptions": F.lit([assumption]),
            "source_modules": F.lit(list(template.sources)),
        }
    )
