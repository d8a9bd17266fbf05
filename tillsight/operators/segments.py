"""Customer segmentation by recency, frequency and monetary value (RFM).

Scoring computes a few quantile cutoffs first and then compares each customer against them, which
avoids joining customers back to their ranks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import subtract_months, full_days_between
from tillsight.functions.exact import (
    MONEY_TYPE,
    sum_money,
    percent,
    safe_divide,
    round_ratio,
)
from tillsight.operators.cleaning import is_known_customer
from tillsight.operators.economics import line_economics
from tillsight.operators.ranking import rank, top_n_per_group
from tillsight.operators.skew import (
    SALT_COLUMN,
    salt_rows,
    replicate_by_salt,
    estimate_hot_keys,
)
from tillsight.session import run_concurrently
from tillsight.settings import CostSettings, RfmSettings
from tillsight.sources.schemas import PRODUCT_KEY
from tillsight.sources.storage import materialize

DEFAULT_RFM_SETTINGS = RfmSettings()

QUARTILES = [0.25, 0.5, 0.75]
RFM_METRICS = ("recency_days", "frequency", "monetary")
NOT_YET_A_CUSTOMER = "Not Yet A Customer"

# Segment names by recency quartile, for frequency quartiles 1, 2, and 3 or higher.
SEGMENTS_BY_RECENCY_QUARTILE = {
    4: ("New Customers", "Potential Loyalists", "Champions"),
    3: ("New Customers", "Potential Loyalists", "Loyal Customers"),
    2: ("About To Sleep", "Needs Attention", "At Risk"),
    1: ("Lost Customers", "Hibernating", "Cant Lose Them"),
}

SEGMENT_DESCRIPTIONS = {
    "Champions": "Frequent buyers whose last order is among the newest",
    "Loyal Customers": "Frequent buyers who ordered fairly recently",
    "Potential Loyalists": "Active buyers who are starting to come back",
    "New Customers": "Active buyers with very few orders so far",
    "At Risk": "Frequent buyers who are overdue for an order",
    "Needs Attention": "Occasional buyers who are overdue for an order",
    "About To Sleep": "Rare buyers who are drifting away",
    "Cant Lose Them": "Once frequent buyers who have been silent the longest",
    "Hibernating": "Occasional buyers who have been silent the longest",
    "Lost Customers": "Rare buyers who have been silent the longest",
}


def spend_sort_order() -> list[Column | str]:
    """Return the sort order for ranking customers: spend descending, then customer ID."""
    return [F.desc("monetary"), "customer_id"]


def compute_rfm_values(
    lines: DataFrame, settings: RfmSettings = DEFAULT_RFM_SETTINGS
) -> DataFrame:
    """Compute the last purchase time, recency, order count and spend of each known customer."""
    customers = (
        lines.filter(is_known_customer())
        .groupBy("customer_id")
        .agg(
            F.max("invoice_ts").alias("last_purchase"),
            F.count_distinct("invoice").alias("frequency"),
            sum_money("revenue").alias("monetary"),
        )
    )
    return with_recency(materialize(customers), settings)


def with_recency(
    customers: DataFrame, settings: RfmSettings = DEFAULT_RFM_SETTINGS
) -> DataFrame:
    """Add ``recency_days``, in full days as of the latest purchase overall plus the snapshot offset."""
    latest_purchase = customers.agg(F.max("last_purchase").cast("string")).first()[0]
    days_inactive = full_days_between(
        F.col("last_purchase"), F.lit(latest_purchase).cast("timestamp_ntz")
    )
    recency = (days_inactive + settings.snapshot_offset_days).alias("recency_days")
    return customers.select(
        "customer_id", "last_purchase", recency, "frequency", "monetary"
    )


def compute_recency_score(
    rfm_df: DataFrame, num_bins: int = DEFAULT_RFM_SETTINGS.recency_bins
) -> Column:
    """Score recency from 1 to ``num_bins`` (most recent). Ties get the same score."""
    # The exact percentile keeps one counter per distinct value: at most one per calendar day.
    quantiles = [i / num_bins for i in range(1, num_bins + 1)]
    cutoffs = rfm_df.agg(F.percentile("recency_days", quantiles)).first()[0] or []
    # Round so that floating-point error in quantiles like 1/3 cannot put a cutoff just below a whole day.
    return num_bins - _count_cutoffs_below(
        F.col("recency_days"), (F.lit(round(cutoff, 6)) for cutoff in cutoffs[:-1])
    )


def compute_rank_score(rfm_df: DataFrame, metric_col: str, num_bins: int) -> Column:
    """Score customers by rank into equal-sized bins, from 1 (lowest) to ``num_bins``.

    Ties are broken by customer ID, so the bins stay balanced even when most customers share a value.
    """
    sort_keys_df = rfm_df.select(
        F.col(metric_col).cast(MONEY_TYPE).alias("value"), "customer_id"
    )
    ranking = rank(sort_keys_df, sort_keys_df.columns)
    boundary_rows = ranking.at(
        [1 + (ranking.size - 1) * i // num_bins for i in range(1, num_bins)]
    )

    def build_sort_key(value: Column, customer_id: Column) -> Column:
        return F.struct(
            value.cast(MONEY_TYPE).alias("value"), customer_id.alias("customer_id")
        )

    cutoffs = (
        build_sort_key(F.lit(row.value), F.lit(row.customer_id))
        for row in boundary_rows
    )
    return 1 + _count_cutoffs_below(
        build_sort_key(F.col(metric_col), F.col("customer_id")), cutoffs
    )


def compute_customer_segments(
    lines: DataFrame, settings: RfmSettings = DEFAULT_RFM_SETTINGS
) -> DataFrame:
    """Compute each known customer's RFM values and ``segment``, without ranking by spend."""
    return _with_segment(compute_rfm_values(lines, settings), settings)


def rfm_segments(
    lines: DataFrame, settings: RfmSettings = DEFAULT_RFM_SETTINGS
) -> DataFrame:
    """Return each known customer's RFM scores, segment and segment description."""
    rfm_df = compute_rfm_values(lines, settings)
    segmented_df, monetary_score = run_concurrently(
        rfm_df.sparkSession,
        lambda: _with_segment(rfm_df, settings),
        lambda: compute_rank_score(rfm_df, "monetary", settings.monetary_bins),
    )
    descriptions = F.map_from_arrays(
        F.lit(list(SEGMENT_DESCRIPTIONS)), F.lit(list(SEGMENT_DESCRIPTIONS.values()))
    )
    score_cols = ("r_score", "f_score", "m_score")
    return segmented_df.withColumn("m_score", monetary_score).select(
        *rfm_df.columns,
        *score_cols,
        F.concat_ws("", *score_cols).alias("rfm_score"),
        "segment",
        descriptions[F.col("segment")].alias("segment_description"),
    )


def compute_approx_rfm_scores(rfm_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Score customers against approximate quartiles, computed in one pass without a sort.

    Each cutoff has a relative rank error of at most ``1 / accuracy``. Ties always get the same
    score, so the bins can be uneven. Every row includes the cutoffs that were used.
    """
    recency, frequency, monetary = (F.col(name).cast("double") for name in RFM_METRICS)
    quartiles_row = rfm_df.agg(
        F.percentile_approx(recency, QUARTILES, accuracy).alias("recency_cuts"),
        F.percentile_approx(frequency, QUARTILES, accuracy).alias("frequency_cuts"),
        F.percentile_approx(monetary, QUARTILES, accuracy).alias("monetary_cuts"),
    ).first()
    cutoffs = {
        name: [F.lit(cutoff) for cutoff in values or []]
        for name, values in quartiles_row.asDict().items()
    }
    return rfm_df.select(
        "customer_id",
        *RFM_METRICS,
        (4 - _count_cutoffs_below(recency, cutoffs["recency_cuts"])).alias("r_score"),
        (1 + _count_cutoffs_below(frequency, cutoffs["frequency_cuts"])).alias(
            "f_score"
        ),
        (1 + _count_cutoffs_below(monetary, cutoffs["monetary_cuts"])).alias("m_score"),
        *(
            F.array(*values).cast("array<double>").alias(name)
            for name, values in cutoffs.items()
        ),
    )


def summarize_segments(customers: DataFrame) -> DataFrame:
    """Compute the customer count, average RFM values, revenue and revenue share per segment."""
    segments = customers.groupBy("segment").agg(
        F.count("*").alias("n_customers"),
        *(
            round_ratio(F.sum(name), F.count("*"), 1).alias(f"avg_{name}")
            for name in RFM_METRICS
        ),
        sum_money("monetary").alias("total_revenue"),
    )
    # An unpartitioned window is safe here because there are at most ten segments.
    with_grand_total = segments.withColumn(
        "whole", F.sum("total_revenue").over(Window.partitionBy())
    )
    revenue_pct = percent(F.col("total_revenue"), F.col("whole"))
    return with_grand_total.withColumn("revenue_pct", revenue_pct).drop("whole")


def segment_migration(
    lines: DataFrame, months: int = 3, settings: RfmSettings = DEFAULT_RFM_SETTINGS
) -> DataFrame:
    """Compute the customer count and recent revenue for each segment-to-segment transition.

    Previous segments are computed as of ``months`` months before the last sale.
    """
    cutoff = lines.agg(subtract_months(F.max("invoice_ts"), months)).scalar()
    orders = materialize(
        lines.filter(is_known_customer())
        .withColumn("is_recent", F.col("invoice_ts") >= cutoff)
        .groupBy("customer_id", "invoice", "is_recent")
        .agg(
            F.max("invoice_ts").alias("invoice_ts"),
            sum_money("revenue").alias("revenue"),
        )
    )
    current_df, previous_df = run_concurrently(
        lines.sparkSession,
        lambda: compute_customer_segments(orders, settings),
        lambda: compute_customer_segments(orders.filter(~F.col("is_recent")), settings),
    )
    previous_segments = previous_df.select(
        "customer_id",
        F.col("segment").alias("was"),
        F.col("monetary").alias("had_spent"),
    )
    recent_spend = F.col("monetary") - F.coalesce("had_spent", F.lit(0))
    return (
        current_df.join(previous_segments, "customer_id", "left")
        .groupBy(
            F.coalesce("was", F.lit(NOT_YET_A_CUSTOMER)).alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("n_customers"),
            sum_money(recent_spend).alias("recent_revenue"),
        )
    )


def segment_top_products(
    lines: DataFrame,
    customers: DataFrame,
    n: int = 10,
    costs: CostSettings = CostSettings(),
) -> DataFrame:
    """Return the top ``n`` products by estimated gross profit for each segment."""
    # The aggregation and join share one shuffle. Very large accounts are salted by product to avoid skew.
    known_lines = lines.filter(is_known_customer())
    customer_key = ["customer_id"]
    hot_keys_df = estimate_hot_keys(known_lines, customer_key)
    replicated_segments = replicate_by_salt(
        customers.select(*customer_key, "segment"), customer_key, hot_keys_df
    )
    purchases = (
        salt_rows(known_lines, customer_key, hot_keys_df, by=PRODUCT_KEY)
        .repartition(*customer_key, SALT_COLUMN)
        .groupBy(*customer_key, SALT_COLUMN, *PRODUCT_KEY)
        .agg(sum_money("revenue").alias("revenue"))
    )
    sales = (
        purchases.join(replicated_segments, [*customer_key, SALT_COLUMN])
        .groupBy("segment", *PRODUCT_KEY)
        .agg(sum_money("revenue").alias("revenue"), F.count("*").alias("n_customers"))
    )
    products = materialize(
        line_economics(sales, costs).select(*sales.columns, "gross_profit")
    )
    segment_totals = products.groupBy("segment").agg(
        F.sum("gross_profit").alias("segment_profit")
    )
    top_products = top_n_per_group(
        products, "segment", [F.desc("gross_profit"), *PRODUCT_KEY], n
    )
    profit_share_pct = 100 * safe_divide(F.col("gross_profit"), F.col("segment_profit"))
    return top_products.join(F.broadcast(segment_totals), "segment").select(
        "segment",
        "position",
        *PRODUCT_KEY,
        "revenue",
        "gross_profit",
        "n_customers",
        profit_share_pct.alias("profit_share_pct"),
    )


def _with_segment(rfm_df: DataFrame, settings: RfmSettings) -> DataFrame:
    recency_score, frequency_score = run_concurrently(
        rfm_df.sparkSession,
        lambda: compute_recency_score(rfm_df, settings.recency_bins),
        lambda: compute_rank_score(rfm_df, "frequency", settings.frequency_bins),
    )
    segment_names = F.lit(
        [
            list(SEGMENTS_BY_RECENCY_QUARTILE[quartile])
            for quartile in sorted(SEGMENTS_BY_RECENCY_QUARTILE)
        ]
    )
    recency_quartile = _score_to_quartile("r_score", settings.recency_bins)
    frequency_quartile = _score_to_quartile("f_score", settings.frequency_bins)
    segment = segment_names[recency_quartile - 1][
        F.least(frequency_quartile, F.lit(3)) - 1
    ]
    scored_df = rfm_df.withColumns(
        {"r_score": recency_score, "f_score": frequency_score}
    )
    return scored_df.withColumn("segment", segment)


def _score_to_quartile(score_col: str, num_bins: int) -> Column:
    return F.ceil(F.col(score_col) * 4 / num_bins).cast("int")


def _count_cutoffs_below(value: Column, cutoffs: Iterable[Column]) -> Column:
    return sum(((value > cutoff).cast("int") for cutoff in cutoffs), F.lit(0))
