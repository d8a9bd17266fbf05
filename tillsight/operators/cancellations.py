"""Compute sales net of cancellations.

Cleaning drops cancellation lines but keeps the original sales, so they are deducted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import count_sum, sum_money, safe_divide
from tillsight.operators import cleaning
from tillsight.operators.reports import union_by_name
from tillsight.operators.skew import salted_join, estimate_hot_keys
from tillsight.operators.timeline import as_of_join
from tillsight.settings import CleaningSettings
from tillsight.sources.schemas import RAW_LINE_SCHEMA
from tillsight.sources.storage import materialize

_PURCHASE_KEYS = ["customer_id", "stock_code"]
# Prorated revenue cannot be represented exactly, but decimals keep its sum independent of row order.
_SHARE_TYPE = "decimal(38,16)"


def match_cancellations(
    raw: DataFrame, lines: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Return each distinct cancellation with its ``units`` and its matching purchase, if any.

    A purchase aggregates a known customer's lines for one stock code and timestamp. Each
    cancellation is as-of joined to the latest purchase at or before it. Source systems record
    cancelled quantities with either sign. Cancellations with a null stock code or timestamp, or a
    null or zero quantity, are excluded.
    """
    is_valid = ~cleaning.has_any_null("stock_code", "invoice_ts") & (
        F.col("quantity") != 0
    )
    cancellations = materialize(
        cleaning.drop_duplicate_lines(
            raw.filter(cleaning.is_cancelled(settings) & is_valid)
        )
    )
    customer_lines = lines.filter(cleaning.is_known_customer())
    cancelled_keys = materialize(cancellations.select(*_PURCHASE_KEYS).distinct())
    hot_keys = estimate_hot_keys(customer_lines, _PURCHASE_KEYS)
    purchases = (
        salted_join(
            customer_lines,
            cancelled_keys,
            _PURCHASE_KEYS,
            hot_keys,
            list(RAW_LINE_SCHEMA),
            "left_semi",
        )
        .groupBy(*_PURCHASE_KEYS, "invoice_ts")
        .agg(F.sum("quantity").alias("units"), sum_money("revenue").alias("revenue"))
    )
    return as_of_join(cancellations, purchases, _PURCHASE_KEYS, "invoice_ts").select(
        *RAW_LINE_SCHEMA,
        F.abs("quantity").alias("units"),
        F.col("mark").isNotNull().alias("has_purchase"),
        F.col("mark.invoice_ts").alias("purchase_ts"),
        F.col("mark.units").alias("purchase_units"),
        F.col("mark.revenue").alias("purchase_revenue"),
    )


def net_sales(lines: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Compute gross and net sales per stock code, given the output of :func:`match_cancellations`.

    Cancelled units are deducted up to the purchased quantity, and revenue is reduced pro rata.
    Excess units and cancellations without a purchase are counted as unmatched.
    """
    purchase_units = F.col("purchase_units")
    cancelled_units = F.col("cancelled_units")
    deducted_units = F.when(
        purchase_units > 0, F.least(cancelled_units, purchase_units)
    )
    retained_revenue = safe_divide(
        F.col("purchase_revenue") * (purchase_units - deducted_units), purchase_units
    ).cast(_SHARE_TYPE)
    adjustments = (
        cancellations.groupBy(
            *_PURCHASE_KEYS, "purchase_ts", "purchase_units", "purchase_revenue"
        )
        .agg(F.sum("units").alias("cancelled_units"))
        .select(
            "stock_code",
            cancelled_units,
            deducted_units.alias("matched_units"),
            F.when(purchase_units > 0, F.col("purchase_revenue")).alias(
                "touched_revenue"
            ),
            retained_revenue.alias("kept_revenue"),
        )
    )
    unaffected_revenue = (sum_money("revenue") - sum_money("touched_revenue")).cast(
        "double"
    )
    gross_units = count_sum("quantity")
    matched_units = count_sum("matched_units")
    return (
        union_by_name(lines.select("stock_code", "quantity", "revenue"), adjustments)
        .groupBy("stock_code")
        .agg(
            gross_units.alias("gross_units"),
            sum_money("revenue").alias("gross_revenue"),
            count_sum(cancelled_units).alias("cancelled_units"),
            matched_units.alias("matched_units"),
            (count_sum(cancelled_units) - matched_units).alias("unmatched_units"),
            (gross_units - matched_units).alias("net_units"),
            (unaffected_revenue + F.coalesce(F.sum("kept_revenue"), F.lit(0.0))).alias(
                "net_revenue"
            ),
        )
    )
