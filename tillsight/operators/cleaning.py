"""Transform raw invoice lines into the clean fact table that every analysis reads.

Strings are compared exactly, with no trimming or case normalization.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import day_name
from tillsight.functions.exact import decimal_lit
from tillsight.settings import CleaningSettings
from tillsight.sources.schemas import (
    CLEAN_LINE_SCHEMA,
    RAW_LINE_SCHEMA,
    UNKNOWN_CUSTOMER,
    require_columns,
)

DEFAULTS = CleaningSettings()


def is_cancelled(settings: CleaningSettings = DEFAULTS) -> Column:
    """Check whether the invoice number starts with the cancellation prefix (case-insensitive)."""
    if not settings.cancellation_prefix:
        return F.lit(False)
    char_matches = (
        F.substring("invoice", pos, 1).isin(char.upper(), char.lower())
        for pos, char in enumerate(settings.cancellation_prefix, start=1)
    )
    return reduce(operator.and_, char_matches, F.col("invoice").isNotNull())


def is_low_quantity(settings: CleaningSettings = DEFAULTS) -> Column:
    """Check whether the quantity is below the minimum; null if the quantity is null."""
    return F.col("quantity") < settings.min_quantity


def is_low_price(settings: CleaningSettings = DEFAULTS) -> Column:
    """Check whether the unit price is below the minimum; null if the price is null."""
    return F.col("unit_price") < decimal_lit(settings.min_unit_price)


def has_any_null(*columns: str) -> Column:
    """Check whether any of the columns is null."""
    return reduce(operator.or_, (F.col(name).isNull() for name in columns))


def is_known_customer() -> Column:
    """Check whether a raw or clean line has a known customer ID."""
    return F.col("customer_id") != UNKNOWN_CUSTOMER


def rejection_conditions(settings: CleaningSettings = DEFAULTS) -> dict[str, Column]:
    """Map each rejection reason to its condition, in priority order. Conditions are never null."""
    return {
        "cancelled": is_cancelled(settings),
        "bad_quantity": has_any_null("quantity") | is_low_quantity(settings),
        "bad_price": has_any_null("unit_price") | is_low_price(settings),
        "missing_description": has_any_null("description")
        & F.lit(settings.drop_missing_description),
        "missing_key": has_any_null("invoice", "stock_code", "invoice_ts"),
    }


def rejection_reason(settings: CleaningSettings = DEFAULTS) -> Column:
    """Return the first matching rejection reason, or null if the line is valid."""
    return F.coalesce(
        *(
            F.when(condition, reason)
            for reason, condition in rejection_conditions(settings).items()
        )
    )


def drop_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate lines on all eight raw columns.

    Map-side deduplication runs before the shuffle, so a heavily duplicated line does not cause skew.
    """
    return require_columns(raw, RAW_LINE_SCHEMA).distinct()


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Deduplicate like :func:`drop_duplicate_lines`, adding each line's occurrence count as ``copies``."""
    return (
        require_columns(raw, RAW_LINE_SCHEMA)
        .groupBy(*RAW_LINE_SCHEMA)
        .agg(F.count("*").alias("copies"))
    )


def drop_cancellations(
    raw: DataFrame, settings: CleaningSettings = DEFAULTS
) -> DataFrame:
    """Remove the lines of cancellation invoices."""
    return raw.filter(~is_cancelled(settings))


def drop_bad_quantity(
    raw: DataFrame, settings: CleaningSettings = DEFAULTS
) -> DataFrame:
    """Remove lines with a null or below-minimum quantity, such as returns and write-offs."""
    return raw.filter(~is_low_quantity(settings))


def drop_bad_price(raw: DataFrame, settings: CleaningSettings = DEFAULTS) -> DataFrame:
    """Remove lines with a null or below-minimum price, such as free items and adjustments."""
    return raw.filter(~is_low_price(settings))


def drop_incomplete_lines(
    raw: DataFrame, settings: CleaningSettings = DEFAULTS
) -> DataFrame:
    """Remove lines missing an invoice number, stock code, timestamp or, if configured, description."""
    conditions = rejection_conditions(settings)
    return raw.filter(~(conditions["missing_description"] | conditions["missing_key"]))


def fill_unknown_customer(lines: DataFrame) -> DataFrame:
    """Fill null customer IDs with a placeholder, so that anonymous sales stay in the totals."""
    return lines.withColumn(
        "customer_id", F.coalesce("customer_id", F.lit(UNKNOWN_CUSTOMER))
    )


def filter_valid_lines(
    raw: DataFrame, settings: CleaningSettings = DEFAULTS
) -> DataFrame:
    """Return the raw lines that pass validation, without deduplicating.

    This needs no shuffle and is sufficient for analyses that only use item co-occurrence.
    """
    is_rejected = reduce(operator.or_, rejection_conditions(settings).values())
    return require_columns(raw, RAW_LINE_SCHEMA).filter(~is_rejected)


def to_fact_lines(lines: DataFrame) -> DataFrame:
    """Fill null customer IDs and add revenue and calendar columns to valid, deduplicated lines."""
    revenue = F.col("quantity") * F.col("unit_price")
    enriched_lines = fill_unknown_customer(lines).withColumns(
        {
            "revenue": revenue.cast(CLEAN_LINE_SCHEMA["revenue"]),
            "date": F.to_date("invoice_ts"),
        }
    )
    return enriched_lines.withColumns(
        {
            "year": F.year("date"),
            "month": F.month("date"),
            "week": F.weekofyear("date"),
            "day_of_week": F.weekday("date"),
            "day_name": day_name(F.weekday("date")),
            "hour": F.hour("invoice_ts"),
        }
    )


def clean_transactions(
    raw: DataFrame, settings: CleaningSettings = DEFAULTS
) -> DataFrame:
    """Build the clean fact table from raw invoice lines.

    Invalid lines are filtered at the scan, before the single deduplication shuffle. Customer IDs
    are filled last, so a line with a null ID and an otherwise identical line with the placeholder
    ID count as two sales.
    """
    return to_fact_lines(drop_duplicate_lines(filter_valid_lines(raw, settings)))
