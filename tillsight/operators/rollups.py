"""Aggregate clean lines to coarser grains for reuse across analyses.

Rollups keep the line-level column names, so they can replace the lines in any analysis that does
not need a finer grain. ``n_lines`` is the number of lines each row represents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import sum_money
from tillsight.operators.cleaning import to_fact_lines
from tillsight.sources.schemas import CLEAN_LINE_SCHEMA, PRODUCT_KEY

BUYER_KEYS = ("invoice", "customer_id", "country")


def line_count(lines: DataFrame) -> Column:
    """Return an aggregate expression that counts the lines in line-level or rolled-up input."""
    return F.sum("n_lines") if "n_lines" in lines.columns else F.count("*")


def with_duplicate_corrections(
    valid_lines: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    """Return the valid lines plus one correction row per duplicated line to offset its extra copies.

    ``distinct_lines`` holds the deduplicated lines with their ``copies`` count. Sums, min/max and
    distinct values match those of the clean lines. The valid lines are not shuffled, which
    preserves data locality for partial aggregation.
    """
    sales = to_fact_lines(valid_lines).withColumns(
        {"n_lines": F.lit(1), "is_correction": F.lit(False)}
    )
    weight = 1 - F.col("copies")
    correction_cols = {
        "quantity": weight * F.col("quantity"),
        "unit_price": (weight * F.col("unit_price")).cast("decimal(28,4)"),
        "revenue": (weight * F.col("revenue")).cast(CLEAN_LINE_SCHEMA["revenue"]),
        "n_lines": weight,
        "is_correction": F.lit(True),
    }
    corrections = to_fact_lines(distinct_lines.filter(F.col("copies") > 1)).withColumns(
        correction_cols
    )
    return sales.union(corrections.select(*sales.columns))


def without_corrections(lines: DataFrame) -> DataFrame:
    """Drop correction rows for distinct and min/max aggregates; see :func:`with_duplicate_corrections`."""
    return (
        lines.filter(~F.col("is_correction"))
        if "is_correction" in lines.columns
        else lines
    )


def order_measures(n_lines: Column | None = None) -> list[Column]:
    """Return aggregate expressions for a group's totals and its first and last sale timestamps."""
    return [
        sum_money("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        (F.count("*") if n_lines is None else n_lines).alias("n_lines"),
        F.min("invoice_ts").alias("first_sale"),
        F.max("invoice_ts").alias("invoice_ts"),
    ]


def visits(lines: DataFrame) -> DataFrame:
    """Aggregate by invoice, customer, country, date and hour, for analyses that ignore products."""
    measures = order_measures(line_count(lines))
    return _with_calendar_columns(
        lines.groupBy(*BUYER_KEYS, "date", "hour").agg(*measures)
    )


def product_days(lines: DataFrame) -> DataFrame:
    """Aggregate by product and date, summing ``unit_price`` and keeping the earliest ``invoice_ts``."""
    daily_totals = lines.groupBy(*PRODUCT_KEY, "date").agg(
        sum_money("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.sum("unit_price").alias("unit_price"),
        line_count(lines).alias("n_lines"),
        F.min("invoice_ts").alias("invoice_ts"),
    )
    return _with_calendar_columns(daily_totals)


def _with_calendar_columns(df: DataFrame) -> DataFrame:
    date_parts = {
        "year": F.year("date"),
        "month": F.month("date"),
        "day_of_week": F.weekday("date"),
    }
    return df.withColumns(date_parts)
