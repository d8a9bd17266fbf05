"""Compact daily aggregates for computing KPIs over any period without rescanning the invoice lines.

Distinct counts are not additive across days, so each day stores mergeable state: fixed-size
HyperLogLog sketches for approximate counts, or ID bitmaps for exact counts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import year_month
from tillsight.functions.exact import count_sum, sum_money
from tillsight.operators.cleaning import is_known_customer
from tillsight.operators.id_sets import id_sets
from tillsight.operators.reports import union_by_name

# 2**14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

_DISTINCT_COUNT_METRICS = ("orders", "customers", "products")


def daily_summaries(lines: DataFrame) -> DataFrame:
    """Aggregate lines into one bounded-size row per date, with exact sums and HLL sketches."""

    def build_sketch(col_name: str, condition: Column) -> Column:
        # Hash the value first, because HLL sketches ignore empty strings.
        return F.hll_sketch_agg(
            F.when(condition, F.xxhash64(col_name)), HLL_LG_CONFIG_K
        )

    return lines.groupBy("date").agg(
        sum_money("revenue").alias("revenue"),
        F.sum("quantity").alias("total_units"),
        build_sketch("invoice", F.lit(True)).alias("orders"),
        build_sketch("customer_id", is_known_customer()).alias("customers"),
        build_sketch("stock_code", F.lit(True)).alias("products"),
    )


def compute_approx_period_kpis(summaries: DataFrame) -> DataFrame:
    """Compute approximate monthly, yearly and all-time KPIs."""
    return (
        _explode_periods(summaries)
        .groupBy("grain", "period")
        .agg(*_approx_kpi_aggregates())
    )


def compute_approx_kpis_between(
    summaries: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Compute approximate KPIs for an inclusive date range."""
    return summaries.filter(F.col("date").between(start_date, end_date)).agg(
        *_approx_kpi_aggregates()
    )


def exact_daily_summaries(lines: DataFrame) -> DataFrame:
    """Build one row of totals per date, plus daily ID bitmaps labeled by metric in ``counted``."""
    daily_totals = lines.groupBy("date").agg(
        sum_money("revenue").alias("revenue"), F.sum("quantity").alias("total_units")
    )
    bitmaps = {
        "orders": id_sets(lines, ["date"], "invoice"),
        "customers": id_sets(
            lines.filter(is_known_customer()), ["date"], "customer_id"
        ),
        "products": id_sets(lines, ["date"], "stock_code"),
    }
    return union_by_name(
        daily_totals,
        *(df.withColumn("counted", F.lit(metric)) for metric, df in bitmaps.items()),
    )


def compute_exact_period_kpis(summaries: DataFrame) -> DataFrame:
    """Compute exact monthly, yearly and all-time KPIs."""
    monthly_summaries = _merge_bitmaps(
        summaries, F.trunc("date", "month").alias("date")
    )
    return _aggregate_exact_kpis(_explode_periods(monthly_summaries), "grain", "period")


def compute_exact_kpis_between(
    summaries: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Compute exact KPIs for an inclusive date range."""
    return _aggregate_exact_kpis(
        summaries.filter(F.col("date").between(start_date, end_date))
    )


def _explode_periods(summaries: DataFrame) -> DataFrame:
    year = F.year("date")
    periods = F.create_map(
        *(F.lit("month"), year_month(year, F.month("date"))),
        *(F.lit("year"), F.format_string("%04d", year)),
        *(F.lit("all"), F.lit("all")),
    )
    return summaries.select("*", F.explode(periods).alias("grain", "period"))


def _merge_bitmaps(summaries: DataFrame, *group_cols: Column | str) -> DataFrame:
    return summaries.groupBy(*group_cols, "counted", "word").agg(
        *_sums(), F.bit_or("bits").alias("bits")
    )


def _aggregate_exact_kpis(summaries: DataFrame, *group_cols: str) -> DataFrame:
    def count_distinct_ids(metric: str) -> Column:
        return count_sum(F.when(F.col("counted") == metric, F.bit_count("bits"))).alias(
            metric
        )

    return (
        _merge_bitmaps(summaries, *group_cols)
        .groupBy(*group_cols)
        .agg(*_sums(), *map(count_distinct_ids, _DISTINCT_COUNT_METRICS))
    )


def _sums() -> list[Column]:
    return [
        sum_money("revenue").alias("revenue"),
        count_sum("total_units").alias("total_units"),
    ]


def _approx_kpi_aggregates() -> list[Column]:
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(metric)).alias(metric)
        for metric in _DISTINCT_COUNT_METRICS
    )
    return [*_sums(), *estimates]
