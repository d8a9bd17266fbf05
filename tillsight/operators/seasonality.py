"""Measure sales seasonality by weekday, hour and month, and identify seasonal products.

In this module, "month" means month of year, aggregated across all years.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import day_name, is_fourth_quarter, month_name
from tillsight.functions.exact import sum_money, percent, safe_divide, round_double
from tillsight.operators.ranking import rank, top_n
from tillsight.operators.sales import daily_sales
from tillsight.sources.schemas import PRODUCT_KEY
from tillsight.sources.storage import materialize

# Peak retail months mapped to their labels.
PEAK_MONTHS = {11: "Pre-Christmas", 12: "Christmas", 1: "New Year Sale", 2: "Valentine"}

# Divisible by every month count from 1 to 12, so a monthly mean scaled by it is an exact decimal.
_MONTH_COUNT_LCM = math.lcm(*range(1, 13))
_CV_PRECISION = 12


def compute_weekday_index(lines: DataFrame) -> DataFrame:
    """Compute revenue, orders and demand index by day of week (Monday = 0)."""
    weekday_stats = _compute_demand_index(lines, "day_of_week")
    weekday_name = day_name(F.col("day_of_week")).alias("day_name")
    return weekday_stats.select("day_of_week", weekday_name, *weekday_stats.columns[1:])


def compute_hour_index(lines: DataFrame) -> DataFrame:
    """Compute revenue, orders and demand index by hour of day."""
    return _compute_demand_index(lines, "hour")


def compute_month_index(lines: DataFrame) -> DataFrame:
    """Compute revenue and demand index by month, flagging peak retail months."""
    month = F.col("month")
    labels = (
        F.when(month == peak_month, label) for peak_month, label in PEAK_MONTHS.items()
    )
    return _compute_demand_index(lines, "month").select(
        month,
        month_name(month).alias("month_name"),
        "total_revenue",
        "avg_line_revenue",
        "index_vs_avg",
        month.isin(*PEAK_MONTHS).alias("is_peak"),
        F.coalesce(*labels, F.lit("")).alias("peak_label"),
    )


def product_peak_month(lines: DataFrame) -> DataFrame:
    """Return each stock code's highest-revenue month, without summing across its descriptions."""
    return _find_peak_months(_aggregate_monthly_revenue(lines))


def find_seasonal_products(lines: DataFrame, limit: int = 30) -> DataFrame:
    """Return the products with the highest coefficient of variation (``cv``) in monthly revenue.

    Only products at or above the median of mean monthly revenue qualify, since low sales are
    noisy. Products sold in only one month have a null ``cv`` and rank last.
    """
    monthly_revenue = materialize(_aggregate_monthly_revenue(lines))
    revenue = sum_money("revenue")
    n_months = F.count("*")
    product_stats = monthly_revenue.groupBy(*PRODUCT_KEY).agg(
        safe_divide(revenue, n_months).alias("mean_monthly_rev"),
        F.stddev_samp("revenue").alias("std_monthly_rev"),
        F.max("revenue").alias("max_monthly_rev"),
        (revenue * (_MONTH_COUNT_LCM / n_months).cast("int")).alias("exact_mean"),
    )
    # Filtering on the upper middle value is equivalent to filtering on the interpolated median.
    ranking = rank(product_stats, ["exact_mean", *PRODUCT_KEY])
    upper_median = ranking.rows.filter(
        F.col("position") == ranking.size // 2 + 1
    ).select("exact_mean")
    # Round off floating-point noise so that products with proportional sales tie.
    cv = F.bround(
        safe_divide(F.col("std_monthly_rev"), F.col("mean_monthly_rev")), _CV_PRECISION
    )
    candidates = ranking.rows.filter(
        F.col("exact_mean") >= upper_median.scalar()
    ).withColumn("cv", cv)
    top_products = top_n(candidates, [F.desc_nulls_last("cv"), *PRODUCT_KEY], limit)
    return (
        _find_peak_months(monthly_revenue)
        .join(F.broadcast(top_products), "stock_code")
        .select(
            "position",
            *PRODUCT_KEY,
            "mean_monthly_rev",
            "std_monthly_rev",
            "max_monthly_rev",
            F.bround("cv", 3).alias("cv"),
            "peak_month",
            "peak_month_name",
        )
    )


def summarize_peak_periods(lines: DataFrame) -> DataFrame:
    """Return one row with Q4 uplift over the average quarter and the busiest and slowest periods.

    Ties are broken by the earliest month, day or hour.
    """
    period_cols = ("month", "day_of_week", "hour")
    period_revenue = lines.groupBy(*period_cols).agg(
        sum_money("revenue").alias("revenue")
    )
    subtotals = period_revenue.groupingSets(
        [[name] for name in period_cols], *period_cols
    ).agg(sum_money("revenue").alias("revenue"))
    revenue = F.col("revenue")
    is_q4 = is_fourth_quarter(F.col("month"))

    def min_period_by(period_col: str, measure: Column) -> Column:
        return F.min_by(
            period_col,
            F.when(F.col(period_col).isNotNull(), F.struct(measure, period_col)),
        )

    peaks = subtotals.agg(
        sum_money(F.when(is_q4, revenue)).alias("q4"),
        sum_money(F.when(~is_q4, revenue)).alias("rest"),
        min_period_by("month", -revenue).alias("busiest_month"),
        min_period_by("month", revenue).alias("slowest_month"),
        day_name(min_period_by("day_of_week", -revenue)).alias("busiest_day"),
        min_period_by("hour", -revenue).alias("peak_hour"),
    )
    q4, non_q4 = F.col("q4"), F.col("rest")
    return peaks.select(
        F.bround(q4 + non_q4, 2).alias("total_revenue"),
        F.bround(q4, 2).alias("q4_revenue"),
        F.bround(non_q4, 2).alias("non_q4_revenue"),
        F.when(non_q4 > 0, percent(q4 * 3 - non_q4, q4 + non_q4))
        .otherwise(0)
        .alias("q4_uplift_pct"),
        "busiest_month",
        "slowest_month",
        "busiest_day",
        "peak_hour",
    )


def daily_season_features(lines: DataFrame) -> DataFrame:
    """Return daily revenue and orders with calendar features for seasonal models."""
    month = F.month("date")
    weekday = F.weekday("date")
    return daily_sales(lines).withColumns(
        {
            "month": month,
            "week": F.weekofyear("date"),
            "day_of_week": weekday,
            "is_q4": is_fourth_quarter(month),
            "is_christmas_run": month == 12,
            "is_weekend": weekday >= 5,
        }
    )


def _compute_demand_index(lines: DataFrame, period_col: str) -> DataFrame:
    """Index each period's mean line revenue against the mean of all period means (base 100)."""
    period_stats = lines.groupBy(period_col).agg(
        sum_money("revenue").alias("total_revenue"),
        F.count_distinct("invoice").alias("n_orders"),
        safe_divide(sum_money("revenue"), F.count("*")).alias("avg_line_revenue"),
    )
    # An unpartitioned window is safe here because there are at most 24 periods.
    baseline = F.avg("avg_line_revenue").over(Window.partitionBy())
    demand_index = round_double(
        100 * safe_divide(F.col("avg_line_revenue"), baseline), 1
    )
    return period_stats.withColumn("index_vs_avg", demand_index)


def _aggregate_monthly_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*PRODUCT_KEY, "month").agg(
        sum_money("revenue").alias("revenue")
    )


def _find_peak_months(monthly_revenue: DataFrame) -> DataFrame:
    peak_record = F.min(F.struct(-F.col("revenue"), "description", "month", "revenue"))
    return monthly_revenue.groupBy("stock_code").agg(
        peak_record["month"].alias("peak_month"),
        month_name(peak_record["month"]).alias("peak_month_name"),
        peak_record["revenue"].alias("peak_revenue"),
    )
