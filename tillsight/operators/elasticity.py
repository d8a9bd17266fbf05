"""Price elasticity of demand per stock code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import week_start
from tillsight.functions.exact import decimal_lit, sum_money, round_ratio

MIN_WEEKS = 8
MIN_PRICE_RANGE = 1.01


def price_elasticity(
    lines: DataFrame,
    min_weeks: int = MIN_WEEKS,
    min_price_range: float = MIN_PRICE_RANGE,
) -> DataFrame:
    """Estimate elasticity per stock code as the least-squares slope of log units on log price.

    Each week with sales is one observation, priced at its revenue per unit. An elasticity of -2
    means a 1% higher price was associated with 2% fewer units; this is a historical association
    and may be positive. The estimate is null with fewer than ``min_weeks`` weeks, or if the maximum
    price is below ``min_price_range`` times the minimum. Constant units give 0. Weeks without a
    positive price, which relaxed cleaning allows, are excluded.
    """
    units, price = F.col("units"), F.col("price")
    weekly_sales = (
        lines.groupBy("stock_code", week_start(F.col("date")))
        .agg(F.sum("quantity").alias("units"), sum_money("revenue").alias("revenue"))
        .withColumn("price", round_ratio(F.col("revenue"), units, 4))
        .filter(F.col("revenue") * 20_000 > F.when(units > 0, units))
    )
    stats_by_code = weekly_sales.groupBy("stock_code").agg(
        F.count("*").cast("int").alias("n_weeks"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        (F.min(units) < F.max(units)).alias("units_vary"),
        F.covar_pop(F.log(price), F.log(units)).alias("covariance"),
        F.var_pop(F.log(price)).alias("price_variance"),
        F.var_pop(F.log(units)).alias("units_variance"),
    )
    status = (
        F.when(F.col("n_weeks") < min_weeks, "insufficient_data")
        .when(
            F.col("max_price") < F.col("min_price") * decimal_lit(min_price_range),
            "steady_price",
        )
        .otherwise("ok")
    )
    slope = F.try_divide("covariance", "price_variance")
    r_squared = F.least(
        slope * F.try_divide("covariance", "units_variance"), F.lit(1.0)
    )

    def estimate_or_null(value: Column) -> Column:
        return F.when(status == "ok", F.when(F.col("units_vary"), value).otherwise(0.0))

    return stats_by_code.select(
        "stock_code",
        "n_weeks",
        "min_price",
        "max_price",
        status.alias("status"),
        estimate_or_null(slope).alias("elasticity"),
        estimate_or_null(r_squared).alias("r_squared"),
    )
