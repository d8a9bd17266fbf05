"""Product sales metrics: totals, rank, trend, momentum and lifecycle stage.

A product is a (stock code, description) pair. Trend, momentum and lifecycle stage are computed per
stock code and repeated for each of its descriptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import subtract_months, full_days_between
from tillsight.functions.exact import (
    decimal_lit,
    sum_money,
    percent,
    safe_divide,
    round_ratio,
)
from tillsight.operators.id_sets import id_sets, set_sizes
from tillsight.operators.layout import (
    CODE_INVOICE_KEYS,
    deduplicate_by_range,
    range_partition,
    with_first_line_flags,
)
from tillsight.operators.ranking import rank, top_n_per_group
from tillsight.operators.reports import join_reports
from tillsight.operators.rollups import line_count, without_corrections
from tillsight.sources.schemas import PRODUCT_KEY

MOMENTUM_MONTHS = 3
MIN_TREND_MONTHS = 3
STEADY_TREND = 0.05
DAYS_PER_MONTH = 30.44
BUCKET_SIZE = 20
LIFECYCLE_BUCKETS = ("growing", "declining", "dormant", "new")

PERFORMANCE_COLUMNS = (
    *PRODUCT_KEY,
    "total_units",
    "total_revenue",
    "n_orders",
    "n_customers",
    "avg_unit_price",
    "avg_qty_per_order",
    "revenue_contribution_pct",
    "rank",
)


def revenue_order() -> list[Column | str]:
    """Return the sort order for ranking products: revenue descending, then product key."""
    return [F.desc("total_revenue"), *PRODUCT_KEY]


def product_totals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute total units, total revenue and any additional aggregates per product."""
    return lines.groupBy(*PRODUCT_KEY).agg(
        F.sum("quantity").alias("total_units"),
        sum_money("revenue").alias("total_revenue"),
        *extra_aggs,
    )


def order_counts(lines: DataFrame) -> DataFrame:
    """Count each product's ``n_orders`` and its part of the stock code's total ``code_orders``."""
    if "first_of_code" not in lines.columns:
        order_items = without_corrections(lines).select(*PRODUCT_KEY, "invoice")
        lines = with_first_line_flags(range_partition(order_items, CODE_INVOICE_KEYS))
    return lines.groupBy(*PRODUCT_KEY).agg(
        F.count_if("first_of_product").alias("n_orders"),
        F.count_if("first_of_code").alias("code_orders"),
    )


def code_orders(lines: DataFrame) -> DataFrame:
    """Count distinct invoices per stock code, across all its descriptions, as ``code_orders``."""
    return set_sizes(id_sets(lines, ["stock_code"], "invoice"), "code_orders")


def product_performance(lines: DataFrame) -> DataFrame:
    """Rank all products by revenue, with units, orders, customers, price and revenue share."""
    return _rank_products(_product_sales(lines, order_counts(lines))).select(
        *PERFORMANCE_COLUMNS
    )


def product_trends(lines: DataFrame) -> DataFrame:
    """Compute trend, momentum and lifecycle stage per stock code in one pass over monthly sales.

    The trend is the least-squares slope of monthly revenue divided by its mean, skipping months
    without sales. Momentum compares the three months up to the latest sale of any product with
    the previous three. A stock code with no sales in either period is classified by its trend, and
    one that resumes selling is classified as new.
    """
    month_index = (
        F.row_number().over(Window.partitionBy("stock_code").orderBy("year", "month"))
        - 1
    )
    trend_stats = (
        _monthly_revenue(lines)
        .withColumn("month_no", month_index)
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("months"),
            sum_money("revenue").alias("revenue"),
            sum_money(F.col("month_no") * F.col("revenue")).alias("moment"),
            sum_money("last").alias("last"),
            sum_money("previous").alias("previous"),
        )
    )
    n_months = F.col("months")
    revenue = F.col("revenue")
    last_revenue = F.col("last")
    prev_revenue = F.col("previous")
    # For month indices 0..n-1, slope / mean reduces to this fraction, so threshold comparisons
    # are exact.
    numerator = (F.col("moment") * 2 - (n_months - 1) * revenue) * 6
    denominator = F.when(
        n_months >= MIN_TREND_MONTHS, (n_months * n_months - 1) * revenue
    )
    is_new = (last_revenue > 0) & (prev_revenue == 0)
    stage = (
        F.when((last_revenue == 0) & (prev_revenue > 0), "dormant")
        .when(is_new, "new")
        .when(numerator > denominator * decimal_lit(STEADY_TREND), "growing")
        .when(numerator < denominator * decimal_lit(-STEADY_TREND), "declining")
        .otherwise("steady")
    )
    change_pct = F.when(is_new, 100).otherwise(
        percent(last_revenue - prev_revenue, prev_revenue)
    )
    return trend_stats.select(
        "stock_code",
        F.coalesce(safe_divide(numerator, denominator), F.lit(0.0)).alias(
            "monthly_revenue_trend"
        ),
        n_months.cast("int").alias("n_active_months"),
        last_revenue.alias("last_3m_revenue"),
        prev_revenue.alias("prev_3m_revenue"),
        change_pct.alias("revenue_change_pct"),
        stage.alias("lifecycle_stage"),
    )


def purchase_frequency(lines: DataFrame) -> DataFrame:
    """Score each product's purchase frequency: its stock code's active months per month on sale."""
    products = product_totals(lines, *_first_and_last_seen()).join(
        product_trends(lines), "stock_code"
    )
    return products.select(
        *PRODUCT_KEY,
        "n_active_months",
        _frequency_score().alias("purchase_frequency_score"),
    )


def product_intelligence(
    lines: DataFrame, order_counts_df: DataFrame | None = None
) -> DataFrame:
    """Build the product table: performance, first and last sale, trends and purchase frequency.

    Pass the materialized :func:`order_counts` of ``lines``, if available, to avoid recomputing it.
    """
    order_counts_df = (
        order_counts(lines) if order_counts_df is None else order_counts_df
    )
    trends = product_trends(lines)
    products = _product_sales(lines, order_counts_df).join(trends, "stock_code")
    return _rank_products(products).select(
        *PERFORMANCE_COLUMNS,
        "first_seen",
        "last_seen",
        *trends.drop("stock_code").columns,
        _frequency_score().alias("purchase_frequency_score"),
    )


def top_per_bucket(products: DataFrame, top_n: int) -> DataFrame:
    """Return the first ``top_n`` products in each bucket of :func:`product_buckets`."""
    units = F.col("total_units")
    sort_keys = F.create_map(
        *(F.lit("top_revenue"), F.lit(0)),
        *(F.lit("fast_moving"), -units),
        *(F.lit("slow_moving"), units),
        *(F.col("lifecycle_stage"), F.lit(0)),
    )
    exploded = products.select(
        F.explode(sort_keys).alias("bucket", "sort_key"),
        *PRODUCT_KEY,
        units,
        "total_revenue",
    ).filter(F.col("bucket") != "steady")
    return top_n_per_group(
        exploded, "bucket", ["sort_key", *revenue_order()], top_n
    ).drop("sort_key")


def product_buckets(products: DataFrame) -> DataFrame:
    """Assign products to seven overlapping buckets, based on their totals and ``lifecycle_stage``.

    Three buckets hold the top twenty by revenue, most units and fewest units. The other four hold
    all growing, declining, dormant and new products, ranked by revenue.
    """
    columns = ("bucket", "position", *PRODUCT_KEY, "total_units", "total_revenue")
    is_lifecycle = F.col("bucket").isin(*LIFECYCLE_BUCKETS)
    by_stage = products.select(F.col("lifecycle_stage").alias("bucket"), *columns[2:])
    ranked = rank(by_stage.filter(is_lifecycle), ["bucket", *revenue_order()]).rows
    bucket_starts = ranked.groupBy("bucket").agg(F.min("position").alias("start"))
    lifecycle_buckets = ranked.join(F.broadcast(bucket_starts), "bucket").withColumn(
        "position", F.col("position") - F.col("start") + 1
    )
    top_n_buckets = top_per_bucket(products, BUCKET_SIZE).filter(~is_lifecycle)
    return lifecycle_buckets.select(*columns).unionByName(
        top_n_buckets.select(*columns)
    )


def _first_and_last_seen() -> tuple[Column, Column]:
    return F.min("invoice_ts").alias("first_seen"), F.max("invoice_ts").alias(
        "last_seen"
    )


def _frequency_score() -> Column:
    days_per_month = decimal_lit(DAYS_PER_MONTH)
    days_on_sale = F.greatest(
        full_days_between(F.col("first_seen"), F.col("last_seen")), days_per_month
    )
    return round_ratio(F.col("n_active_months") * days_per_month, days_on_sale, 2)


def _product_sales(lines: DataFrame, order_counts_df: DataFrame) -> DataFrame:
    """Compute sales totals and three distinct counts per product.

    They are aggregated separately, so only the totals need full lines and no row is replicated.
    """
    avg_price = safe_divide(F.sum("unit_price"), line_count(lines)).alias(
        "avg_unit_price"
    )
    purchases = without_corrections(lines).select(*PRODUCT_KEY, "customer_id")
    customers_by_product = deduplicate_by_range(purchases).groupBy(*PRODUCT_KEY)
    return join_reports(
        product_totals(lines, avg_price, *_first_and_last_seen()),
        order_counts_df,
        customers_by_product.agg(F.count("customer_id").alias("n_customers")),
        by=PRODUCT_KEY,
    )


def _rank_products(products: DataFrame) -> DataFrame:
    """Rank products by revenue, and add average quantity per order and revenue share.

    Ranking materializes the products, so the aggregations that follow it are cheap.
    """
    ranked = rank(products, revenue_order()).rows.withColumnRenamed("position", "rank")
    avg_qty_by_code = ranked.groupBy("stock_code").agg(
        safe_divide(F.sum("total_units"), F.sum("code_orders")).alias(
            "avg_qty_per_order"
        )
    )
    grand_total = ranked.agg(sum_money("total_revenue")).scalar()
    return (
        ranked.join(avg_qty_by_code, "stock_code", "left")
        .withColumn("whole", grand_total)
        .withColumn(
            "revenue_contribution_pct",
            percent(F.col("total_revenue"), F.col("whole"), 4),
        )
    )


def _monthly_revenue(lines: DataFrame) -> DataFrame:
    """Sum revenue per stock code and month, with subtotals for the two momentum periods."""
    latest_ts = F.max("invoice_ts")
    period_starts = F.struct(
        subtract_months(latest_ts, MOMENTUM_MONTHS).alias("last"),
        subtract_months(latest_ts, 2 * MOMENTUM_MONTHS).alias("previous"),
    )
    in_last_period = F.col("invoice_ts") >= F.col("starts.last")
    in_prev_period = (F.col("invoice_ts") >= F.col("starts.previous")) & ~in_last_period
    return (
        lines.withColumn(
            "starts", without_corrections(lines).agg(period_starts).scalar()
        )
        .groupBy("stock_code", "year", "month")
        .agg(
            sum_money("revenue").alias("revenue"),
            sum_money(F.when(in_last_period, F.col("revenue"))).alias("last"),
            sum_money(F.when(in_prev_period, F.col("revenue"))).alias("previous"),
        )
    )
