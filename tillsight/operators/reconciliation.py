"""Reconcile stock counts against subsequent sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import count_sum
from tillsight.operators.reports import union_by_name
from tillsight.operators.timeline import as_of_join, with_running_total
from tillsight.sources.storage import materialize


def deduplicate_stock_counts(stock_counts: DataFrame) -> DataFrame:
    """Drop incomplete counts and keep the highest ``count_id`` per stock code and timestamp."""
    return (
        stock_counts.dropna(subset=["stock_code", "counted_at", "on_hand_units"])
        .groupBy("stock_code", "counted_at")
        .agg(F.max(F.struct("count_id", "on_hand_units")).alias("last"))
        .select("last.count_id", "stock_code", "counted_at", "last.on_hand_units")
    )


def reconcile_stock(lines: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Reconcile each deduplicated count with the sales in ``(counted_at, next_counted_at]``.

    ``expected_units`` is the remaining stock assuming no deliveries. ``unexplained_units`` is the
    next count minus that: deliveries if positive, shrinkage if negative. ``sold_out_at`` is when
    cumulative sales reached the counted stock, or ``counted_at`` if there was no stock on hand.
    """
    valid_counts = materialize(deduplicate_stock_counts(stock_counts))
    # Sales at or before the earliest count match no count, so drop them before the as-of join.
    first_count_ts = valid_counts.agg(F.min("counted_at").cast("string")).first()[0]
    filtered_lines = lines.filter(
        F.col("invoice_ts") > F.lit(first_count_ts).cast("timestamp_ntz")
    )
    sales = filtered_lines.groupBy("stock_code", F.col("invoice_ts").alias("at")).agg(
        F.sum("quantity").alias("quantity")
    )
    snapshots = valid_counts.selectExpr(
        "stock_code", "counted_at AS at", "on_hand_units"
    )
    # Treat counts as events too: matching each to the previous count gives that count its successor.
    next_counts = snapshots.withColumnRenamed("on_hand_units", "next_on_hand_units")
    events = as_of_join(
        union_by_name(sales, next_counts),
        snapshots,
        ["stock_code"],
        "at",
        inclusive=False,
    )
    count_key = ["stock_code", "counted_at"]
    event_ts = F.col("at")
    matched_events = events.withColumn("counted_at", F.col("mark.at")).dropna(
        subset="counted_at"
    )
    periods = with_running_total(matched_events, count_key, "at", "quantity").groupBy(
        *count_key
    )
    period_metrics = periods.agg(
        F.max(F.when(F.col("next_on_hand_units").isNotNull(), event_ts)).alias(
            "next_counted_at"
        ),
        F.max("next_on_hand_units").alias("next_on_hand_units"),
        count_sum("quantity").alias("sold_units"),
        F.min(F.when(F.col("total") >= F.col("mark.on_hand_units"), event_ts)).alias(
            "reached_at"
        ),
    )
    on_hand = F.col("on_hand_units")
    expected_units = on_hand - F.col("sold_units")
    sold_out_at = F.when(on_hand <= 0, F.col("counted_at")).otherwise(
        F.col("reached_at")
    )
    reconciled = valid_counts.join(period_metrics, count_key, "left").fillna(
        {"sold_units": 0}
    )
    return reconciled.select(
        *valid_counts.columns,
        "next_counted_at",
        "next_on_hand_units",
        "sold_units",
        expected_units.alias("expected_units"),
        (F.col("next_on_hand_units") - expected_units).alias("unexplained_units"),
        sold_out_at.alias("sold_out_at"),
    )
