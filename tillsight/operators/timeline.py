"""As-of joins and running totals that avoid sorting a key's full history in a single task.

Rows are first aggregated by key and day. One window over the daily aggregates computes each day's
opening value, and a second accumulates within the day. A window partition therefore holds either a
key's daily aggregates or one day of its rows, even for skewed keys. Rows with a null timestamp are
dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.reports import union_by_name
from tillsight.sources.storage import materialize


def as_of_join(
    events: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Join each event to the latest reference record for its key as of the event's timestamp.

    The match is added as a ``mark`` struct, which is null if there is none. A record with the same
    timestamp as the event matches only if ``inclusive`` is true. When several records share a
    timestamp, the greatest in struct order is used.
    """
    reference_struct = F.struct(
        ts_col, *reference_df.drop(*keys, ts_col).columns
    ).alias("mark")
    combined_df = union_by_name(
        events.withColumn("is_event", F.lit(True)),
        reference_df.select(
            *keys, ts_col, reference_struct, F.lit(False).alias("is_event")
        ),
    )
    tie_breaker = F.asc("is_event") if inclusive else F.desc("is_event")
    return (
        _with_cumulative_aggregate(
            combined_df, keys, ts_col, "mark", F.max, tie_breaker
        )
        .filter("is_event")
        .drop("is_event")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], ts_col: str, amount_col: str
) -> DataFrame:
    """Add a running ``total`` of ``amount_col`` per key, up to and including each row's timestamp."""
    return _with_cumulative_aggregate(
        df.withColumn("total", F.col(amount_col)), keys, ts_col, "total", F.sum
    )


def _with_cumulative_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    *tie_breakers: Column,
) -> DataFrame:
    dated_df = materialize(df.dropna(subset=ts_col)).withColumn(
        "day", F.to_date(ts_col)
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_df = dated_df.groupBy(*keys, "day").agg(agg_func(value_col).alias(value_col))
    # Opening-value rows have a null timestamp, so they sort first within their day.
    opening_values = daily_df.withColumn(
        value_col, agg_func(value_col).over(prior_days_window)
    ).dropna(subset=value_col)
    cumulative_value = agg_func(value_col).over(
        Window.partitionBy(*keys, "day").orderBy(ts_col, *tie_breakers)
    )
    return (
        union_by_name(dated_df, opening_values)
        .withColumn(value_col, cumulative_value)
        .dropna(subset=ts_col)
        .drop("day")
    )
