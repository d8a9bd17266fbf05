"""Helpers for combining report DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_reports(*reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine reports that each have at most one row per key, or a single row if ``by`` is empty.

    Acts as a null-safe full outer join: a report's columns are null for keys it does not contain.
    """
    combined = union_by_name(*reports)
    metrics = (
        F.first(name, ignorenulls=True).alias(name)
        for name in combined.drop(*by).columns
    )
    return combined.groupBy(*by).agg(*metrics)


def distinct_counts(
    lines: DataFrame, by: Sequence[str], **columns_by_alias: str
) -> list[DataFrame]:
    """Return one report per exact distinct count, to be joined with sums over the same groups.

    In a single aggregation, Spark would expand every line, including its summed columns, once per
    count. Computed separately, each count shuffles only (group, value) pairs, which also spreads
    a skewed group across all tasks and lets Spark skip line deduplication.
    """
    grouped = lines.groupBy(*by)
    return [
        grouped.agg(F.count_distinct(column).alias(alias))
        for alias, column in columns_by_alias.items()
    ]
