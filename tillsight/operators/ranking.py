"""Scalable ranking, top-N and exact quantiles that avoid single-partition sorts of large tables."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.sources.storage import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


@dataclass(frozen=True)
class Ranking:
    """A materialized DataFrame with a 1-based ``position`` column, and its row count."""

    rows: DataFrame
    size: int

    def at(self, positions: Sequence[int]) -> list[Row]:
        """Collect the rows at a few positions, such as quartiles; return [] for an empty table."""
        matched_rows = self.rows.filter(
            F.col("position").isin(list(positions))
        ).collect()
        rows_by_position = {row.position: row for row in matched_rows}
        return (
            [rows_by_position[position] for position in positions] if self.size else []
        )


def rank(table: DataFrame, sort_order: SortOrder) -> Ranking:
    """Assign global row numbers by ``sort_order``, which should end in a unique key.

    Rows are numbered within each partition of a range-partitioned sort, then offset by the row
    count of the preceding partitions. The unique key spreads tied values across partitions.
    The sorted rows are materialized first so that task retries cannot renumber them.
    """
    sorted_df = materialize(
        table.orderBy(*sort_order).withColumn(
            "position", F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    position = offset + F.col("position") % 2**_ROW_BITS + 1
    return Ranking(sorted_df.withColumn("position", position), offsets[-1])


def rank_within(table: DataFrame, group_col: str, sort_order: SortOrder) -> DataFrame:
    """Add the 1-based ``position`` within each group, plus ``group_size`` and ``group_start``.

    Groups are sorted ascending with nulls first, and ``group_start`` is the number of rows in
    preceding groups. Unlike a window function, this distributes a large group across many tasks.
    """
    ranked = rank(table, [group_col, *sort_order]).rows.withColumn(
        "group_key", F.struct(group_col)
    )
    group_stats = materialize(
        ranked.groupBy("group_key").agg(
            F.count("*").alias("group_size"),
            (F.min("position") - 1).alias("group_start"),
        )
    )
    hot_keys = find_hot_keys(group_stats, ["group_key"], "group_size")
    joined = salted_join(
        ranked, group_stats, ["group_key"], hot_keys, by=["position"]
    ).drop("group_key")
    return joined.withColumn("position", F.col("position") - F.col("group_start"))


def top_n(table: DataFrame, sort_order: SortOrder, size: int) -> DataFrame:
    """Return the top ``size`` rows with their ``position``. Each task emits only its local top N."""
    top_rows = table.orderBy(*sort_order).limit(size)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*sort_order))
    )


def top_n_per_group(
    table: DataFrame, group_col: str, sort_order: SortOrder, size: int
) -> DataFrame:
    """Return the top ``size`` rows per group. Spark also applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*sort_order))
    return table.withColumn("position", position).filter(F.col("position") <= size)
