"""Deduplicate lines with a shuffle that also co-locates rows for downstream aggregations.

Hash partitioning on all columns scatters each product across all partitions, so each later
aggregation has to shuffle nearly one row per line again. Range partitioning keeps a product's rows
together, while still splitting a skewed best seller across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.operators import cleaning, parcels
from tillsight.sources.schemas import RAW_LINE_SCHEMA
from tillsight.sources.storage import materialize

ROWS_PER_TASK = 500_000
BITMAP_WORDS = 1 << 20

CODE_INVOICE_KEYS = ("stock_code", "invoice")
TIME_ORDER_KEYS = ("invoice_ts", "invoice", "stock_code")

# Smaller partitions do not justify the overhead of a separate task and file.
_MIN_ROWS_PER_RANGE = 4000


def range_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that loads cores evenly, at up to about ``ROWS_PER_TASK`` each."""
    n_cores = min(
        spark.sparkContext.defaultParallelism, ceil(n_rows / _MIN_ROWS_PER_RANGE)
    )
    return n_cores * ceil(n_rows / (n_cores * ROWS_PER_TASK))


def range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` into partitions of about ``ROWS_PER_TASK`` rows.

    The input is scanned more than once, so it should be cheap to re-read.
    """
    return df.repartitionByRange(
        range_count(df.sparkSession, max(df.count(), 1)), *keys
    )


def deduplicate_by_range(df: DataFrame, **first_row_flags: int) -> DataFrame:
    """Return sorted distinct rows with a ``copies`` count; see :func:`parcels.distinct_rows`."""
    return parcels.distinct_rows(
        df, partial(range_count, df.sparkSession), **first_row_flags
    )


def store_by_product(valid_lines: DataFrame) -> DataFrame:
    """Materialize deduplicated lines sorted by stock code, with ``copies`` and first-line flags."""
    sort_cols = dict.fromkeys([*CODE_INVOICE_KEYS, "description", *RAW_LINE_SCHEMA])
    deduped = deduplicate_by_range(
        valid_lines.select(*sort_cols), first_of_code=2, first_of_product=3
    )
    added_cols = deduped.columns[len(sort_cols) :]
    return materialize(
        deduped.select(*RAW_LINE_SCHEMA, *added_cols), compression="zstd"
    )


def with_first_line_flags(lines: DataFrame) -> DataFrame:
    """Flag each invoice's first line per stock code and per product.

    Counting the ``first_of_code`` or ``first_of_product`` flags gives a distinct invoice count.
    """
    window = Window.partitionBy(*CODE_INVOICE_KEYS).orderBy("description")
    row_number = F.row_number().over(window)
    return lines.withColumns(
        {
            "first_of_code": row_number == 1,
            "first_of_product": row_number == F.rank().over(window),
        }
    )


def clean_by_range(valid_lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return deduplicated fact lines, range-partitioned by raw columns or ``date``.

    Aggregating by the same keys needs no further shuffle.
    """
    if "date" not in keys:
        return cleaning.to_fact_lines(
            cleaning.drop_duplicate_lines(range_partition(valid_lines, keys))
        )
    deduped = range_partition(
        valid_lines.withColumn("date", F.to_date("invoice_ts")), keys
    ).distinct()
    # Keep the original date column: Spark tracks its partitioning, but not a recomputed column's.
    facts = cleaning.to_fact_lines(deduped.withColumnRenamed("date", "day"))
    return facts.withColumn("date", F.col("day")).drop("day")


def find_duplicate_lines(valid_lines: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, with their ``copies`` count.

    The first pass shuffles only hashes. Duplicate hashes set a bit in a bounded-size bitmap, and
    the lines whose bit is set are then compared in full. A saturated bitmap produces more false
    positives, which slows the query but does not affect the result.
    """
    line_hash = F.xxhash64(*RAW_LINE_SCHEMA).alias("hash")
    word = F.pmod(F.shiftright("hash", 6), F.lit(BITMAP_WORDS)).alias("word")
    bit = F.expr("shiftleft(1L, int(hash & 63))")
    duplicate_hashes = valid_lines.groupBy(line_hash).count().filter(F.col("count") > 1)
    bitmap = materialize(
        duplicate_hashes.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    )
    joined = (
        valid_lines.select("*", line_hash)
        .select("*", word)
        .join(F.broadcast(bitmap), "word")
    )
    candidates = joined.filter(F.col("bits").bitwiseAND(bit) != 0)
    return cleaning.deduplicate_with_counts(candidates).filter(F.col("copies") > 1)
