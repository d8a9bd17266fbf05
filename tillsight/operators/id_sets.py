"""Exact, mergeable distinct counts, using sparse bitmaps of ids.

Invoice and customer numbers are sequential, so they are dense without dictionary encoding. An id's
last two digits select one of fifty ``bits``, and the rest of the id keys the bitmap ``word`` that
holds them. An id that does not end in two digits gets its own word, which takes more space but is
still exact. A set is stored as one row per word, so large sets are distributed across all tasks,
each task shuffles a word only once however many lines map to it, and fine-grained sets can be
rolled up into coarser ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import count_sum


def id_sets(df: DataFrame, group_cols: Sequence[str], id_col: str) -> DataFrame:
    """Build a bitmap of the distinct non-null values of a string column for each group.

    This is a single duplicate-insensitive aggregate, so Spark skips any upstream deduplication.
    """
    id_sql = f"`{id_col}`"
    tens, units = (
        f"(ascii(substr({id_sql}, {pos}, 1)) ^ {ord('0')})" for pos in (-2, -1)
    )
    ends_in_digits = f"greatest({tens}, {units}) <= 9"
    # A word's last character identifies its encoding, so no two ids map to the same word and bit.
    prefix_word = (
        f"concat(left({id_sql}, length({id_sql}) - 2), if({tens} < 5, '<', '>'))"
    )
    word = F.expr(f"if({ends_in_digits}, {prefix_word}, concat({id_sql}, '='))").alias(
        "word"
    )
    bit = F.expr(
        f"if({ends_in_digits}, shiftleft(1L, {tens} % 5 * 10 + {units}), nvl2({id_sql}, 1L, 0L))"
    )
    return df.groupBy(*group_cols, word).agg(F.bit_or(bit).alias("bits"))


def merge_sets(bitmaps: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Union the bitmaps in each group, whether they come from finer groups or separate loads."""
    return bitmaps.groupBy(*group_cols, "word").agg(F.bit_or("bits").alias("bits"))


def set_sizes(bitmaps: DataFrame, output_col: str) -> DataFrame:
    """Count the distinct ids per group. Ungrouped input always yields one row, even if empty."""
    group_cols = [
        column for column in bitmaps.columns if column not in ("word", "bits")
    ]
    return bitmaps.groupBy(*group_cols).agg(
        count_sum(F.bit_count("bits")).alias(output_col)
    )
