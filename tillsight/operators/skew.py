"""Key salting to spread skewed keys across tasks, independent of adaptive query execution (AQE)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.sources.storage import materialize

SALT_COLUMN = "lane"
ROWS_PER_SALT = 256
# Any key outside the top MAX_HOT_KEYS accounts for at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLE_FRACTION = 0.01


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], count_col: str = "count"
) -> DataFrame:
    """Return the number of salt buckets for each hot key, given one row per key with its count.

    The result has two numeric columns and at most ``MAX_HOT_KEYS`` rows, so it can be broadcast.
    """
    # Salt buckets are hash-partitioned, so an even distribution needs several per partition.
    max_salts = 8 * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = F.least(F.ceil(F.max(count_col) / ROWS_PER_SALT), F.lit(max_salts))
    return (
        key_counts.filter(F.col(count_col) > ROWS_PER_SALT)
        .select(F.xxhash64(*keys).alias("hot_key"), count_col)
        .orderBy(F.desc(count_col), "hot_key")
        .limit(MAX_HOT_KEYS)
        .groupBy("hot_key")
        .agg(num_salts.alias("n_lanes"))
    )


def estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run :func:`find_hot_keys` on a sample, for high-cardinality keys. Salting never affects results."""
    key_counts = (
        df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    # Materialize so that both sides of a join are salted from the same sample.
    return materialize(find_hot_keys(key_counts, keys))


def replicate_by_salt(
    table: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Replicate each row once per salt value that :func:`salt_rows` can assign to its key."""
    return _with_salt(
        table, keys, hot_keys_df, F.explode(F.sequence(F.lit(0), _salt_count() - 1))
    )


def salt_rows(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame,
    by: Sequence[Column | str],
) -> DataFrame:
    """Add the salt column: a hash of ``by`` modulo the salt count for hot keys, otherwise 0."""
    return _with_salt(df, keys, hot_keys_df, F.pmod(F.xxhash64(*by), _salt_count()))


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame,
    by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``df`` to avoid skew.

    If ``table`` is within the session's broadcast threshold, no shuffle is needed. Otherwise each
    hot key's rows are salted, and the matching rows of ``table`` are replicated for every salt value.
    """
    if _within_broadcast_limit(table):
        return df.join(table, list(keys), how)
    replicated_df = replicate_by_salt(table, keys, hot_keys_df)
    return (
        salt_rows(df, keys, hot_keys_df, by)
        .join(replicated_df, [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def _salt_count() -> Column:
    return F.coalesce("n_lanes", F.lit(1))


def _with_salt(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, salt: Column
) -> DataFrame:
    joined_df = df.withColumn("hot_key", F.xxhash64(*keys)).join(
        F.broadcast(hot_keys_df), "hot_key", "left"
    )
    return joined_df.withColumn(SALT_COLUMN, salt).drop("hot_key", "n_lanes")


def _within_broadcast_limit(table: DataFrame) -> bool:
    threshold_bytes = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold_bytes
    )
