"""Helpers for drawing size-limited training samples for the classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 52


def sample_training_data(
    docs: DataFrame, labels: DataFrame, size: int, balance: str | None = None
) -> DataFrame:
    """Sample at most ``size`` labelled documents deterministically by hashing ``doc_id``.

    The tables are joined on their shared columns. Label rows containing a null are dropped, and
    duplicate IDs keep the maximum row. If ``balance`` is set, the sample is stratified equally by
    that column, as far as stratum sizes allow. Only the sampled texts are shuffled.
    """
    labels = labels.dropna()
    stratified = labels.withColumn(
        "stratum", F.xxhash64(balance) if balance else F.lit(0)
    )
    strata = (
        stratified.groupBy("stratum")
        .count()
        .orderBy(F.desc("count"), "stratum")
        .limit(size)
    )
    if balance:
        with_counts = stratified.join(F.broadcast(strata), "stratum")
    else:
        with_counts = stratified.withColumn(
            "count", strata.agg(F.sum("count")).scalar()
        )
    # A uniform draw times the stratum size is the row's expected rank in a random ordering of it.
    rank = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE)) / _HASH_RANGE * F.col("count")
    )
    candidates = with_counts.select(*labels.columns, rank.alias("place")).filter(
        F.col("place") < size
    )
    sampled_labels = (
        _deduplicate_by_id(candidates)
        .orderBy("place", "doc_id")
        .limit(size)
        .drop("place")
    )
    join_keys = [name for name in labels.columns if name in docs.columns]
    return _deduplicate_by_id(docs.join(F.broadcast(sampled_labels), join_keys))


def collect_columns(sample: DataFrame, **columns: Column) -> dict[str, pa.Array]:
    """Evaluate columns of a bounded sample on the executors and collect them, sorted by ID."""
    projected = sample.select(
        "doc_id", *(column.alias(name) for name, column in columns.items())
    )
    table = projected.toArrow().sort_by("doc_id")
    return {name: table[name].combine_chunks() for name in columns}


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name != "doc_id"))
    return (
        df.groupBy("doc_id")
        .agg(F.max(value_struct).alias("row"))
        .select("doc_id", "row.*")
    )
