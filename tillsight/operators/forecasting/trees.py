"""Histogram-based gradient-boosted regression trees with squared error loss (Friedman 2001).

Produces the same trees as MLlib's ``GBTRegressor``, apart from tie-breaking between splits. Unlike
MLlib, it caches rows in columnar blocks, as one byte per feature plus a residual. Each tree level
runs as one job, in which tasks sum their blocks' residuals per bin and return only the histograms.
"""

from __future__ import annotations

import math
import operator
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.parcels import coalesce_tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32
# Sample size for computing bin edges only. The trees are trained on all rows.
SAMPLED_ROWS = 10_000
# Equivalent to a step size of 0.1, since the gradient of the squared error is twice the residual.
LEARNING_RATE = 0.2

BLOCK_ROWS = 65_536
MAX_TASK_ROWS = 8_000_000

# Recache the residuals after this many trees. In between, tasks apply the newer trees on the fly.
_RECACHE_INTERVAL = 5

# (node, feature, threshold bin). Rows above the threshold move to a new node, whose id is the
# split's 1-based index.
Split = tuple[int, int, int]
Tree = tuple[list[Split], np.ndarray]
Block = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: the bin ``edges`` of each feature, and each tree's splits and leaf values."""

    edges: list[np.ndarray]
    trees: list[Tree]

    def predict(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return the prediction for each row, given one array per feature."""
        return _sum_tree_predictions(_bin_features(features, self.edges), self.trees)


def bin_edges(features: DataFrame, n_rows: int, seed: int) -> list[np.ndarray]:
    """Compute quantile bin edges per column. The sample depends on partitioning and row order."""
    fraction = min(SAMPLED_ROWS / n_rows, 1.0)
    sample = (_sample(features, fraction, seed) if fraction < 1 else features).toArrow()
    n_bins = min(N_BINS, n_rows)
    return [
        _quantile_edges(column.to_numpy(), fraction * n_rows, n_bins)
        for column in sample.columns
    ]


def fit(
    train_df: DataFrame, edges: list[np.ndarray], n_trees: int, depth: int
) -> BoostedTrees:
    """Fit a model that predicts the last column, ``label``, from the other columns.

    ``train_df`` must be materialized and non-empty.
    """
    n_rows, sum_squares = train_df.agg(F.count("*"), F.sum(F.col("label") ** 2)).first()
    # Boosting never increases the sum of squares, so residuals quantised to this resolution sum
    # exactly in any order.
    resolution = 2.0 ** (math.frexp(math.sqrt(n_rows * sum_squares))[1] - 51)
    cached = [
        _training_blocks(train_df, n_rows, edges, resolution).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    ]
    # A larger-than-expected sample can produce an extra bin.
    n_bins = max(map(len, edges)) + 1
    trees: list[Tree] = []
    try:
        for tree_index in range(n_trees):
            pending_trees = trees[tree_index - tree_index % _RECACHE_INTERVAL :]
            if trees and not pending_trees:
                updated_rdd = cached[-1].map(
                    partial(_update_residuals, trees=trees[-_RECACHE_INTERVAL:])
                )
                cached.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK))
            splits, leaf_means = _grow_tree(
                partial(_histograms, cached[-1], n_bins, pending_trees), depth
            )
            trees.append(
                (
                    splits,
                    _quantise(leaf_means * (LEARNING_RATE if trees else 1), resolution),
                )
            )
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for rdd in cached:
            rdd.unpersist()
    return BoostedTrees(edges, trees)


def _sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib for this seed, which ``DataFrame.sample`` would not do."""
    spark = df.sparkSession
    sample_seed = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _quantile_edges(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return edges midway between sampled values, zero-padding the sample to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 0.5:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    edges = []
    cum_counts = counts.cumsum()
    target_count = expected_size / n_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += expected_size / n_bins
    return np.array(edges)


def _bin_features(
    features: Iterable[np.ndarray], edges: list[np.ndarray]
) -> np.ndarray:
    return np.array(
        [col_edges.searchsorted(col) for col, col_edges in zip(features, edges)],
        np.uint8,
    )


def _quantise(values: np.ndarray, resolution: float) -> np.ndarray:
    return np.rint(values / resolution) * resolution


def _training_blocks(
    df: DataFrame, n_rows: int, edges: list[np.ndarray], resolution: float
) -> RDD:
    """Encode rows as (bins, labels) blocks, partitioned evenly to fill whole waves of tasks."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in coalesce_tables(batches, BLOCK_ROWS * 8 * (len(edges) + 1)):
            *features, labels = (column.to_numpy() for column in block.columns)
            bins = _bin_features(features, edges)
            labels = _quantise(labels, resolution)
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    def decode(row: Sequence[bytes]) -> Block:
        return np.frombuffer(row[0], np.uint8).reshape(len(edges), -1), np.frombuffer(
            row[1]
        )

    n_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / BLOCK_ROWS)
    )
    n_partitions = n_cores * math.ceil(n_rows / (n_cores * MAX_TASK_ROWS))
    encoded = df.mapInArrow(encode, "bins binary, labels binary")
    return encoded.repartition(n_partitions).rdd.map(decode)


def _node_indices(bins: np.ndarray, splits: list[Split]) -> np.ndarray:
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(len(splits)))
    for child, (parent, feature, threshold) in enumerate(splits, start=1):
        nodes += ((nodes == parent) & (bins[feature] > threshold)) * nodes.dtype.type(
            child - parent
        )
    return nodes


def _sum_tree_predictions(bins: np.ndarray, trees: list[Tree]) -> np.ndarray:
    predictions = np.zeros(bins.shape[1])
    for splits, leaf_values in trees:
        predictions += leaf_values.take(_node_indices(bins, splits))
    return predictions


def _update_residuals(block: Block, trees: list[Tree]) -> Block:
    bins, residuals = block
    return bins, residuals - _sum_tree_predictions(bins, trees)


def _histograms(
    cached: RDD, n_bins: int, newest: list[Tree], splits: list[Split], wanted: list[int]
) -> np.ndarray:
    """Compute the row count and residual sum per feature and bin for each node in ``wanted``."""

    def build_histogram(block: Block) -> np.ndarray:
        bins, residuals = _update_residuals(block, newest)
        histogram = np.empty((2, len(bins), n_bins))
        for feature, column in enumerate(bins):
            bin_indices = column.astype(np.intp)
            histogram[0, feature] = np.bincount(bin_indices, minlength=n_bins)
            histogram[1, feature] = np.bincount(bin_indices, residuals, n_bins)
        return histogram

    def build_node_histograms(block: Block) -> np.ndarray:
        if not splits:
            return build_histogram(block)[None]
        nodes = _node_indices(block[0], splits)
        node_rows = (np.flatnonzero(nodes == node) for node in wanted)
        return np.array(
            [
                build_histogram([arr.take(rows, axis=-1) for arr in block])
                for rows in node_rows
            ]
        )

    return cached.map(build_node_histograms).reduce(operator.add)


def _grow_tree(
    compute_histograms: Callable[[list[Split], list[int]], np.ndarray], depth: int
) -> Tree:
    """Grow one tree, with the mean residual as the value of each leaf.

    Uses histogram subtraction: only the smaller of two siblings is aggregated from the data.
    """
    splits: list[Split] = []
    histograms = {0: compute_histograms(splits, [0])[0]}
    totals = [histograms[0][:, 0].sum(axis=1)]
    for level in range(1, depth + 1):
        siblings = {}
        for node, histogram in histograms.items():
            if best_split := _best_split(histogram):
                feature, threshold = best_split
                splits.append((node, feature, threshold))
                totals.append(histogram[:, feature, threshold + 1 :].sum(axis=1))
                totals[node] = totals[node] - totals[-1]
                smaller, larger = sorted(
                    (node, len(splits)), key=lambda child: totals[child][0]
                )
                siblings[smaller] = larger, histogram
        if level == depth or not siblings:
            break
        histograms = dict(zip(siblings, compute_histograms(splits, list(siblings))))
        for smaller, (larger, parent_histogram) in siblings.items():
            histograms[larger] = parent_histogram - histograms[smaller]
    return splits, np.array([total / count for count, total in totals])


def _best_split(histogram: np.ndarray) -> tuple[int, int] | None:
    """Return the first (feature, bin) with the highest gain, or None if no split reduces error."""
    cumulative = histogram.cumsum(axis=2)
    (n_left, left_sum), (n_right, right_sum) = (
        cumulative,
        cumulative[:, :, -1:] - cumulative,
    )
    gains = (
        n_left
        * n_right
        * (left_sum / n_left.clip(1) - right_sum / n_right.clip(1)) ** 2
    )
    return divmod(int(gains.argmax()), gains.shape[1]) if gains.max() > 0 else None
