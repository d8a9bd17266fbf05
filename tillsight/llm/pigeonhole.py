"""Hamming-distance similarity join on 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into m groups and give each a threshold of -1 or more. If the thresholds sum to
``distance - m + 1``, two matching fingerprints are within the threshold in at least one group (Qin
et al. 2018). Thresholds are allocated per fingerprint, to avoid probing groups in which it has many
neighbours. The statistics only guide that allocation: matches are exact regardless of the estimates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.skew import (
    SALT_COLUMN,
    ROWS_PER_SALT,
    salt_rows,
    find_hot_keys,
    salted_join,
)
from tillsight.sources.storage import materialize

FINGERPRINT_BITS = 64

# Exact histograms cover cells of this many bits; cells within a group are assumed independent.
_CELL_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 8
_MAX_POSTING_LENGTH = 256
_PROBES_PER_BATCH = 1 << 18
_MAX_FOREST_EDGES = 1 << 16


@dataclass(frozen=True)
class BitGroup:
    """A set of bit positions used as one lookup key, split into cells.

    ``nearby[c][v, d]`` is the fraction of fingerprints whose cell c is at Hamming distance d from v.
    """

    cells: list[np.ndarray]
    nearby: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        """The bit positions in this group."""
        return np.concatenate(self.cells).tolist()

    @property
    def mask(self) -> int:
        """The group's bitmask, as a signed integer."""
        return int(_build_bitmasks([self.bits])[0])

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of the group's bits."""
        return _build_bitmasks(
            [bits for n in range(threshold + 1) for bits in combinations(self.bits, n)]
        )

    def costs(self, bits: np.ndarray, n_fingerprints: int) -> np.ndarray:
        """Estimate each fingerprint's probe and candidate cost for every threshold from -1 up."""
        cell_dists = (
            table[_cell_values(bits, cell)]
            for cell, table in zip(self.cells, self.nearby)
        )
        fractions = reduce(_convolve, cell_dists)
        probes = np.array(
            [comb(len(self.bits), n) for n in range(fractions.shape[1])], float
        )
        return np.pad(
            np.cumsum(n_fingerprints * fractions + _PROBE_COST * probes, axis=1),
            ((0, 0), (1, 0)),
        )


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, n_groups: int
) -> DataFrame:
    """Return edges (``high`` > ``low``) with the same connectivity as all pairs within ``distance``.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. Each task reduces
    its verified pairs to a spanning forest, so a large near-duplicate cluster is never emitted as
    all pairs. A retried task may produce a different forest, so the edges are materialized before
    any downstream shuffle.
    """
    if not 0 <= distance < FINGERPRINT_BITS or not 1 <= n_groups <= FINGERPRINT_BITS:
        raise ValueError(
            f"distance must be below {FINGERPRINT_BITS}, and n_groups from 1 to {FINGERPRINT_BITS}"
        )
    groups, n_fingerprints = profile_bit_groups(fingerprints, distance, n_groups)
    fingerprint = F.col("fingerprint")
    masks = F.array(*(F.lit(group.mask).cast("long") for group in groups))
    entries = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).withColumn("bucket", fingerprint.bitwiseAND(F.col("mask")))
    hot_buckets = _find_skewed_buckets(entries)
    row_num = F.row_number().over(
        Window.partitionBy("bucket", SALT_COLUMN).orderBy("fingerprint")
    )
    postings = (
        salt_rows(entries, ["bucket"], hot_buckets, by=["fingerprint"])
        .withColumn("page", F.ceil(row_num / _MAX_POSTING_LENGTH))
        .groupBy("bucket", SALT_COLUMN, "page")
        .agg(
            F.collect_list(fingerprint).alias("members"),
            F.min(fingerprint).alias("smallest"),
            F.bit_and(fingerprint).alias("in_all"),
            F.bit_or(fingerprint).alias("in_any"),
        )
        .drop(SALT_COLUMN, "page")
    )
    probes = fingerprints.select("fingerprint").mapInArrow(
        lambda batches: _generate_probes(batches, groups, n_fingerprints),
        "bucket long, fingerprint long",
    )
    # Either side of a pair would find the match, so only the larger one needs to search. Prune a
    # page if too many bits of the probing fingerprint differ from every one of its members.
    distance_lower_bound = F.expr(
        "bit_count((fingerprint & ~in_any) | (~fingerprint & in_all))"
    )
    return materialize(
        salted_join(probes, postings, ["bucket"], hot_buckets, by=["fingerprint"])
        .filter((F.col("smallest") < fingerprint) & (distance_lower_bound <= distance))
        .select("fingerprint", "members")
        .mapInArrow(
            lambda batches: _build_spanning_forests(batches, distance),
            "high long, low long",
        )
    )


def profile_bit_groups(
    fingerprints: DataFrame, distance: int, n_groups: int
) -> tuple[list[BitGroup], int]:
    """Return groups of correlated bits with their global histograms, and the fingerprint count."""
    moments = _aggregate_bit_counts(
        fingerprints,
        _count_bit_cooccurrences,
        (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1),
    )
    n_fingerprints = int(moments[FINGERPRINT_BITS, FINGERPRINT_BITS])
    freqs = moments / max(n_fingerprints, 1)
    covariance = freqs[:FINGERPRINT_BITS, :FINGERPRINT_BITS] - np.outer(
        freqs[FINGERPRINT_BITS, :FINGERPRINT_BITS],
        freqs[FINGERPRINT_BITS, :FINGERPRINT_BITS],
    )
    stddevs = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    bit_groups = group_bits(covariance / np.outer(stddevs, stddevs), n_groups)
    cells_by_group = [
        np.array_split(bits, ceil(len(bits) / _CELL_BITS)) for bits in bit_groups
    ]
    cells = [cell for group_cells in cells_by_group for cell in group_cells]

    def count_cell_values(bits: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(_cell_values(bits, c), None, 1 << _CELL_BITS) for c in cells]
        )

    histograms = iter(
        _aggregate_bit_counts(
            fingerprints, count_cell_values, (len(cells), 1 << _CELL_BITS)
        )
    )
    return [
        BitGroup(
            group_cells,
            [
                _shares_by_distance(next(histograms) / max(n_fingerprints, 1), distance)
                for _ in group_cells
            ],
        )
        for group_cells in cells_by_group
    ], n_fingerprints


def group_bits(correlation: np.ndarray, n_groups: int) -> list[list[int]]:
    """Greedily build equal-sized bit groups, seeding each from the most correlated remaining pair."""
    abs_corr = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(unassigned, n_groups)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost valid thresholds, one row per group and one column per fingerprint.

    A threshold t uses t + 1 units of a shared budget of ``distance + 1``. Dynamic programming
    tracks the minimum cost of the groups processed so far for every number of units.
    """
    n_rows, n_options = costs[0].shape
    min_cost = np.full((n_rows, n_options), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for cost in costs:
        options = [
            min_cost[:, units::-1] + cost[:, : units + 1] for units in range(n_options)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_cost = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(n_rows, n_options - 1)
    thresholds = []
    for choice in reversed(choices):
        units = choice[np.arange(n_rows), remaining]
        thresholds.append(units - 1)
        remaining = remaining - units
    return np.array(thresholds[::-1])


def _find_skewed_buckets(entries: DataFrame) -> DataFrame:
    """Return hot keys to salt: oversized buckets and the one-bit neighbours their members probe."""
    oversized = (
        entries.groupBy("mask", "bucket").count().filter(F.col("count") > ROWS_PER_SALT)
    )
    flips = F.expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), bit -> shiftleft(1L, bit) & mask)"
    )
    neighbours = oversized.select(
        "bucket", "count", F.explode(F.array_distinct(flips)).alias("flip")
    )
    probed = neighbours.groupBy(
        F.col("bucket").bitwiseXOR(F.col("flip")).alias("bucket")
    )
    return find_hot_keys(probed.agg(F.sum("count").alias("count")), ["bucket"])


def _generate_probes(
    batches: Iterator[pa.RecordBatch], groups: list[BitGroup], n_fingerprints: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        bits = _unpack_bits(fingerprints)
        group_thresholds = allocate_thresholds(
            [group.costs(bits, n_fingerprints) for group in groups]
        )
        for group, thresholds in zip(groups, group_thresholds):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                flips = group.flips(threshold)
                selected = fingerprints[thresholds == threshold]
                n_batches = ceil(selected.size * flips.size / _PROBES_PER_BATCH)
                for chunk in np.array_split(selected, n_batches):
                    buckets = ((chunk & group.mask)[:, None] ^ flips).ravel()
                    queries = chunk.repeat(flips.size)
                    yield pa.record_batch({"bucket": buckets, "fingerprint": queries})


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify a task's candidates and merge matches into a forest, flushing it at the size limit."""
    forest = np.empty((2, 0), np.int64)
    for batch in batches:
        queries = (
            batch["fingerprint"]
            .to_numpy()
            .repeat(batch["members"].value_lengths().to_numpy())
        )
        candidates = batch["members"].flatten().to_numpy()
        is_match = np.bitwise_count((queries ^ candidates).view(np.uint64)) <= distance
        forest = _to_star_edges(
            np.hstack([forest, [queries[is_match], candidates[is_match]]])
        )
        if forest.shape[1] >= _MAX_FOREST_EDGES:
            yield pa.record_batch(list(forest), ["high", "low"])
            forest = forest[:, :0]
    yield pa.record_batch(list(forest), ["high", "low"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Rewrite edges (one per column) so each node points to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[roots]
    return np.array([nodes[is_child], nodes[roots][is_child]])


def _aggregate_bit_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to the bits of each fingerprint batch and sum the fixed-shape results."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            count_fn(_unpack_bits(batch["fingerprint"].to_numpy())) for batch in batches
        )
        counts = sum(batch_counts, np.zeros(shape, np.int64)).ravel()
        yield pa.record_batch({"place": np.arange(len(counts)), "n": counts})

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        aggregate_partition, "place long, n long"
    )
    totals = partial_counts.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(shape, np.int64)
    result.flat[totals["place"].to_numpy()] = totals["n"].to_numpy()
    return result


def _count_bit_cooccurrences(bits: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set together. An extra always-set bit counts rows."""
    padded = np.pad(bits, ((0, 0), (0, 1)), constant_values=1).astype(np.float64)
    return (padded.T @ padded).astype(np.int64)


def _shares_by_distance(fractions: np.ndarray, distance: int) -> np.ndarray:
    """For each cell value, return the fraction of values at Hamming distance 0, 1, 2, ..."""
    by_distance = np.pad(fractions[:, None], ((0, 0), (0, distance)))
    for bit in range(_CELL_BITS):
        by_distance[:, 1:] += by_distance[np.arange(len(fractions)) ^ (1 << bit), :-1]
    return by_distance


def _convolve(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    sums = [
        (first[:, : n + 1] * second[:, n::-1]).sum(axis=1)
        for n in range(first.shape[1])
    ]
    return np.column_stack(sums)


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _cell_values(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return bits[:, cell] @ (1 << np.arange(len(cell)))


def _build_bitmasks(bit_sets: list) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
