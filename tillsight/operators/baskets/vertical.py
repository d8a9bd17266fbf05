"""Vertical index for large baskets, mapping each item to a bitmap of the baskets containing it.

A basket of n items has n(n-1)/2 pairs, too many to enumerate for large n. The baskets containing an
itemset are instead found by intersecting its items' bitmaps (Zaki 2000), 64 baskets at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.baskets.packing import BASKET_KEYS, ITEM_KEYS
from tillsight.operators.ranking import rank
from tillsight.operators.reports import union_by_name
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.session import get_fixed_partition_count
from tillsight.sources.storage import materialize

# Maximum side length of a tile, which caps a task's item-by-partner count matrix at 8 MB.
MAX_TILE_ITEMS = 1024

_WORD_KEYS = ["market", "weight", "word"]
_TILE_KEYS = ["item_block", "partner_block"]


@dataclass(frozen=True)
class VerticalIndex:
    """Sparse bitmap index, materialized in ``words`` as one row per ``item`` and non-zero 64-bit ``word``.

    The ``holds`` bitmap marks the baskets containing the item, and ``searches`` marks those in which
    it is used to generate pairs. Each bit represents ``weight`` identical baskets.
    """

    words: DataFrame

    def hits(
        self, candidates: DataFrame, hot_items: DataFrame, deferred_only: bool
    ) -> DataFrame:
        """Count the baskets containing each candidate ``itemset``, as a ``weight`` per candidate and word.

        With ``deferred_only``, baskets in the first item's ``searches`` bitmap are excluded.
        """
        basket_mask = F.expr("holds & ~searches" if deferred_only else "holds").alias(
            "tried"
        )
        item_masks = self.words.select(*_WORD_KEYS, "item", basket_mask).filter(
            F.col("tried") != 0
        )
        keyed_candidates = candidates.withColumn("item", F.col("itemset")[0])
        return (
            salted_join(item_masks, keyed_candidates, ITEM_KEYS, hot_items, by=["word"])
            .withColumn("item", F.explode(F.slice("itemset", 2, F.size("itemset"))))
            .join(self.words, [*_WORD_KEYS, "item"])
            .groupBy(*candidates.columns, "weight", "word")
            .agg(
                F.expr("bit_and(tried & holds)").alias("shared"),
                F.count("*").alias("n_found"),
            )
            .filter(
                (F.col("n_found") == F.size("itemset") - 1) & (F.col("shared") != 0)
            )
            .select(
                *candidates.columns,
                (F.bit_count("shared") * F.col("weight")).alias("weight"),
            )
        )

    def sightings(self, partial_counts: DataFrame, items: DataFrame) -> DataFrame:
        """Add the indexed baskets to the co-occurrence ``count`` of each ``item`` and ``partner``.

        A partner sorts after its item by ``popularity``, then name. Only pairs whose total meets the
        item's ``least`` threshold are returned; no rows are generated for the rest. To do this, items
        are split into blocks, and each tile (a pair of blocks) is counted across all words by one task.
        """
        ranking = rank(items, ["market", "popularity", "item"])
        n_partitions = get_fixed_partition_count(partial_counts.sparkSession)
        # Use smaller tiles when there are few items, so that every task still gets some.
        tile_size = min(
            math.ceil((ranking.size + 1) / math.sqrt(4 * n_partitions)), MAX_TILE_ITEMS
        )
        position_exprs = (
            f"position div {tile_size} AS block",
            f"position % {tile_size} AS at",
        )
        positions = ranking.rows.selectExpr(
            *ITEM_KEYS, "popularity", "least", *position_exprs
        )
        rows = union_by_name(
            self._crossings(positions), _assign_tile_cells(partial_counts, positions)
        ).repartition(n_partitions, *_TILE_KEYS)
        pair_counts = rows.groupBy(*_TILE_KEYS).applyInArrow(
            _make_tile_counter(tile_size),
            "item_position long, partner_position long, count long",
        )
        for side, salt_by in (("item", "partner_position"), ("partner", "item")):
            join_key = f"{side}_position"
            item_lookup = ranking.rows.drop("least").withColumnsRenamed(
                {"position": join_key, "item": side}
            )
            hot_keys = find_hot_keys(item_lookup, [join_key], "popularity")
            encoded_pairs = pair_counts.drop("market", "popularity")
            pair_counts = salted_join(
                encoded_pairs, item_lookup, [join_key], hot_keys, by=[salt_by]
            )
        return pair_counts.select(*ITEM_KEYS, "partner", "count")

    def _crossings(self, positions: DataFrame) -> DataFrame:
        """Return one row per word and tile, with its ``searchers`` and ``partners`` bitmaps."""
        hot_items = find_hot_keys(positions, ITEM_KEYS, "popularity")
        search_entry = F.when(
            F.col("searches") != 0, F.struct("at", "least", "searches")
        )
        blocks = materialize(
            salted_join(self.words, positions, ITEM_KEYS, hot_items, by=["word"])
            .groupBy(*_WORD_KEYS, "block")
            .agg(
                F.collect_list(search_entry).alias("searchers"),
                F.collect_list(F.struct("at", "holds")).alias("partners"),
            )
        )
        item_blocks = blocks.selectExpr(*_WORD_KEYS, "block AS item_block", "searchers")
        partner_blocks = blocks.selectExpr(
            *_WORD_KEYS, "block AS partner_block", "partners"
        )
        hot_words = find_hot_keys(blocks.groupBy(*_WORD_KEYS).count(), _WORD_KEYS)
        return (
            salted_join(
                item_blocks.filter(F.size("searchers") > 0),
                partner_blocks,
                _WORD_KEYS,
                hot_words,
                ["item_block"],
            )
            .filter("item_block <= partner_block")
            .select(*_TILE_KEYS, "weight", "searchers", "partners")
        )


def index_baskets(entries: DataFrame) -> VerticalIndex:
    """Build a vertical index from materialized baskets with one row per ``item`` and a ``searches`` flag.

    Baskets with the same 128-bit digest are deduplicated into one weighted basket. Distinct baskets
    are numbered in MinHash order, which tends to place similar baskets in the same word.
    """
    digest = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item", "searches")) for seed in range(2)
    ]
    distinct_baskets = (
        entries.groupBy(*BASKET_KEYS)
        .agg(
            F.count("*").alias("size"),
            F.array(*digest).alias("digest"),
            F.min(F.xxhash64("item")).alias("min_hash"),
        )
        .groupBy("market", "size", "digest", "min_hash")
        .agg(F.min("invoice").alias("invoice"), F.count("*").alias("weight"))
    )
    ranked = rank(
        distinct_baskets.drop("digest"), ["market", "weight", "min_hash", "invoice"]
    ).rows
    basket_bit = F.expr("shiftleft(1L, int((position - 1) % 64))")
    words = (
        salted_join(
            entries,
            ranked,
            BASKET_KEYS,
            find_hot_keys(ranked, BASKET_KEYS, "size"),
            by=["item"],
        )
        .groupBy(
            "market", "weight", F.expr("(position - 1) div 64").alias("word"), "item"
        )
        .agg(
            F.bit_or(basket_bit).alias("holds"),
            F.bit_or(F.when(F.col("searches"), basket_bit).otherwise(0)).alias(
                "searches"
            ),
        )
    )
    return VerticalIndex(materialize(words))


def _assign_tile_cells(pair_counts: DataFrame, positions: DataFrame) -> DataFrame:
    """Map precomputed pair counts to their tile and their cell within it."""
    for side, salt_by in (("partner", "item"), ("item", "partner")):
        renames = {"item": side, "block": f"{side}_block", "at": f"{side}_at"}
        lookup = positions.withColumnsRenamed(renames)
        hot_keys = find_hot_keys(lookup, ["market", side], "popularity")
        pair_counts = salted_join(
            pair_counts.drop("least", "popularity"),
            lookup,
            ["market", side],
            hot_keys,
            [salt_by],
        )
    return pair_counts.select(
        *_TILE_KEYS, F.struct("item_at", "partner_at", "least", "count").alias("seen")
    )


def _make_tile_counter(tile_size: int) -> Callable:
    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((tile_size, tile_size), np.int64)
        thresholds = np.ones(tile_size, np.int64)
        for batch in batches:
            item_offset, partner_offset = (
                batch[block_col][0].as_py() * tile_size for block_col in _TILE_KEYS
            )
            items, partners, min_counts, partial_counts = map(
                np.asarray, batch["seen"].drop_null().flatten()
            )
            counts[items, partners] += partial_counts
            thresholds[items] = min_counts
            word_columns = (
                batch[name].drop_null() for name in ("weight", "searchers", "partners")
            )
            for weight, item_entries, partner_entries in zip(*word_columns):
                items, min_counts, search_bitmaps = map(
                    np.asarray, item_entries.values.flatten()
                )
                partners, partner_bitmaps = map(
                    np.asarray, partner_entries.values.flatten()
                )
                intersections = (search_bitmaps[:, None] & partner_bitmaps).view(
                    np.uint64
                )
                nonzero_idx = np.nonzero(intersections)
                n_baskets = (
                    np.bitwise_count(intersections[nonzero_idx]).astype(np.int64)
                    * weight.as_py()
                )
                counts[items[nonzero_idx[0]], partners[nonzero_idx[1]]] += n_baskets
                thresholds[items] = min_counts
        meets_threshold = counts >= thresholds[:, None]
        if item_offset == partner_offset:
            meets_threshold = np.triu(meets_threshold, 1)
        items, partners = np.nonzero(meets_threshold)
        yield pa.record_batch(
            {
                "item_position": item_offset + items,
                "partner_position": partner_offset + partners,
                "count": counts[items, partners],
            }
        )

    return count_tile
