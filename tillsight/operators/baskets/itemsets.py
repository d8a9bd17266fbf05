"""Level-wise frequent itemset mining with exact counts.

Internally, an ``itemset`` is sorted by ascending item frequency, and each row also includes its
``count`` and its market's ``n_baskets``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.exact import decimal_lit
from tillsight.operators.baskets.counting import FilteredBaskets, filter_baskets
from tillsight.operators.baskets.packing import ITEM_KEYS, Baskets, pack_baskets
from tillsight.operators.reports import union_by_name
from tillsight.operators.skew import salted_join
from tillsight.settings import BasketSettings
from tillsight.sources.storage import materialize, release_materialized

DEFAULTS = BasketSettings()

ITEMSET_COUNT_COLUMNS = ("market", "n_baskets", "itemset", "count")

# Per item, baskets of 2**5 or more items can be deferred, up to this share of its pair threshold.
_LARGE_SIZE_CLASS = 5
_MAX_DEFERRED_SHARE = 0.95
_NO_SIZE_CLASS = 64


def min_support_count(min_support: float, min_count: int = 1) -> Column:
    """Return the minimum basket count for a frequent itemset, given the ``n_baskets`` column."""
    return F.greatest(
        _ceil_share(F.col("n_baskets"), min_support), F.lit(max(min_count, 1))
    )


def frequent_items(
    baskets: Baskets, min_count: Column, min_pair_share: float = 0.0
) -> DataFrame:
    """Return the frequent items with their ``count`` and prefix filtering thresholds.

    A pair must occur in ``pair_needs`` baskets: enough to be frequent, and at least
    ``min_pair_share`` of the baskets containing its less frequent item. Each item's ``n_deferred``
    largest baskets (size class ``deferred_from`` and above) are deferred. ``n_deferred`` is always
    less than ``pair_needs``.
    """
    # Each window partition has only one row per size class.
    item_window = Window.partitionBy(*ITEM_KEYS)
    size_class_counts = (
        baskets.entries()
        .groupBy(*ITEM_KEYS, "size_class")
        .agg(F.count("*").alias("in_class"))
        .withColumn("count", F.sum("in_class").over(item_window))
        .withColumn(
            "from_class",
            F.sum("in_class").over(item_window.orderBy(F.desc("size_class"))),
        )
        .transform(baskets.with_totals)
        .filter(F.col("count") >= min_count)
        .withColumn(
            "pair_needs",
            F.greatest(min_count, _ceil_share(F.col("count"), min_pair_share)),
        )
    )
    is_deferred = (F.col("size_class") >= _LARGE_SIZE_CLASS) & (
        F.col("from_class") <= F.col("pair_needs") * decimal_lit(_MAX_DEFERRED_SHARE)
    )
    deferred_class = F.when(is_deferred, F.col("size_class")).otherwise(_NO_SIZE_CLASS)
    items = size_class_counts.groupBy(
        *ITEM_KEYS, "n_baskets", "count", "pair_needs"
    ).agg(
        F.min(deferred_class).alias("deferred_from"),
        F.max(F.when(is_deferred, F.col("from_class")).otherwise(0)).alias(
            "n_deferred"
        ),
    )
    return materialize(items)


def frequent_pairs(baskets: FilteredBaskets, items: DataFrame) -> DataFrame:
    """Count frequent pairs exactly, without enumerating every pair in large baskets.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik 2006). Each item has fewer deferred baskets
    than its pair threshold, so every qualifying pair also occurs in its smaller, non-deferred
    baskets. Only candidates that can still reach the threshold are counted in the deferred ones.
    """
    candidates = materialize(
        baskets.sightings(items, F.col("pair_needs") - F.col("n_deferred"))
        .withColumn("itemset", F.array("item", "partner"))
        .select(*ITEMSET_COUNT_COLUMNS, "pair_needs")
    )
    deferred_counts = baskets.count(candidates.drop("count"), deferred_only=True)
    return (
        union_by_name(candidates, deferred_counts)
        .groupBy("market", "n_baskets", "itemset", "pair_needs")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= F.col("pair_needs"))
        .select(*ITEMSET_COUNT_COLUMNS)
    )


def mine_itemsets(
    baskets: Baskets,
    min_count: Column,
    max_items: int,
    min_pair_share: float = 0.0,
    min_pair_lift: float = 0.0,
) -> DataFrame:
    """Mine all frequent itemsets of up to ``max_items`` items (Apriori; Agrawal and Srikant 1994).

    Each level scans the materialized baskets once to count candidates whose subsets are all
    frequent. ``min_pair_share`` and ``min_pair_lift`` prune weak pairs early, so use them only when
    mining stops at pairs. A pair's lift is at most ``n_baskets`` divided by either item's count.
    """
    can_reach_min_lift = F.col("n_baskets") >= F.col("count") * decimal_lit(
        min_pair_lift
    )
    items = frequent_items(baskets, min_count, min_pair_share).filter(
        can_reach_min_lift
    )
    levels = [
        items.withColumn("itemset", F.array("item")).select(*ITEMSET_COUNT_COLUMNS)
    ]
    if max_items == 1:
        return levels[0]
    filtered = filter_baskets(baskets, items)
    levels.append(materialize(frequent_pairs(filtered, items)))
    while len(levels) < max_items and not levels[-1].isEmpty():
        candidates = _generate_candidates(
            levels[-1], len(levels), levels[1], filtered.best_sellers
        )
        levels.append(
            materialize(filtered.count(candidates).filter(F.col("count") >= min_count))
        )
        release_materialized(candidates)
    release_materialized(
        *filter(None, (filtered.packed, filtered.index and filtered.index.words))
    )
    return union_by_name(*levels)


def format_itemsets(itemset_counts: DataFrame) -> DataFrame:
    """Format itemsets as sorted ``items`` with their size, count and support."""
    return itemset_counts.select(
        F.sort_array("itemset").alias("items"),
        F.size("itemset").alias("n_items"),
        F.col("count").alias("transaction_count"),
        (F.col("count") / F.col("n_baskets")).alias("support"),
    )


def frequent_itemsets(
    lines: DataFrame, settings: BasketSettings = DEFAULTS
) -> DataFrame:
    """Return itemsets of up to ``max_items`` codes with support of at least ``min_support``."""
    baskets = pack_baskets(lines, settings)
    min_count = min_support_count(settings.min_support)
    return format_itemsets(mine_itemsets(baskets, min_count, settings.max_items))


def _ceil_share(count: Column, share: float) -> Column:
    return F.ceil(count * decimal_lit(share)).cast("bigint")


def _generate_candidates(
    level: DataFrame, size: int, pairs: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Extend itemsets via pairs starting at their last item; prune any with infrequent subsets."""
    itemset = F.col("itemset")
    extensions = pairs.select(
        "market", itemset[0].alias("item"), itemset[1].alias("added")
    )
    prefixes = level.withColumn("item", itemset[size - 1])
    candidates = salted_join(
        prefixes, extensions, ITEM_KEYS, hot_keys, by=["itemset"]
    ).select(
        "market", "n_baskets", F.array_append(itemset, F.col("added")).alias("itemset")
    )
    frequent_subsets = level.select("market", itemset.alias("subset"))
    # A triple's last two items are the frequent pair that extended it, so they need no check.
    for omit_index in range(1 if size == 2 else size):
        subset = F.array_remove(itemset, itemset[omit_index])
        candidates = candidates.withColumn("subset", subset).join(
            frequent_subsets, ["market", "subset"], "left_semi"
        )
    return materialize(candidates.drop("subset"))
