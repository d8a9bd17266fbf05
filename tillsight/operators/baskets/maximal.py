"""Mine maximal frequent itemsets of any size.

A frequent itemset of 30 products has a billion frequent subsets, so subsets are not enumerated.
The search follows Max-Miner (Bayardo 1998): a *head* is a frequent itemset and its *tail* holds the
items that can still extend it. If the union of head and tail is frequent, the branch is pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.sets import contains_all
from tillsight.operators.baskets.counting import filter_baskets
from tillsight.operators.baskets.itemsets import (
    ITEMSET_COUNT_COLUMNS,
    min_support_count,
    format_itemsets,
    frequent_items,
    frequent_pairs,
)
from tillsight.operators.baskets.packing import ITEM_KEYS, pack_baskets
from tillsight.operators.reports import union_by_name
from tillsight.settings import BasketSettings
from tillsight.sources.storage import materialize

_HEAD_KEYS = ["market", "head"]


def maximal_itemsets(
    lines: DataFrame, settings: BasketSettings = BasketSettings()
) -> DataFrame:
    """Return the frequent itemsets of two or more codes that have no frequent proper superset."""
    baskets = pack_baskets(lines, settings)
    min_count = min_support_count(settings.min_support, settings.min_transactions)
    items = frequent_items(baskets, min_count)
    filtered = filter_baskets(baskets, items)
    pairs = materialize(frequent_pairs(filtered, items))
    singletons = items.selectExpr(
        "market", "array(item) AS head", "count AS head_count"
    )
    extensions = pairs.withColumn("head", F.slice("itemset", 1, 1)).join(
        singletons, _HEAD_KEYS
    )
    itemset_dfs = []
    while True:
        heads = materialize(_next_heads(extensions, pairs))
        itemset_dfs.append(
            heads.withColumnsRenamed({"head": "itemset", "head_count": "count"})
        )
        active_heads = heads.filter(F.size("tail") > 0)
        if active_heads.isEmpty():
            return format_itemsets(
                _drop_subsets(
                    union_by_name(*itemset_dfs).select(*ITEMSET_COUNT_COLUMNS)
                )
            )
        frequent = materialize(
            filtered.count(_candidate_itemsets(active_heads)).filter(
                F.col("count") >= min_count
            )
        )
        full_extensions = frequent.filter("is_whole_tail")
        itemset_dfs.append(full_extensions)
        extensions = frequent.join(
            full_extensions.select(*_HEAD_KEYS), _HEAD_KEYS, "left_anti"
        )


def _next_heads(extensions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build the next level of heads from each head's frequent single-item extensions.

    A new head's tail holds the later extensions of the same parent that form a frequent pair with
    its added item. An item present in every basket containing the parent (a perfect extension) is
    added to all of its child heads at once, which avoids doubling their number.
    """
    item, itemset = F.col("item"), F.col("itemset")
    is_perfect = F.col("count") == F.col("head_count")
    perfect_items = F.collect_list(F.when(is_perfect, item)).over(
        Window.partitionBy(*_HEAD_KEYS)
    )
    extensions = extensions.withColumn("item", F.element_at(itemset, -1))
    extensions = extensions.withColumn("constants", F.sort_array(perfect_items))
    edges = pairs.select(
        "market", F.explode(F.array(itemset, F.reverse(itemset))).alias("link")
    )
    branches = extensions.filter(~is_perfect)
    siblings = branches.select(
        *_HEAD_KEYS, item.alias("sibling"), F.col("count").alias("theirs")
    )
    tails = (
        branches.join(
            edges.selectExpr("market", "link[0] AS item", "link[1] AS sibling"),
            ITEM_KEYS,
        )
        .join(siblings, [*_HEAD_KEYS, "sibling"])
        .filter("count < theirs OR (count = theirs AND item < sibling)")
    )
    new_head = F.array_union(F.concat("head", "constants"), F.array(item))
    return (
        union_by_name(tails, extensions)
        .groupBy(
            "market",
            "n_baskets",
            new_head.alias("head"),
            F.col("count").alias("head_count"),
        )
        .agg(F.sort_array(F.collect_list("sibling")).alias("tail"))
    )


def _candidate_itemsets(heads: DataFrame) -> DataFrame:
    """Generate candidates by extending each head with each tail item and with its full tail."""
    additions = F.array_union(
        F.transform("tail", lambda item: F.array(item)), F.array("tail")
    )
    return heads.withColumn("added", F.explode(additions)).select(
        *_HEAD_KEYS,
        "n_baskets",
        "head_count",
        F.concat("head", "added").alias("itemset"),
        (F.col("added") == F.col("tail")).alias("is_whole_tail"),
    )


def _drop_subsets(itemsets: DataFrame) -> DataFrame:
    """Drop itemsets contained in another, joining on the rarest item, which any superset shares."""
    supersets = itemsets.select(
        F.col("market").alias("their_market"),
        F.col("itemset").alias("theirs"),
        F.explode("itemset").alias("held"),
    )
    is_proper_subset = (
        (F.col("market") == F.col("their_market"))
        & (F.col("itemset")[0] == F.col("held"))
        & (F.size("itemset") < F.size("theirs"))
        & contains_all(F.col("theirs"), F.col("itemset"))
    )
    maximal = itemsets.join(supersets, is_proper_subset, "left_anti")
    return maximal.withColumn("itemset", F.sort_array("itemset")).distinct()
