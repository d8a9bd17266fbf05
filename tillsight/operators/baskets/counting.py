"""Count itemset support in baskets filtered to frequent items."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sets import contains_all
from tillsight.operators.baskets.packing import BASKET_KEYS, ITEM_KEYS, Baskets
from tillsight.operators.baskets.vertical import VerticalIndex, index_baskets
from tillsight.operators.reports import union_by_name
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.sources.storage import materialize, release_materialized


@dataclass(frozen=True)
class FilteredBaskets:
    """Materialized baskets of frequent items, scanned once per mining level.

    Regular baskets are in ``packed`` and large ones in a vertical ``index``. Packed items are
    sorted by ascending frequency, and ``weight`` is the number of identical baskets. ``searches``
    flags the items for which the basket generates candidate pairs rather than being deferred.
    ``best_sellers`` holds the hot keys that are salted in joins on the item.
    """

    packed: DataFrame
    index: VerticalIndex | None
    best_sellers: DataFrame

    def meetings(self) -> DataFrame:
        """Return weighted ``item``, more frequent ``partner`` pairs from non-deferred packed baskets."""
        partners = F.slice("items", F.col("at") + 2, F.size("items"))
        return (
            self.packed.select("*", F.posexplode("items").alias("at", "item"))
            .filter(F.col("searches")[F.col("at")])
            .select(*ITEM_KEYS, F.explode(partners).alias("partner"), "weight")
        )

    def sightings(self, items: DataFrame, least: Column) -> DataFrame:
        """Join each ``item`` row to every more frequent ``partner`` and their co-occurrence
        ``count`` in the item's non-deferred baskets, keeping counts of ``least`` or more.
        """
        thresholds = items.withColumn("least", least).withColumnRenamed(
            "count", "popularity"
        )
        pair_counts = (
            self.meetings()
            .groupBy(*ITEM_KEYS, "partner")
            .agg(F.sum("weight").alias("count"))
        )
        if self.index is not None:
            pair_counts = self.index.sightings(
                pair_counts, thresholds.select(*ITEM_KEYS, "popularity", "least")
            )
        joined = salted_join(
            pair_counts, thresholds, ITEM_KEYS, self.best_sellers, by=["partner"]
        )
        return joined.filter(F.col("count") >= F.col("least"))

    def count(self, candidates: DataFrame, deferred_only: bool = False) -> DataFrame:
        """Add the ``count`` of baskets that contain each candidate's ``itemset``.

        Candidates must be distinct and have at least two items. Each is checked only against
        baskets containing its first item, which should therefore be its least frequent. With
        ``deferred_only``, only baskets deferred for that item are checked. Candidates that match
        no basket are omitted.
        """
        basket_filter = ~F.col("searches") if deferred_only else F.lit(True)
        columns = (*candidates.columns, "weight")
        keyed_candidates = candidates.withColumn("item", F.col("itemset")[0])
        members = F.inline(F.arrays_zip("items", "searches")).alias("item", "searches")
        basket_items = self.packed.select("market", "items", "weight", members).filter(
            basket_filter
        )
        matches = (
            salted_join(
                basket_items,
                keyed_candidates,
                ITEM_KEYS,
                self.best_sellers,
                by=["items"],
            )
            .filter(contains_all(F.col("items"), F.col("itemset")))
            .select(*columns)
        )
        if self.index is not None:
            matches = union_by_name(
                matches, self.index.hits(candidates, self.best_sellers, deferred_only)
            )
        return matches.groupBy(*candidates.columns).agg(F.sum("weight").alias("count"))


def filter_baskets(baskets: Baskets, items: DataFrame) -> FilteredBaskets:
    """Filter baskets to the given frequent items, then merge identical ones into weighted rows."""
    item_stats = items.select(
        *ITEM_KEYS, F.col("count").alias("popularity"), "deferred_from"
    )
    hot_keys = find_hot_keys(items, ITEM_KEYS)

    def keep_frequent_items(entries: DataFrame) -> DataFrame:
        not_deferred = F.col("size_class") < F.col("deferred_from")
        joined = salted_join(entries, item_stats, ITEM_KEYS, hot_keys, by=["invoice"])
        return joined.withColumn("searches", not_deferred).drop(
            "deferred_from", "size_class"
        )

    members = F.sort_array(F.collect_list(F.struct("popularity", "item", "searches")))
    packed = materialize(
        keep_frequent_items(baskets.packed_entries())
        .groupBy(*BASKET_KEYS)
        .agg(members.alias("members"))
        .filter(F.size("members") >= 2)
        .selectExpr("market", "members.item AS items", "members.searches")
        .groupBy("market", "items", "searches")
        .agg(F.count("*").alias("weight"))
    )
    if baskets.bulk is None:
        return FilteredBaskets(packed, None, hot_keys)
    bulk = materialize(keep_frequent_items(baskets.bulk))
    index = index_baskets(bulk)
    release_materialized(bulk)
    return FilteredBaskets(packed, index, hot_keys)
