"""Fast frequent-pair mining, for when the general itemset miner is too slow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import decimal_lit
from tillsight.operators.baskets.packing import ITEM_KEYS, pack_baskets
from tillsight.operators.baskets.vertical import index_baskets
from tillsight.operators.products import code_orders
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.session import run_concurrently
from tillsight.settings import BasketSettings
from tillsight.sources.storage import materialize


def approx_frequent_pairs(
    lines: DataFrame, settings: BasketSettings = BasketSettings()
) -> DataFrame:
    """Return the stock code pairs that meet ``min_support``, with their support.

    Codes are pruned by invoice count, an upper bound on basket count, so no frequent code is missed
    and supports are exact. Baskets of every size are read, but are filtered to frequent codes
    before aggregation; those that remain oversized are counted with bitmaps. Pruning is only
    effective at high support, so use the general miner for rare pairs.
    """
    n_baskets, code_counts = run_concurrently(
        lines.sparkSession,
        lambda: _count_baskets(lines),
        lambda: materialize(code_orders(lines)),
    )
    min_count = F.greatest(
        F.ceil(n_baskets * decimal_lit(settings.min_support)), F.lit(1)
    ).cast("bigint")
    frequent_codes = materialize(code_counts.filter(F.col("code_orders") >= min_count))
    hot_codes = find_hot_keys(frequent_codes, ["stock_code"], "code_orders")
    entries = lines.select("invoice", "stock_code")
    baskets = pack_baskets(
        salted_join(
            entries, frequent_codes, ["stock_code"], hot_codes, ["invoice"], "left_semi"
        ),
        settings,
    )
    subsequent_items = F.slice("items", F.col("at") + 2, F.size("items"))
    pair_counts = (
        baskets.packed.withColumn("items", F.sort_array("items"))
        .select("market", "items", F.posexplode("items").alias("at", "item"))
        .select(*ITEM_KEYS, F.explode(subsequent_items).alias("partner"))
        .groupBy(*ITEM_KEYS, "partner")
        .count()
    )
    if baskets.bulk is not None:
        # A constant popularity orders each pair by name, matching the pair order above.
        items = frequent_codes.selectExpr(
            "0 AS market", "stock_code AS item"
        ).withColumns({"popularity": F.lit(n_baskets), "least": min_count})
        index = index_baskets(baskets.bulk.withColumn("searches", F.lit(True)))
        pair_counts = index.sightings(pair_counts, items)
    return pair_counts.filter(F.col("count") >= min_count).select(
        F.col("item").alias("item_a"),
        F.col("partner").alias("item_b"),
        F.try_divide("count", F.lit(n_baskets)).alias("support"),
    )


def _count_baskets(lines: DataFrame) -> int:
    code_hash = F.xxhash64("stock_code")
    invoices = lines.groupBy("invoice").agg(
        (F.min(code_hash) < F.max(code_hash)).alias("is_basket")
    )
    return invoices.filter("is_basket").count()
