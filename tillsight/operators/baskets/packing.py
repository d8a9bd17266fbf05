"""Group invoice lines into baskets."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.layout import range_count
from tillsight.operators.parcels import distinct_values
from tillsight.operators.reports import union_by_name
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.session import run_concurrently
from tillsight.settings import BasketSettings
from tillsight.sources.storage import materialize, release_materialized

BASKET_KEYS = ["market", "invoice"]
ITEM_KEYS = ["market", "item"]


def list_baskets(lines: DataFrame) -> DataFrame:
    """Return the sorted stock codes of each invoice with at least two distinct codes, for display.

    Each basket is a single row regardless of size. Mining uses :func:`pack_baskets` instead.
    """
    # Deduplicate first to spread a large invoice across tasks and reduce it to one row per code.
    invoice_codes = lines.select("invoice", "stock_code").distinct()
    items = F.sort_array(F.collect_list("stock_code"))
    invoices = invoice_codes.groupBy("invoice").agg(items.alias("items"))
    return invoices.withColumn("n_items", F.size("items")).filter(F.col("n_items") >= 2)


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets for one or more markets, each mined independently.

    ``packed`` stores regular invoices as bounded-length arrays. ``bulk`` stores any oversized
    invoices as one row per item, so no single task has to collect them. Both have a
    ``size_class`` column, defined as floor(log2(basket size)).
    """

    packed: DataFrame
    bulk: DataFrame | None
    by_market: bool

    def with_totals(self, items: DataFrame) -> DataFrame:
        """Add the market's basket count to each item row as ``n_baskets``."""
        if not self.by_market:
            return items.withColumn(
                "n_baskets", self.totals().agg(F.sum("n_baskets")).scalar()
            )
        totals = materialize(self.totals())
        hot_markets = find_hot_keys(totals, ["market"], "n_baskets")
        return salted_join(items, totals, ["market"], hot_markets, by=["item"])

    def totals(self) -> DataFrame:
        """Count the baskets in each market as ``n_baskets``."""
        baskets = self.packed
        if self.bulk is not None:
            baskets = union_by_name(baskets, self.bulk.select(*BASKET_KEYS).distinct())
        return baskets.groupBy("market").agg(F.count("*").alias("n_baskets"))

    def packed_entries(self) -> DataFrame:
        """Explode the packed baskets into one row per basket and ``item``."""
        return self.packed.withColumn("item", F.explode("items")).drop("items")

    def entries(self) -> DataFrame:
        """Return one row per basket and ``item`` for both packed and bulk baskets."""
        entries = self.packed_entries()
        return entries if self.bulk is None else union_by_name(entries, self.bulk)


def pack_baskets(
    lines: DataFrame,
    settings: BasketSettings = BasketSettings(),
    market: str | None = None,
) -> Baskets:
    """Build and materialize baskets, per value of the ``market`` column or as a single market."""
    entries = lines.select(
        (F.col(market) if market else F.lit(0)).alias("market"),
        "invoice",
        F.col("stock_code").alias("item"),
    )
    is_bulk = F.col("count") > settings.bulk_invoice_lines
    bulk_invoices = materialize(entries.groupBy("invoice").count().filter(is_bulk))
    if bulk_invoices.isEmpty():
        return Baskets(_store_as_arrays(entries), None, by_market=bool(market))
    hot_invoices = find_hot_keys(bulk_invoices, ["invoice"])

    def join_bulk_invoices(how: str) -> DataFrame:
        return salted_join(
            entries, bulk_invoices, ["invoice"], hot_invoices, ["item"], how
        )

    packed, bulk = run_concurrently(
        lines.sparkSession,
        lambda: _store_as_arrays(join_bulk_invoices("left_anti")),
        lambda: _store_as_rows(join_bulk_invoices("left_semi")),
    )
    return Baskets(packed, bulk, by_market=bool(market))


def _size_class(size: Column) -> Column:
    return F.log2(size).cast("int").alias("size_class")


def _store_as_arrays(entries: DataFrame) -> DataFrame:
    invoices = distinct_values(
        entries, partial(range_count, entries.sparkSession), "items"
    )
    size = F.size("items")
    baskets = invoices.filter(size >= 2).select("*", _size_class(size))
    return materialize(baskets, compression="zstd")


def _store_as_rows(entries: DataFrame) -> DataFrame:
    rows = materialize(entries.distinct())
    sizes = materialize(rows.groupBy(*BASKET_KEYS).count().filter(F.col("count") >= 2))
    size_classes = sizes.select(*BASKET_KEYS, _size_class(F.col("count")))
    bulk_rows = materialize(
        salted_join(
            rows,
            size_classes,
            BASKET_KEYS,
            find_hot_keys(sizes, BASKET_KEYS),
            by=["item"],
        )
    )
    release_materialized(rows, sizes)
    return bulk_rows
