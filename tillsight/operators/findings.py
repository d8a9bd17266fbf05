"""All findings about one table of clean lines, with the work they share done once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, wraps
from threading import Lock

from pyspark.sql import DataFrame

from tillsight.operators import (
    inventory,
    products,
    rollups,
    sales,
    seasonality,
    segments,
)
from tillsight.operators.baskets import rules
from tillsight.operators.cleaning import to_fact_lines, filter_valid_lines
from tillsight.operators.economics import product_economics
from tillsight.operators.forecasting import selection, series
from tillsight.operators.layout import store_by_product
from tillsight.operators.recommendations import recommendation_feed
from tillsight.session import run_concurrently
from tillsight.settings import Settings
from tillsight.sources.storage import materialize, release_materialized


def _finding(compute: Callable[[Findings], DataFrame | None]) -> property:
    """A property that is computed once, even when several threads ask for it together."""
    name = compute.__name__

    @wraps(compute)
    def get(self: Findings) -> DataFrame | None:
        with self._locks.setdefault(name, Lock()):
            if name not in self._found:
                self._found[name] = compute(self)
        return self._found[name]

    return property(get)


@dataclass(frozen=True)
class Findings:
    """Each finding is computed when first asked for and then kept in shared storage.

    ``lines`` should be stored, best by product as in :meth:`from_raw`, which also keeps the
    ``valid`` lines that they came from for the questions about invoices. A finding that is switched
    off is ``None``, and its work is never started.
    """

    lines: DataFrame
    stock_counts: DataFrame | None = None
    settings: Settings = Settings()
    mine_baskets: bool = True
    forecast: bool = True
    valid: DataFrame | None = None
    _found: dict = field(default_factory=dict, init=False, repr=False)
    _locks: dict = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def from_raw(
        cls,
        raw: DataFrame,
        stock_counts: DataFrame | None = None,
        settings: Settings = Settings(),
        mine_baskets: bool = True,
        forecast: bool = True,
    ) -> Findings:
        """Clean raw lines once and store them by product, ready for every analysis."""
        valid = filter_valid_lines(raw, settings.cleaning)
        stored = store_by_product(valid)
        findings = cls(
            to_fact_lines(stored), stock_counts, settings, mine_baskets, forecast, valid
        )
        findings._found["lines"] = stored
        return findings

    def close(self) -> None:
        """Free the stored findings, and the lines if they were stored here. None is read again."""
        release_materialized(
            *(table for table in self._found.values() if table is not None)
        )

    def prepare(self, *names: str) -> None:
        """Compute several findings side by side."""
        run_concurrently(
            self.lines.sparkSession, *(partial(getattr, self, name) for name in names)
        )

    @_finding
    def visits(self) -> DataFrame:
        """The lines added up by invoice, buyer and hour."""
        lines = (
            self.lines
            if self.valid is None
            else rollups.with_duplicate_corrections(self.valid, self.lines)
        )
        return materialize(rollups.visits(lines), compression="zstd")

    @_finding
    def order_counts(self) -> DataFrame:
        """How many invoices hold each product."""
        return materialize(products.order_counts(self.lines))

    @_finding
    def summary(self) -> DataFrame:
        """The headline figures."""
        return materialize(sales.headline_metrics(self.visits, self.order_counts))

    @_finding
    def products(self) -> DataFrame:
        """Product intelligence with estimated economics."""
        table = products.product_intelligence(self.lines, self.order_counts)
        return materialize(product_economics(table, self.settings.costs))

    @_finding
    def rules(self) -> DataFrame | None:
        """The co-purchase rules with labels and revenue."""
        if not self.mine_baskets:
            return None
        bought = self.lines if self.valid is None else self.valid
        mined = rules.association_rules(bought, self.settings.baskets)
        return materialize(rules.enrich_rules(mined, self.lines))

    @_finding
    def top_rules(self) -> DataFrame | None:
        """The best rules, rounded."""
        if not self.mine_baskets:
            return None
        return materialize(rules.top_rules(self.rules, self.settings.baskets))

    @_finding
    def customers(self) -> DataFrame:
        """Every known customer with scores and a segment."""
        return segments.rfm_segments(self.visits, self.settings.rfm)

    @_finding
    def segments(self) -> DataFrame:
        """The summary of each customer segment."""
        return materialize(segments.summarize_segments(self.customers))

    @_finding
    def peaks(self) -> DataFrame:
        """The fourth-quarter uplift and the busiest times."""
        return materialize(seasonality.summarize_peak_periods(self.visits))

    @_finding
    def seasonal_products(self) -> DataFrame:
        """The most seasonal products."""
        return materialize(seasonality.find_seasonal_products(self.lines))

    @_finding
    def inventory(self) -> DataFrame:
        """The inventory model, from sales alone."""
        return inventory.inventory_model(self.lines, self.settings.inventory)

    @_finding
    def stock(self) -> DataFrame:
        """Every product's stock risk from the shelf counts, with estimated economics."""
        risk = inventory.stock_risk(
            self.inventory, self.stock_counts, self.settings.inventory
        )
        return materialize(product_economics(risk, self.settings.costs))

    @_finding
    def backtest(self) -> DataFrame | None:
        """The total revenue series with each model's score."""
        if not self.forecast:
            return None
        history = series.collect_histories(
            series.weekly_series(self.visits, products=False)
        )
        return materialize(selection.backtest(history, self.settings.forecast))

    @_finding
    def outlook(self) -> DataFrame | None:
        """The forecast of total revenue."""
        if not self.forecast:
            return None
        return materialize(
            selection.total_forecast(self.backtest, self.settings.forecast)
        )

    @_finding
    def recommendations(self) -> DataFrame:
        """The ranked feed of all recommended actions."""
        self.prepare("stock", "segments", "peaks", "top_rules")
        return recommendation_feed(
            self.stock, self.segments, self.peaks, self.top_rules
        )
