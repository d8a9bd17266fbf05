"""Immutable settings and defaults for every analysis."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from typing import Any

# Estimated cost as a share of revenue, by keyword in the description. The first match wins.
DEFAULT_COST_KEYWORDS = (
    ("glass", 0.60),
    ("metal", 0.58),
    ("ceramic", 0.62),
    ("paper", 0.40),
    ("card", 0.35),
    ("bag", 0.45),
    ("tin", 0.52),
    ("candle", 0.50),
    ("light", 0.55),
    ("frame", 0.58),
    ("holder", 0.55),
    ("set", 0.53),
    ("jumbo", 0.60),
    ("vintage", 0.48),
    ("christmas", 0.50),
    ("cake", 0.40),
    ("clock", 0.60),
)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class CleaningSettings:
    """Filters that select sales from raw lines. An empty prefix disables cancellation detection."""

    min_unit_price: float = 0.01
    min_quantity: int = 1
    cancellation_prefix: str = "C"
    drop_missing_description: bool = True


@dataclass(frozen=True)
class CostSettings:
    """Keyword rules, in priority order, for estimating a product's cost from its description."""

    keywords: tuple[tuple[str, float], ...] = DEFAULT_COST_KEYWORDS
    default_ratio: float = 0.55


@dataclass(frozen=True)
class BasketSettings:
    """Thresholds for market basket analysis. Set a threshold to 0 to disable it.

    ``bulk_invoice_lines`` only affects performance: item pairs in invoices above this size are
    counted in parallel using bitmaps instead of being enumerated.
    """

    min_support: float = 0.01
    min_confidence: float = 0.20
    min_lift: float = 1.5
    min_transactions: int = 20
    max_items: int = 3
    top_rules: int = 30
    bulk_invoice_lines: int = 1000

    def __post_init__(self) -> None:
        _require(0 <= self.min_support <= 1, "min_support must lie between 0 and 1")
        _require(
            0 <= self.min_confidence <= 1, "min_confidence must lie between 0 and 1"
        )
        _require(self.max_items >= 1, "max_items must be at least 1")


@dataclass(frozen=True)
class RfmSettings:
    """RFM scoring parameters. Recency is measured from a snapshot date after the last sale.

    Segments are defined on quartiles. With other bin counts, each score maps to the quartile that
    contains its bin's upper bound.
    """

    snapshot_offset_days: int = 1
    frequency_bins: int = 4
    monetary_bins: int = 4
    recency_bins: int = 4

    def __post_init__(self) -> None:
        for bins in (self.frequency_bins, self.monetary_bins, self.recency_bins):
            _require(
                1 <= bins <= 9, "a score is one digit, so there can be 1 to 9 bins"
            )


@dataclass(frozen=True)
class InventorySettings:
    """Inventory policy in days of demand, and cost inputs for the economic order quantity."""

    stock_days: int = 30
    safety_days: int = 7
    lead_time_days: int = 14
    reorder_days: int = 21
    ample_days: int = 60
    overstock_days: int = 90
    order_cost: float = 50.0
    holding_rate: float = 0.20


@dataclass(frozen=True)
class ForecastSettings:
    """Horizon, train/test split and model parameters for the weekly forecasts.

    Gradient-boosted trees sample their feature bins from ``boosted_partitions`` partitions, which
    defaults to the session's shuffle partition count. Set it to get reproducible trees across
    sessions of different sizes. Smoothing parameters are initialized by grid search, then refined
    for up to ``smoothing_steps`` optimizer iterations.
    """

    horizon_weeks: int = 8
    train_share: float = 0.80
    season_weeks: int = 52
    average_weeks: int = 4
    min_backtest_weeks: int = 8
    spread_weeks: int = 12
    ridge_penalty: float = 1.0
    boosted_trees: int = 100
    boosted_depth: int = 3
    boosted_seed: int = 42
    boosted_partitions: int | None = None
    smoothing_steps: int = 3

    def __post_init__(self) -> None:
        _require(self.horizon_weeks >= 1, "horizon_weeks must be at least 1")
        _require(
            0 < self.train_share < 1, "train_share must lie strictly between 0 and 1"
        )
        _require(
            self.train_share * self.min_backtest_weeks >= 1,
            "the shortest backtested series must leave a week to train on",
        )
        _require(self.ridge_penalty > 0, "ridge_penalty must be positive")


@dataclass(frozen=True)
class BusinessSettings:
    """Descriptive metadata for the business profile."""

    business_type: str = "Online Retail"
    dataset: str = "Invoice lines"
    currency: str = "GBP"


@dataclass(frozen=True)
class Settings:
    """Top-level settings shared by all jobs.

    If ``output_dir`` is unset, a job writes to a new directory in shared storage. ``clean_table``
    points to a Parquet table of clean lines, or an output directory whose current run contains one.
    When set, analyses read it and skip cleaning the raw history, which dominates their cost.
    ``customer_buckets`` is the bucket count used when creating the incrementally updated customer
    metrics table.
    """

    output_dir: str | None = None
    clean_table: str | None = None
    cleaning: CleaningSettings = CleaningSettings()
    costs: CostSettings = CostSettings()
    baskets: BasketSettings = BasketSettings()
    rfm: RfmSettings = RfmSettings()
    inventory: InventorySettings = InventorySettings()
    forecast: ForecastSettings = ForecastSettings()
    business: BusinessSettings = BusinessSettings()
    customer_buckets: int = 8

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with overrides like ``{"baskets": {"min_lift": 2}}``. Unknown keys fail."""

        def merge(name: str, value: Any) -> Any:
            section = getattr(self, name, None)
            return replace(section, **value) if is_dataclass(section) else value

        return replace(
            self, **{name: merge(name, value) for name, value in overrides.items()}
        )
