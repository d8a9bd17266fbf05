"""Test against hand-calculated results for an eight-line dataset and for boundary cases."""

from datetime import date

import pytest

from tests.support import clean, collect_by_key, line, moment, collect_records, table
from tillsight.functions.exact import as_doubles
from tillsight.operators import (
    economics,
    inventory,
    products,
    sales,
    seasonality,
    segments,
)
from tillsight.settings import CostSettings, InventorySettings, RfmSettings
from tillsight.sources.storage import materialize

CATALOGUE = {"mug": ("RED MUG", 5), "pen": ("BLUE PEN", 1.5), "bag": ("GREEN BAG", 3)}
ORDERS = [
    ("2023-01-10 10:00", "c1", "Veldoria", {"mug": 2, "pen": 5}),
    ("2023-01-15 11:00", "c2", "Veldoria", {"mug": 1, "bag": 3}),
    ("2023-02-01 09:00", "c3", "Norhaven", {"mug": 4, "pen": 10, "bag": 2}),
    ("2023-03-05 14:00", None, "Veldoria", {"mug": 1}),
]


@pytest.fixture(scope="module")
def shop(spark):
    lines = [
        line(str(number), code, units, CATALOGUE[code][1], *header, CATALOGUE[code][0])
        for number, (*header, basket) in enumerate(ORDERS)
        for code, units in basket.items()
    ]
    return materialize(clean(spark, lines))


def test_business_summary_kpis(shop):
    [summary] = collect_records(as_doubles(sales.business_summary(shop)))
    top_products = [
        (entry["stock_code"], entry["n_orders"])
        for entry in summary.pop("top_products")
    ]
    assert top_products == [("mug", 4), ("pen", 2), ("bag", 2)]
    assert summary == {
        "period_start": date(2023, 1, 10),
        "period_end": date(2023, 3, 5),
        "period_days": 54,
        "total_revenue": 77.5,
        "total_orders": 4,
        "total_units_sold": 28,
        "total_customers": 3,
        "total_products": 3,
        "average_order_value": 19.38,
        "average_basket_size": 2.0,
        "repeat_rate_pct": 0.0,
        "revenue_growth_mom_pct": -87.8,
        "top_country": "Norhaven",
    }


def test_product_shares_trends_and_margins(shop):
    economics_df = as_doubles(
        economics.product_economics(products.product_intelligence(shop))
    )
    columns = ("revenue_contribution_pct", "monthly_revenue_trend", "estimated_cogs")
    assert collect_by_key(
        economics_df, "stock_code", *columns, "gross_margin_pct", "lifecycle_stage"
    ) == {
        "mug": (51.6129, -0.375, 22.0, 45.0, "new"),
        "pen": (29.0323, 0.0, 12.38, 44.98, "new"),
        "bag": (19.3548, 0.0, 6.75, 55.0, "new"),
    }


def test_stock_levels_are_rounded_half_to_even(shop):
    columns = ("safety_stock_units", "reorder_point_units", "recommended_reorder_qty")
    assert collect_by_key(
        inventory.inventory_model(shop), "stock_code", *columns, "velocity_label"
    ) == {
        "mug": (14, 42, 270, "slow_moving"),
        "pen": (52, 158, 955, "fast_moving"),
        "bag": (18, 52, 390, "moderate"),
    }


def test_inventory_policy_is_configurable(shop):
    policy = InventorySettings(stock_days=4, safety_days=1, lead_time_days=5)
    columns = (
        "modelled_stock_units",
        "safety_stock_units",
        "reorder_point_units",
        "stockout_risk",
    )
    actual = collect_by_key(
        inventory.inventory_model(shop, policy), "stock_code", *columns
    )
    assert actual["mug"] == (8, 2, 12, "HIGH")


def test_rfm_recency_counts_full_days(shop):
    rfm_df = segments.rfm_segments(shop)
    assert collect_by_key(
        rfm_df, "customer_id", "recency_days", "rfm_score", "segment"
    ) == {
        "c1": (22, "112", "Lost Customers"),
        "c2": (17, "321", "Potential Loyalists"),
        "c3": (1, "444", "Champions"),
    }


@pytest.mark.parametrize(
    ("settings", "scores"),
    [
        (RfmSettings(), {"7": "411"}),
        (
            RfmSettings(),
            {"1": "411", "10": "411", "11": "422", "7": "433", "8": "444", "9": "444"},
        ),
        (
            RfmSettings(frequency_bins=2, monetary_bins=5),
            {"1": "411", "2": "413", "3": "425"},
        ),
    ],
)
def test_rfm_ties_are_broken_lexicographically_by_customer_id(spark, settings, scores):
    lines = clean(
        spark, [line(customer_id, customer=customer_id) for customer_id in scores]
    )
    assert (
        collect_by_key(
            segments.rfm_segments(lines, settings), "customer_id", "rfm_score"
        )
        == scores
    )


def test_momentum_windows_are_start_inclusive_and_preserve_time_of_day(spark):
    timestamps = [
        "2023-05-31 12:00",
        "2023-02-28 12:00",
        "2023-02-28 11:59",
        "2022-11-30 12:00",
    ]
    lines = [
        line(price=10**n, at=ts)
        for n, ts in enumerate([*timestamps, "2022-11-30 11:59"])
    ]
    trend = products.product_trends(clean(spark, lines)).first()
    assert (trend.last_3m_revenue, trend.prev_3m_revenue) == (11, 1100)


def test_assigns_every_lifecycle_stage(spark):
    revenue = {
        "on the limit": {"2021-01": 0.95, "2021-02": 1, "2021-06": 1.05},
        "growing": {"2021-01": 0.95, "2021-02": 1, "2021-03": 1.0501},
        "declining": {"2021-01": 3, "2021-02": 2, "2021-03": 1},
        "dormant": {"2023-02": 1},
        "new": {"2021-01": 1, "2023-06": 1},
    }
    lines = [
        line("1", c, 1, revenue[c][month], f"{month}-15")
        for c in revenue
        for month in revenue[c]
    ]
    stages = collect_by_key(
        products.product_trends(clean(spark, lines)), "stock_code", "lifecycle_stage"
    )
    assert stages == {**{code: code for code in revenue}, "on the limit": "steady"}


def test_cost_keywords_match_substrings_in_list_order(spark):
    ratios = {"GREETING": 0.52, "Card of GLASS": 0.60, "cardboard": 0.35, "": 0.55}
    descriptions_df = spark.createDataFrame(
        [(text,) for text in ratios], "description string"
    )

    def collect_cost_ratios(cost_settings):
        matched_df = as_doubles(
            economics.with_cost_ratio(descriptions_df, cost_settings)
        )
        return collect_by_key(matched_df, "description", "estimated_cost_ratio")

    assert collect_cost_ratios(CostSettings()) == ratios
    custom_settings = CostSettings(keywords=(("board", 0.2),), default_ratio=0.9)
    assert collect_cost_ratios(custom_settings) == {
        **dict.fromkeys(ratios, 0.9),
        "cardboard": 0.2,
    }


def test_stock_risk_uses_exact_thresholds_and_latest_count(spark):
    risks = {
        35: ("HIGH", "LOW"),
        36: ("MEDIUM", "LOW"),
        150: ("LOW", "LOW"),
        225: ("LOW", "MEDIUM"),
        226: ("LOW", "HIGH"),
        None: ("LOW", "LOW"),
    }
    lines = [
        line("1", str(stock), n, at=f"2023-01-0{n}") for stock in risks for n in (2, 3)
    ]
    history = [("2023-02-02", 1), ("2023-02-02", 0), ("2023-02-01", 2)]
    counts = [
        (str(s), moment(ts), s + 999 * offset)
        for s in risks
        if s
        for ts, offset in history
    ]
    counts_df = table(
        spark, "stock_counts", [(n, *count) for n, count in enumerate(counts)]
    )
    risk_df = inventory.stock_risk(
        inventory.inventory_model(clean(spark, lines)), counts_df
    )
    assert (
        collect_by_key(risk_df, "on_hand_units", "stockout_risk", "overstock_risk")
        == risks
    )


def test_peak_ties_resolve_to_earliest_period(spark):
    lines = clean(spark, [line(at="2023-12-04 15:00"), line(at="2023-10-01 08:00")])
    peaks = seasonality.summarize_peak_periods(lines).first()
    assert tuple(peaks)[3:] == (0, 10, 10, "Monday", 8)


def test_proportional_products_tie_in_seasonality_and_single_month_products_rank_last(
    spark,
):
    monthly_revenue = {"b": [0.7, 2.1], "a": [1.1, 3.3], "c": [0.3, 0.9], "once": [9]}
    monthly_revenue |= {f"small {n}": [0.01, 0.5] for n in range(4)}
    lines = [
        line("1", code, 1, price, f"2023-0{month}-01")
        for code, prices in monthly_revenue.items()
        for month, price in enumerate(prices, start=1)
    ]
    seasonal_df = seasonality.find_seasonal_products(clean(spark, lines))
    actual = collect_by_key(seasonal_df, "position", "stock_code", "cv")
    assert actual == {
        1: ("a", 0.707),
        2: ("b", 0.707),
        3: ("c", 0.707),
        4: ("once", None),
    }
