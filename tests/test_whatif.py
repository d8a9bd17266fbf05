"""Tests for what-if scenarios and profit levers on a small product catalog."""

from decimal import Decimal

from tests.support import collect_by_key, table
from tillsight.operators import whatif

TWO_PRODUCTS = [("P1", 1000, 400), ("P2", 2000, 1500)]


def economics(spark, products):
    amount_cols = (
        "total_revenue",
        "estimated_cogs",
        "gross_profit",
        "gross_margin_pct",
    )
    rows = [
        (
            code,
            "",
            *map(Decimal, (revenue, cost, revenue - cost, 100 - 100 * cost / revenue)),
        )
        for code, revenue, cost in products
    ]
    amount_ddl = ", ".join(f"{name} decimal(26,4)" for name in amount_cols)
    return spark.createDataFrame(
        rows, f"stock_code string, description string, {amount_ddl}"
    )


def levers(spark, products, *targets):
    targets_df = table(spark, "profit_targets", list(enumerate(targets)))
    rows = sorted(
        whatif.select_profit_levers(economics(spark, products), targets_df).collect()
    )
    return [
        [
            (row.lever, row.subject, row.profit_impact)
            for row in rows
            if row.target_id == target_id
        ]
        for target_id in range(len(targets))
    ]


def test_scenarios_change_revenue_and_cost(spark):
    changes = [
        ("nothing", 1, None, None, None, None),
        ("unsold", 1, "P9", 50, 50, 50),
        ("volume", 1, "P1", -100, None, None),
        ("volume", 2, "P1", 20, float("nan"), None),
        ("price", 1, "P1", None, 5, None),
        ("discount", 1, "P2", None, None, 5),
        ("giveaway", 1, "P1", None, None, 100),
        ("giveaway", 2, "P2", None, None, 100),
    ]
    scenarios = table(spark, "scenario_changes", changes)
    result = whatif.compute_scenario_impact(economics(spark, TWO_PRODUCTS), scenarios)
    assert collect_by_key(
        result, "scenario_id", "scenario_revenue", "scenario_cost", "delta_profit"
    ) == {
        "nothing": (3000, 1900, 0),
        "unsold": (3000, 1900, 0),
        "volume": (3200, 1980, 120),
        "price": (3050, 1900, 50),
        "discount": (2900, 1900, -100),
        "giveaway": (0, 1900, -3000),
    }
    assert collect_by_key(result, "scenario_id", "scenario_margin_pct")["giveaway"] == 0


def test_levers_are_selected_until_target_is_reached(spark):
    volume = ("volume", "P1", 120)
    clearance = ("clearance", None, 75)
    assert levers(spark, TWO_PRODUCTS, 50_000, 120.01, 120, 0) == [
        [volume, clearance, ("gap", None, 49_805)],
        [volume, clearance],
        [volume],
        [],
    ]


def test_promotes_top_five_products_and_bundles_top_two(spark):
    [selected] = levers(
        spark, [(f"P{n}", 1000 * n, 250 * n) for n in range(1, 8)], 5000
    )
    assert [subject for _, subject, _ in selected] == [
        "P7",
        "P6",
        "P5",
        "P4",
        "P3",
        "P7 + P6",
    ]


def test_full_target_is_reported_as_gap_when_no_levers_apply(spark):
    assert levers(spark, [("P1", 1000, 500)], 10) == [[("gap", None, 10)]]
