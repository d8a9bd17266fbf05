"""Tests comparing jobs with the pure-Python reference on edge-case and synthetic boundary data."""

from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from tests.plain_shop import ReferenceShop
from tests.support import write_data_dir, line

BOUNDARY_CASE_JOBS = (
    "top_rules country_association_rules rule_backtest customer_cross_sell_offers product_buckets "
    "product_peak_month segment_migration inventory_watchlists reorder_plan reorder_policy_backtest"
).split()


def make_boundary_tables():
    """Build tables that yield over 30 rules with tied scores, and values at or near each threshold."""
    start, lines = datetime(2023, 1, 2, 12), []

    def add_invoices(baskets, weeks):
        for i, codes in enumerate(baskets):
            invoice_ts, invoice_id = start + timedelta(
                weeks=weeks[i % len(weeks)]
            ), str(len(lines))
            lines.extend(
                line(invoice_id, code, at=invoice_ts, customer=str(i % 41))
                for code in codes
            )

    # Training weeks: e -> f has a confidence of exactly 1/2, and g -> h is just below it.
    add_invoices(
        ["abcd"] * 21 + ["ef", "eu", "gh", "gv", "ij", "kl"] * 20 + ["gv"], range(20)
    )
    # Test weeks: i -> j just passes with confidence 1/5 and lift 3/2; k -> l just fails.
    test_baskets = [
        "ij",
        *["iw"] * 4,
        *["jw"] * 3,
        "kl",
        *["kw"] * 5,
        "ab",
        "cw",
        *["xy"] * 14,
    ]
    add_invoices(test_baskets, range(20, 25))
    lines += [
        line(f"solo {code}", code, at=start, customer=f"only {code}") for code in "eg"
    ]
    # The latest sale, one exactly at the three-month cutoff, and one a microsecond before the cutoff.
    timestamps = ("2023-08-31 09:00", "2023-05-31 09:00", "2023-05-31 08:59:59.999999")
    lines += [
        line(f"t{n}", f"t{n}", at=ts, customer=f"t{n}")
        for n, ts in enumerate(timestamps)
    ]
    # A product with steady demand until a spike causes a stockout.
    for day in range(200):
        demand = 90 if 60 < day < 70 else 1
        lines.append(line(f"d{day}", "run", demand, 9000, start + timedelta(day)))
    on_hand_by_code = {f"s{stock}": stock for stock in (14, 15, 21, 22, 90, 91)}
    lines += [
        line(code, code, at=f"2023-0{month}-01")
        for code in on_hand_by_code
        for month in (2, 3)
    ]
    stock_counts = [
        (n, code, start, stock)
        for n, (code, stock) in enumerate(on_hand_by_code.items())
    ]
    return {"invoice_lines": lines, "stock_counts": stock_counts}


@pytest.fixture(scope="module")
def borderline_data(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("borderline"), **make_boundary_tables()
    )


def test_boundary_tables_exercise_thresholds():
    shop = ReferenceShop(make_boundary_tables())
    assert shop.rules[29]["score"] == shop.rules[30]["score"]
    backtest = {
        "".join(r["antecedents"] + r["consequents"]): r for r in shop.tested_rules
    }
    assert (backtest["ij"]["test_confidence"], backtest["ij"]["test_lift"]) == (
        Fraction(1, 5),
        1.5,
    )
    assert [backtest[rule]["holds"] for rule in ("ij", "kl", "ef")] == [
        True,
        False,
        False,
    ]
    offers = {(row["customer_id"], row["stock_code"]) for row in shop.offers}
    assert ("only e", "f") in offers and ("only g", "h") not in offers
    assert {row["stock_code"] for row in shop.reorders} == {"s14", "s15", "s21"}
    assert any(
        row["stockout_days"] > 1 and row["n_reorders"] > 9
        for row in shop.replayed_stock
    )
