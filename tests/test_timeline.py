"""Tests for per-key time-series jobs, checked against brute-force and hand-computed results."""

import random
from datetime import datetime, timedelta

import pytest

from tests.support import (
    clean,
    write_data_dir,
    collect_by_key,
    line,
    moment,
    collect_records,
    table,
)
from tillsight.operators.cohorts import cohort_retention
from tillsight.operators.elasticity import price_elasticity
from tillsight.operators.ranking import rank_within
from tillsight.operators.reconciliation import reconcile_stock
from tillsight.operators.timeline import as_of_join, with_running_total
from tillsight.plans.sales.queries import net_sales_after_cancellations
from tillsight.settings import Settings
from tillsight.sources.runs import read_current_output

EVENT_SCHEMA = "key string, at timestamp_ntz, n long"


def make_event_rows(seed, n_rows):
    """Generate rows for a few keys, with many tied timestamps at or just before midnight."""
    rng = random.Random(seed)
    start = datetime(2023, 1, 1)
    offsets = (
        timedelta(rng.randrange(25), 0, -rng.randrange(2)) for _ in range(n_rows)
    )
    return [
        (rng.choice(["a", "a", "b", None]), start + offset, n)
        for n, offset in enumerate(offsets)
    ]


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_matches_latest_record_per_key(spark, inclusive):
    def find_latest_match(key, ts):
        candidates = [
            (right_ts, n) for right_key, right_ts, n in right_rows if right_key == key
        ]
        return max(
            (x for x in candidates if x[0] < ts or (inclusive and x[0] == ts)),
            default=None,
        )

    left_rows = make_event_rows(1, 300)
    right_rows = make_event_rows(2, 40)
    dfs = (
        spark.createDataFrame(rows, EVENT_SCHEMA) for rows in (left_rows, right_rows)
    )
    result = as_of_join(*dfs, ["key"], "at", inclusive).select("n", "mark").collect()
    assert sorted(result) == [
        (n, find_latest_match(key, ts)) for key, ts, n in left_rows
    ]


def test_running_totals_span_days_and_include_ties(spark):
    rows = make_event_rows(3, 300)
    result = with_running_total(
        spark.createDataFrame(rows, EVENT_SCHEMA), ["key"], "at", "n"
    )
    assert sorted(result.select("n", "total").collect()) == [
        (n, sum(other[2] for other in rows if other[0] == key and other[1] <= ts))
        for key, ts, n in rows
    ]


def test_rank_within_numbers_rows_per_group(spark):
    df = spark.createDataFrame(
        [("b", 7), (None, 9), ("b", 5), (None, 8)], "g string, n int"
    )
    result = rank_within(df, "g", ["n"]).select(
        "n", "position", "group_size", "group_start"
    )
    assert sorted(result.collect()) == [
        (5, 1, 2, 2),
        (7, 2, 2, 2),
        (8, 1, 2, 0),
        (9, 2, 2, 0),
    ]


def test_cancellations_offset_latest_purchase_up_to_its_quantity(spark, tmp_path):
    lines = [
        line("1", "A", 10, 1, "2023-01-01"),
        line("2", "A", 1, 2, "2023-02-01"),
        line("3", "A", 2, 5, "2023-02-01", description="CUP"),
        *[line("C4", "A", -1, 9, "2023-02-01")] * 2,
        line("c5", "A", 1, None, "2023-03-01"),
        line("6", "B", 2, 3, "2023-01-01"),
        line("C7", "B", -5, 3, "2023-01-02"),
        line("8", "D", 4, 1, "2023-01-05", customer=None),
        line("C9", "D", -1, 1, "2023-01-06", customer="UNKNOWN"),
        line("C10", "E", -2, 1, "2023-01-06"),
        line("C11", "F", 0, 1, "2023-01-06"),
    ]
    settings = Settings(output_dir=str(tmp_path / "out"))
    data_dir = write_data_dir(tmp_path, invoice_lines=lines)
    result = net_sales_after_cancellations(spark, data_dir, settings)
    assert sorted(result.collect()) == [
        ("A", 13, 22, 2, 2, 0, 11, 14),
        ("B", 2, 6, 5, 2, 3, 0, 0),
        ("D", 4, 4, 1, 0, 1, 4, 4),
        ("E", 0, 0, 2, 0, 2, 0, 0),
    ]
    saved_df = read_current_output(
        spark, settings.output_dir, "cancellations", "parquet"
    )
    purchase_units = collect_by_key(saved_df, "invoice", "purchase_units")
    assert purchase_units == {"C4": 3, "c5": 3, "C7": 2, "C9": None, "C10": None}


def test_sale_at_stock_count_timestamp_is_assigned_to_previous_count(spark):
    first, between, second = map(
        moment, ("2023-08-01", "2023-08-05 12:00", "2023-08-09")
    )
    sales = [
        (100, first),
        (2, "2023-08-02"),
        (3, between),
        (4, second),
        (1, "2023-09-01"),
    ]
    lines = [line(str(n), "A", units, at=ts) for n, (units, ts) in enumerate(sales)]
    counts = [
        (1, "A", first, 99),
        (2, "A", first, 5),
        (3, "A", second, 20),
        (4, "A", second, None),
    ]
    counts_df = table(spark, "stock_counts", [*counts, (5, "unsold", first, 0)])
    assert sorted(reconcile_stock(clean(spark, lines), counts_df).collect()) == [
        (2, "A", first, 5, second, 20, 9, -4, 24, between),
        (3, "A", second, 20, None, None, 1, 19, None, None),
        (5, "unsold", first, 0, None, None, 0, 0, None, first),
    ]


def test_customer_returning_after_gap_stays_in_original_cohort(spark):
    lines = [
        line("1", price=10, at="2022-12-31 23:59", customer="a"),
        line("1", price=20, at="2022-12-31 23:59", customer="b"),
        line("2", price=6, at="2023-03-01", customer="a"),
        line("3", price=7, at="2023-03-01", customer="c"),
        line("4", price=99, at="2023-02-01", customer=None),
    ]
    assert sorted(cohort_retention(clean(spark, lines)).collect()) == [
        ("2022-12", "2022-12", 0, 2, 2, 1, 30, 100, 15),
        ("2022-12", "2023-03", 3, 2, 1, 1, 6, 50, 18),
        ("2023-03", "2023-03", 0, 1, 1, 1, 7, 100, 7),
    ]


def test_elasticity_recovers_known_power_law_and_applies_thresholds(spark):
    weekly_sales = {
        "square law": [
            (3600 // price**2, price) for price in (1, 2, 3, 4, 5, 6, 10, 12)
        ],
        "just varying": [(5, 1)] * 7 + [(5, "1.01")],
        "just steady": [(5, 1)] * 7 + [(9, "1.0099")],
        "too short": [(n, n) for n in range(1, 8)],
    }
    lines = [
        line(str(n), code, *sale, datetime(2023, 1, 2) + timedelta(weeks=n))
        for code, sales in weekly_sales.items()
        for n, sale in enumerate(sales)
    ]
    result = collect_records(price_elasticity(clean(spark, lines)))
    assert collect_by_key(
        result, "stock_code", "status", "elasticity", "r_squared"
    ) == {
        "square law": ("ok", pytest.approx(-2), pytest.approx(1)),
        "just varying": ("ok", 0, 0),
        "just steady": ("steady_price", None, None),
        "too short": ("insufficient_data", None, None),
    }
