"""Tests comparing basket mining with brute-force results on skewed basket sizes."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import line, raw
from tillsight.operators.baskets import (
    counting,
    itemsets,
    maximal,
    quick_pairs,
    rules,
    vertical,
)
from tillsight.settings import BasketSettings


def baskets_to_lines(spark, baskets):
    return raw(
        spark,
        [line(str(n), code) for n, basket in enumerate(baskets) for code in basket],
    )


def make_mixed_baskets(seed):
    """Generate small baskets, a few large ones, a frequent itemset and a long single-code invoice."""
    rng = random.Random(seed)
    codes = [f"p{n}" for n in range(70)]
    sizes = [rng.randint(1, 5) for _ in range(150)] + [33, 35, 40, 41, 64, 66, 70]
    correlated_baskets = [rng.sample(codes[:6], 5) for _ in range(25)]
    return (
        [rng.sample(codes, size) for size in sizes] + correlated_baskets + [["p1"] * 50]
    )


def count_itemsets(baskets, max_items):
    valid_baskets = [sorted(set(basket)) for basket in baskets if len(set(basket)) > 1]
    sizes = range(1, max_items + 1)
    return len(valid_baskets), Counter(
        s for basket in valid_baskets for k in sizes for s in combinations(basket, k)
    )


@pytest.mark.parametrize("bulk_invoice_lines", [0, 36, 1000])
def test_frequent_itemsets_are_exact_for_any_bulk_threshold(spark, bulk_invoice_lines):
    baskets = make_mixed_baskets(1)
    settings = BasketSettings(min_support=0.035, bulk_invoice_lines=bulk_invoice_lines)
    n_baskets, counts = count_itemsets(baskets, 3)
    actual = itemsets.frequent_itemsets(
        baskets_to_lines(spark, baskets), settings
    ).collect()
    expected = {itemset: n for itemset, n in counts.items() if n >= 0.035 * n_baskets}
    assert len(actual) == len(expected) > 500
    assert {tuple(row.items): row.transaction_count for row in actual} == expected


@pytest.mark.parametrize(
    ("baskets", "settings"),
    [
        (make_mixed_baskets(2), BasketSettings(min_transactions=8)),
        (
            make_mixed_baskets(3),
            BasketSettings(0, 0.5, 1, 5, max_items=2, bulk_invoice_lines=36),
        ),
        (make_mixed_baskets(4)[:60], BasketSettings(0, 0, 0, 0, max_items=4)),
    ],
    ids=["defaults", "pairs without support", "no thresholds"],
)
def test_association_rules_match_brute_force(spark, baskets, settings):
    n_baskets, counts = count_itemsets(baskets, settings.max_items)
    expected = {}
    for itemset, joint_count in counts.items():
        if joint_count >= max(
            settings.min_transactions, settings.min_support * n_baskets
        ):
            for antecedents in (
                c for k in range(1, len(itemset)) for c in combinations(itemset, k)
            ):
                consequents = tuple(code for code in itemset if code not in antecedents)
                confidence = Fraction(joint_count, counts[antecedents])
                lift = confidence * n_baskets / counts[consequents]
                if (
                    float(confidence) >= settings.min_confidence
                    and lift >= settings.min_lift
                ):
                    expected[antecedents, consequents] = (
                        joint_count,
                        float(confidence),
                        float(lift),
                    )
    actual = rules.association_rules(
        baskets_to_lines(spark, baskets), settings
    ).collect()
    assert len(actual) == len(expected) > 0
    assert expected == {
        (tuple(r.antecedents), tuple(r.consequents)): (
            r.transaction_count,
            r.confidence,
            r.lift,
        )
        for r in actual
    }


def test_rule_thresholds_are_inclusive(spark):
    baskets = (
        [["a", "b"]] * 30
        + [["a", "x"]] * 120
        + [["b", "y"]] * 370
        + [["x", "y"]] * 2480
    )
    actual = rules.association_rules(baskets_to_lines(spark, baskets)).collect()
    [rule] = [r for r in actual if (r.antecedents, r.consequents) == (["a"], ["b"])]
    assert (rule.support, rule.confidence, rule.lift) == (0.01, 0.2, 1.5)


def test_full_catalogue_invoice_is_counted_without_pair_explosion(spark):
    codes = [f"p{n}" for n in range(30_000)]
    baskets = [codes, *(codes[n : n + 2] for n in range(0, len(codes), 2))]
    rules_df = rules.long_tail_pair_rules(
        baskets_to_lines(spark, baskets), BasketSettings(min_transactions=2)
    )
    assert rules_df.groupBy("transaction_count").count().collect() == [(2, len(codes))]


@pytest.mark.parametrize(("seed", "bulk_invoice_lines"), [(1, 1000), (2, 6)])
def test_maximal_itemsets_match_brute_force(spark, seed, bulk_invoice_lines):
    rng = random.Random(seed)
    baskets = [rng.sample("abcdefghijk", rng.randint(1, 8)) for _ in range(40)]
    _, counts = count_itemsets(baskets, 8)
    frequent = {
        frozenset(itemset): n
        for itemset, n in counts.items()
        if n >= 4 and len(itemset) > 1
    }
    expected = {
        s: n for s, n in frequent.items() if not any(s < other for other in frequent)
    }
    settings = BasketSettings(min_transactions=4, bulk_invoice_lines=bulk_invoice_lines)
    actual = maximal.maximal_itemsets(
        baskets_to_lines(spark, baskets), settings
    ).collect()
    assert len(actual) == len(expected)
    assert {frozenset(row.items): row.transaction_count for row in actual} == expected


@pytest.fixture
def listed_pairs(monkeypatch):
    """Record how many pairs each mining run enumerates before aggregation."""
    counts = []
    original_meetings = counting.FilteredBaskets.meetings

    def meetings_spy(baskets):
        counts.append(original_meetings(baskets).count())
        return original_meetings(baskets)

    monkeypatch.setattr(counting.FilteredBaskets, "meetings", meetings_spy)
    return counts


def test_pairs_that_cannot_reach_min_lift_are_pruned_before_enumeration(
    spark, listed_pairs
):
    baskets = [[f"p{n}" for n in range(start, start + 1100)] for start in range(25)]
    assert rules.long_tail_pair_rules(baskets_to_lines(spark, baskets)).isEmpty()
    assert listed_pairs == [0]


def test_identical_bulk_invoices_yield_rules_at_min_lift_without_enumeration(
    spark, listed_pairs
):
    baskets = [[f"p{n}" for n in range(40)]] * 30 + [
        [f"x{n}", f"y{n}"] for n in range(15)
    ]
    settings = BasketSettings(bulk_invoice_lines=9)
    rules_df = rules.long_tail_pair_rules(baskets_to_lines(spark, baskets), settings)
    assert rules_df.groupBy("transaction_count", "lift").count().collect() == [
        (30, 1.5, 40 * 39)
    ]
    assert listed_pairs == [0]


@pytest.fixture(scope="module")
def wholesale():
    """Mix distinct bulk invoices with regular ones; some pairs occur only in bulk, some in both."""
    rng = random.Random(6)
    codes = [f"p{n}" for n in range(1500)]
    bundles = [[f"s{bundle_id}.{n}" for n in range(6)] for bundle_id in range(7)]
    bulk = [rng.sample(codes, 110) + bundles[n % 7] for n in range(135)]
    regular = [rng.sample(codes, 3) for _ in range(600)] + [
        bundle[:3] for bundle in bundles[2:5]
    ]
    return bulk + regular, *count_itemsets(bulk + regular, 2)


@pytest.fixture
def indexed_pairs(monkeypatch):
    """Record how many pairs the vertical index emits in each mining run."""
    counts = []
    original_sightings = vertical.VerticalIndex.sightings

    def sightings_spy(*args):
        pairs_df = original_sightings(*args)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(vertical.VerticalIndex, "sightings", sightings_spy)
    return counts


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_distinct_bulk_invoices_are_counted_without_enumerating_pairs(
    spark, wholesale, listed_pairs, indexed_pairs, broadcast_limit
):
    (baskets, n_baskets, counts), session = wholesale, spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    expected = {
        (a, b): joint_count
        for pair, joint_count in counts.items()
        for a, b in ((pair, pair[::-1]) if len(pair) == 2 and joint_count >= 20 else ())
        if 5 * joint_count >= counts[a,]
        and 2 * joint_count * n_baskets >= 3 * counts[a,] * counts[b,]
    }
    settings = BasketSettings(bulk_invoice_lines=50)
    actual = rules.long_tail_pair_rules(
        baskets_to_lines(session, baskets), settings
    ).collect()
    assert {row[:2]: row.transaction_count for row in actual} == expected
    assert len(expected) == 2 * (2 * 15 + 3 * 3)
    assert listed_pairs[0] + indexed_pairs[0] < 200


def test_approx_pairs_count_bulk_invoices_with_bitmaps(spark, wholesale, indexed_pairs):
    baskets, n_baskets, counts = wholesale
    settings = BasketSettings(min_support=0.006, bulk_invoice_lines=50)
    actual = quick_pairs.approx_frequent_pairs(
        baskets_to_lines(spark, baskets), settings
    ).collect()
    expected = {
        pair: n / n_baskets
        for pair, n in counts.items()
        if len(pair) == 2 and n >= 0.006 * n_baskets
    }
    assert {row[:2]: row.support for row in actual} == expected
    assert 1000 < len(expected) == indexed_pairs[0] < len(counts) / 100


def test_duplicate_codes_within_an_invoice_do_not_inflate_support(spark, indexed_pairs):
    baskets = [[f"r{n}" for n in range(1500)] * 10, *[["a", "b"]] * 499]
    pairs_df = quick_pairs.approx_frequent_pairs(baskets_to_lines(spark, baskets))
    assert (pairs_df.collect(), indexed_pairs) == ([("a", "b", 0.998)], [])


def test_large_maximal_itemsets_are_found_without_enumerating_subsets(spark):
    bundle = [f"h{n:02}" for n in range(40)]
    baskets = (
        [[*bundle, "x"]] * 20 + [[*bundle, "y"]] * 21 + [["x", "z"], ["y", "z"]] * 30
    )
    itemsets_df = maximal.maximal_itemsets(baskets_to_lines(spark, baskets))
    sizes = sorted(itemsets_df.select("n_items", "transaction_count").collect())
    assert sizes == [(2, 30), (2, 30), (41, 20), (41, 21)]


def test_approx_pairs_meet_default_error_bounds_and_are_deterministic(spark):
    rng = random.Random(5)
    codes = [f"p{n}" for n in range(40)]
    baskets = [
        rng.choices(codes, [1 / (n + 2) for n in range(40)], k=4) for _ in range(20_000)
    ]
    baskets += [["loud"] * 900, ["loud", "p0"]]
    n_baskets, counts = count_itemsets(baskets, 2)
    exact_support = {
        pair: n / n_baskets for pair, n in counts.items() if len(pair) == 2
    }
    lines_df = baskets_to_lines(spark, baskets)

    def estimate_support(df):
        rows = quick_pairs.approx_frequent_pairs(df).collect()
        return {(row.item_a, row.item_b): row.support for row in rows}

    estimates = estimate_support(lines_df)
    assert sum(0.006 < support < 0.014 for support in exact_support.values()) > 50
    assert {
        pair for pair, support in exact_support.items() if support >= 0.012
    } <= estimates.keys()
    assert all(exact_support[pair] >= 0.008 for pair in estimates)
    assert all(
        abs(support - exact_support[pair]) <= 0.002
        for pair, support in estimates.items()
    )
    assert estimate_support(lines_df.repartition(3)) == estimates
