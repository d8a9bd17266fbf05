"""Tests for customer analyses that have no reference SQL: approximate metrics and clustering."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from tests.support import clean, line, collect_records
from tillsight.operators import clusters, segments, summaries
from tillsight.plans.customers import queries
from tillsight.plans.sales.queries import approx_period_kpis
from tillsight.settings import RfmSettings


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_identical_customers_share_a_cluster_and_constant_features_scale_to_zero(spark):
    lines = [line(str(n), price=1 if n < 6 else 50, customer=str(n)) for n in range(9)]
    customers_df = segments.compute_customer_segments(clean(spark, lines)).repartition(
        3
    )
    actual = collect_records(clusters.customer_clusters(customers_df))
    customers_by_cluster = defaultdict(set)
    for row in actual:
        customers_by_cluster[row["cluster"]].add(row["customer_id"])
    assert sorted(map(sorted, customers_by_cluster.values())) == [
        list("012345"),
        list("678"),
    ]
    assert [row["distance"] for row in actual] == pytest.approx([0] * 9, abs=1e-9)
    assert all(row["centre"][:2] == [0, 0] for row in actual)


def test_date_range_kpis_deduplicate_values_across_days(spark):
    lines = [
        line("", at=f"2023-01-0{n}", customer=None if n > 1 else "c1")
        for n in (1, 2, 3, 4)
    ]
    summaries_df = summaries.daily_summaries(clean(spark, lines))
    actual = summaries.compute_approx_kpis_between(
        summaries_df, date(2023, 1, 2), date(2023, 1, 3)
    ).first()
    assert tuple(actual) == (2, 2, 1, 0, 1)


def test_custom_bin_counts_map_to_segments_proportionally(spark):
    lines = [
        line(f"{n}-{order}", at=f"2023-01-{n + 1:02}", customer=f"{n:02}")
        for n in range(18)
        for order in range(n + 1)
    ]
    settings = RfmSettings(frequency_bins=9, recency_bins=3)
    actual = sorted(
        segments.compute_customer_segments(clean(spark, lines), settings).collect()
    )
    assert [row.r_score for row in actual] == [1] * 6 + [2] * 6 + [3] * 6
    assert [row.f_score for row in actual] == [1 + n // 2 for n in range(18)]
    assert [row.segment for row in actual] == [
        *["About To Sleep"] * 4,
        *["Needs Attention"] * 2,
        *["Potential Loyalists"] * 2,
        *["Loyal Customers"] * 4,
        *["Champions"] * 6,
    ]
