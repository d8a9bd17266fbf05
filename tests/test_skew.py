"""Tests that skewed keys and hub nodes are spread across tasks without row loss or duplication."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_by_key
from tillsight.operators.baskets import counting
from tillsight.operators.baskets.itemsets import min_support_count, frequent_items
from tillsight.operators.baskets.packing import pack_baskets
from tillsight.operators.components import connected_components
from tillsight.operators.skew import find_hot_keys, salted_join


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(shuffling, how):
    left_df = shuffling.range(30_000).selectExpr(
        "id", "array(7, 7, NULL, id % 50)[id % 4] AS key"
    )
    right_df = shuffling.range(60).selectExpr("id % 30 AS key", "id AS value")
    hot_keys = find_hot_keys(left_df.groupBy("key").count(), ["key"])
    joined_df = salted_join(left_df, right_df, ["key"], hot_keys, ["id"], how)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    assert largest_partition_share(joined_df) < 0.3


def test_filter_baskets_spreads_hot_product_across_partitions(shuffling, monkeypatch):
    def salted_join_spy(*args, **kwargs):
        shares.append(largest_partition_share(salted_join(*args, **kwargs)))
        return salted_join(*args, **kwargs)

    code_expr = "if(id % 2 = 0, 'best seller', string(id % 199)) AS stock_code"
    lines = shuffling.range(20_000).selectExpr("string(id div 2) AS invoice", code_expr)
    shares = []
    baskets = pack_baskets(lines)
    monkeypatch.setattr(counting, "salted_join", salted_join_spy)
    counting.filter_baskets(baskets, frequent_items(baskets, min_support_count(0, 20)))
    assert len(shares) == 1 and shares[0] < 0.25


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(6).sample(range(300), 300)
    hub_edges = [
        *((9999, n) for n in range(1000, 3000)),
        *((3000, n) for n in range(3001, 5000)),
    ]
    pairs = [*zip(chain, chain[1:]), *hub_edges, (700, 701), (700, 701)]
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "high int, low int"
    )
    assert collect_by_key(connected_components(edges), "node", "root") == {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([9999, *range(1000, 3000)], 1000),
        **dict.fromkeys(range(3000, 5000), 3000),
        **dict.fromkeys([700, 701], 700),
    }
