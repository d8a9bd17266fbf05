"""Query plans must scale to large inputs, and results must not depend on the plan chosen."""

import re

import pytest
from tillsight.operators import ranking
from tillsight.operators.baskets.itemsets import min_support_count, frequent_items
from tillsight.operators.baskets.packing import pack_baskets
from tillsight.plans.catalog import discover_jobs
from tillsight.sources.storage import materialize


def get_executed_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Strip every initial plan. Subqueries list their own at a deeper indentation level.
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan)


def shuffles_of_whole_lines(plan):
    return len(re.findall(r"\+- Exchange hashpartitioning\([^)]*unit_price", plan))


def test_cleaning_pushes_down_filters_and_shuffles_once(spark, small_data):
    plan = get_executed_plan(discover_jobs()["clean_transactions"](spark, small_data))
    assert plan.count("Exchange") == 1
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(quantity,1\)", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("baskets", 0), ("repeat_rate", 0), ("purchase_frequency", 1)],
)
def test_deduplicates_once_and_only_when_needed(spark, small_data, name, shuffles):
    assert (
        shuffles_of_whole_lines(
            get_executed_plan(discover_jobs()[name](spark, small_data))
        )
        == shuffles
    )


@pytest.mark.parametrize(
    "name", ["business_summary", "product_performance", "product_intelligence"]
)
def test_distinct_counts_avoid_expand_and_extra_line_shuffles(
    spark, small_data, monkeypatch, name
):
    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    plans = []
    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    plans.append(get_executed_plan(discover_jobs()[name](spark, small_data)))
    assert not any("Expand" in plan for plan in plans)
    assert sum(map(shuffles_of_whole_lines, plans)) == 1


def test_oversized_invoice_is_deferred_instead_of_packed(spark):
    oversized_df = spark.range(5000).selectExpr(
        "'giant' AS invoice", "string(id) AS stock_code"
    )
    regular_df = spark.range(4000).selectExpr("string(id div 2)", "string(id % 100)")
    baskets = pack_baskets(oversized_df.union(regular_df))
    assert baskets.packed.selectExpr("max(size(items))").first()[0] == 2
    items_df = frequent_items(baskets, min_support_count(0, 20))
    assert items_df.groupBy("n_deferred").count().collect() == [(1, 100)]
