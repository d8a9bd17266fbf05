"""Test recommendation thresholds, impact estimates and priority scores."""

from decimal import Decimal

from tests.support import collect_by_key, table
from tillsight.functions.exact import as_doubles
from tillsight.operators import recommendations as actions


def make_findings_df(spark, columns, *rows):
    """Build a findings DataFrame, converting floats to decimals to match the analysis output."""
    decimal_rows = [
        [Decimal(str(v)) if isinstance(v, float) else v for v in row] for row in rows
    ]
    sql_types = {
        float: "decimal(26,4)",
        int: "bigint",
        str: "string",
        list: "array<string>",
    }
    schema = ", ".join(
        f"{name} {sql_types[type(v)]}" for name, v in zip(columns.split(), rows[0])
    )
    return spark.createDataFrame(decimal_rows, schema)


def rules(spark, *metrics):
    rows = [
        (n, [f"a{n}"], ["b"], f"a{n}", "b", *row)
        for n, row in enumerate(metrics, start=1)
    ]
    rule_columns = "position antecedents consequents antecedent_label consequent_label"
    return make_findings_df(
        spark,
        f"{rule_columns} lift confidence transaction_count combined_revenue",
        *rows,
    )


def collect_estimates(df):
    return collect_by_key(as_doubles(df), "subject", *actions.ESTIMATE_COLUMNS)


def test_priority_score_weights_impact_confidence_and_ease(spark):
    cases = [
        (500, None),
        (500, 250),
        (-5, 1000),
        (500, 0),
        (None, 1),
        (float("inf"), 1),
    ]
    rows = [
        (n, "poster", impact, 0.8, 0.9, impact_scale)
        for n, (impact, impact_scale) in enumerate(cases)
    ]
    scored_df = actions.score_proposals(table(spark, "proposed_actions", rows))
    assert [row.priority_score for row in sorted(scored_df.collect())] == [
        67,
        92,
        42,
        *[None] * 3,
    ]


def test_bundles_require_min_lift_confidence_and_count(spark):
    below_threshold = [
        (1.9999, 0.3, 30, 9.0),
        (2.0, 0.2999, 30, 9.0),
        (2.0, 0.3, 29, 9.0),
    ]
    rules_df = rules(
        spark, (2.5, 0.4, 50, 1000.0), (2.0, 0.9, 30, 0.1), *below_threshold
    )
    assert collect_estimates(actions.bundle_recommendations(rules_df)) == {
        "a1 => b": (50, 22.5, 0.6, 38.5),
        "a2 => b": (0, 0, 1, 48),
    }


def test_cross_sells_require_only_min_confidence_and_count(spark):
    rules_df = rules(
        spark, (1.2, 0.6, 25, 2000.0), (9.0, 0.4999, 25, 9.0), (9.0, 0.5, 19, 9.0)
    )
    assert collect_estimates(actions.cross_sell_recommendations(rules_df)) == {
        "a1 => b": (200, 90, 0.6, 44)
    }


def test_product_recommendations_depend_on_stock_velocity_and_margin(spark):
    products_df = make_findings_df(
        spark,
        "stock_code description total_revenue gross_margin_pct velocity_label stockout_risk "
        "overstock_risk avg_daily_units on_hand_units days_of_inventory_remaining",
        ("1", "short", 5000.0, 50.0, "fast_moving", "HIGH", "LOW", 10.0, 20, 2.0),
        ("2", "idle", 500.0, 65.0, "slow_moving", "LOW", "HIGH", 1.0, 100, 100.0),
        ("3", "rich", 1000.0, 65.0, "slow_moving", "HIGH", "LOW", 1.0, 1, 1.0),
        ("4", "plain", 1000.0, 60.0, "moderate", "LOW", "HIGH", 2.0, 200, 100.0),
    )
    replenishment_estimates = collect_estimates(
        actions.replenishment_recommendations(products_df)
    )
    assert replenishment_estimates == {"1 (short)": (500, 250, 0.7, 64)}
    slow_stock_estimates = collect_estimates(
        actions.slow_stock_recommendations(products_df)
    )
    assert slow_stock_estimates == {"2 (idle)": (25, 0, 0.8, 41.25)}
    profit_estimates = collect_estimates(actions.profit_recommendations(products_df))
    assert profit_estimates == {"3 (rich)": (150, 97.5, 0.6, 41.5)}


def test_retention_targets_only_churn_risk_segments_above_min_size(spark):
    segments_df = make_findings_df(
        spark,
        "segment n_customers total_revenue",
        ("At Risk", 50, 10_000.0),
        ("Needs Attention", 11, 100.0),
        ("Hibernating", 10, 100.0),
        ("Champions", 50, 5000.0),
    )
    assert collect_estimates(actions.retention_recommendations(segments_df)) == {
        "At Risk": (500, 150, 0.75, 64.5),
        "Needs Attention": (5, 1.5, 0.75, 39.75),
    }


def test_seasonal_recommendation_requires_uplift_above_threshold(spark):
    columns = "busiest_month q4_uplift_pct total_revenue"
    result_df = actions.seasonal_recommendations(
        make_findings_df(spark, columns, (11, 25.0, 100_000.0))
    )
    assert collect_estimates(result_df) == {"Q4": (2500, 1000, 0.85, 93.5)}
    assert actions.seasonal_recommendations(
        make_findings_df(spark, columns, (11, 15.0, 9.0))
    ).isEmpty()
