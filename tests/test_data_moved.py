"""Jobs minimize shuffles and intermediate data while matching the unoptimized results."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, clean, line, raw
from tillsight.operators import cleaning, layout, products, rollups, skew
from tillsight.operators.findings import Findings
from tillsight.operators.forecasting.series import weekly_series
from tillsight.plans import inputs
from tillsight.plans.catalog import discover_jobs
from tillsight.plans.runs.analytics import run_analytics
from tillsight.settings import Settings
from tillsight.sources import storage

DUPLICATE_LINES = [
    *[line("1", "A", 2, "1.25")] * 3,
    line("1", "A", 2, "1.25", description="JUG"),
    line("1", "A", 5, "1.10"),
    *[line("2", "A", customer=None)] * 2,
    *[line("2", "A", customer="UNKNOWN")] * 2,
    line("2", "B", country=None),
    line("3", "B", at="2023-06-01 09:00"),
    line("C4", "B"),
]


def count_shuffles_by_keys(plans, *columns):
    """Count the hash shuffles whose partition keys include all the given columns."""
    keys = re.findall(r"Exchange hashpartitioning\((.*)", plans)
    return sum(all(f"{name}#" in key for name in columns) for key in keys)


@pytest.fixture
def plans_of(spark, small_data, monkeypatch, capsys):
    """Return a function that captures the plans of a job's writes and result as one string."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def explain_and_write(df):
        df.explain()
        return original_write(df)

    def capture_plans(job_name):
        monkeypatch.setattr(df_class, "write", property(explain_and_write))
        discover_jobs()[job_name](spark, small_data).explain()
        return capsys.readouterr().out

    return capture_plans


def test_materialized_lines_are_clustered_by_stock_code(spark, small_data):
    lines = inputs.materialize_clean_lines(spark, small_data, Settings())
    code_file_pairs = lines.selectExpr(
        "stock_code", "input_file_name() AS file"
    ).collect()
    files = {row.file for row in code_file_pairs}
    for file in files:
        codes = [row.stock_code for row in code_file_pairs if row.file == file]
        assert codes == sorted(codes)
    assert len(set(code_file_pairs)) < len(
        {row.stock_code for row in code_file_pairs}
    ) + len(files)


def test_range_partitions_scale_with_input_and_split_hot_key(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 500)
    df = spark.range(16_000).selectExpr("'A' AS stock_code", "string(id) AS invoice")
    tasks_df = layout.range_partition(df, layout.CODE_INVOICE_KEYS).selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        max(row["count"] for row in tasks_df.groupBy("task").count().collect()) < 1000
    )


@pytest.mark.parametrize("rollup", [rollups.visits, rollups.product_days])
def test_rollups_with_duplicate_corrections_match_clean_lines(spark, rollup):
    valid_df = cleaning.filter_valid_lines(raw(spark, DUPLICATE_LINES))
    corrected_df = rollups.with_duplicate_corrections(
        valid_df, cleaning.deduplicate_with_counts(valid_df)
    )
    assert_same_rows(rollup(corrected_df), rollup(clean(spark, DUPLICATE_LINES)))


def test_run_deletes_intermediate_line_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "shared"))
    lines = raw(spark, DUPLICATE_LINES)
    output_dir = str(tmp_path / "output")
    outputs = run_analytics(lines, output_dir, mine_baskets=False, forecast=False)
    leftover_schemas = (
        pq.read_schema(file).names
        for file in (tmp_path / "shared").rglob("part-*.parquet")
    )
    assert not any("invoice_ts" in columns for columns in leftover_schemas)
    assert_same_rows(
        outputs["clean_transactions", "parquet"], clean(spark, DUPLICATE_LINES)
    )


def test_order_counts_on_stored_lines_avoid_invoice_shuffle(spark, capsys):
    stored_df = layout.store_by_product(
        cleaning.filter_valid_lines(raw(spark, DUPLICATE_LINES))
    )
    products.order_counts(stored_df).explain()
    assert "invoice#" not in capsys.readouterr().out
    for lines in (stored_df, clean(spark, DUPLICATE_LINES)):
        counts = sorted(products.order_counts(lines).collect())
        assert counts == [("A", "JUG", 1, 1), ("A", "MUG", 2, 1), ("B", "MUG", 2, 2)]


@pytest.mark.parametrize(("chosen", "used"), [(None, "16m"), ("64m", "64m")])
def test_scan_partition_size_is_capped_unless_already_configured(
    spark, small_data, chosen, used
):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    session.conf.unset(config_key)
    if chosen:
        session.conf.set(config_key, chosen)
    inputs.load_raw_lines(session, small_data)
    assert session.conf.get(config_key) == used


def test_customer_counts_add_no_shuffle_by_product_and_customer(plans_of):
    plans = plans_of("product_performance")
    assert count_shuffles_by_keys(
        plans, "description", "customer_id"
    ) == count_shuffles_by_keys(plans, "unit_price")


def test_ranked_exports_avoid_shuffle_by_product_and_date(plans_of):
    assert (
        count_shuffles_by_keys(plans_of("ranked_table_exports"), "description", "date")
        == 0
    )


def test_purchase_aggregation_reuses_segment_join_shuffle(plans_of):
    assert (
        count_shuffles_by_keys(
            plans_of("segment_top_products"), "customer_id", "description"
        )
        == 0
    )


def test_duplicate_detection_is_exact_despite_bitmap_collisions(spark, monkeypatch):
    monkeypatch.setattr(layout, "BITMAP_WORDS", 1)
    lines = [*DUPLICATE_LINES, *(line(str(number), "D") for number in range(300))]
    valid_df = cleaning.filter_valid_lines(raw(spark, lines))
    duplicates_df = layout.find_duplicate_lines(valid_df)
    assert sorted(row.copies for row in duplicates_df.collect()) == [2, 2, 3]
    actual_df = products.product_intelligence(
        rollups.with_duplicate_corrections(valid_df, duplicates_df)
    )
    assert_same_rows(actual_df, products.product_intelligence(clean(spark, lines)))


def test_product_families_prefilters_duplicates_by_hash(plans_of):
    assert re.search(r"BroadcastHashJoin \[word#", plans_of("product_families"))


def test_sample_based_salting_spreads_hot_key_and_preserves_rows(spark):
    df = spark.range(200_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    hot_keys = skew.estimate_hot_keys(df, ["key"])
    salted_df = skew.salt_rows(df, ["key"], hot_keys, by=["id"])
    replicated_df = skew.replicate_by_salt(
        df.select("key").distinct(), ["key"], hot_keys
    )
    assert salted_df.filter("key = 0").select(skew.SALT_COLUMN).distinct().count() > 2
    assert salted_df.join(replicated_df, ["key", skew.SALT_COLUMN]).count() == 200_000


def test_product_performance_prefilters_duplicates_by_hash(plans_of):
    assert re.search(r"BroadcastHashJoin \[word#", plans_of("product_performance"))


def test_profit_by_country_prefilters_duplicates_by_hash(plans_of):
    assert re.search(r"BroadcastHashJoin \[word#", plans_of("profit_by_country_month"))


def test_daily_demand_aggregation_reuses_deduplication_shuffle(plans_of):
    plans = plans_of("reorder_policy_backtest")
    assert plans.count("Exchange rangepartitioning") == 1
    assert (
        count_shuffles_by_keys(plans, "date")
        == count_shuffles_by_keys(plans, "unit_price")
        == 0
    )


def test_sales_before_earliest_stock_count_are_filtered_at_scan(plans_of):
    assert re.search(
        r"Filter .*invoice_ts#\d+ > \d{4}-", plans_of("stock_reconciliation")
    )


def test_inventory_table_avoids_shuffle_by_product_and_date(plans_of):
    assert count_shuffles_by_keys(plans_of("daily_demand"), "description", "date") == 0


def test_visits_from_raw_lines_exclude_duplicates(spark):
    findings = Findings.from_raw(raw(spark, DUPLICATE_LINES))
    assert_same_rows(findings.visits, rollups.visits(clean(spark, DUPLICATE_LINES)))


def test_weekly_series_from_findings_lines_match_clean_lines(spark):
    findings = Findings.from_raw(raw(spark, DUPLICATE_LINES))
    assert_same_rows(
        weekly_series(findings.lines), weekly_series(clean(spark, DUPLICATE_LINES))
    )
