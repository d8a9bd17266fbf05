"""Jobs that run multiple analyses together and summarize their outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.exact import sum_money
from tillsight.operators.reports import join_reports
from tillsight.plans.inputs import (
    DEFAULT_SETTINGS,
    load_findings,
    resolve_output_dir,
    load_raw_lines,
    load_raw_lines_with_feed,
)
from tillsight.plans.runs.analytics import (
    summarize_outputs,
    run_analytics,
    save_profile,
    stage_documents,
    stage_tables,
)
from tillsight.settings import Settings
from tillsight.sources.runs import RunStore, publishing
from tillsight.sources.storage import materialize, new_owned_path
from tillsight.sources.tables import read_table


def write_table_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh only the six derived CSV tables, then read them back and summarize them."""
    with publishing(spark, resolve_output_dir(spark, settings)) as publication:
        stage_tables(load_findings(spark, data_dir, settings), publication)
    return summarize_outputs(publication.outputs())


def write_json(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh only the quality report, recommendations and profile, and count their records."""
    raw = load_raw_lines(spark, data_dir)
    with publishing(spark, resolve_output_dir(spark, settings)) as publication:
        stage_documents(raw, load_findings(spark, data_dir, settings), publication)
    return summarize_outputs(publication.outputs())


def full_analytics_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full pipeline on the raw sales history, then read back and summarize each output."""
    stock_counts = read_table(spark, data_dir, "stock_counts")
    output_dir = resolve_output_dir(spark, settings)
    outputs = run_analytics(
        load_raw_lines(spark, data_dir), output_dir, stock_counts, settings
    )
    return summarize_outputs(outputs)
