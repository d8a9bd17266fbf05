"""Shared helpers for loading job inputs and publishing job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.exact import as_doubles
from tillsight.operators import cleaning, inventory, layout, rollups
from tillsight.operators.baskets import rules
from tillsight.operators.findings import Findings
from tillsight.settings import Settings
from tillsight.sources.runs import RunStore, publish_table
from tillsight.sources.schemas import (
    CLEAN_LINE_SCHEMA,
    CLEAN_OUTPUT,
    RAW_LINE_SCHEMA,
    require_columns,
)
from tillsight.sources.storage import new_shared_path
from tillsight.sources.tables import read_table

DEFAULT_SETTINGS = Settings()


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw historical invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def load_raw_lines_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw historical lines with those received since from the point-of-sale feed."""
    feed_lines = read_table(spark, data_dir, "invoice_feed").select(*RAW_LINE_SCHEMA)
    return load_raw_lines(spark, data_dir).union(feed_lines)


def load_valid_lines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load lines that pass validation, for jobs whose results are unaffected by duplicates."""
    if settings.clean_table:
        return load_clean_lines(spark, data_dir, settings)
    return cleaning.filter_valid_lines(
        load_raw_lines(spark, data_dir), settings.cleaning
    )


def load_clean_lines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load clean lines, for jobs that use them in a single query plan."""
    if settings.clean_table:
        run = RunStore(spark, settings.clean_table).current()
        table_path = (
            run.folder(CLEAN_OUTPUT, "parquet") if run else settings.clean_table
        )
        return require_columns(spark.read.parquet(table_path), CLEAN_LINE_SCHEMA)
    return cleaning.clean_transactions(
        load_raw_lines(spark, data_dir), settings.cleaning
    )


def load_clean_lines_partitioned_by(
    spark: SparkSession, data_dir: str, settings: Settings, *keys: str
) -> DataFrame:
    """Load clean lines, for single-pass jobs that group by the given keys."""
    if settings.clean_table:
        return load_clean_lines(spark, data_dir, settings)
    return layout.clean_by_range(load_valid_lines(spark, data_dir, settings), keys)


def load_netted_lines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load rows that sum to the same totals as the clean lines, for jobs that accept a rollup."""
    if settings.clean_table:
        return load_clean_lines(spark, data_dir, settings)
    valid_lines = load_valid_lines(spark, data_dir, settings)
    return rollups.with_duplicate_corrections(
        valid_lines, layout.find_duplicate_lines(valid_lines)
    )


def materialize_clean_lines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return materialized clean lines, so jobs that scan them repeatedly deduplicate only once."""
    if settings.clean_table:
        return load_clean_lines(spark, data_dir, settings)
    return cleaning.to_fact_lines(
        layout.store_by_product(load_valid_lines(spark, data_dir, settings))
    )


def load_stock_risk(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Build the inventory model with stock risks based on the latest stock counts."""
    model = inventory.inventory_model(
        load_clean_lines(spark, data_dir, settings), settings.inventory
    )
    stock_counts = read_table(spark, data_dir, "stock_counts")
    return inventory.stock_risk(model, stock_counts, settings.inventory)


def load_enriched_rules(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Mine association rules and add labels and revenue. Only revenue requires deduplication."""
    mined_rules = rules.association_rules(
        load_valid_lines(spark, data_dir, settings), settings.baskets
    )
    return rules.enrich_rules(mined_rules, load_clean_lines(spark, data_dir, settings))


def load_findings(spark: SparkSession, data_dir: str, settings: Settings) -> Findings:
    """Return lazily computed analyses of the sales history and stock counts."""
    return load_sales_findings(
        spark, data_dir, settings, read_table(spark, data_dir, "stock_counts")
    )


def load_sales_findings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    stock_counts: DataFrame | None = None,
) -> Findings:
    """Return analyses of the sales history, using stock counts only if provided."""
    if settings.clean_table:
        return Findings(
            load_clean_lines(spark, data_dir, settings), stock_counts, settings
        )
    return Findings.from_raw(load_raw_lines(spark, data_dir), stock_counts, settings)


def resolve_output_dir(spark: SparkSession, settings: Settings) -> str:
    """Return the configured output directory, or a new shared path if none is set."""
    return settings.output_dir or new_shared_path(spark, "output")


def publish_result(
    df: DataFrame, name: str, file_format: str, settings: Settings
) -> DataFrame:
    """Publish a job's result, replacing the previous version, and return the saved copy."""
    output_dir = resolve_output_dir(df.sparkSession, settings)
    return publish_table(as_doubles(df), output_dir, name, file_format)
