"""Jobs that load, validate, clean and save invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.exact import as_doubles, count_sum, sum_money
from tillsight.operators import cleaning
from tillsight.operators.layout import CODE_INVOICE_KEYS
from tillsight.operators.reports import union_by_name
from tillsight.plans.inputs import (
    DEFAULT_SETTINGS,
    load_clean_lines,
    load_clean_lines_partitioned_by,
    resolve_output_dir,
    publish_result,
    load_raw_lines,
)
from tillsight.settings import Settings
from tillsight.sources.runs import publish_table, publishing
from tillsight.sources.tables import read_table


def drop_duplicate_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate the raw invoice lines."""
    return cleaning.drop_duplicate_lines(load_raw_lines(spark, data_dir))


def drop_cancellations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop raw lines that belong to cancellation invoices."""
    return cleaning.drop_cancellations(
        load_raw_lines(spark, data_dir), settings.cleaning
    )


def drop_bad_quantity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return raw lines that meet the minimum quantity."""
    return cleaning.drop_bad_quantity(
        load_raw_lines(spark, data_dir), settings.cleaning
    )


def drop_bad_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return raw lines that meet the minimum price."""
    return cleaning.drop_bad_price(load_raw_lines(spark, data_dir), settings.cleaning)


def drop_incomplete_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop raw lines missing an invoice number, stock code, description or timestamp."""
    return cleaning.drop_incomplete_lines(
        load_raw_lines(spark, data_dir), settings.cleaning
    )


def fill_unknown_customer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill missing customer IDs in the raw lines with a single placeholder."""
    return cleaning.fill_unknown_customer(load_raw_lines(spark, data_dir))


def clean_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the clean fact table with revenue and calendar columns."""
    return load_clean_lines(spark, data_dir, settings)
