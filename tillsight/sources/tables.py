"""Parquet readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import limit_scan_partition_size
from tillsight.sources.schemas import INPUT_SCHEMAS, require_columns


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<table>.parquet``."""
    return read_with_schema(spark, f"{data_dir}/{table}.parquet", table)


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files and cast them to an input table's schema. Raise if a column is missing."""
    limit_scan_partition_size(spark)
    schema = INPUT_SCHEMAS[table]
    df = require_columns(spark.read.parquet(path), schema)
    # Even a no-op cast can prevent shuffle reuse between two branches of a plan.
    mismatched_cols = [name for name, dtype in df.dtypes if dtype != schema[name]]
    return df.withColumns(
        {name: F.col(name).cast(schema[name]) for name in mismatched_cols}
    )
