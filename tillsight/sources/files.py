"""CSV, JSON and Parquet readers and writers that round-trip data losslessly.

Readers require an explicit schema. Related outputs are published together as runs; use
:func:`save_table` for a single table that external tools expect at a fixed path.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillsight.sources import storage

# Standard CSV: quotes are doubled, backslashes are literal and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_NESTED_TYPES = (ArrayType, MapType, StructType)


def write_csv(table: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write CSV files with a header, serializing array, map and struct columns as JSON."""
    nested_cols = [
        field.name
        for field in table.schema
        if isinstance(field.dataType, _NESTED_TYPES)
    ]
    serialized_df = table.withColumns({name: F.to_json(name) for name in nested_cols})
    writer = serialized_df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat=_TIMESTAMP_FORMAT
    )
    writer.csv(folder, compression=compression)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, keeping empty strings distinct from nulls."""
    _require_complete_output(spark, folder)
    fields = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    nested_cols = {
        f.name: f.dataType for f in fields if isinstance(f.dataType, _NESTED_TYPES)
    }
    csv_fields = [
        StructField(f.name, StringType()) if f.name in nested_cols else f
        for f in fields
    ]
    # Unquoted empty fields are always null; the default nullValue would also turn "" into null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel)
    # By default the parser uses NUL to escape the escape character, and drops it before a quote.
    reader = reader.option("charToEscapeQuoteEscaping", '"')
    df = reader.csv(folder, schema=StructType(csv_fields), mode="FAILFAST")
    return df.withColumns(
        {name: F.from_json(name, dtype) for name, dtype in nested_cols.items()}
    )


def write_json(table: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write JSON Lines files with explicit nulls and ISO 8601 timestamps."""
    writer = table.write.options(
        ignoreNullFields=False, timestampNTZFormat=_TIMESTAMP_FORMAT
    )
    writer.json(folder, compression=compression)


def read_json(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_json`."""
    _require_complete_output(spark, folder)
    return spark.read.json(folder, schema=schema, mode="FAILFAST")


def write_parquet(
    table: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet files, optionally partitioned by the given columns."""
    table.write.partitionBy(*partition_by).parquet(folder)
    if partition_by and not storage.list_dir(table.sparkSession, folder):
        # An empty partitioned write produces no files, so other readers could not infer the schema.
        table.limit(0).write.parquet(folder, mode="append")


def read_parquet(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_parquet`."""
    _require_complete_output(spark, folder)
    fields = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(fields).parquet(folder).select(*fields.names)


FORMATS = {
    "csv": (write_csv, read_csv),
    "json": (write_json, read_json),
    "parquet": (write_parquet, read_parquet),
}


def save_table(
    table: DataFrame, output_dir: str, name: str, file_format: str
) -> DataFrame:
    """Save a table to ``<output_dir>/<name>.<file_format>`` and return the saved copy.

    The write is staged, then moved into place. Any existing copy is backed up under ``_replaced``.
    """
    spark, (write, _) = table.sparkSession, FORMATS[file_format]
    with storage.staging_folder(spark, output_dir) as staging_dir:
        write(table, f"{staging_dir}/{name}.{file_format}")
        storage.commit_staged(spark, staging_dir, output_dir, f"{name}.{file_format}")
    return load(spark, output_dir, name, file_format, table.schema)


def load(
    spark: SparkSession,
    output_dir: str,
    name: str,
    file_format: str,
    schema: StructType | str,
) -> DataFrame:
    """Read a table written by :func:`save_table`."""
    _, read = FORMATS[file_format]
    return read(
        spark,
        storage.resolve_current_path(spark, output_dir, f"{name}.{file_format}"),
        schema,
    )


def _require_complete_output(spark: SparkSession, folder: str) -> None:
    if not storage.is_complete(spark, folder):
        raise FileNotFoundError(f"nothing has been saved completely at {folder}")
