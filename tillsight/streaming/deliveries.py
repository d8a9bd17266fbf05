"""Streaming sources that read Parquet files from a landing directory."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources import storage
from tillsight.sources.files import write_parquet
from tillsight.sources.schemas import INPUT_SCHEMAS, to_ddl
from tillsight.sources.tables import read_table

# File metadata used to detect new or modified source files.
_SOURCE_FILE_SCHEMA = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the Parquet files under ``landing_dir`` using the given input table's schema."""
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table]))
    limited_reader = reader.options(
        maxFilesPerTrigger=max_files_per_trigger, recursiveFileLookup=True
    )
    return limited_reader.parquet(landing_dir)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, job_dir: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, for example for a backfill.

    Rows are written to ``<job_dir>/landing``, tagged with their source file. A rerun ingests only
    new or modified files and resumes the stream. Downstream jobs deduplicate rows, so reingesting
    a modified file in full is safe. Deletes in the source table are not propagated.
    """
    landing_dir = f"{job_dir}/landing"
    file_metadata = F.struct(*(f"_metadata.{name}" for name in _SOURCE_FILE_SCHEMA))
    source_df = read_table(spark, data_dir, table).withColumn("origin", file_metadata)
    if storage.list_dir(spark, landing_dir):
        source_df = _find_pending_rows(source_df, landing_dir)
    if source_df is None:
        return read_landing_stream(spark, landing_dir, table)
    load_id = uuid.uuid4().hex
    with storage.staging_folder(spark, job_dir) as staging_dir:
        batched_df = source_df.withColumn(
            "delivery", F.monotonically_increasing_id() % n_batches
        )
        write_parquet(batched_df, f"{staging_dir}/{load_id}", partition_by=["delivery"])
        storage.commit_staged(spark, staging_dir, landing_dir, load_id)
    n_files = storage.count_data_files(spark, f"{landing_dir}/{load_id}/delivery=*")
    return read_landing_stream(
        spark, landing_dir, table, math.ceil(max(n_files, 1) / n_batches)
    )


def _find_pending_rows(df: DataFrame, landing_dir: str) -> DataFrame | None:
    """Return the rows from new or modified source files, or ``None`` if there are none."""
    reader = df.sparkSession.read.schema(
        f"origin struct<{to_ddl(_SOURCE_FILE_SCHEMA)}>"
    )
    landed_files = reader.parquet(landing_dir, recursiveFileLookup=True).distinct()
    pending_files = storage.materialize(
        df.select("origin").distinct().join(landed_files, "origin", "left_anti")
    )
    modified_at = F.col("origin.file_modification_time")
    min_modified_micros = pending_files.agg(F.unix_micros(F.min(modified_at))).first()[
        0
    ]
    if min_modified_micros is None:
        return None
    # Filtering on modification time lets Spark prune older files without opening them.
    recent_df = df.filter(modified_at >= F.timestamp_micros(F.lit(min_modified_micros)))
    return recent_df.join(pending_files, "origin", "left_semi")
