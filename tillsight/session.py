"""SparkSession configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# A row is about 10 bytes in Parquet but 200 in an aggregation, so 128 MB would expand to gigabytes.
DEFAULT_MAX_PARTITION_BYTES = "16m"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when the next aggregation could have reused the partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Deduplication groups by nearly unique keys, which just overflow the first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Aggregate ten years of daily sketches and sets without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # One analytics run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spread small inputs over all cores; large ones are still split by maxPartitionBytes.
    "spark.sql.files.openCostInBytes": "262144",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. They also run on any other session."""
    builder = SparkSession.builder.appName("tillsight")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for work Spark cannot auto-size: model fits, streaming state."""
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is None and is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(conf_key))


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Set the session's ``maxPartitionBytes`` to ``DEFAULT_MAX_PARTITION_BYTES`` if it is unset."""
    if spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None:
        spark.conf.set(MAX_PARTITION_BYTES_KEY, DEFAULT_MAX_PARTITION_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that straggler tasks overlap with other work.

    Results are returned in input order. Threads inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
