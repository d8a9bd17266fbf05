"""Streaming sinks that update persisted tables with exactly-once semantics across restarts.

A job's folder holds its output (``table``) and its checkpoint (``progress``). Restarting a job with
the same folder resumes from that checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillsight.session import get_fixed_partition_count
from tillsight.sources.keyed_table import KeyedTable

Transform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, int], object]

# State for the latest count per stock code never expires, so use RocksDB to keep it off-heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming job and a ``read`` function that returns its current result."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    before_start: Callable[[], None] = lambda: None

    def start(self, **trigger) -> StreamingQuery:
        """Start the job with a Spark trigger, such as ``processingTime="1 minute"``."""
        self.before_start()
        with _use_state_store_defaults(self.spark):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def open_keyed_table(
    spark: SparkSession, folder: str, key: tuple[str, ...], name: str = "table"
) -> KeyedTable:
    """Open a keyed table in a job's folder."""
    return KeyedTable(spark, f"{folder}/{name}", key)


def foreach_batch_writer(
    stream: DataFrame, folder: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer. Batches may be replayed, so ``handler`` must be idempotent."""
    writer = stream.writeStream.outputMode("update").foreachBatch(handler)
    return writer.option("checkpointLocation", f"{folder}/progress")


class DerivedTable:
    """A persisted table derived from both a stream and a static table.

    Each version is stored with a fingerprint of the static table. If a job starts with different
    static data (for example, after more history is loaded), it detects that all rows are stale.
    """

    def __init__(
        self, table: KeyedTable, static_df: DataFrame, transform: Transform
    ) -> None:
        row_json = F.to_json(F.struct(*static_df.columns))
        checksums = (
            F.sum(F.xxhash64(F.lit(salt), row_json).cast("decimal(38,0)"))
            for salt in range(2)
        )
        self._basis = " ".join(
            map(str, static_df.agg(F.count("*"), *checksums).collect()[0])
        )
        self._table, self._derive = table, transform

    def update(self, changed_df: DataFrame) -> None:
        """Recompute and upsert rows for the keys changed by a batch."""
        self._table.upsert(self._derive(changed_df), basis=self._basis)

    def refresh(self, read_all: Callable[[], DataFrame]) -> None:
        """Recompute all rows if the static table's fingerprint has changed."""
        if self._table.basis() != self._basis:
            self._table.replace(self._derive(read_all()), self._basis)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A query copies the session config on start."""
    defaults = {
        **STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": get_fixed_partition_count(spark),
    }
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
