"""A versioned table that supports upserts by key, backed by plain Parquet files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.sources.storage import discard, exists, read_text, write_text
from tillsight.sources.versions import Versions

_BASIS_NAME = "_basis"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts write deltas to ``version=<n>``; the latest row per key wins.

    Existing data is never modified and readers ignore incomplete versions, so an interrupted upsert
    is safe to retry. Every ``snapshot_every``-th version is a full snapshot, which bounds the
    number of deltas to merge. Versions older than the second-latest snapshot expire: the process
    that wrote them deletes them, and :meth:`expired_folders` lists any left by earlier runs.
    """

    spark: SparkSession
    folder: str
    key: tuple[str, ...]
    snapshot_every: int = 32

    def exists(self) -> bool:
        """Return whether the table has at least one complete version."""
        return self._versions.last() >= 0

    def basis(self) -> str | None:
        """Return the lineage marker identifying the latest version's source data, if recorded."""
        versions = self._live_versions()
        if versions and exists(
            self.spark, path := f"{versions[max(versions)]}/{_BASIS_NAME}"
        ):
            return read_text(self.spark, path)
        return None

    def upsert(
        self, df: DataFrame, version: int | None = None, basis: str | None = None
    ) -> None:
        """Upsert rows, which must be unique by key, as the next version or a retry of ``version``."""
        if version is None:
            version = self._versions.last() + 1
        if version % self.snapshot_every == 0 and (
            previous := self._live_versions(before=version)
        ):
            versioned_df = df.withColumn("version", F.lit(version))
            df = self._newest(versioned_df.unionByName(self._read_versions(previous)))
        self._write(df, version, basis)

    def replace(self, df: DataFrame, basis: str | None = None) -> None:
        """Overwrite the table's contents by writing ``df`` as the next snapshot."""
        snapshot_index = self._versions.last() // self.snapshot_every + 1
        self._write(df, snapshot_index * self.snapshot_every, basis)

    def expired_folders(self) -> list[str]:
        """Return the version directories no longer needed for reads or upsert retries."""
        versions = self._live_versions()
        oldest_retained = min(versions, default=0) - self.snapshot_every
        return self._versions.all_but(
            range(oldest_retained, max(versions, default=0) + 1)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state, or the state before a recent version, ignoring later upserts."""
        versions = self._live_versions(before)
        if not versions:
            raise FileNotFoundError(
                f"nothing has been saved completely at {self.folder}"
            )
        return self._newest(self._read_versions(versions))

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.folder, "version=")

    def _write(self, df: DataFrame, version: int, basis: str | None) -> None:
        attempt_dir = self._versions.begin(version)
        if basis is not None:
            write_text(self.spark, f"{attempt_dir}/{_BASIS_NAME}", basis)
        df.write.parquet(attempt_dir, mode="append")
        if version % self.snapshot_every == 0:
            for expired_dir in self.expired_folders():
                discard(self.spark, expired_dir)

    def _read_versions(self, versions: dict[int, str]) -> DataFrame:
        reader = self.spark.read.schema(
            self.spark.read.parquet(versions[max(versions)]).schema
        )
        dfs = (
            reader.parquet(versions[v]).withColumn("version", F.lit(v))
            for v in versions
        )
        return reduce(DataFrame.union, dfs)

    def _newest(self, df: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("version"))
        )
        return (
            df.withColumn("age", row_num)
            .filter(F.col("age") == 1)
            .drop("age", "version")
        )

    def _live_versions(self, before: int | None = None) -> dict[int, str]:
        """Map complete versions to their directories, from the latest back to the last snapshot."""
        versions = {}
        for version, version_dir in self._versions.complete():
            if before is None or version < before:
                versions[version] = version_dir
                if version % self.snapshot_every == 0:
                    break
        return versions
