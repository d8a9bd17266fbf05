"""Atomic publishing of related outputs as immutable, numbered runs.

A run writes its outputs directly to their final location, a new directory under ``runs``. It is
committed by writing a small manifest, ``published/<number>.json``; the highest number is current.
A failure at any point therefore leaves the last committed run current, publishing renames no data
files, and readers are isolated from runs committed after the one they opened. Outputs that a run
does not write are carried forward by referencing the previous copy.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.sources import storage
from tillsight.sources.files import FORMATS

CURRENT, SUPERSEDED = "current", "superseded"

_DATA, _POINTERS = "runs", "published"

# The saved copy of each output, keyed by (name, format).
Outputs = dict[tuple[str, str], DataFrame]


@dataclass(frozen=True)
class Run:
    """A published run. ``entries`` maps each ``<name>.<format>`` to its directory and schema."""

    store: RunStore
    number: int
    status: str
    published_at: str
    entries: Mapping[str, dict]

    def has(self, name: str, file_format: str) -> bool:
        """Return whether the run contains the given output."""
        return f"{name}.{file_format}" in self.entries

    def folder(self, name: str, file_format: str) -> str:
        """Return an output's directory, which external tools can read directly."""
        if not self.has(name, file_format):
            raise FileNotFoundError(f"run {self.number} has no {name}.{file_format}")
        return f"{self.store.folder}/{self.entries[f'{name}.{file_format}']['folder']}"

    def read(self, name: str, file_format: str, schema: str | None = None) -> DataFrame:
        """Read an output with the given schema, defaulting to the one it was published with."""
        path, (_, read) = self.folder(name, file_format), FORMATS[file_format]
        stored_schema = StructType.fromJson(
            self.entries[f"{name}.{file_format}"]["schema"]
        )
        return read(self.store.spark, path, schema or stored_schema)


@dataclass(frozen=True)
class RunStore:
    """The run history of an output directory. Runs are retained until explicitly expired."""

    spark: SparkSession
    folder: str

    def current(self) -> Run | None:
        """Return the latest committed run, or ``None`` if there is none."""
        run_numbers = self._kept()
        return self._open(run_numbers[-1], run_numbers) if run_numbers else None

    def runs(self) -> list[Run]:
        """Return all retained runs, oldest first."""
        run_numbers = self._kept()
        return [self._open(run_number, run_numbers) for run_number in run_numbers]

    def run(self, run_number: int) -> Run:
        """Return the retained run with the given number."""
        return self._open(run_number, self._kept())

    def expire(self, run_number: int) -> list[str]:
        """Expire a superseded run and return the remaining directories that are safe to delete.

        Directories written by this process are deleted immediately. Outputs still referenced by a
        retained run are preserved.
        """
        run = self.run(run_number)
        if run.status == CURRENT:
            raise ValueError(f"run {run_number} is current and cannot expire")
        storage.write_once(
            self.spark, self._pointer(run_number, "expired"), _utc_now_iso()
        )
        unreferenced_dirs = sorted(
            self._folders_of([run]) - self._folders_of(self.runs())
        )
        for path in unreferenced_dirs:
            storage.discard(self.spark, path)
        return [path for path in unreferenced_dirs if storage.exists(self.spark, path)]

    def unused_folders(self) -> list[str]:
        """List unreferenced output directories from expired, failed or still in-progress runs."""
        runs_dir = f"{self.folder}/{_DATA}"
        output_dirs = {
            f"{runs_dir}/{run}/{output}"
            for run in storage.list_dir(self.spark, runs_dir)
            for output in storage.list_dir(self.spark, f"{runs_dir}/{run}")
        }
        return sorted(output_dirs - self._folders_of(self.runs()))

    def commit(self, changes: Mapping[str, dict | None]) -> Run:
        """Commit a run that merges ``changes`` into the current entries; ``None`` removes one."""
        while True:
            latest = self.current()
            merged = {**(latest.entries if latest else {}), **changes}
            entries = {
                output: merged[output] for output in sorted(merged) if merged[output]
            }
            run = Run(
                self,
                latest.number + 1 if latest else 1,
                CURRENT,
                _utc_now_iso(),
                entries,
            )
            manifest_json = json.dumps(
                {"published_at": run.published_at, "outputs": entries}
            )
            # Optimistic concurrency: if another job took this number, retry on top of its run.
            if storage.write_once(self.spark, self._pointer(run.number), manifest_json):
                return run

    def _kept(self) -> list[int]:
        file_names = storage.list_dir(self.spark, f"{self.folder}/{_POINTERS}")
        published, expired = (
            {
                int(name.removesuffix(suffix))
                for name in file_names
                if name.endswith(suffix)
            }
            for suffix in (".json", ".expired")
        )
        return sorted(published - expired)

    def _open(self, run_number: int, retained_numbers: list[int]) -> Run:
        if run_number not in retained_numbers:
            raise FileNotFoundError(f"{self.folder} keeps no run {run_number}")
        manifest = json.loads(storage.read_text(self.spark, self._pointer(run_number)))
        status = CURRENT if run_number == retained_numbers[-1] else SUPERSEDED
        return Run(
            self, run_number, status, manifest["published_at"], manifest["outputs"]
        )

    def _pointer(self, run_number: int, extension: str = "json") -> str:
        return f"{self.folder}/{_POINTERS}/{run_number:06}.{extension}"

    def _folders_of(self, runs: list[Run]) -> set[str]:
        return {
            f"{self.folder}/{entry['folder']}"
            for run in runs
            for entry in run.entries.values()
        }


class Publication:
    """The staged outputs of a run in progress; see :func:`publishing`. Shareable across threads."""

    def __init__(self, store: RunStore) -> None:
        self._store = store
        self._folder = storage.new_owned_path(f"{store.folder}/{_DATA}")
        self._changes: dict[str, dict | None] = {}
        self._outputs: Outputs = {}

    def stage(
        self, table: DataFrame, name: str, file_format: str, **options
    ) -> DataFrame:
        """Write an output for this run and return the saved copy."""
        write, read = FORMATS[file_format]
        path = f"{self._folder}/{name}.{file_format}"
        write(table, path, **options)
        self._changes[f"{name}.{file_format}"] = {
            "folder": path.removeprefix(f"{self._store.folder}/"),
            "schema": table.schema.jsonValue(),
        }
        self._outputs[name, file_format] = read(self._store.spark, path, table.schema)
        return self._outputs[name, file_format]

    def withdraw(self, name: str, file_format: str) -> None:
        """Exclude an output from this run, so that a stale copy is not carried forward."""
        self._changes[f"{name}.{file_format}"] = None

    def outputs(self) -> Outputs:
        """Return the saved copies of the outputs written by this run."""
        return dict(self._outputs)


@contextmanager
def publishing(spark: SparkSession, output_dir: str) -> Iterator[Publication]:
    """Commit the outputs staged in the block as the next run, or delete them if it raises."""
    store = RunStore(spark, output_dir)
    publication = Publication(store)
    try:
        yield publication
    except BaseException:
        storage.discard(spark, publication._folder)
        raise
    store.commit(publication._changes)


def publish_table(
    table: DataFrame, output_dir: str, name: str, file_format: str
) -> DataFrame:
    """Publish a run that replaces a single output, and return the saved copy."""
    with publishing(table.sparkSession, output_dir) as publication:
        return publication.stage(table, name, file_format)


def is_output_published(
    spark: SparkSession, output_dir: str, name: str, file_format: str
) -> bool:
    """Return whether the current run contains the given output."""
    run = RunStore(spark, output_dir).current()
    return run is not None and run.has(name, file_format)


def read_current_output(
    spark: SparkSession,
    output_dir: str,
    name: str,
    file_format: str,
    schema: str | None = None,
) -> DataFrame:
    """Read one output of the current run. To read several consistently, open the run once."""
    run = RunStore(spark, output_dir).current()
    if run is None:
        raise FileNotFoundError(
            f"no run with {name} has been published at {output_dir}"
        )
    return run.read(name, file_format, schema)


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="seconds")
