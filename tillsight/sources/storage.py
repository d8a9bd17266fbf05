"""Shared storage for intermediate tables, and utilities for any Hadoop-compatible file system.

These helpers only delete directories created by the current process.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cache
from pathlib import Path
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import is_local_mode

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BACKUP_DIR = "_replaced"

_RETIRED_SUFFIX = "-retired"

_init_lock = Lock()
_write_once_lock = Lock()
_own_folders: set[str] = set()
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It gets a temporary folder, which goes
    with all that is in it when the process ends.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    with _init_lock:
        return Path(_get_temp_dir().name).as_uri()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{shared_folder(spark).rstrip('/')}/tillsight/{label}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted on application exit."""
    folder = new_shared_path(spark, "scratch")
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(table: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives Spark
    accurate size statistics, so joins broadcast the table only if it is small and shuffle it
    otherwise. The files are deleted by :func:`release_materialized` or on application exit.
    """
    spark = table.sparkSession
    folder = new_shared_path(spark, "intermediate")
    table.write.parquet(folder, compression=compression)
    fs, path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(path)
    materialized_df = spark.read.schema(table.schema).parquet(folder)
    _materialized_dirs[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer needed. Ignore other DataFrames."""
    for df in dfs:
        if folder := _materialized_dirs.pop(df, None):
            fs, path = _get_fs_and_path(df.sparkSession, folder)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden staging path, and delete anything left in it when the block exits."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    fs, path = _get_fs_and_path(spark, target)
    fs.mkdirs(path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def commit_staged(spark: SparkSession, staging: str, parent: str, name: str) -> None:
    """Move a staged entry into ``parent``, backing up any existing one under ``_replaced``."""
    _move_to_backup(spark, parent, name)
    move(spark, f"{staging}/{name}", f"{parent}/{name}")
    _own_folders.add(f"{parent}/{name}")


def retire_entry(spark: SparkSession, parent: str, name: str) -> None:
    """Soft-delete an entry, if it exists, by moving it to the backup directory."""
    _move_to_backup(spark, parent, name, _RETIRED_SUFFIX)


def new_owned_path(parent: str) -> str:
    """Return a unique, timestamped directory path that this process may :func:`discard`."""
    folder = f"{parent}/{_utc_timestamp()}-{uuid.uuid4().hex[:12]}"
    _own_folders.add(folder)
    return folder


def create_owned_dir(spark: SparkSession, folder: str) -> str:
    """Create a directory that this process may :func:`discard`. Raise if it already exists."""
    fs, path = _get_fs_and_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(f"{folder} exists already")
    fs.mkdirs(path)
    _own_folders.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a directory if this process created it or its parent; otherwise do nothing."""
    parent, _, name = folder.rpartition("/")
    if folder in _own_folders or (parent in _own_folders and name.strip(".")):
        _own_folders.discard(folder)
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)


def resolve_current_path(spark: SparkSession, parent: str, name: str) -> str:
    """Return an entry's path, falling back to its latest backup if a commit was interrupted."""
    if not exists(spark, f"{parent}/{name}"):
        backups = list_dir(spark, f"{parent}/{BACKUP_DIR}/{name}")
        if backups and not backups[-1].endswith(_RETIRED_SUFFIX):
            return f"{parent}/{BACKUP_DIR}/{name}/{backups[-1]}"
    return f"{parent}/{name}"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_once(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically create a small file if it is absent, and return whether this call created it.

    Only one of several concurrent processes succeeds, provided the store's rename never overwrites.
    """
    fs, path = _get_fs_and_path(spark, location)
    with _write_once_lock:
        if fs.exists(path):
            return False
        with staging_folder(spark, location.rpartition("/")[0]) as staging_dir:
            write_text(spark, f"{staging_dir}/file", text)
            if fs.rename(_get_fs_and_path(spark, f"{staging_dir}/file")[1], path):
                return True
    if not fs.exists(path):
        raise OSError(f"could not write {location}")
    return False


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def count_data_files(spark: SparkSession, folder_pattern: str) -> int:
    """Count the Spark part files in the directories matching a glob pattern."""
    fs, pattern = _get_fs_and_path(spark, f"{folder_pattern}/part-*")
    return len(fs.globStatus(pattern))


def list_dir(spark: SparkSession, folder: str, skip_empty: bool = False) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    entries = (
        entry for entry in fs.listStatus(path) if not skip_empty or entry.getLen()
    )
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_parent_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of the parent directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).getParent().toString()


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillsight-", ignore_cleanup_errors=True)


def _utc_timestamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def _move_to_backup(
    spark: SparkSession, parent: str, name: str, suffix: str = ""
) -> None:
    if exists(spark, f"{parent}/{name}"):
        move(
            spark,
            f"{parent}/{name}",
            f"{parent}/{BACKUP_DIR}/{name}/{_utc_timestamp()}{suffix}",
        )
        _own_folders.discard(f"{parent}/{name}")


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
