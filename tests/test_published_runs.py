"""Test pointer-based publishing: atomicity, crash recovery, run retention and expiry."""

from functools import partial
from pathlib import Path

import pytest
from tests.support import run_concurrently
from tillsight import cli
from tillsight.sources import storage
from tillsight.sources.runs import RunStore, publish_table, publishing

OUTPUTS = (("first", "csv"), ("second", "json"))


@pytest.fixture
def store(spark, tmp_path):
    return RunStore(spark, str(tmp_path))


def publish(store, n_rows):
    with publishing(store.spark, store.folder) as publication:
        for output in OUTPUTS:
            publication.stage(store.spark.range(n_rows, numPartitions=1), *output)


def sizes(run):
    return [run.read(*output).count() for output in OUTPUTS]


def stop(*_):
    raise InterruptedError


def test_outputs_are_published_atomically(spark, store):
    publish(store, 1)
    with pytest.raises(Exception, match="on purpose"), publishing(
        spark, store.folder
    ) as publication:
        publication.stage(spark.range(2), *OUTPUTS[0])
        assert sizes(store.current()) == [1, 1]
        publication.stage(
            spark.range(2).filter("raise_error('on purpose') IS NULL"), *OUTPUTS[1]
        )
    assert (sizes(store.current()), store.unused_folders()) == ([1, 1], [])
    snapshot_df = store.current().read(*OUTPUTS[0])
    publish(store, 3)
    assert snapshot_df.count() == 1
    run_history = [(run.number, run.status, sizes(run)) for run in store.runs()]
    assert run_history == [(1, "superseded", [1, 1]), (2, "current", [3, 3])]


@pytest.mark.parametrize("step", ["is_complete", "read_text", "write_text"])
def test_interrupted_run_is_not_visible_and_orphaned_folders_are_listed(
    store, monkeypatch, step
):
    publish(store, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, step, stop)
        patch.setattr(storage, "discard", stop)
        publish(store, 2)
    assert [sizes(run) for run in store.runs()] == [[1, 1]]
    orphaned_folders = store.unused_folders()
    publish(store, 3)
    assert orphaned_folders and store.unused_folders() == orphaned_folders
    assert sizes(store.run(2)) == [3, 3]


def test_publishing_does_not_move_files(store, monkeypatch):
    monkeypatch.setattr(storage, "move", stop)
    publish(store, 1)
    publish(store, 2)
    assert sizes(store.current()) == [2, 2]


def test_concurrent_publishes_preserve_all_outputs(spark, store):
    publish_csv = partial(
        publish_table, spark.range(1), store.folder, file_format="csv"
    )
    for future in run_concurrently(
        {name: partial(publish_csv, name) for name in "abcdef"}
    ).values():
        future.result()
    assert (store.current().number, len(store.current().entries)) == (6, 6)


def test_only_superseded_runs_expire_and_referenced_outputs_are_retained(spark, store):
    publish(store, 1)
    replaced_folder = store.current().folder(*OUTPUTS[0])
    publish_table(spark.range(2), store.folder, *OUTPUTS[0])
    with pytest.raises(ValueError, match="current"):
        store.expire(2)
    assert store.expire(1) == [] and not Path(replaced_folder).exists()
    assert [sizes(run) for run in store.runs()] == [[2, 1]]
    with pytest.raises(FileNotFoundError, match="no run 1"):
        store.run(1)


def test_expire_does_not_delete_files_owned_by_other_processes(
    store, monkeypatch, capsys
):
    publish(store, 1)
    folders = [store.current().folder(*output) for output in OUTPUTS]
    publish(store, 2)
    monkeypatch.setattr(storage, "_own_folders", set())
    cli.main(["runs", store.folder, "--expire", "1"])
    stdout = capsys.readouterr().out
    assert "run 1" not in stdout and "run 2: current" in stdout
    assert all(
        Path(folder).exists() and f"in no kept run: {folder}" in stdout
        for folder in folders
    )
