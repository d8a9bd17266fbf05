"""Test end-to-end runs, the saved business profile, settings and the CLI."""

import json

import pytest
from tests.support import (
    line,
    published,
    raw,
)
from tillsight import cli
from tillsight.plans import catalog, statements
from tillsight.plans.runs import queries
from tillsight.plans.runs.analytics import run_analytics
from tillsight.settings import Settings

JOBS_WITHOUT_SQL = sorted(catalog.discover_jobs().keys() - statements.names())


def read_text_outputs(spark, output_dir):
    """Return the sorted lines of each text output, with the profile's `generated_at` nulled."""
    lines_by_output = {}
    text_folders = [
        path
        for path in published(spark, output_dir).values()
        if path.suffix != ".parquet"
    ]
    for file in (file for folder in text_folders for file in folder.glob("part-*")):
        lines = file.read_text().splitlines()[file.suffix == ".csv" :]
        if file.parent.name == "business_profile.json":
            lines = [
                json.dumps({**json.loads(text), "generated_at": None}) for text in lines
            ]
        lines_by_output[file.parent.name] = sorted(
            lines_by_output.get(file.parent.name, []) + lines
        )
    return lines_by_output


def test_run_with_missing_input_column_fails_without_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="country"):
        run_analytics(raw(spark, [line()]).drop("country"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_settings_apply_overrides_and_reject_invalid_keys_and_values():
    settings = Settings().updated({"baskets": {"min_lift": 0}, "output_dir": "out"})
    assert (settings.baskets.min_lift, settings.baskets.max_items) == (0, 3)
    with pytest.raises(TypeError):
        Settings().updated({"baskets": {"min_lyft": 2}})
    with pytest.raises(ValueError, match="horizon_weeks"):
        Settings().updated({"forecast": {"horizon_weeks": 0}})


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.discover_jobs())
