"""CLI for running the full analytics pipeline or a single job, and managing published runs."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from tillsight.plans.catalog import discover_jobs
from tillsight.plans.loading.ingest import load_exports
from tillsight.plans.runs.analytics import summarize_outputs, run_analytics
from tillsight.plans.runs.history import run_history
from tillsight.session import build_session
from tillsight.settings import Settings
from tillsight.sources.exports import read_export_files, read_invoice_csv
from tillsight.sources.files import save_table
from tillsight.sources.runs import RunStore
from tillsight.sources.storage import materialize
from tillsight.sources.tables import read_with_schema

_MAX_DISPLAY_ROWS = 30


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--output", required=True, help="folder to save to")
    common.add_argument(
        "--settings", type=Path, help="JSON file with settings to change"
    )

    parser = argparse.ArgumentParser(
        prog="tillsight", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser("run", parents=[common], help="run all the analytics")
    run.add_argument("input", help="raw invoice lines: a file, folder or pattern")
    run.add_argument(
        "--format", choices=("csv", "parquet"), default="csv", help="of the input"
    )
    run.add_argument("--stock-counts", help="Parquet table of shelf counts")
    run.add_argument(
        "--skip-baskets", action="store_true", help="mine no co-purchase rules"
    )
    run.add_argument("--skip-forecast", action="store_true", help="make no forecast")
    run.set_defaults(command=_cmd_run)

    load = subparsers.add_parser(
        "load", parents=[common], help="only load and clean CSV exports"
    )
    load.add_argument("input", help="CSV exports: a file, folder or pattern")
    load.set_defaults(command=_cmd_load)

    job = subparsers.add_parser(
        "job", parents=[common], help="run one job on a data folder"
    )
    job.add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="name",
        help="see the list command",
    )
    job.add_argument("data_dir", help="folder with the input tables")
    job.set_defaults(command=_cmd_job)

    runs = subparsers.add_parser("runs", help="list the kept runs of an output folder")
    runs.add_argument("output", help="folder that the runs were published to")
    runs.add_argument(
        "--changes", action="store_true", help="compare each with the one before"
    )
    runs.add_argument(
        "--expire", type=int, metavar="NUMBER", help="give up a superseded run"
    )
    runs.set_defaults(command=_cmd_runs)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)
    return parser


def _build_settings(options: argparse.Namespace) -> Settings:
    overrides = json.loads(options.settings.read_text()) if options.settings else {}
    return Settings().updated({**overrides, "output_dir": options.output})


def _cmd_run(options: argparse.Namespace) -> None:
    settings = _build_settings(options)
    spark = build_session()
    if options.format == "csv":
        raw_df = materialize(read_invoice_csv(spark, options.input))
    else:
        raw_df = read_with_schema(spark, options.input, "invoice_lines")
    outputs = run_analytics(
        raw_df,
        options.output,
        (
            read_with_schema(spark, options.stock_counts, "stock_counts")
            if options.stock_counts
            else None
        ),
        settings,
        mine_baskets=not options.skip_baskets,
        forecast=not options.skip_forecast,
    )
    summarize_outputs(outputs).show(_MAX_DISPLAY_ROWS, truncate=False)


def _cmd_load(options: argparse.Namespace) -> None:
    settings = _build_settings(options)
    spark = build_session()
    audit_df = load_exports(
        read_export_files(spark, options.input), options.output, settings
    )
    save_table(audit_df, options.output, "file_accounts", "csv").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _cmd_job(options: argparse.Namespace) -> None:
    settings = _build_settings(options)
    spark = build_session()
    result = discover_jobs()[options.name](spark, options.data_dir, settings)
    save_table(result, f"{options.output}/results", options.name, "parquet").show(
        _MAX_DISPLAY_ROWS
    )


def _cmd_runs(options: argparse.Namespace) -> None:
    store = RunStore(build_session(), options.output)
    if options.expire is not None:
        store.expire(options.expire)
    for run in store.runs():
        print(f"run {run.number}: {run.status}, published at {run.published_at}")
        for entry in run.entries.values():
            print(f"  {store.folder}/{entry['folder']}")
    for folder in store.unused_folders():
        print(f"in no kept run: {folder}")
    if options.changes:
        run_history(store).orderBy("run", "output", ascending=[0, 1]).show(
            _MAX_DISPLAY_ROWS, False
        )


def _cmd_list(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job)}")
