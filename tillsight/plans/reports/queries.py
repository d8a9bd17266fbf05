"""Jobs that export results as human-readable reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.exact import as_documents, as_doubles
from tillsight.operators import planning
from tillsight.operators.forecasting import selection, series
from tillsight.operators.products import revenue_order
from tillsight.operators.ranking import rank
from tillsight.operators.reports import union_by_name
from tillsight.operators.segments import spend_sort_order
from tillsight.plans.inputs import (
    DEFAULT_SETTINGS,
    load_findings,
    resolve_output_dir,
    load_sales_findings,
)
from tillsight.session import run_concurrently
from tillsight.settings import Settings
from tillsight.sources.runs import publishing
from tillsight.sources.storage import materialize
from tillsight.sources.tables import read_table

# Forecasts cover every week of every stock code, so uncompressed JSON reports are larger than the input.
MAX_UNCOMPRESSED_REPORT_LINES = 1 << 20


def planning_reports_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save every scenario, profit plan, forecast and watchlist as a JSON report with its notes."""
    findings = load_findings(spark, data_dir, settings)
    load_table = partial(read_table, spark, data_dir)

    def build_forecast_reports() -> DataFrame:
        histories = series.collect_histories(series.weekly_series(findings.lines))
        backtest_results = materialize(selection.backtest(histories, settings.forecast))
        return planning.forecast_reports(backtest_results, settings.forecast)

    builders = {
        "scenario": lambda: planning.scenario_reports(
            findings.stock, load_table("scenario_changes")
        ),
        "profit_plan": lambda: planning.profit_plan_reports(
            findings.stock, load_table("profit_targets")
        ),
        "forecast": build_forecast_reports,
        "watchlist": lambda: planning.watchlist_reports(findings.stock),
    }
    output_dir = f"{resolve_output_dir(spark, settings)}/reports"
    compression = (
        "gzip" if findings.lines.count() > MAX_UNCOMPRESSED_REPORT_LINES else None
    )
    outputs = _publish_reports(
        spark, builders, as_documents, output_dir, "json", compression
    )
    n_weeks = F.size("history") + F.size("forecast")
    summary_columns = {
        "scenario": ("scenario_id", F.lit(1), F.col("delta.profit")),
        "profit_plan": (
            "target_id",
            F.size("levers"),
            _sum_array("levers.profit_impact"),
        ),
        "forecast": ("series_key", n_weeks, _sum_array("history.revenue")),
        "watchlist": (
            "watchlist",
            F.size("products"),
            _sum_array("products.total_revenue"),
        ),
    }
    summaries = (
        outputs[report].select(
            F.lit(report).alias("report"),
            F.col(subject).cast("string").alias("subject"),
            n_entries.cast("bigint").alias("n_entries"),
            amount.alias("amount"),
            "notes",
        )
        for report, (subject, n_entries, amount) in summary_columns.items()
    )
    return union_by_name(*summaries)


def ranked_table_exports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the full customer and inventory tables as CSV, sorted by descending revenue."""
    findings = load_sales_findings(spark, data_dir, settings)
    builders = {
        "rfm_segments": lambda: findings.customers.orderBy(*spend_sort_order()),
        "inventory_model": lambda: findings.inventory.orderBy(*revenue_order()),
    }
    outputs = _publish_reports(
        spark, builders, as_doubles, resolve_output_dir(spark, settings), "csv"
    )
    summary_columns = {
        "rfm_segments": (
            "customer_id",
            F.lit(None).cast("string"),
            "monetary",
            "segment",
        ),
        "inventory_model": (
            "stock_code",
            "description",
            "total_revenue",
            "velocity_label",
        ),
    }

    def read_ranked_export(name: str) -> DataFrame:
        # Each task reads whole CSV files, so the generated IDs follow the row order within each file.
        sort_key = F.struct("_metadata.file_name", F.monotonically_increasing_id())
        records = outputs[name].select(sort_key, *summary_columns[name])
        renamed = materialize(
            records.toDF("place", "subject", "description", "revenue", "label")
        )
        ranked = rank(renamed, ["place"]).rows
        return ranked.select(
            F.lit(name).alias("output"), "position", *renamed.columns[1:]
        )

    return union_by_name(
        *run_concurrently(
            spark, *(partial(read_ranked_export, name) for name in builders)
        )
    )


def _publish_reports(
    spark: SparkSession,
    builders: dict[str, Callable[[], DataFrame]],
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    file_format: str,
    compression: str | None = None,
) -> dict[str, DataFrame]:
    def build_and_stage(name: str) -> None:
        publication.stage(
            transform(builders[name]()), name, file_format, compression=compression
        )

    with publishing(spark, output_dir) as publication:
        run_concurrently(spark, *(partial(build_and_stage, name) for name in builders))
    return {name: df for (name, _), df in publication.outputs().items()}


def _sum_array(array_column: str) -> Column:
    return F.aggregate(array_column, F.lit(0.0), lambda acc, x: acc + x)
