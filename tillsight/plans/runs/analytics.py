"""End-to-end analytics pipeline, from raw invoice lines to output tables and the business profile."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.exact import as_doubles, count_sum, sum_money
from tillsight.operators.baskets.rules import product_relationships
from tillsight.operators.findings import Findings
from tillsight.operators.products import revenue_order
from tillsight.operators.profile import business_profile
from tillsight.operators.quality import quality_report
from tillsight.operators.reports import union_by_name
from tillsight.operators.seasonality import daily_season_features
from tillsight.operators.segments import spend_sort_order
from tillsight.plans.loading.ingest import stage_clean_csv, stage_clean_parquet
from tillsight.session import run_concurrently
from tillsight.settings import Settings
from tillsight.sources.profile_schema import FEED_OUTPUT, PROFILE_OUTPUT
from tillsight.sources.runs import Outputs, Publication, publishing
from tillsight.sources.schemas import CLEAN_LINE_SCHEMA

RULES_OUTPUT = "product_relationships"

_Builders = dict[str, Callable[[], DataFrame]]

_REVENUE_COLUMNS = ("revenue", "total_revenue", "monetary")


def run_analytics(
    raw: DataFrame,
    output_dir: str,
    stock_counts: DataFrame | None = None,
    settings: Settings = Settings(),
    *,
    mine_baskets: bool = True,
    forecast: bool = True,
) -> Outputs:
    """Publish all outputs as a new run in ``output_dir`` and return the saved copies.

    The lines are cleaned once, and all analyses read the materialized copy concurrently. The previous
    run stays current until all new outputs are complete, so an interrupted run is safe to retry.
    With ``mine_baskets`` disabled, association rules are neither mined nor carried over from earlier runs.
    """
    findings = Findings.from_raw(raw, stock_counts, settings, mine_baskets, forecast)
    with closing(findings), publishing(raw.sparkSession, output_dir) as publication:
        lines = stage_clean_parquet(
            findings.lines.select(*CLEAN_LINE_SCHEMA), publication
        )
        run_concurrently(
            raw.sparkSession,
            partial(stage_documents, raw, findings, publication),
            partial(stage_tables, findings, publication),
            partial(stage_clean_csv, lines, publication),
        )
    return publication.outputs()


def stage_tables(findings: Findings, publication: Publication) -> None:
    """Stage the derived tables as CSV. Both product tables contain intelligence and economics columns."""
    builders = {
        "product_intelligence": lambda: findings.products,
        "product_economics": lambda: findings.products,
        "rfm_segments": lambda: findings.customers.orderBy(*spend_sort_order()),
        "daily_season_features": lambda: daily_season_features(findings.visits),
        "inventory_model": lambda: findings.inventory.orderBy(*revenue_order()),
    }
    if findings.mine_baskets:
        builders[RULES_OUTPUT] = lambda: product_relationships(findings.rules)
    else:
        publication.withdraw(RULES_OUTPUT, "csv")
    _stage_outputs(findings, builders, publication, "csv")


def stage_documents(
    raw: DataFrame, findings: Findings, publication: Publication
) -> None:
    """Stage the quality report of the raw lines, the recommendations and the profile as JSON."""

    def build_quality_report() -> DataFrame:
        # A previously saved clean table may have been built from different raw lines.
        if findings.settings.clean_table:
            return quality_report(raw, findings.settings.cleaning)
        n_clean = findings.visits.agg(count_sum("n_lines")).first()[0]
        return quality_report(raw, findings.settings.cleaning, n_clean)

    builders = {
        "quality_report": build_quality_report,
        **_get_profile_builders(findings),
    }
    _stage_outputs(findings, builders, publication, "json")


def save_profile(findings: Findings, output_dir: str) -> None:
    """Save the business profile and the full recommendation feed as JSON."""
    with publishing(findings.lines.sparkSession, output_dir) as publication:
        _stage_outputs(findings, _get_profile_builders(findings), publication, "json")


def summarize_outputs(outputs: Outputs) -> DataFrame:
    """Return each output's row count and total revenue, if any, for run reconciliation."""

    def summarize_output(name: str, file_format: str) -> DataFrame:
        df = outputs[name, file_format]
        revenue_sums = [
            sum_money(column) for column in _REVENUE_COLUMNS if column in df.columns
        ]
        return df.agg(
            F.lit(name).alias("output"),
            F.lit(file_format).alias("format"),
            F.count("*").alias("n_rows"),
            (revenue_sums[0] if revenue_sums else F.lit(None))
            .cast("double")
            .alias("revenue"),
        )

    return union_by_name(
        *(summarize_output(*output_key) for output_key in sorted(outputs))
    )


def _get_profile_builders(findings: Findings) -> _Builders:
    return {
        FEED_OUTPUT: lambda: findings.recommendations,
        PROFILE_OUTPUT: lambda: business_profile(findings),
    }


def _stage_outputs(
    findings: Findings, builders: _Builders, publication: Publication, file_format: str
) -> None:
    def build_and_stage(name: str) -> None:
        publication.stage(as_doubles(builders[name]()), name, file_format)

    run_concurrently(
        findings.lines.sparkSession,
        *(partial(build_and_stage, name) for name in builders),
    )
