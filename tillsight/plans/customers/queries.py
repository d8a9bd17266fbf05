"""Jobs that profile, score and segment known customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.exact import as_doubles
from tillsight.operators import clusters, cohorts, customers, segments
from tillsight.plans.inputs import (
    DEFAULT_SETTINGS,
    load_clean_lines,
    resolve_output_dir,
    publish_result,
    load_raw_lines,
    load_sales_findings,
)
from tillsight.settings import Settings
from tillsight.sources.tables import read_table


def customer_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute purchase totals and tenure for each customer."""
    return as_doubles(
        customers.customer_metrics(load_clean_lines(spark, data_dir, settings))
    )


def repeat_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of customers with more than one order."""
    return as_doubles(
        customers.repeat_rate(load_clean_lines(spark, data_dir, settings))
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute retention and revenue by month for each monthly acquisition cohort."""
    return as_doubles(
        cohorts.cohort_retention(load_clean_lines(spark, data_dir, settings))
    )


def rfm_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute recency, frequency and monetary value for each customer."""
    return as_doubles(_load_rfm_values(spark, data_dir, settings))


def recency_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each customer by recency quartile, where 4 is the most recent."""
    rfm_df = _load_rfm_values(spark, data_dir, settings)
    score = segments.compute_recency_score(rfm_df, settings.rfm.recency_bins).alias(
        "r_score"
    )
    return rfm_df.select("customer_id", "recency_days", score)


def frequency_monetary_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute rank-based frequency and monetary scores for each customer, where 1 is the lowest."""
    rfm_df = _load_rfm_values(spark, data_dir, settings)
    scores = {
        "f_score": segments.compute_rank_score(
            rfm_df, "frequency", settings.rfm.frequency_bins
        ),
        "m_score": segments.compute_rank_score(
            rfm_df, "monetary", settings.rfm.monetary_bins
        ),
    }
    return as_doubles(
        rfm_df.select("customer_id", "frequency", "monetary").withColumns(scores)
    )


def rfm_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score and segment every customer, and save the table as CSV."""
    scored_df = segments.rfm_segments(
        load_clean_lines(spark, data_dir, settings), settings.rfm
    )
    return publish_result(scored_df, "rfm_segments", "csv", settings)


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score customers using approximate quartiles, for when exact ranking is too slow."""
    return as_doubles(
        segments.compute_approx_rfm_scores(_load_rfm_values(spark, data_dir, settings))
    )


def segment_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize customer count, average RFM values and revenue by segment."""
    return as_doubles(
        segments.summarize_segments(_load_customer_segments(spark, data_dir, settings))
    )


def segment_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize customer transitions between segments over the last three months."""
    lines = load_clean_lines(spark, data_dir, settings)
    return as_doubles(segments.segment_migration(lines, settings=settings.rfm))


def segment_top_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten products by estimated gross profit for each segment."""
    findings = load_sales_findings(spark, data_dir, settings)
    segmented_df = segments.compute_customer_segments(findings.visits, settings.rfm)
    return as_doubles(
        segments.segment_top_products(
            findings.lines, segmented_df, costs=settings.costs
        )
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster customers into ten groups by recency, frequency and monetary value."""
    return clusters.customer_clusters(
        _load_customer_segments(spark, data_dir, settings)
    )


def _load_rfm_values(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return segments.compute_rfm_values(
        load_clean_lines(spark, data_dir, settings), settings.rfm
    )


def _load_customer_segments(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return segments.compute_customer_segments(
        load_clean_lines(spark, data_dir, settings), settings.rfm
    )
