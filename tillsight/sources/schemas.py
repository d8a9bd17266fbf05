"""Schema definitions for the input tables and the clean fact table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

UNKNOWN_CUSTOMER = "UNKNOWN"
CLEAN_OUTPUT = "clean_transactions"

RAW_LINE_SCHEMA = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_ts": "timestamp_ntz",
    "unit_price": "decimal(18,4)",
    "customer_id": "string",
    "country": "string",
}

CLEAN_LINE_SCHEMA = {
    **RAW_LINE_SCHEMA,
    # Enough precision to hold any quantity * unit_price without overflow.
    "revenue": "decimal(38,4)",
    "date": "date",
    "year": "int",
    "month": "int",
    "week": "int",
    "day_of_week": "int",
    "day_name": "string",
    "hour": "int",
}

INPUT_SCHEMAS = {
    "invoice_lines": RAW_LINE_SCHEMA,
    "invoice_exports": {
        "file_name": "string",
        "line_no": "bigint",
        "raw_line": "string",
    },
    "invoice_feed": {
        "message_id": "bigint",
        "sent_at": "timestamp_ntz",
        **RAW_LINE_SCHEMA,
    },
    "stock_counts": {
        "count_id": "bigint",
        "stock_code": "string",
        "counted_at": "timestamp_ntz",
        "on_hand_units": "bigint",
    },
    "scenario_changes": {
        "scenario_id": "string",
        "seq": "int",
        "stock_code": "string",
        "volume_change_pct": "double",
        "price_change_pct": "double",
        "discount_pct": "double",
    },
    "profit_targets": {"target_id": "bigint", "target_profit": "double"},
    "proposed_actions": {
        "action_id": "bigint",
        "action_kind": "string",
        "expected_revenue": "double",
        "confidence": "double",
        "actionability": "double",
        "impact_reference": "double",
    },
    "cost_rules": {
        "rule_id": "bigint",
        "cost_model": "string",
        "keyword": "string",
        "cost_ratio": "decimal(6,4)",
    },
}

# A stock code can have several descriptions; each combination is a distinct product.
PRODUCT_KEY = ("stock_code", "description")


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the required columns, raising before any Spark job starts if some are missing."""
    columns = list(columns)
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"missing required columns: {', '.join(missing_cols)}")
    return df.select(*columns)
