"""Helpers for building small test inputs and comparing results. All generated rows are synthetic."""

import math
import os
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillsight.operators.cleaning import clean_transactions
from tillsight.plans import statements
from tillsight.sources.runs import RunStore
from tillsight.sources.schemas import INPUT_SCHEMAS, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(6,4)": pa.decimal128(6, 4),
}


def get_sample_dir(name):
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def moment(text):
    """Parse an ISO timestamp string; return a datetime or None unchanged."""
    return datetime.fromisoformat(text) if isinstance(text, str) else text


def line(
    invoice="1",
    code="A",
    quantity=1,
    price=1,
    at="2023-01-10 10:00",
    customer="c1",
    country="Veldoria",
    description="MUG",
):
    """Build a raw invoice line with valid defaults."""
    unit_price = None if price is None else Decimal(str(price))
    return (
        invoice,
        code,
        description,
        quantity,
        moment(at),
        unit_price,
        customer,
        country,
    )


def make_arrow_table(table_name, rows):
    """Build an Arrow table from rows, using the input table's declared schema."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in INPUT_SCHEMAS[table_name].items()
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, table_name, rows):
    """Create a DataFrame from rows, using the input table's declared schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(INPUT_SCHEMAS[table_name])
    )


def raw(spark, lines):
    """Create a DataFrame of raw invoice lines."""
    return table(spark, "invoice_lines", lines)


def clean(spark, lines):
    """Create a DataFrame of cleaned transactions from raw invoice lines."""
    return clean_transactions(raw(spark, lines))


def write_data_dir(folder, **rows_by_table):
    """Write each input table to ``folder`` as Parquet; omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def published(spark, output_dir):
    """Map each ``<name>.<format>`` output of the current run to its directory."""
    entries = RunStore(spark, str(output_dir)).current().entries
    return {
        output: Path(output_dir, entry["folder"]) for output, entry in entries.items()
    }


def collect_records(result):
    """Collect a DataFrame or an iterable of records into a list of dicts."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_by_key(result, key, *columns):
    """Map each value of the key column to one column's value, or to a tuple for several columns."""
    rows = collect_records(result)
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {row[key]: tuple(row[column] for column in columns) for row in rows}


def run_reference_sql(data_dir, job_name):
    """Run a job's reference SQL in DuckDB against a data directory and return the rows."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return (
            conn.sql(statements.build_statement(job_name)).to_arrow_table().to_pylist()
        )


def measure_shuffle_bytes(df):
    """Execute the DataFrame's plan and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_bytes(execution.executedPlan())


def run_concurrently(actions: Mapping[str, Callable]) -> dict[str, Future]:
    """Run small Spark jobs in a thread pool; each future's ``result()`` raises its job's error."""
    with ThreadPoolExecutor(max_workers=os.cpu_count()) as pool:
        return {name: pool.submit(action) for name, action in actions.items()}


def assert_same_rows(actual, expected):
    """Assert equal rows, ignoring row order but not column order; floats use a small tolerance."""
    actual, expected = (
        sorted(collect_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"\n   got {got}\nwanted {wanted}"


def _sort_key(row):
    floats = [value for value in row.values() if isinstance(value, float)]
    return (
        repr([value for value in row.values() if not isinstance(value, float)]),
        floats,
    )


def _values_match(got, wanted):
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and _values_match(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return got == wanted
