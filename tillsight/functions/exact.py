"""Exact decimal arithmetic.

Monetary values stay decimal until a result is published, so totals, thresholds and ties never
depend on partitioning. All rounding is half-even (banker's rounding).
"""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
)

# Sized so that money * ratio fits within Spark's 38-digit limit without precision loss.
MONEY_TYPE = "decimal(26,4)"
RATIO_TYPE = "decimal(6,4)"


def decimal_lit(value: float | str) -> Column:
    """Create a decimal literal from a value's string form: ``decimal_lit(0.1)`` is exactly 0.1."""
    return F.lit(Decimal(str(value)))


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column exactly, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def count_sum(count: Column | str) -> Column:
    """Sum an integer column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Round the exact quotient of two decimals or integers; null unless the denominator is positive.

    Decimal division already rounds, and double rounding gives wrong results for values very close
    to a midpoint. The rounding direction is instead taken from the remainder modulo twice the
    denominator.
    """
    scaled = numerator.cast("decimal(38,6)") * 10**digits
    divisor = F.when(denominator > 0, denominator).cast("decimal(38,6)")
    remainder = F.pmod(scaled, divisor * 2)
    increment = (
        F.when(remainder * 2 <= divisor, 0)
        .when(remainder * 2 < divisor * 3, 1)
        .otherwise(2)
    )
    quotient = ((scaled - remainder) / divisor + increment).cast("decimal(26,0)")
    return (quotient / 10**digits).cast(f"decimal(26,{digits})")


def percent(part: Column, total: Column, digits: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or 0 unless ``total`` is positive."""
    return F.coalesce(round_ratio(part * 100, total, digits), F.lit(0))


def round_double(value: Column, digits: int) -> Column:
    """Round an inexact value, such as a square root, after removing floating-point noise."""
    return F.bround(F.bround(value, digits + 9), digits)


def is_finite(value: Column) -> Column:
    """Return whether a value is finite: false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def as_doubles(table: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Cast decimals, including nested ones, to doubles for output, skipping ``keep`` columns."""
    return table.withColumns(
        {
            field.name: F.col(field.name).cast(_to_floating_type(field.dataType))
            for field in table.schema
            if field.name not in keep
        }
    )


def as_documents(table: DataFrame) -> DataFrame:
    """Prepare nested rows for JSON output: cast decimals to doubles and null non-finite values."""
    fields = ((field.name, _to_floating_type(field.dataType)) for field in table.schema)
    return table.select(
        *(conform_to_schema(F.col(name), dtype).alias(name) for name, dtype in fields)
    )


def conform_to_schema(value: Column, dtype: DataType) -> Column:
    """Recursively cast a column to ``dtype``, keeping only the declared struct fields.

    NaN and infinite doubles become null because JSON cannot represent them.
    """
    if isinstance(dtype, ArrayType):
        return F.transform(
            value, lambda element: conform_to_schema(element, dtype.elementType)
        )
    if isinstance(dtype, StructType):
        fields = (
            conform_to_schema(value[field.name], field.dataType).alias(field.name)
            for field in dtype
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    cast_value = value.cast(dtype.simpleString())
    return (
        F.when(is_finite(cast_value), cast_value)
        if isinstance(dtype, DoubleType)
        else cast_value
    )


def _to_floating_type(dtype: DataType) -> DataType:
    if isinstance(dtype, DecimalType):
        return DoubleType()
    if isinstance(dtype, ArrayType):
        return ArrayType(_to_floating_type(dtype.elementType))
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(field.name, _to_floating_type(field.dataType))
                for field in dtype
            ]
        )
    return dtype
