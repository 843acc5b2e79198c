"""Expressions for columns whose name and type are only known at runtime."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starwright.functions.dates import format_timestamp

FLOATING_TYPES = (FloatType, DoubleType)
TIME_TYPES = (TimestampType, TimestampNTZType)
TEMPORAL_TYPES = (DateType, *TIME_TYPES)
SCALAR_TYPES = (NumericType, StringType, BooleanType, *TEMPORAL_TYPES)


def named(column: str) -> Column:
    """Reference a column by its quoted name, so dots and backticks are treated literally."""
    return F.col("`" + column.replace("`", "``") + "`")


def columns_of_type(df: DataFrame, types: type | tuple[type, ...]) -> list[str]:
    """Return the names of columns with any of the given data types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite floating-point values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def sanitize_column(df: DataFrame, column: str) -> Column:
    """Return the column with NaN and infinite values replaced by null, so checks treat them as missing."""
    is_floating = isinstance(df.schema[column].dataType, FLOATING_TYPES)
    return finite_or_null(named(column)) if is_floating else named(column)


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value as a string for data profiles. Timestamps always have six fractional digits."""
    return (
        format_timestamp(value)
        if isinstance(data_type, TIME_TYPES)
        else value.cast("string")
    )
