"""Helpers for quoting column names and selecting columns by type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from riskloom.schemas import ROW_ID_COLUMNS


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier. Handles dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression for `withColumn` so that it is evaluated only once per row.

    Spark pushes a filter through a projection by inlining the projected expression wherever the
    filter references it. A generator blocks this predicate pushdown.
    """
    return explode(array(expr))


def get_type_category(data_type: DataType) -> str:
    """Classify a data type as 'number', 'time' or 'text'."""
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return "time"
    return "text"


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating point, and so can hold NaN and infinities."""
    return isinstance(data_type, (FloatType, DoubleType))


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order. Booleans are excluded."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def id_columns(df: DataFrame) -> list[str]:
    """Return the names of the record, delivery and transaction ID columns present in `df`."""
    return [name for name in ROW_ID_COLUMNS if name in df.columns]


def text_columns(df: DataFrame) -> list[str]:
    """Return the string column names in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]
