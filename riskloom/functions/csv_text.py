"""Strict parsing of CSV lines.

`from_csv` repairs malformed quotes and accepts ' 7', '1d' and 'NaN' as numbers. A loader has to
detect bad lines to quarantine them, so these expressions validate the text before casting it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampNTZType

from riskloom.functions.columns import is_floating
from riskloom.functions.numeric import finite_or_null

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z?\z"


def has_valid_quoting(line: Column) -> Column:
    """Return whether quotes only enclose whole fields and embedded quotes are doubled."""
    return ~line.contains('"') | line.rlike(_VALID_LINE)


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z")
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Unmatched quotes are kept in the field."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"({_QUOTED}|[^,]*+),"), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def is_decimal(field: Column) -> Column:
    """Return whether the field is a decimal number with optional sign, fraction and exponent."""
    return field.rlike(_DECIMAL)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Cast the field to `data_type`, returning null if it is invalid for that type."""
    if isinstance(data_type, StringType):
        return field
    if isinstance(data_type, IntegralType):
        return when(field.rlike(_INTEGER), field.try_cast(data_type))
    if is_floating(data_type):
        return when(is_decimal(field), finite_or_null(field.try_cast(data_type)))
    if isinstance(data_type, TimestampNTZType):
        return when(field.rlike(_TIME), field.try_cast(data_type))
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")
