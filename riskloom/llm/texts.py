"""Helpers for applying Python functions to text columns with Arrow UDFs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_text(
    func: Callable[[str], object], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to each `sanitize_text` value, returning a column of DDL type `return_type`."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    # Mark as nondeterministic, or Spark inlines the UDF into filters on its result and runs it twice.
    return arrow_udf(map_batch, data_type).asNondeterministic()(sanitize_text(text))
