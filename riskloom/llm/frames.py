"""DataFrame helpers shared by the corpus operators. All run in the JVM, without Python UDFs."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in `df` starts with."""
    prefix = "_work"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Enrich `df` with the non-key columns of `lookup_df`, which must have at most one row per key.

    `on` names a shared column, or maps the lookup's key columns to expressions over `df`. The join
    is null-safe. Lookup columns overwrite existing columns of the same name.

    Join keys in `df` may be arbitrarily skewed. A null-safe join reshuffles both sides, even if the
    lookup was just grouped by the key, and adaptive query execution needs those shuffles to split
    a skewed partition across tasks.
    """
    join_keys = {on: col(on)} if isinstance(on, str) else on
    prefix = unused_column_prefix(df)
    prefixed_df = lookup_df.toDF(*(prefix + name for name in lookup_df.columns))
    conditions = [
        expr.eqNullSafe(col(prefix + name)) for name, expr in join_keys.items()
    ]
    value_cols = {
        name: col(prefix + name) for name in lookup_df.columns if name not in join_keys
    }
    return (
        df.join(prefixed_df, conditions, how)
        .withColumns(value_cols)
        .drop(*prefixed_df.columns)
    )


def document_key() -> Column:
    """Build a document key from `doc_id` and a hash of `text`. Sorts by `doc_id`, nulls last."""
    return struct(
        isnull("doc_id").alias("unnumbered"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)
