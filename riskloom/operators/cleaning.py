"""Detect, drop and impute missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, struct

from riskloom.functions.columns import column, is_floating, numeric_columns, quoted
from riskloom.functions.numeric import finite_or_null
from riskloom.operators.counting import typed_value_counts
from riskloom.operators.quantiles import column_quantiles

FILL_STRATEGIES = ("mean", "median", "mode")

# Means and medians are floats. Modes are strings, which cast back losslessly to any type.
FillValue = float | str | None


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, so that all missing values are represented as null."""
    float_columns = [field.name for field in df.schema if is_floating(field.dataType)]
    return df.withColumns(
        {name: finite_or_null(column(name)) for name in float_columns}
    )


def row_null_count(columns: Sequence[str]) -> Column:
    """Return an expression that counts the nulls across `columns` in each row."""
    return expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns) or "0")


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that all `columns` are non-null, suitable for Parquet filter pushdown."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in `columns` (default: all). Empty strings are not missing."""
    return nullify_non_finite(df).filter(
        is_complete(df.columns if columns is None else columns)
    )


def count_nulls(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and per-column null counts, computed in a single pass."""
    count_exprs = (f"count({quoted(name)})" for name in df.columns)
    row_count, *non_null_counts = df.selectExpr("count(*)", *count_exprs).first()
    return row_count, {
        name: row_count - count for name, count in zip(df.columns, non_null_counts)
    }


def fit_fill_values(
    df: DataFrame, strategy: str, columns: Sequence[str] | None = None
) -> dict[str, FillValue]:
    """Compute each column's fill value, or None if all of its values are missing.

    'mean' and 'median' apply to numeric columns. 'mode' applies to all columns and breaks ties by
    choosing the smallest value.
    """
    if strategy not in FILL_STRATEGIES:
        raise ValueError(
            f"Unknown strategy {strategy!r}; choose from {FILL_STRATEGIES}"
        )
    df = nullify_non_finite(df)
    if columns is None:
        columns = df.columns if strategy == "mode" else numeric_columns(df)
    if not columns:
        return {}
    if strategy == "mean":
        means = df.agg(*(avg(column(name).cast("double")) for name in columns)).first()
        fill_values = dict(zip(columns, means))
    elif strategy == "median":
        medians = column_quantiles(df, columns, [0.5])
        fill_values = {name: median for name, (median,) in medians.items()}
    else:
        fill_values = _compute_modes(df, columns)
    return {name: fill_values.get(name) for name in columns}


def _compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    mode_agg = F.min(struct(-col("row_count"), "value"))
    modes_df = (
        typed_value_counts(df, columns)
        .groupBy("column_no")
        .agg(mode_agg["value"].alias("value"))
        .select("column_no", "value.*")
    )
    mode_string = coalesce(*(col(slot).cast("string") for slot in modes_df.columns[1:]))
    return {
        columns[i]: mode
        for i, mode in modes_df.select("column_no", mode_string).collect()
    }


def fill_missing(
    df: DataFrame, strategy: str, fill_values: Mapping[str, FillValue]
) -> DataFrame:
    """Impute missing values using the output of `fit_fill_values`.

    'mean' and 'median' cast the imputed columns to double; 'mode' preserves their types.
    """
    df = nullify_non_finite(df)

    def impute_column(name: str) -> Column:
        data_type = df.schema[name].dataType if strategy == "mode" else "double"
        return coalesce(
            column(name).cast(data_type), lit(fill_values[name]).cast(data_type)
        )

    return df.withColumns({name: impute_column(name) for name in fill_values})


def handle_missing(df: DataFrame, strategy: str = "mean") -> DataFrame:
    """Drop incomplete rows ('drop') or impute with each column's 'mean', 'median' or 'mode'."""
    if strategy == "drop":
        return drop_incomplete(df)
    columns = None
    if strategy == "mode":
        # A cheap null count avoids shuffling columns without nulls, which are often unique IDs.
        _, null_counts = count_nulls(nullify_non_finite(df))
        columns = [name for name, count in null_counts.items() if count]
    return fill_missing(df, strategy, fit_fill_values(df, strategy, columns))
