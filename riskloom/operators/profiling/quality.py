"""Data quality reports: missing values, duplicates and per-column profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    try_divide,
    when,
)

from riskloom.functions.columns import column, get_type_category
from riskloom.functions.numeric import percent
from riskloom.operators.cleaning import count_nulls, nullify_non_finite
from riskloom.operators.profiling.numbers import NumericProfile
from riskloom.operators.ranking import ranked_report
from riskloom.sources.tables import create_local_df


def null_counts(table: DataFrame, stats_df: DataFrame | None = None) -> DataFrame:
    """Return each column's data type, type category, and total, null and non-null row counts.

    Non-finite numbers count as null, but empty strings do not. Pass `ValueCounts.statistics` as
    `stats_df` to avoid scanning the table.
    """
    if stats_df is None:
        row_count, nulls_by_column = count_nulls(nullify_non_finite(table))
    else:
        row_count = stats_df.first().row_count
        nulls_by_column = dict(
            stats_df.select("column_name", "missing_count").collect()
        )
    return create_local_df(
        table.sparkSession,
        [
            (
                f.name,
                f.dataType.simpleString(),
                get_type_category(f.dataType),
                row_count,
                nulls,
                row_count - nulls,
            )
            for f, nulls in zip(table.schema, nulls_by_column.values())
        ],
        "column_name string, data_type string, kind string, "
        "row_count bigint, null_count bigint, filled_count bigint",
    )


def null_fractions(counts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute each column's null fraction from `null_counts`, flagging those above `threshold`."""
    fraction = try_divide("null_count", "row_count")
    return counts.select(
        "column_name",
        fraction.alias("null_fraction"),
        coalesce(fraction > threshold, lit(False)).alias("over_threshold"),
    )


def missing_value_report(counts: DataFrame) -> DataFrame:
    """Rank columns with nulls by missing rate and recommend a treatment, from `null_counts`."""
    missing_percent = percent(col("null_count"), col("row_count"))
    imputation_strategy = when(col("kind") == "number", "median").otherwise("mode")
    recommendation = (
        when(missing_percent > 50, "drop")
        .when(missing_percent > 10, concat(imputation_strategy, lit("_with_indicator")))
        .otherwise(imputation_strategy)
    )
    report_df = counts.filter("null_count > 0").select(
        "column_name",
        "kind",
        col("null_count").alias("missing_count"),
        missing_percent.alias("missing_percent"),
        recommendation.alias("advice"),
    )
    sort_order = [desc("missing_percent"), "column_name"]
    return ranked_report(report_df, sort_order, "report_rank", counts.count())


def duplicate_counts(table: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Return one row counting exact duplicates and duplicate keys, excluding first occurrences."""
    key_counts_df = (
        nullify_non_finite(table)
        .groupBy(*map(column, table.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(column(key))
        .agg(F.sum("_copies").alias("_rows"), count("*").alias("_versions"))
    )
    total_rows, distinct_rows = (
        coalesce(F.sum(name), lit(0)) for name in ("_rows", "_versions")
    )
    return key_counts_df.agg(
        total_rows.alias("row_count"),
        (total_rows - distinct_rows).alias("duplicate_rows"),
        percent(total_rows - distinct_rows, total_rows).alias("duplicate_percent"),
        (total_rows - count("*")).alias("duplicate_ids"),
    )


def column_profile(
    counts: DataFrame, stats_df: DataFrame, numeric_profile: NumericProfile
) -> DataFrame:
    """Join `null_counts`, distinct counts and numeric summary statistics on column name."""
    return (
        counts.drop("data_type")
        .join(stats_df.select("column_name", "distinct_count"), "column_name")
        .join(numeric_profile.describe().drop("value_count"), "column_name", "left")
    )


def preview(table: DataFrame, order_by: str, rows: int = 5) -> DataFrame:
    """Return the first rows ordered by `order_by`, using a top-N instead of a full sort."""
    return nullify_non_finite(table.orderBy(column(order_by)).limit(rows))
