"""Exact and approximate cardinality, and most frequent values, for string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from riskloom.functions.columns import column, text_columns
from riskloom.functions.numeric import percent
from riskloom.operators.counting import text_value_counts, unpivot_categories
from riskloom.sources.tables import create_local_df

# Minimum distinct counts for the 'medium' and 'high' cardinality classes.
MEDIUM_CARDINALITY = 10
HIGH_CARDINALITY = 50

# HyperLogLog with 2^14 registers has a relative standard error of 0.8%.
_SKETCH_BITS = 14
# Every input split produces sketches, so pre-merge them in this many groups before the final merge.
_SKETCH_MERGE_GROUPS = 1024

_VALUE_BUCKETS = 2**14


def cardinality_class(distinct_count: Column) -> Column:
    """Classify cardinality as 'low', 'medium' or 'high', reflecting one-hot encoding cost."""
    return (
        when(distinct_count < MEDIUM_CARDINALITY, "low")
        .when(distinct_count < HIGH_CARDINALITY, "medium")
        .otherwise("high")
    )


def category_statistics(
    table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute exact row, null, distinct and top-value counts for each string column."""
    columns = text_columns(table) if columns is None else columns
    row_count = col("row_count")
    is_null = col("value_text").isNull()
    stats_df = (
        text_value_counts(table, columns)
        .groupBy("column_name")
        .agg(
            F.sum(row_count),
            F.sum(when(is_null, row_count).otherwise(0)),
            count("value_text"),
            F.max(when(is_null, 0).otherwise(row_count)),
        )
    )
    counts_by_column = {name: counts for name, *counts in stats_df.collect()}
    return create_local_df(
        table.sparkSession,
        [(name, *counts_by_column.get(name, (0, 0, 0, 0))) for name in columns],
        "column_name string, row_count bigint, missing_count bigint, "
        "distinct_count bigint, top_count bigint",
    )


def cardinality_report(stats_df: DataFrame) -> DataFrame:
    """Report distinct counts, missing counts and cardinality class from `category_statistics`."""
    return stats_df.select(
        "column_name",
        "distinct_count",
        "missing_count",
        percent(col("missing_count"), col("row_count")).alias("missing_percent"),
        cardinality_class(col("distinct_count")).alias("cardinality_class"),
    )


def high_cardinality_report(stats_df: DataFrame) -> DataFrame:
    """Report high-cardinality columns and their top value's share from `category_statistics`."""
    return stats_df.filter(col("distinct_count") >= HIGH_CARDINALITY).select(
        "column_name",
        "distinct_count",
        "top_count",
        percent(col("top_count"), col("row_count")).alias("top_percent"),
    )


def top_values(table: DataFrame, columns: Sequence[str], top_n: int = 10) -> DataFrame:
    """Return each column's `top_n` most frequent non-null values, with ties in code point order."""
    return rank_values(
        text_value_counts(table, columns), table.agg(count("*")).scalar(), top_n
    )


def rank_values(counts_df: DataFrame, total_rows: Column, top_n: int = 10) -> DataFrame:
    """Compute `top_values` from pre-aggregated (`column_name`, `value_text`, `row_count`) rows.

    Spark applies the `top_n` limit within each partition before the window shuffle.
    """
    rank_window = Window.partitionBy("column_name").orderBy(
        desc("row_count"), "value_text"
    )
    return (
        counts_df.filter("value_text IS NOT NULL")
        .withColumn("value_rank", row_number().over(rank_window))
        .filter(col("value_rank") <= top_n)
        .select(
            "column_name",
            "value_rank",
            "value_text",
            "row_count",
            percent(col("row_count"), total_rows).alias("percent_of_rows"),
        )
    )


def estimate_cardinality(
    table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Estimate each string column's distinct count in one scan, shuffling only HLL sketches."""

    def build_sketch(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = when(column(name).isNotNull(), xxhash64(column(name)))
        return struct(
            lit(name).alias("column_name"),
            count(column(name)).alias("filled"),
            hll_sketch_agg(hashed, _SKETCH_BITS).alias("sketch"),
        )

    columns = text_columns(table) if columns is None else columns
    estimates_df = (
        table.withColumn("_merger", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("_merger")
        .agg(array(*map(build_sketch, columns)).alias("sketches"))
        .select(inline("sketches"))
        .groupBy("column_name")
        .agg(F.sum("filled"), hll_sketch_estimate(hll_union_agg("sketch")))
    )
    counts_by_column = {name: counts for name, *counts in estimates_df.collect()}
    return create_local_df(
        table.sparkSession,
        [(name, *counts_by_column.get(name, (0, 0))) for name in columns],
        "column_name string, filled_count bigint, distinct_estimate bigint",
    ).withColumn("cardinality_class", cardinality_class(col("distinct_estimate")))


def frequent_values(
    table: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find values occurring in at least `min_support` of the rows, without counting every value.

    The first pass counts rows per hash bucket, which also gives the total row count. A frequent
    value must fall in a frequent bucket, and each column has at most 1 / `min_support` of those.
    The second pass counts only the values in those buckets. Nulls get a null bucket, so the join
    never matches them.
    """
    bucket = when(
        isnotnull("value_text"), pmod(F.hash("value_text"), lit(_VALUE_BUCKETS))
    )
    unpivoted_df = unpivot_categories(table, columns).toDF("column_name", "value_text")
    unpivoted_df = unpivoted_df.withColumn("bucket", bucket)
    row_count = count("*").alias("row_count")
    is_frequent = expr("row_count / table_rows") >= min_support
    frequent_buckets_df = (
        unpivoted_df.groupBy("column_name", "bucket")
        .agg(row_count)
        .withColumn(
            "table_rows", F.sum("row_count").over(Window.partitionBy("column_name"))
        )
        .filter(is_frequent)
        .drop("row_count")
    )
    return (
        unpivoted_df.join(broadcast(frequent_buckets_df), ["column_name", "bucket"])
        .groupBy("column_name", "value_text", "table_rows")
        .agg(row_count)
        .filter(is_frequent)
        .drop("table_rows")
    )
