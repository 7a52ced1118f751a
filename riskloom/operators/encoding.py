"""Feature encoding and scaling: weight of evidence, label and one-hot encoding, and z-scores."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from riskloom.functions.columns import column
from riskloom.functions.numeric import finite_or_null, has_multiple_values
from riskloom.operators.counting import unpivot_categories
from riskloom.operators.joins import (
    EXPECTED_ROWS,
    expected_rows_agg,
    join_lookup,
    estimate_row_bytes,
)
from riskloom.operators.ranking import with_running_total
from riskloom.sources.scratch import materialise

# Placeholder category for nulls in label encoding.
NULL_CATEGORY = "nan"


def _map_categories(
    df: DataFrame,
    mapping_df: DataFrame,
    value_col: str,
    output_cols: Mapping[str, str],
    null_as: str | None,
) -> DataFrame:
    """For each feature in `output_cols`, add the value that `mapping_df` assigns to its category."""
    mapping_df = mapping_df.select("feature", "category", value_col, EXPECTED_ROWS)
    bytes_by_feature = dict(
        mapping_df.groupBy("feature")
        .agg(F.sum(estimate_row_bytes(mapping_df)))
        .collect()
    )
    for feature, output_col in output_cols.items():
        lookup_df = mapping_df.filter(col("feature") == feature).select(
            col("category").alias("_category"),
            col(value_col).alias(output_col),
            EXPECTED_ROWS,
        )
        category = coalesce(column(feature).cast("string"), lit(null_as))
        keyed_df = df.withColumn("_category", category).drop(output_col)
        joined_df = join_lookup(
            keyed_df,
            lookup_df,
            "_category",
            lookup_bytes=bytes_by_feature.get(feature, 0),
        )
        df = joined_df.drop("_category")
    return df


def apply_woe(
    df: DataFrame, woe_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add a weight of evidence column per feature, using 0 for unseen or null categories."""
    mapping_df = woe_df.withColumn(EXPECTED_ROWS, expr("positives + negatives"))
    encoded_df = _map_categories(df, mapping_df, "woe", output_cols, null_as=None)
    return encoded_df.withColumns(
        {name: coalesce(column(name), lit(0.0)) for name in output_cols.values()}
    )


def fit_category_codes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return (`feature`, `category`, `code`), indexing each feature's values in code point order.

    Numbers are sorted as strings, so '10' precedes '2'. The mappings stay distributed and may be as
    large as an ID column, so they include per-category row counts for skew handling in joins.
    """
    unpivoted_df = unpivot_categories(df, features).fillna(NULL_CATEGORY)
    categories_df = unpivoted_df.groupBy("feature", "category").agg(
        expected_rows_agg(), lit(1).alias("one")
    )
    ranked_df = with_running_total(categories_df, "feature", "category", "one")
    code = col("weight_before").alias("code")
    return materialise(ranked_df.select("feature", "category", code, EXPECTED_ROWS))


def apply_category_codes(
    df: DataFrame, codes_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Add a label-encoded column per feature, using null for unseen categories."""
    return _map_categories(df, codes_df, "code", output_cols, null_as=NULL_CATEGORY)


def find_unseen_categories(
    df: DataFrame, codes_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the categories in `df` that are missing from `codes_df`, with their row counts."""
    return (
        unpivot_categories(df, features)
        .fillna(NULL_CATEGORY)
        .groupBy("feature", "category")
        .agg(count("*").alias("row_count"))
        .join(codes_df, ["feature", "category"], "left_anti")
    )


def fit_categories(df: DataFrame, feature: str) -> list[str]:
    """Return the feature's sorted distinct non-null values as strings, for naming one-hot columns."""
    distinct_df = df.select(column(feature).alias("value")).dropna().distinct()
    categories_df = distinct_df.orderBy("value").select(col("value").cast("string"))
    return [category for (category,) in categories_df.collect()]


def build_indicator_names(
    prefix: str, categories: Sequence[str], existing_names: Sequence[str]
) -> list[str]:
    """Build a `<prefix>_<category>` column name for each category.

    Spark column names are case-insensitive, so underscores are appended to any name that collides,
    ignoring case, with one in `existing_names` or with an earlier indicator.
    """
    used_names = {name.lower() for name in existing_names}
    names = []
    for category in categories:
        name = f"{prefix}_{category}"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names


class ScalerStats(NamedTuple):
    """A column's mean and standard deviation. `mean` is None if it had no finite values."""

    mean: float | None
    deviation: float

    def standardise(self, name: str) -> Column:
        """Return the column's z-score, or null for missing values."""
        return (
            finite_or_null(column(name).cast("double")) - lit(self.mean)
        ) / self.deviation


def fit_scaler_stats(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> dict[str, ScalerStats]:
    """Compute the mean and population standard deviation of each column's finite values in one pass.

    Constant columns get a standard deviation of 1. Spark ML's scaler would use the sample standard
    deviation. `weight_col` supplies frequency weights and requires a second pass.
    """

    def weighted_mean(value: Column) -> Column:
        weight = when(value.isNotNull(), column(weight_col))
        return try_divide(F.sum(value * weight), F.sum(weight))

    def build_stats(value: Column, mean: Column, stddev: Column) -> Column:
        stats = struct(mean.alias("mean"), stddev.alias("deviation"))
        constant_stats = struct(F.min(value).alias("mean"), lit(1.0).alias("deviation"))
        return when(has_multiple_values(value) & (stddev > 0), stats).otherwise(
            constant_stats
        )

    if not columns:
        return {}
    finite_df = df.withColumns(
        {name: finite_or_null(column(name).cast("double")) for name in columns}
    )
    value_cols = [column(name) for name in columns]
    if weight_col is None:
        means, stddevs = map(avg, value_cols), map(stddev_pop, value_cols)
    else:
        means = [
            lit(mean) for mean in finite_df.agg(*map(weighted_mean, value_cols)).first()
        ]
        stddevs = (
            sqrt(weighted_mean((x - mean) ** 2)) for x, mean in zip(value_cols, means)
        )
    stats_row = finite_df.agg(*map(build_stats, value_cols, means, stddevs)).first()
    return {name: ScalerStats(*stats) for name, stats in zip(columns, stats_row)}
