"""Join customer risk labels to records and summarise class balance."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from riskloom.functions.numeric import percent
from riskloom.operators.joins import join_lookup
from riskloom.schemas import CUSTOMER_COL, LABEL_COL
from riskloom.sources.tables import create_local_df

# Classes are imbalanced when the majority-to-minority ratio exceeds this threshold.
IMBALANCE_THRESHOLD = 3


def require_label(df: DataFrame, label_col: str = LABEL_COL) -> None:
    """Raise `ValueError` if the DataFrame has no label column."""
    if label_col not in df.columns:
        raise ValueError(f"The label column {label_col!r} is missing")


def filter_binary_labels(labels_df: DataFrame, key: str = CUSTOMER_COL) -> DataFrame:
    """Return the key and label of rows labelled 0 or 1. Any other label is treated as missing."""
    require_label(labels_df)
    return labels_df.filter(col(LABEL_COL).isin(0, 1)).select(
        key, col(LABEL_COL).cast("int")
    )


def attach_labels(
    df: DataFrame,
    labels_df: DataFrame,
    how: str = "inner",
    join_key: str = CUSTOMER_COL,
) -> DataFrame:
    """Join each row to its customer's label. Unlabelled rows are dropped unless `how` is 'left'."""
    return join_lookup(df, filter_binary_labels(labels_df, join_key), join_key, how)


def compute_class_weights(class_sizes: Mapping[int, int]) -> dict[int, float]:
    """Compute balanced weights: each class has equal total weight and the mean row weight is 1."""
    total_rows = sum(class_sizes.values())
    return {
        label: total_rows / (len(class_sizes) * size)
        for label, size in class_sizes.items()
    }


def class_weights(labelled_df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Return one row per class with its row count and balanced weight."""
    require_label(labelled_df, label_col)
    class_sizes = dict(
        labelled_df.dropna(subset=label_col).groupBy(label_col).count().collect()
    )
    weights = compute_class_weights(class_sizes)
    return create_local_df(
        labelled_df.sparkSession,
        [(label, class_sizes[label], weights[label]) for label in sorted(class_sizes)],
        f"{label_col} int, row_count bigint, class_weight double",
    )


def label_distribution(
    dfs_by_grain: Mapping[str, DataFrame], label_col: str = LABEL_COL
) -> DataFrame:
    """Compute class counts, percentages and imbalance for labelled DataFrames keyed by grain."""
    labels_df = reduce(
        DataFrame.union,
        (
            df.select(lit(grain).alias("grain"), label_col)
            for grain, df in dfs_by_grain.items()
        ),
    )
    grain_window = Window.partitionBy("grain")
    row_count = col("row_count")
    imbalance_ratio = F.max(row_count).over(grain_window) / F.min(row_count).over(
        grain_window
    )
    return (
        labels_df.groupBy("grain", label_col)
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "percent_of_grain": percent(
                    row_count, F.sum(row_count).over(grain_window)
                ),
                "imbalance_ratio": imbalance_ratio,
                "imbalanced": imbalance_ratio > IMBALANCE_THRESHOLD,
            }
        )
    )
