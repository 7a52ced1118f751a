"""Row indices and running totals in sort order, without sorting any group in a single task.

A plain window function sends each group, or the whole table, to one task. Here the rows are
range-partitioned into partitions of similar size. Each partition is indexed or summed
independently and then offset by the total of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from riskloom.sources.scratch import materialise

_RANGE_ID = "_range"


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows, salting with the source partition ID so ties can be split."""
    return (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .withColumn(_RANGE_ID, spark_partition_id())
        .drop("_source")
    )


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    materialise_fn: Callable[[DataFrame], DataFrame] = materialise,
) -> tuple[DataFrame, int]:
    """Add a zero-based row index in ascending order, and return the result with its row count.

    `materialise_fn` computes the sorted rows once and returns the materialised DataFrame.
    """
    # Range boundaries are sampled, so materialise to fix them before anything depends on them.
    sorted_df = materialise_fn(
        _partition_by_range(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(index_col, monotonically_increasing_id())
    )
    stats = sorted(
        sorted_df.groupBy(_RANGE_ID).agg(F.min(index_col), count("*")).collect()
    )
    starts = list(accumulate((size for _, _, size in stats), initial=0))
    offsets = {
        range_id: start - min_id for (range_id, min_id, _), start in zip(stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_index = col(index_col) + expr(f"array({offsets_sql})")[col(_RANGE_ID)]
    return sorted_df.withColumn(index_col, row_index).drop(_RANGE_ID), starts[-1]


def with_running_total(
    df: DataFrame, group_col: str, order_by: str, weight_col: str
) -> DataFrame:
    """Add `weight_before`, the total weight of the group's preceding rows, and `weight_total`.

    Rows must be unique on (`group_col`, `order_by`), and `group_col` must be non-null.
    """
    ranges_df = materialise(_partition_by_range(df, [group_col, order_by]))

    def sum_preceding(window):
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(weight_col).over(running_window) - col(weight_col)

    # Only the first and last group of a range can span other ranges, so this DataFrame has
    # at most two rows per range.
    group_window = Window.partitionBy(group_col)
    offsets_df = (
        ranges_df.groupBy(group_col, _RANGE_ID)
        .agg(F.sum(weight_col).alias(weight_col))
        .select(
            group_col,
            _RANGE_ID,
            sum_preceding(group_window.orderBy(_RANGE_ID)).alias("_earlier"),
            (F.sum(weight_col).over(group_window) - col(weight_col)).alias(
                "_elsewhere"
            ),
        )
        .filter("_elsewhere != 0")
    )
    range_window = Window.partitionBy(group_col, _RANGE_ID)
    weight_before = sum_preceding(range_window.orderBy(order_by)) + coalesce(
        "_earlier", lit(0)
    )
    weight_total = F.sum(weight_col).over(range_window) + coalesce("_elsewhere", lit(0))
    # Assign one range per task: hash partitioning would give some several and leave others idle.
    repartitioned_df = ranges_df.repartitionById(
        ranges_df.rdd.getNumPartitions(), _RANGE_ID
    )
    return repartitioned_df.join(
        broadcast(offsets_df), [group_col, _RANGE_ID], "left"
    ).select(
        *df.columns,
        weight_before.alias("weight_before"),
        weight_total.alias("weight_total"),
    )


def ranked_report(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str, top_n: int
) -> DataFrame:
    """Return the first `top_n` rows in the given order, numbered from 1 in `rank_col`."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(top_n).withColumn(rank_col, rank)
