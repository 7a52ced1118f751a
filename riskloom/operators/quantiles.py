"""Exact, linearly interpolated quantiles that never collect a group's values into one task.

Spark's `percentile` and `median` keep every distinct value of a group in one task's memory.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, floor, log2, signum
from pyspark.sql.types import StructType

from riskloom.functions.columns import column, quoted
from riskloom.functions.numeric import is_finite
from riskloom.operators.ranking import with_running_total
from riskloom.sources.tables import create_local_df

QUARTILES = (0.25, 0.5, 0.75)

_BUCKETS_PER_DOUBLING = 16
_BUCKETS_PER_REFINEMENT = 4096


class _Bucket(NamedTuple):
    """A contiguous range of a group's sorted values: its start position, size, min and max."""

    start: int
    size: int
    low: float
    high: float

    @property
    def stop(self) -> int:
        return self.start + self.size

    def value_at(self, position: int, tolerance: float) -> float | None:
        """Return the value within `tolerance` ranks of `position`, or None if undetermined."""
        if position == self.stop - 1:
            return self.high
        if position == self.start or self.low == self.high or self.size <= tolerance:
            return self.low
        return None


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into one (`keep`..., `column_no`, `value`) row per finite value."""
    cast_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    unpivoted_df = df.selectExpr(
        *keep, f"posexplode(array({cast_exprs})) AS (column_no, value)"
    )
    return unpivoted_df.filter(is_finite(col("value")))


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float]]:
    """Compute `group_quantiles` of each column's finite values, omitting columns with none."""
    if not columns:
        return {}
    values_df = unpivot_numeric(df, columns)
    by_column = group_quantiles(values_df, ["column_no"], probabilities, rank_error)
    return {columns[idx]: quantiles for (idx,), quantiles in by_column.items()}


def group_quantiles(
    values_df: DataFrame,
    group_by: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[tuple, list[float]]:
    """Compute quantiles of the finite `value` column for a small number of groups of any size.

    The first pass counts the values in logarithmic buckets to locate the bucket containing each
    target position. Each later pass splits only those buckets, until their bounds determine the
    value. Monetary data usually takes two passes, and six suffice for any doubles. Only counts are
    shuffled or collected, and all groups and probabilities share the passes. If `values_df` has a
    `row_count` column, it is used as each value's frequency weight.

    `rank_error` is the allowed rank error as a fraction of the group size; it saves passes.
    """
    value = col("value")
    magnitude = floor(log2(F.abs(value)) * _BUCKETS_PER_DOUBLING)
    buckets = _count_buckets(values_df, group_by, [signum(value), magnitude])
    sizes = {group: group_buckets[-1].stop for group, group_buckets in buckets.items()}
    ranks = {
        group: [prob * (size - 1) for prob in probabilities]
        for group, size in sizes.items()
    }
    targets = {
        (group, position): _find_bucket(buckets[group], position)
        for group in buckets
        for rank in ranks[group]
        for position in (math.floor(rank), math.ceil(rank))
    }

    def value_at(group: tuple, position: int) -> float | None:
        return targets[group, position].value_at(position, rank_error * sizes[group])

    while unresolved := {
        key: bucket for key, bucket in targets.items() if value_at(*key) is None
    }:
        targets.update(_refine_buckets(values_df, group_by, unresolved))

    def interpolate(group: tuple, rank: float) -> float:
        lower = value_at(group, math.floor(rank))
        upper = value_at(group, math.ceil(rank))
        return lower if lower == upper else lower * (1 - rank % 1) + upper * (rank % 1)

    return {
        group: [interpolate(group, rank) for rank in ranks[group]] for group in buckets
    }


def _count_buckets(
    values_df: DataFrame, group_by: Sequence[str], bucket_key: Sequence[Column]
) -> dict[tuple, list[_Bucket]]:
    size = F.sum("row_count") if "row_count" in values_df.columns else count("*")
    counts_df = (
        values_df.groupBy(*group_by, *bucket_key)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            size.alias("size"),
        )
        .select("low", "high", "size", *group_by)
    )
    buckets_by_group = defaultdict(list)
    for low, high, size, *group in sorted(counts_df.collect(), key=lambda row: row.low):
        buckets = buckets_by_group[tuple(group)]
        buckets.append(_Bucket(buckets[-1].stop if buckets else 0, size, low, high))
    return buckets_by_group


def _find_bucket(buckets: Sequence[_Bucket], position: int) -> _Bucket:
    return buckets[bisect_right(buckets, position, key=lambda bucket: bucket.start) - 1]


def _refine_buckets(
    values_df: DataFrame,
    group_by: Sequence[str],
    unresolved: dict[tuple[tuple, int], _Bucket],
) -> dict[tuple[tuple, int], _Bucket]:
    """Find the sub-bucket containing each unresolved (group, position) in a single pass."""
    distinct = dict.fromkeys(
        (group, bucket) for (group, _), bucket in unresolved.items()
    )
    bucket_ids = {
        group_bucket: bucket_id for bucket_id, group_bucket in enumerate(distinct)
    }
    schema = StructType([values_df.schema[name] for name in group_by])
    bounds_df = create_local_df(
        values_df.sparkSession,
        [
            (*group, idx, bucket.low, bucket.high)
            for (group, bucket), idx in bucket_ids.items()
        ],
        schema.add("cell_no", "integer").add("first", "double").add("last", "double"),
    )
    in_range_df = values_df.join(broadcast(bounds_df), list(group_by)).filter(
        "value BETWEEN first AND last"
    )
    sub_bucket_key = expr(
        f"floor((value - first) / (last - first) * {_BUCKETS_PER_REFINEMENT})"
    )
    sub_buckets = _count_buckets(in_range_df, ["cell_no"], [sub_bucket_key])

    refined = {}
    for (group, position), bucket in unresolved.items():
        child = _find_bucket(
            sub_buckets[(bucket_ids[group, bucket],)], position - bucket.start
        )
        refined[group, position] = child._replace(start=bucket.start + child.start)
    return refined


def median_by_key(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per non-null key, regardless of key cardinality or skew.

    Keys with only null values are omitted.
    """
    counts_df = (
        df.select(
            column(key_col).alias("key"),
            column(value_col).cast("double").alias("value"),
        )
        .dropna()
        .groupBy("key", "value")
        .agg(count("*").alias("copies"))
    )
    cumulative_df = with_running_total(counts_df, "key", "value", "copies")
    midpoint = col("weight_total") / 2
    spans_midpoint = midpoint.between(
        col("weight_before"), expr("weight_before + copies")
    )
    middle_values = cumulative_df.filter(spans_midpoint).groupBy(
        col("key").alias(key_col)
    )
    return middle_values.agg(avg("value").alias(output_col))
