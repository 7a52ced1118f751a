"""Point-in-time customer features, computed from strictly earlier rows to prevent data leakage.

A window partitioned by customer would be skewed, with the largest customer in a single task.
Instead, rows are range-partitioned into similar sizes, and a customer's history from preceding
partitions is carried into each partition as a single summary.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    ifnull,
    least,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from riskloom.functions.calendar import timestamp_ntz_literal, elapsed_days
from riskloom.functions.columns import column
from riskloom.schemas import CUSTOMER_COL, TIME_COL, VALUE_COL
from riskloom.sources.scratch import materialise
from riskloom.sources.tables import create_local_df

_RANGE_ID = "_range"
_SUMMARY_TYPE = """struct<values: bigint, total: double, scatter: double, low: double, high: double,
    first: timestamp_ntz, last: timestamp_ntz>"""


class _Summary(NamedTuple):
    """Partial aggregate for one customer. `scatter` is the sum of squared deviations (M2)."""

    values: int
    total: float | None
    scatter: float | None
    low: float | None
    high: float | None
    first: datetime
    last: datetime

    def then(self, later: "_Summary") -> "_Summary":
        if not (self.values and later.values):
            return (self if self.values else later)._replace(
                first=self.first, last=later.last
            )
        count = self.values + later.values
        total = self.total + later.total
        delta = self.total / self.values - later.total / later.values
        m2 = (
            self.scatter
            + later.scatter
            + delta * delta * self.values * later.values / count
        )
        min_value = min(self.low, later.low)
        max_value = max(self.high, later.high)
        return _Summary(count, total, m2, min_value, max_value, self.first, later.last)


def _summary_struct(window: WindowSpec | None = None) -> Column:
    """Build a `_Summary` struct as a group aggregate, or over `window` if one is given."""
    aggregates = [
        agg_fn(VALUE_COL) for agg_fn in (F.count, F.sum, var_pop, F.min, F.max)
    ]
    aggregates += [F.min(TIME_COL), F.max(TIME_COL)]
    count, total, variance, *bounds = (
        a if window is None else a.over(window) for a in aggregates
    )
    return struct(count, total, count * variance, *bounds).cast(_SUMMARY_TYPE)


def with_point_in_time_features(df: DataFrame) -> DataFrame:
    """Add features aggregated over each customer's strictly earlier rows, excluding timestamp ties.

    The features are the count, sum, mean and sample standard deviation of prior values, and the
    whole days since the latest and earliest prior rows. With no prior values, the mean is null and
    the other statistics are 0. With no prior rows, the day counts are null. Every row must have a
    customer and a timestamp, and must not contain NaN.
    """
    partitioned_df = materialise(
        df.repartitionByRange(CUSTOMER_COL, TIME_COL).withColumn(
            _RANGE_ID, spark_partition_id()
        )
    )
    # Avoid `timestamp_diff`, which would convert TIMESTAMP_NTZ values via the session time zone.
    epoch_seconds = (col(TIME_COL) - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(18, 6)"
    )
    epoch_micros = (epoch_seconds * 1_000_000).cast("bigint")
    history_window = Window.partitionBy(_RANGE_ID, CUSTOMER_COL).orderBy(epoch_micros)
    history_window = history_window.rangeBetween(Window.unboundedPreceding, -1)
    joined_df = (
        partitioned_df.repartitionById(
            max(partitioned_df.rdd.getNumPartitions(), 1), _RANGE_ID
        )
        .withColumn("_here", _summary_struct(history_window))
        .join(
            broadcast(_compute_carryover(partitioned_df)),
            [_RANGE_ID, CUSTOMER_COL],
            "left",
        )
    )

    local = col("_here")
    carryover = col("_before")

    def sum_field(name: str) -> Column:
        return ifnull(local[name], lit(0)) + ifnull(carryover[name], lit(0))

    count = sum_field("values")
    total = sum_field("total")
    means = [
        try_divide(summary["total"], summary["values"])
        for summary in (local, carryover)
    ]
    m2_correction = try_divide(
        (means[0] - means[1]) ** 2 * local["values"] * carryover["values"], count
    )
    variance = try_divide(
        sum_field("scatter") + ifnull(m2_correction, lit(0)), count - 1
    )
    has_variance = least(local["low"], carryover["low"]) < greatest(
        local["high"], carryover["high"]
    )
    return joined_df.select(
        *map(column, df.columns),
        count.alias("transaction_count"),
        total.alias("total_transaction_value"),
        try_divide(total, count).alias("avg_transaction_value"),
        when(has_variance, sqrt(variance))
        .otherwise(0.0)
        .alias("std_transaction_value"),
        elapsed_days(ifnull(local["last"], carryover["last"]), col(TIME_COL)).alias(
            "days_since_last"
        ),
        elapsed_days(ifnull(carryover["first"], local["first"]), col(TIME_COL)).alias(
            "tenure_days"
        ),
    )


def _compute_carryover(partitioned_df: DataFrame) -> DataFrame:
    """Return, per partition, the cumulative summary of the previous partition's last customer."""
    summaries_df = partitioned_df.groupBy(_RANGE_ID, CUSTOMER_COL).agg(
        _summary_struct().alias("summary")
    )
    boundaries = sorted(
        summaries_df.groupBy(_RANGE_ID)
        .agg(F.max(struct(CUSTOMER_COL, "summary")))
        .collect()
    )
    carryover_rows = []
    for (_, (customer, fields)), (next_range_id, _) in zip(boundaries, boundaries[1:]):
        summary = _Summary(*fields)
        if carryover_rows and carryover_rows[-1][1] == customer:
            summary = carryover_rows[-1][2].then(summary)
        carryover_rows.append((next_range_id, customer, summary))
    key_type = partitioned_df.schema[CUSTOMER_COL].dataType.simpleString()
    schema = f"{_RANGE_ID} int, {CUSTOMER_COL} {key_type}, _before {_SUMMARY_TYPE}"
    return create_local_df(partitioned_df.sparkSession, carryover_rows, schema)
