"""Recency, frequency and monetary value (RFM) metrics of customer engagement."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, expr, lit, nanvl
from pyspark.sql.types import StructField, StructType

from riskloom.functions.calendar import (
    timestamp_ntz_literal,
    parse_timestamp_ntz,
    elapsed_days,
)
from riskloom.functions.columns import column
from riskloom.functions.numeric import finite_or_null, is_finite
from riskloom.operators.checks import require_columns
from riskloom.operators.cleaning import nullify_non_finite
from riskloom.operators.quantiles import column_quantiles
from riskloom.schemas import CUSTOMER_COL, PURCHASE_SCHEMA, TIME_COL, VALUE_COL
from riskloom.sources.scratch import materialise
from riskloom.sources.tables import create_local_df

log = logging.getLogger(__name__)

RFM_COLUMNS = ("recency", "frequency", "monetary")

_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Rfm:
    """Per-customer RFM metrics, materialised so they are cheap to reuse.

    `everyone` has one row per non-null customer, with `last_time` and the three metrics.
    Recency counts whole 24-hour periods up to `reference_time`, which is one day after the
    latest transaction, including those with a null customer. It is capped at `datetime.max`.
    """

    everyone: DataFrame
    reference_time: datetime | None
    usable_count: int
    set_aside_count: int

    @property
    def usable(self) -> DataFrame:
        """Customers with at least one timestamp and at least one value."""
        return self.everyone.filter(_is_usable())

    @property
    def set_aside(self) -> DataFrame:
        """Customers excluded because they have no timestamp or no value."""
        return self.everyone.filter(~_is_usable())


class PurchaseColumns(NamedTuple):
    """Names of a table's customer, timestamp and value columns."""

    customer: str = CUSTOMER_COL
    time: str = TIME_COL
    value: str = VALUE_COL

    def schema(self) -> StructType:
        """Return the purchase schema with these column names."""
        return StructType(
            [StructField(name, f.dataType) for name, f in zip(self, PURCHASE_SCHEMA)]
        )


def _is_usable() -> Column:
    return expr("last_time IS NOT NULL AND frequency > 0")


def to_activity(transactions: DataFrame) -> DataFrame:
    """Convert each transaction to a partial aggregate for `combine_activity`."""
    value = finite_or_null(col(VALUE_COL))
    return transactions.select(
        CUSTOMER_COL,
        col(TIME_COL).alias("last_time"),
        value.isNotNull().cast("bigint").alias("frequency"),
        coalesce(value, lit(0.0)).alias("monetary"),
    )


def combine_activity(activity_df: DataFrame) -> DataFrame:
    """Merge partial aggregates per customer. Order-independent, so safe for streaming."""
    return activity_df.groupBy(CUSTOMER_COL).agg(
        F.max("last_time").alias("last_time"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
    )


def aggregate_customer_activity(
    transactions: DataFrame,
    customer_col: str = CUSTOMER_COL,
    time_col: str = TIME_COL,
    value_col: str = VALUE_COL,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each customer's latest timestamp and the count and sum of their uncleaned values.

    Rows with a null customer also form a group, because they may hold the latest timestamp.
    """
    require_columns(transactions, [customer_col, time_col, value_col])
    value = column(value_col).cast("double")
    return transactions.groupBy(column(customer_col)).agg(
        F.max(parse_timestamp_ntz(transactions, time_col)).alias("last_time"),
        F.count(value).alias("frequency"),
        coalesce(F.sum(value), lit(0.0)).alias("monetary"),
        *also,
    )


def rfm_from_activity(activity_df: DataFrame, customer_col: str = CUSTOMER_COL) -> Rfm:
    """Add recency to the output of `aggregate_customer_activity`."""
    activity_df = materialise(activity_df)
    has_customer = column(customer_col).isNotNull()
    latest_time, customer_count, usable_count = activity_df.agg(
        F.max("last_time"),
        count_if(has_customer),
        count_if(has_customer & _is_usable()),
    ).first()
    reference_time = latest_time and min(latest_time, datetime.max - _DAY) + _DAY
    recency = elapsed_days(col("last_time"), timestamp_ntz_literal(latest_time)) + 1
    customers = activity_df.filter(has_customer).withColumn("recency", recency)
    return Rfm(customers, reference_time, usable_count, customer_count - usable_count)


def compute_rfm(
    transactions: DataFrame,
    customer_col: str = CUSTOMER_COL,
    time_col: str = TIME_COL,
    value_col: str = VALUE_COL,
    also: Sequence[Column] = (),
) -> Rfm:
    """Compute per-customer RFM metrics, and any extra aggregates in `also`, in one shuffle.

    Non-finite values are treated as null. Raises on missing columns; empty input has no customers.
    """
    cleaned_df = nullify_non_finite(transactions)
    activity_df = aggregate_customer_activity(
        cleaned_df, customer_col, time_col, value_col, also
    )
    rfm = rfm_from_activity(activity_df, customer_col)
    log.info(
        "Measured %d customers; set aside %d without a time or a value",
        rfm.usable_count,
        rfm.set_aside_count,
    )
    return rfm


def summarise_rfm(customers: DataFrame) -> DataFrame:
    """Return one row with the customer count and the mean and exact median of each metric."""
    medians = column_quantiles(customers, RFM_COLUMNS, [0.5])
    agg_exprs = [F.count("*").alias("customers")]
    for metric in RFM_COLUMNS:
        (median,) = medians.get(metric, [None])
        agg_exprs.append(avg(metric).alias(f"{metric}_mean"))
        agg_exprs.append(lit(median).cast("double").alias(f"{metric}_median"))
    return customers.agg(*agg_exprs)


def check_rfm(customers: DataFrame, *, strict: bool = False) -> DataFrame:
    """Count, per validation rule, the customers whose metrics would make clustering fail.

    With `strict`, any violation raises `ValueError`.
    """
    require_columns(customers, RFM_COLUMNS)
    recency, frequency, monetary = (col(name).cast("double") for name in RFM_COLUMNS)
    conditions = {
        "null_recency": finite_or_null(recency).isNull(),
        "negative_recency": recency < 0,
        "zero_frequency": coalesce(finite_or_null(frequency), lit(0.0)) <= 0,
        "infinite_monetary": monetary.isNull() | ~is_finite(monetary),
    }
    total, *counts = customers.agg(
        F.count("*"), *map(count_if, conditions.values())
    ).first()
    violations = {rule: count for rule, count in zip(conditions, counts) if count}
    if strict and violations:
        raise ValueError(f"Customers with unusable RFM metrics: {violations}")
    return create_local_df(
        customers.sparkSession,
        [(rule, total, count, count == 0) for rule, count in zip(conditions, counts)],
        "rule_name string, customers_checked bigint, violations bigint, passed boolean",
    )


def check_raw_transactions(
    transactions: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Run `check_rfm` on raw transactions, treating NaN as null but keeping infinities."""
    nan_free_df = transactions.withColumn(
        VALUE_COL, nanvl(VALUE_COL, lit(None).cast("double"))
    )
    return check_rfm(
        rfm_from_activity(aggregate_customer_activity(nan_free_df)).everyone,
        strict=strict,
    )
