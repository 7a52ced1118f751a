"""Deduplicate and upsert the transaction feed: new transactions, redeliveries and corrections.

For each `transaction_id`, the delivery with the highest `delivery_id` takes precedence, regardless
of arrival order. Stored rows that did not come from the feed have a null `delivery_id` and are
superseded by any delivery.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dayofmonth, desc, lit, row_number, try_divide

from riskloom.functions.calendar import calendar_features
from riskloom.functions.columns import column
from riskloom.operators.cleaning import nullify_non_finite
from riskloom.operators.joins import join_lookup
from riskloom.operators.rfm import RFM_COLUMNS
from riskloom.schemas import CUSTOMER_COL, REQUEST_FIELDS, TIME_COL, TRANSACTION_COLUMNS

TRANSACTION_ID = "transaction_id"
DELIVERY_ID = "delivery_id"


def to_stored_schema(
    history_df: DataFrame, columns: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Conform historical transactions to the schema of the upsert target table."""
    stored_df = nullify_non_finite(history_df.select(*map(column, columns)))
    return stored_df.withColumn(DELIVERY_ID, lit(None).cast("bigint"))


def get_new_deliveries(stored_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return each transaction's latest delivery, unless it or a later one is already stored.

    Spark keeps one row per transaction and partition before the window shuffle, so a frequently
    redelivered transaction does not cause data skew.
    """
    latest_first = Window.partitionBy(TRANSACTION_ID).orderBy(desc(DELIVERY_ID))
    applied_df = stored_df.select(
        TRANSACTION_ID, col(DELIVERY_ID).alias("_applied")
    ).dropna()
    return (
        nullify_non_finite(feed_df)
        .withColumn("_age", row_number().over(latest_first))
        .filter("_age = 1")
        .join(applied_df, TRANSACTION_ID, "left")
        .filter(col("_applied").isNull() | (col("_applied") < col(DELIVERY_ID)))
        .select(*map(column, stored_df.columns))
    )


def get_affected_customers(stored_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return the distinct customers in `get_new_deliveries` output or the stored rows it replaces."""
    replaced_df = join_lookup(
        stored_df, deliveries_df.select(TRANSACTION_ID), TRANSACTION_ID, "left_semi"
    )
    return (
        deliveries_df.select(CUSTOMER_COL)
        .union(replaced_df.select(CUSTOMER_COL))
        .dropna()
        .distinct()
    )


def upsert_deliveries(stored_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Upsert the output of `get_new_deliveries` into the stored rows by `transaction_id`."""
    unchanged_df = join_lookup(
        stored_df, deliveries_df.select(TRANSACTION_ID), TRANSACTION_ID, "left_anti"
    )
    return unchanged_df.unionByName(deliveries_df)


def to_scoring_records(feed_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Convert deliveries to scoring records, enriched with each customer's RFM metrics.

    In a scoring request, `transaction_day` is the day of the month, not the day of the week. The
    metrics are null for customers missing from `customers_df`.
    """
    rfm_df = customers_df.select(CUSTOMER_COL, *RFM_COLUMNS)
    timestamp = col(TIME_COL)
    return (
        join_lookup(nullify_non_finite(feed_df), rfm_df, CUSTOMER_COL, few_rows=True)
        .withColumns(
            {
                **calendar_features(timestamp),
                "transaction_day": dayofmonth(timestamp),
                "total_transaction_value": col("monetary"),
                "avg_transaction_value": try_divide("monetary", "frequency"),
                "transaction_count": col("frequency"),
            }
        )
        .select(DELIVERY_ID, *REQUEST_FIELDS)
    )
