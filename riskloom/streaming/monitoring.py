"""Streaming aggregations, persisted to a keyed table at `<output>/table`.

Spark's state store holds the running totals and restores them on restart. Each micro-batch upserts
the updated totals rather than increments, so replaying a batch is idempotent. There is no
watermark, because late rows must always be counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.streaming import StreamingQuery

from riskloom.ml.models import RiskModel
from riskloom.operators.portfolio import hourly_summary
from riskloom.operators.rfm import Rfm, to_activity, combine_activity, rfm_from_activity
from riskloom.operators.validation import is_valid
from riskloom.schemas import CUSTOMER_COL
from riskloom.sources.filesystem import is_write_complete
from riskloom.sources.stored import KeyedTable
from riskloom.sources.tables import write_parquet
from riskloom.streaming.micro_batches import read_stream, start

_HOUR_COL = "hour_start"
_CUSTOMER_KEY_COL = "customer_key"


def _table(spark: SparkSession, output: str, key: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/table", key)


def _start_upsert_stream(
    totals: DataFrame, key: str, output: str, interval: str | None
) -> StreamingQuery:
    table = _table(totals.sparkSession, output, key)
    return start(
        totals, lambda updates, _: table.upsert(updates), output, interval, "update"
    )


def monitor_scores(
    records: DataFrame, model: RiskModel, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count records, rejections and predictions per clock hour, with one state row per hour."""
    hourly_totals = hourly_summary(model.with_risk(records), is_valid(records.schema))
    return _start_upsert_stream(hourly_totals, _HOUR_COL, output, interval)


def read_hourly_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly aggregates that `monitor_scores` has written so far."""
    return _table(spark, output, _HOUR_COL).read()


def track_rfm(
    feed: DataFrame, history: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each customer's latest timestamp, count and sum, bootstrapped from `history`.

    The history is aggregated once and loaded in full in the first micro-batch. After that, the
    cost of a micro-batch depends only on its own size.
    """
    spark = feed.sparkSession
    initial_totals = combine_activity(to_activity(history))
    initial_path = f"{output}/opening"
    if not is_write_complete(spark, initial_path):
        write_parquet(initial_totals, initial_path)
    initial_stream = read_stream(
        spark, initial_path, initial_totals.schema, max_files=None
    )
    activity = initial_stream.unionByName(to_activity(feed))
    # Rows with a null customer ID may hold the latest timestamp, so store them under the key ''.
    key = coalesce(concat(lit("="), col(CUSTOMER_COL)), lit(""))
    totals = combine_activity(activity).withColumn(_CUSTOMER_KEY_COL, key)
    return _start_upsert_stream(totals, _CUSTOMER_KEY_COL, output, interval)


def read_tracked_rfm(spark: SparkSession, output: str) -> Rfm:
    """Read the RFM metrics as of the last micro-batch of `track_rfm`.

    Recency is computed on read, because a new latest timestamp changes it for every customer.
    """
    return rfm_from_activity(
        _table(spark, output, _CUSTOMER_KEY_COL).read().drop(_CUSTOMER_KEY_COL)
    )
