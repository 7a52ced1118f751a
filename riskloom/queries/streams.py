"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.store import ModelStore
from riskloom.operators.deliveries import DELIVERY_ID
from riskloom.operators.rfm import RFM_COLUMNS
from riskloom.queries import inputs
from riskloom.schemas import (
    CUSTOMER_COL,
    FEED_SCHEMA,
    REQUEST_LOG_SCHEMA,
    SCORING_RECORD_SCHEMA,
)
from riskloom.sources.scratch import create_scratch_dir
from riskloom.sources.tables import table_path
from riskloom.streaming import monitoring, scoring
from riskloom.streaming.micro_batches import read_stream


def _record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, "scoring_records"), SCORING_RECORD_SCHEMA
    )


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "transaction_feed"), FEED_SCHEMA)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid single request once, even if it is duplicated or arrives late."""
    model = ModelStore(spark, data_dir).load_best()
    output_dir = create_scratch_dir(spark)
    requests = read_stream(
        spark, table_path(data_dir, "scoring_requests"), REQUEST_LOG_SCHEMA
    )
    scoring.score_requests(requests, model, output_dir).awaitTermination()
    return scoring.read_scores(spark, output_dir)


def stream_score_with_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid record with the best model available at the time it was received."""
    records = _record_stream(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    store = ModelStore(spark, data_dir)
    scoring.score_records_with_reload(records, store, output_dir).awaitTermination()
    return scoring.read_scores(spark, output_dir)


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed transaction whose customer features can be derived from the history."""
    model = ModelStore(spark, data_dir).load_best()
    output_dir = create_scratch_dir(spark)
    feed = _feed_stream(spark, data_dir)
    history = inputs.load_history(spark, data_dir)
    scoring.score_transactions(feed, history, model, output_dir).awaitTermination()
    scores = scoring.read_scores(spark, output_dir)
    return scores.select(DELIVERY_ID, CUSTOMER_COL, "risk_probability", "credit_score")


def stream_hourly_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of received, rejected and high-risk records, with the mean risk."""
    model = ModelStore(spark, data_dir).load_best()
    output_dir = create_scratch_dir(spark)
    monitoring.monitor_scores(
        _record_stream(spark, data_dir), model, output_dir
    ).awaitTermination()
    return monitoring.read_hourly_scores(spark, output_dir)


def stream_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics over the history and the feed for each customer with usable data."""
    feed = _feed_stream(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    monitoring.track_rfm(
        feed, inputs.load_history(spark, data_dir), output_dir
    ).awaitTermination()
    customer_rfm = monitoring.read_tracked_rfm(spark, output_dir).usable
    return customer_rfm.select(CUSTOMER_COL, "last_time", *RFM_COLUMNS)
