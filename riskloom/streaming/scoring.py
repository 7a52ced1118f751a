"""Streaming scoring jobs. Each appends to `<output>/scores` and `<output>/quarantine`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when
from pyspark.sql.streaming import StreamingQuery

from riskloom.ml.models import RiskModel
from riskloom.ml.store import SERVED_EXPERIMENT, ModelStore, ServingInterval
from riskloom.operators.deliveries import to_scoring_records
from riskloom.operators.joins import join_lookup
from riskloom.operators.rfm import compute_rfm
from riskloom.operators.validation import broken_fields, check_records, is_valid
from riskloom.plans.scoring import PREDICTION_COLUMNS, predictions
from riskloom.session import run_concurrently
from riskloom.sources import requests as request_log
from riskloom.sources.filesystem import exists
from riskloom.sources.scratch import cached
from riskloom.sources.stored import BATCH_NO_COL, BatchTable
from riskloom.sources.tables import create_local_df
from riskloom.streaming.micro_batches import start

_RECORD_SCORE_SCHEMA = (
    "record_id bigint, run_id bigint, risk_probability double, risk_category string, "
    "credit_score int, confidence string"
)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read all scores that a scoring stream has written so far."""
    return BatchTable(spark, f"{output}/scores").read()


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows that a scoring stream has rejected so far, with their rejection reasons."""
    return BatchTable(spark, f"{output}/quarantine").read()


def _append(output: str, batch_no: int, scores: DataFrame, rejected: DataFrame) -> None:
    spark = rejected.sparkSession
    run_concurrently(
        spark,
        lambda: BatchTable(spark, f"{output}/scores").write(scores, batch_no),
        lambda: BatchTable(spark, f"{output}/quarantine").write(rejected, batch_no),
    )


class _ProcessedRequestStore:
    """The IDs of requests processed by earlier micro-batches, partitioned by date received.

    Duplicates of a request share its timestamp however late they are logged, so a batch only reads
    the partitions for its own dates. Unlike `dropDuplicates`, this keeps no unbounded state on the
    executors and needs no watermark that would drop late requests.
    """

    def __init__(self, path: str):
        self.path = path

    def exclude(self, requests: DataFrame, batch_no: int) -> DataFrame:
        spark = requests.sparkSession
        days = requests.select(col("received_at").cast("date")).distinct().collect()
        partition_dirs = [f"{self.path}/received_on={day}" for (day,) in days]
        partition_dirs = [
            directory for directory in partition_dirs if exists(spark, directory)
        ]
        if not partition_dirs:
            return requests
        reader = spark.read.schema(
            f"request_id bigint, received_on date, {BATCH_NO_COL} bigint"
        )
        processed = reader.option("basePath", self.path).parquet(*partition_dirs)
        seen_ids = processed.filter(col(BATCH_NO_COL) < batch_no).select("request_id")
        duplicates = join_lookup(
            seen_ids, requests.select("request_id"), "request_id", "left_semi"
        )
        return requests.join(duplicates, "request_id", "left_anti")

    def add(self, requests: DataFrame, batch_no: int) -> None:
        day = col("received_at").cast("date").alias("received_on")
        ids = requests.select("request_id", day, lit(batch_no).alias(BATCH_NO_COL))
        writer = ids.hint("rebalance", "received_on").write.partitionBy(
            "received_on", BATCH_NO_COL
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )


def score_requests(
    log_stream: DataFrame, model: RiskModel, output: str, interval: str | None = None
) -> StreamingQuery:
    """Validate and score each single-record JSON request exactly once, ignoring duplicates."""
    processed_store = _ProcessedRequestStore(f"{output}/answered")

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        decoded = request_log.decode_requests(processed_store.exclude(batch, batch_no))
        with cached(request_log.check_requests(decoded)) as validated:
            accepted, rejected = request_log.by_verdict(validated)
            scored = model.score(request_log.request_records(accepted))
            scores = scored.select("request_id", *PREDICTION_COLUMNS, "run_id")
            _append(output, batch_no, scores, rejected)
        processed_store.add(
            batch.select("request_id", "received_at").distinct(), batch_no
        )

    return start(
        log_stream.filter(col("endpoint") == request_log.SINGLE),
        process_batch,
        output,
        interval,
    )


def score_records_with_reload(
    records: DataFrame,
    store: ModelStore,
    output: str,
    interval: str | None = None,
    experiment: str = SERVED_EXPERIMENT,
) -> StreamingQuery:
    """Score each typed record with the best model as of the time the record was received.

    The run log is reloaded for every micro-batch, so a better run is picked up without a restart,
    and a late record is still scored by the model that was serving at its `received_at` time.
    """
    models: dict[int, RiskModel] = {}

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        nonlocal models
        min_time, max_time = batch.agg(
            F.min("received_at"), F.max("received_at")
        ).first()
        periods = [] if min_time is None else store.reigns(experiment)
        periods = [period for period in periods if period.overlaps(min_time, max_time)]
        models = {
            run.run_id: models.get(run.run_id) or store.load(run)
            for run, _, _ in periods
        }
        _append(output, batch_no, *_score_by_model_period(batch, periods, models))

    return start(records, process_batch, output, interval)


def _score_by_model_period(
    records: DataFrame,
    periods: Sequence[ServingInterval],
    models: Mapping[int, RiskModel],
) -> tuple[DataFrame, DataFrame]:
    """Return scores for valid records within a serving period, and all others with a reason."""
    received_at = col("received_at")
    valid = is_valid(records.schema)
    scores = create_local_df(records.sparkSession, [], _RECORD_SCORE_SCHEMA)
    has_model = lit(False)
    for period in periods:
        scored = models[period.run.run_id].score(
            records.filter(valid & period.covers(received_at))
        )
        scores = scores.union(scored.select(*scores.columns))
        has_model |= period.covers(received_at)

    invalid = size("broken_fields") > 0
    rejected = (
        records.filter(~coalesce(valid & has_model, lit(False)))
        .withColumn("broken_fields", broken_fields(records.schema))
        .withColumn(
            "reason", when(invalid, "invalid").otherwise("received before any model")
        )
    )
    return scores, rejected


def score_transactions(
    feed: DataFrame,
    history: DataFrame,
    model: RiskModel,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score raw deliveries, using customer RFM features computed from `history` at startup."""
    customer_features = compute_rfm(history).usable

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with cached(to_scoring_records(batch, customer_features)) as records:
            valid, rejected = check_records(records)
            _append(output, batch_no, predictions(model, valid), rejected)

    return start(feed, process_batch, output, interval)
