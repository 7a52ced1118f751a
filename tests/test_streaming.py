"""Streaming recovery tests: run a query, crash it before the batch commits, and restart with new files."""

from datetime import timedelta
from pathlib import Path

import pytest

from riskloom.operators.rfm import compute_rfm
from riskloom.schemas import FEED_SCHEMA, REQUEST_LOG_SCHEMA, SCORING_RECORD_SCHEMA
from riskloom.streaming import micro_batches, monitoring, scoring
from tests.builders import (
    BASE_TIME,
    DEFAULT_RECORD,
    make_delivery,
    write_stream_file,
    log_runs,
    make_record,
    make_request,
    make_df,
    make_transactions,
)
from tests.support import assert_same_rows, collect_by_key

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


class StreamHarness:
    """Write files to a source directory and run a streaming job until all of them are processed."""

    def __init__(self, spark, base_dir: Path, schema, job):
        self.spark = spark
        self.schema = schema
        self.job = job
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.files = 0

    def run(self, rows: list[dict]) -> None:
        self.files += 1
        write_stream_file(self.inbox, str(self.files), rows, self.schema)
        stream_df = micro_batches.read_stream(self.spark, str(self.inbox), self.schema)
        self.job(stream_df, self.output).awaitTermination()

    def run_and_crash(self, rows: list[dict]) -> None:
        """Fail after the micro-batch output is written, forcing the next run to replay the batch."""

        def start_with_failure(stream_df, batch_handler, *args):
            def process_then_fail(batch_df, batch_id):
                batch_handler(batch_df, batch_id)
                raise RuntimeError("staged crash")

            return micro_batches.start(stream_df, process_then_fail, *args)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="staged crash"
        ):
            patch.setattr(scoring, "start", start_with_failure)
            patch.setattr(monitoring, "start", start_with_failure)
            self.run(rows)


@pytest.fixture
def store(spark, tmp_path):
    return log_runs(spark, tmp_path, {"run_id": 1})


def test_requests_are_deduplicated_regardless_of_lateness(spark, tmp_path, store):
    def job(requests_df, output_path):
        return scoring.score_requests(requests_df, store.load_best(), output_path)

    first = make_request(1, "single", DEFAULT_RECORD)
    second = make_request(2, "single", DEFAULT_RECORD, BASE_TIME + 30 * DAY)
    malformed = make_request(3, "single", "{")
    late = make_request(4, "single", DEFAULT_RECORD, BASE_TIME - 30 * DAY)
    harness = StreamHarness(spark, tmp_path, REQUEST_LOG_SCHEMA, job)
    harness.run(
        [
            first,
            first,
            malformed,
            make_request(5, "batch", {"transactions": [DEFAULT_RECORD]}),
        ]
    )
    harness.run_and_crash([second, first])
    harness.run([first, second, malformed, late])
    assert sorted(
        collect_by_key(scoring.read_scores(spark, harness.output), "request_id")
    ) == [1, 2, 4]
    (quarantined,) = scoring.read_quarantine(spark, harness.output).collect()
    assert (quarantined.request_id, quarantined.body, quarantined.verdict) == (
        3,
        "{",
        "unreadable",
    )


def test_records_are_scored_with_point_in_time_model(spark, tmp_path, store):
    def job(records_df, output_path):
        return scoring.score_records_with_reload(records_df, store, output_path)

    harness = StreamHarness(spark, tmp_path, SCORING_RECORD_SCHEMA, job)
    harness.run([make_record(1, received_at=BASE_TIME - HOUR)])
    harness.run_and_crash([make_record(2), make_record(3, amount=-1.0)])
    log_runs(
        spark, tmp_path, {"run_id": 2, "roc_auc": 0.9, "ended_at": BASE_TIME + DAY}
    )
    harness.run(
        [
            make_record(4, received_at=BASE_TIME + DAY),
            make_record(5, received_at=BASE_TIME + HOUR),
        ]
    )
    scores = collect_by_key(scoring.read_scores(spark, harness.output), "record_id")
    assert {record_id: row.run_id for record_id, row in scores.items()} == {
        2: 1,
        4: 2,
        5: 1,
    }
    quarantined = collect_by_key(
        scoring.read_quarantine(spark, harness.output), "record_id"
    )
    assert {
        record_id: (row.reason, row.broken_fields)
        for record_id, row in quarantined.items()
    } == {
        1: ("received before any model", []),
        3: ("invalid", ["amount"]),
    }


def test_better_model_is_hot_reloaded_without_restart(spark, tmp_path, store):
    input_dir = tmp_path / "inbox"
    output_path = str(tmp_path / "output")
    write_stream_file(input_dir, "1", [make_record(1)], SCORING_RECORD_SCHEMA)
    records_df = micro_batches.read_stream(spark, str(input_dir), SCORING_RECORD_SCHEMA)
    query = scoring.score_records_with_reload(
        records_df, store, output_path, "200 milliseconds"
    )
    try:
        query.processAllAvailable()
        log_runs(
            spark, tmp_path, {"run_id": 2, "roc_auc": 0.9, "ended_at": BASE_TIME + HOUR}
        )
        write_stream_file(
            input_dir,
            "2",
            [make_record(2, received_at=BASE_TIME + DAY)],
            SCORING_RECORD_SCHEMA,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    scores_df = scoring.read_scores(spark, output_path).select("record_id", "run_id")
    assert sorted(scores_df.collect()) == [(1, 1), (2, 2)]


def test_deliveries_are_scored_with_historical_features(spark, tmp_path, store):
    def job(feed_df, output_path):
        return scoring.score_transactions(
            feed_df, make_transactions(spark, {}), store.load_best(), output_path
        )

    harness = StreamHarness(spark, tmp_path, FEED_SCHEMA, job)
    harness.run_and_crash(
        [make_delivery(1, "T-7"), make_delivery(2, "T-8", customer_id="stranger")]
    )
    harness.run([make_delivery(3, "T-7")])
    scores = collect_by_key(scoring.read_scores(spark, harness.output), "delivery_id")
    assert {
        delivery_id: row.risk_probability for delivery_id, row in scores.items()
    } == {1: 0.2891, 3: 0.2891}
    (quarantined,) = scoring.read_quarantine(spark, harness.output).collect()
    assert quarantined.delivery_id == 2 and "recency" in quarantined.broken_fields


def test_late_records_update_hourly_aggregates_exactly_once(spark, tmp_path, store):
    def job(records_df, output_path):
        return monitoring.monitor_scores(records_df, store.load_best(), output_path)

    harness = StreamHarness(spark, tmp_path, SCORING_RECORD_SCHEMA, job)
    harness.run(
        [
            make_record(1, recency=10),
            make_record(2, received_at=BASE_TIME + 90 * DAY, amount=None),
        ]
    )
    harness.run_and_crash(
        [make_record(3, recency=1000, received_at=BASE_TIME + 0.99 * HOUR)]
    )
    harness.run([make_record(4, frequency=0)])
    assert sorted(
        map(tuple, monitoring.read_hourly_scores(spark, harness.output).collect())
    ) == [
        (BASE_TIME, 3, 1, 1, 1, 0.75),
        (BASE_TIME + 90 * DAY, 1, 1, 0, 0, None),
    ]


def test_incremental_rfm_matches_full_batch_recompute(spark, tmp_path):
    history_df = make_transactions(
        spark,
        {},
        {"customer_id": "quiet"},
        {"customer_id": "half", "transaction_value": None},
    )
    batches = [
        [make_delivery(1, "T-7", transaction_start_time=BASE_TIME + DAY)],
        [
            make_delivery(2, "T-7"),
            make_delivery(3, "T-8", customer_id="half", transaction_start_time=None),
        ],
        [
            make_delivery(
                4, "T-9", customer_id=None, transaction_start_time=BASE_TIME + 9 * DAY
            ),
            make_delivery(5, "T-10", customer_id=""),
        ],
    ]
    harness = StreamHarness(
        spark,
        tmp_path,
        FEED_SCHEMA,
        lambda df, path: monitoring.track_rfm(df, history_df, path),
    )
    harness.run(batches[0])
    harness.run_and_crash(batches[1])
    harness.run(batches[2])
    feed_df = make_df(spark, sum(batches, []), FEED_SCHEMA)
    expected_df = compute_rfm(
        history_df.union(feed_df.select(history_df.columns))
    ).usable
    assert expected_df.count() == 4
    assert_same_rows(
        monitoring.read_tracked_rfm(spark, harness.output).usable, expected_df
    )
