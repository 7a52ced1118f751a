"""Tests for recovery from executor loss, simulated by dropping shuffle outputs and cached blocks."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from riskloom.queries import features, loading, models, training
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, configured

pytestmark = pytest.mark.slow


@contextmanager
def losing_outputs(spark: SparkSession) -> Iterator[set[int]]:
    """Drop one map output from each completed shuffle and evict cached RDD blocks.

    Yields the set of affected shuffle IDs.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager = spark_env.blockManager()
    baseline_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()
    lost_shuffle_ids = set()
    stop_event = threading.Event()

    def drop_outputs() -> None:
        while not stop_event.wait(0.01):
            registered_ids = tracker.shuffleStatuses().keys().mkString(" ").split()
            for shuffle_id in {
                sid for sid in map(int, registered_ids) if sid > baseline_shuffle_id
            } - lost_shuffle_ids:
                missing_partitions = tracker.findMissingPartitions(shuffle_id)
                is_complete = (
                    missing_partitions.isDefined()
                    and missing_partitions.get().isEmpty()
                )
                if is_complete and tracker.getNumAvailableOutputs(shuffle_id):
                    tracker.unregisterMapOutput(
                        shuffle_id, 0, block_manager.shuffleServerId()
                    )
                    lost_shuffle_ids.add(shuffle_id)
                    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                        block_manager.master().removeRdd(rdd_id, False)

    fault_injector = threading.Thread(target=drop_outputs)
    fault_injector.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "query",
    [
        loading.ingest_transaction_csv,
        loading.upsert_transaction_feed,
        features.account_custom_aggregates,
        training.stratified_split,
        models.model_roc_auc,
    ],
)
def test_results_are_unchanged_after_recomputing_lost_outputs(spark, small_data, query):
    with configured(spark, LARGE_DATA_SETTINGS):
        expected = query(spark, small_data).toArrow()
        with losing_outputs(spark) as lost_shuffle_ids:
            actual = query(spark, small_data).toArrow()
    assert lost_shuffle_ids
    assert_same_rows(actual, expected)
