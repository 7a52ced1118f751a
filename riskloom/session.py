"""The Spark session that the jobs are tuned for, and running several jobs on it at once."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a hot key is worth the further shuffle that an aggregation on it then needs.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Checkpoint files go when the DataFrame that reads them does.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-customer streaming state outgrows the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs repeat their plans, and would push their own generated code out of the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds artifacts of its own, so none needs the slower class loader that isolates them.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "riskloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and `spark.checkpoint.dir` come from the cluster."""
    merged = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


@contextmanager
def at_least_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """While the block runs, cut the session's file scans and shuffles into at least `tasks`.

    A scan cannot be cut finer than its Parquet row groups.
    """
    names = (
        "spark.sql.files.minPartitionNum",
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum",
    )
    cores = spark.sparkContext.defaultParallelism
    before = {name: spark.conf.get(name, None) for name in names}
    raised = [name for name in names if int(spark.conf.get(name) or cores) < tasks]
    for name in raised:
        spark.conf.set(name, tasks)
    try:
        yield
    finally:
        for name in raised:
            if before[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, before[name])


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Outcome],
    items: Iterable[Item],
    parallelism: int = 12,
) -> list[Outcome]:
    """Run one Spark action per item side by side, and return the outcomes in the items' order.

    Independent fits and writes would each leave the cluster idle between their stages.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Outcome]
) -> list[Outcome]:
    """Run different Spark actions side by side, and return their outcomes in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def computed_once(method: Callable[[Item], Outcome]) -> property:
    """A cached property that concurrent readers wait for, instead of each running its jobs."""

    @wraps(method)
    def read(owner: Item) -> Outcome:
        state, name = vars(owner), method.__name__
        with state.setdefault(f"{name}_lock", threading.Lock()):
            if name not in state:
                state[name] = method(owner)
        return state[name]

    return property(read)
