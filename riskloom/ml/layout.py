"""Deterministic partitioning for reproducible training.

Spark ML seeds its random number generators per partition, so a seed only reproduces a model if
partitioning and row order are the same on every cluster.
"""

import math

from pyspark.sql import Column, DataFrame

from riskloom.sources.scratch import materialise

# A fit runs up to a thousand jobs and several fits run concurrently, so with smaller tasks the
# scheduling overhead would exceed the compute time for most solvers.
MIN_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 2_000_000
_TASK_GROWTH_THRESHOLD = 256


def task_count(num_rows: int, min_task_rows: int = MIN_TASK_ROWS) -> int:
    """Return the number of training partitions, based on row count and never on cluster size."""
    capped_tasks = min(math.ceil(num_rows / min_task_rows), _TASK_GROWTH_THRESHOLD)
    return max(1, capped_tasks, math.ceil(num_rows / _MAX_TASK_ROWS))


def repartition_deterministically(
    df: DataFrame, num_partitions: int, *keys: Column | str
) -> DataFrame:
    """Repartition, sort and materialise `df` so that its row order depends only on its content.

    `keys` should uniquely identify each row.
    """
    return materialise(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )
