"""Checkpointing, staging and caching of intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.filesystem import create_temp_dir

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder inside the shared one that `spark.checkpoint.dir` names.

    Only a single-machine session may leave the setting out, and gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get(
            CHECKPOINT_DIR_KEY, None
        ) or _get_local_temp_dir(spark)
        sc.setCheckpointDir(checkpoint_root)
    return sc.getCheckpointDir()


def _get_local_temp_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = Path(tempfile.gettempdir(), f"riskloom-{uuid.uuid4().hex}").as_uri()
    create_temp_dir(spark, temp_dir)
    return temp_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    create_temp_dir(spark, scratch_dir)
    return scratch_dir


def materialise(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def staged(table: DataFrame, *partition_by: str) -> DataFrame:
    """Write the DataFrame to a scratch directory as Parquet and read it back.

    Unlike a checkpoint, this supports column pruning and drops the optimizer's size estimates and
    constraints. Those compound with every join and eventually stall query planning in long loops.
    """
    path = f"{create_scratch_dir(table.sparkSession)}/table"
    table.write.partitionBy(*partition_by).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()
