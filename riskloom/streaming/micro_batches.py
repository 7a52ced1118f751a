"""Helpers for reading a table as a stream and processing it with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.sources.filesystem import is_file


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, at most `max_files` per micro-batch."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    rate_limit = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its batch number.

    The checkpoint is stored in `<output>/progress`. On restart, an uncommitted batch is replayed
    with the same rows and number. With an `interval` such as '1 minute' the query runs until
    stopped; without one, it processes all available data and terminates.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )
