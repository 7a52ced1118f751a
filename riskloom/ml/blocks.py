"""Cache training rows as NumPy blocks on the executors' disks.

Converting rows to arrays costs more than most passes over the data, so it is done once per training
set. Binning, regression and validation all read these blocks.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline_outer

# Rows are buffered until they hold about this many values, then emitted as one block per fold.
_BLOCK_CELLS = 2_000_000

# Maps a matrix indexed by feature and row to a model's predicted probabilities of class 1.
Scorer = Callable[[np.ndarray], np.ndarray]


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast `values` to a smaller dtype if that loses no precision."""
    for dtype in (np.uint8, np.uint16, np.float32):
        with np.errstate(invalid="ignore", over="ignore"):
            downcast = values.astype(dtype)
        if (downcast == values).all():
            return downcast
    return values


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def serialize_by_fold(
        record_batches: list[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(record_batches)
        row_ids, folds, labels, *features = (
            values.to_numpy() for values in table.columns
        )
        features = list(map(_downcast_lossless, features))
        for fold_no in np.unique(folds).tolist():
            indices = np.flatnonzero(folds == fold_no)
            block = (
                fold_no,
                [x.take(indices) for x in features],
                labels[indices].astype("i1"),
                row_ids[indices],
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    buffer, num_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        num_cells += batch.num_rows * batch.num_columns
        if num_cells >= _BLOCK_CELLS:
            yield from serialize_by_fold(buffer)
            buffer, num_cells = [], 0
    if buffer:
        yield from serialize_by_fold(buffer)


def pack_rows(rows: DataFrame) -> RDD:
    """Serialize `rows` into blocks and persist them to disk in a single scan.

    `rows` has the columns `deal_no`, `fold_no` and `label`, followed by the features.
    """
    packed_rdd = rows.mapInArrow(_packed, "block binary").rdd.persist(
        StorageLevel.DISK_ONLY
    )
    packed_rdd.count()
    return packed_rdd


def unpack_blocks(packed_rdd: RDD, fold_no: int | None = None) -> RDD:
    """Deserialize the blocks of one fold, or of all folds if `fold_no` is None.

    Each block is (fold, float64 values by feature and row, labels, `deal_no`).
    """

    def deserialize_partition(rows: Iterator) -> Iterator[tuple]:
        for (block,) in rows:
            block_fold, features, *rest = pickle.loads(block)
            if fold_no in (None, block_fold):
                yield block_fold, np.array(features, np.float64), *rest

    return packed_rdd.mapPartitions(deserialize_partition)


def count_labels_by_risk(
    spark: SparkSession, blocks: RDD, scorers: Sequence[Scorer]
) -> DataFrame:
    """Count the `positives` and `negatives` for each block, `model_no` and distinct `risk`."""

    def count_block_labels(block: tuple) -> Iterator[tuple]:
        _, features, labels, _ = block
        for model_no, scorer in enumerate(scorers):
            risks, risk_idx = np.unique(scorer(features), return_inverse=True)
            counts = np.bincount(2 * risk_idx + labels, minlength=2 * len(risks))
            yield model_no, risks.tolist(), counts[1::2].tolist(), counts[::2].tolist()

    schema = (
        "model_no int, risk array<double>, positives array<int>, negatives array<int>"
    )
    counts_df = spark.createDataFrame(
        blocks.flatMap(count_block_labels), schema, verifySchema=False
    )
    return counts_df.select(
        "model_no", inline_outer(arrays_zip(*counts_df.columns[1:]))
    )
