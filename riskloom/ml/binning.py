"""Bin training rows into blocks of one byte per feature, distributed across the executors.

As in Spark ML, trees trained on these blocks split a feature at up to 31 of its quantiles. Random
sampling is derived from each row's `deal_no`, so training does not depend on the partitioning.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

BINS = 32
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Quantiles are estimated from the same sample size as in Spark ML. Training still uses every row.
_QUANTILE_SAMPLE_ROWS = 10_000
_BLOCK_ROWS = 100_000
_CHUNK_ROWS = 5_000
_SMALLEST_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 2_000_000

# The fold excluded from training, if any.
HeldOutFold = int | None


class BinnedDataset(NamedTuple):
    """Cached `blocks` of (held-out fold, bins by feature and row, labels, keys for `hash_keys`).

    Each held-out fold has its own `thresholds`, indexed by feature and bin, and its own blocks,
    which contain the rows of the other folds.
    """

    blocks: RDD
    thresholds: Mapping[HeldOutFold, np.ndarray]


def hash_keys(keys: np.ndarray, *seeds: int) -> np.ndarray:
    """Hash each key to a uniform 32-bit integer that depends only on the key and the seeds."""
    hashes = (
        keys.astype(np.uint32)
        ^ np.random.SeedSequence([s % 2**64 for s in seeds]).pool[0]
    )
    for shift, multiplier in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        hashes ^= hashes >> shift
        hashes *= np.uint32(multiplier)
    return hashes ^ (hashes >> 16)


def _quantile_cuts(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted quantile cuts at midpoints between adjacent values, padded with infinity."""
    is_finite = np.isfinite(values)
    distinct, inverse = np.unique(values[is_finite], return_inverse=True)
    cuts = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > BINS:
        cum_weights = np.bincount(inverse, weights[is_finite]).cumsum().tolist()
        cut_indices = []
        for i in range(len(cuts)):
            target = (len(cut_indices) + 1) * cum_weights[-1] / BINS
            if abs(cum_weights[i] - target) < abs(cum_weights[i + 1] - target):
                cut_indices.append(i)
        cuts = cuts[cut_indices]
    return np.pad(cuts, (0, BINS - len(cuts)), constant_values=np.inf)


def _to_float64_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    return np.array(
        [values.to_numpy(zero_copy_only=False) for values in columns], np.float64
    )


def quantile_sample(rows: DataFrame, min_train_size: int, seed: int) -> np.ndarray:
    """Sample enough rows to estimate quantiles for any training set of `min_train_size` or more.

    `rows` has the columns `deal_no`, `fold_no` and `label`, followed by the features. The result is
    indexed by column and row, with `deal_no` replaced by the uniform value used for sampling.
    """
    uniform = pmod(xxhash64("deal_no", lit(seed)), lit(2**52)) / 2**52
    sample_df = rows.filter(uniform < _QUANTILE_SAMPLE_ROWS / min_train_size).select(
        uniform, *rows.columns[1:]
    )
    return _to_float64_matrix(sample_df.toArrow().columns)


def find_thresholds(
    sample: np.ndarray,
    train_sizes: Mapping[HeldOutFold, int],
    class_weights: Mapping[HeldOutFold, tuple[float, float]],
) -> dict[HeldOutFold, np.ndarray]:
    """Compute each feature's bin upper bounds per held-out fold, using only its training rows."""
    fractions = {
        held_out: _QUANTILE_SAMPLE_ROWS / size for held_out, size in train_sizes.items()
    }
    uniforms, folds, labels, *features = sample
    thresholds = {}
    for held_out, fraction in fractions.items():
        train_idx = np.flatnonzero((uniforms < fraction) & (folds != held_out))
        train_idx = train_idx[np.argsort(labels[train_idx])]
        weights = np.take(class_weights[held_out], labels[train_idx].astype(int))
        thresholds[held_out] = np.array(
            [_quantile_cuts(x[train_idx], weights) for x in features]
        )
    return thresholds


def merge_blocks(blocks: Iterable[tuple], rows: int) -> Iterator[tuple]:
    """Concatenate each held-out fold's blocks to at least `rows` rows. The last may be smaller."""
    buffers = defaultdict(list)

    def flush_buffer(held_out: HeldOutFold) -> tuple:
        return held_out, *(
            np.concatenate(arrays, -1) for arrays in zip(*buffers.pop(held_out))
        )

    for held_out, *chunk in blocks:
        buffers[held_out].append(chunk)
        if sum(len(keys) for *_, keys in buffers[held_out]) >= rows:
            yield flush_buffer(held_out)
    yield from map(flush_buffer, list(buffers))


def bin_rows(
    rows: RDD, row_count: int, thresholds: Mapping[HeldOutFold, np.ndarray]
) -> BinnedDataset:
    """Bin the output of `unpack_blocks` in one pass and repartition it evenly across the cores."""

    def bin_partition(partition_idx: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
        round_robin_keys = count(partition_idx)
        for fold_no, features, labels, row_ids in blocks:
            keys = hash_keys(row_ids, 0)
            for held_out, fold_thresholds in thresholds.items():
                if held_out == fold_no:
                    continue
                bins = np.zeros(features.shape, np.uint8)
                for feature_bins, values, cuts in zip(bins, features, fold_thresholds):
                    for cut in cuts[np.isfinite(cuts)]:
                        feature_bins += (~(values <= cut)).view(np.uint8)
                num_chunks = math.ceil(len(keys) / _CHUNK_ROWS)
                for chunk in zip(
                    *(np.array_split(x, num_chunks, -1) for x in (bins, labels, keys))
                ):
                    yield next(round_robin_keys), (held_out, *chunk)

    def merge_chunks(keyed_chunks: Iterator) -> Iterator[tuple]:
        return merge_blocks((chunk for _, chunk in keyed_chunks), _BLOCK_ROWS)

    num_cores = rows.context.defaultParallelism
    num_waves = math.ceil(row_count / (num_cores * _MAX_TASK_ROWS))
    num_partitions = min(
        math.ceil(row_count / _SMALLEST_TASK_ROWS), num_cores * num_waves
    )
    chunks_rdd = rows.mapPartitionsWithIndex(bin_partition).partitionBy(num_partitions)
    return BinnedDataset(
        chunks_rdd.mapPartitions(merge_chunks).persist(BLOCK_STORAGE_LEVEL), thresholds
    )
