"""Train gradient-boosted trees for all grid settings and folds, with one Spark job per tree level.

The model follows Spark ML's `GBTClassifier`. The first tree fits the labels encoded as -1 and 1,
each later tree fits the negative gradient of the log loss, and the weighted sum of the trees is
half the log-odds.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from riskloom.ml.binning import (
    BLOCK_STORAGE_LEVEL,
    BinnedDataset,
    HeldOutFold,
    hash_keys,
)
from riskloom.ml.grown import TREE_TABLE_SCHEMA, GrownTrees, serialize_tree
from riskloom.ml.splits import (
    SPLIT_DTYPE,
    Criterion,
    pack_totals,
    build_histograms,
    get_child_node_ids,
    rows_in,
    find_leaf_indices,
)
from riskloom.ml.trees import take_unchecked
from riskloom.sources.scratch import get_checkpoint_dir
from riskloom.sources.tables import create_local_df

_TREES_PER_CHECKPOINT = 20
# Up to this many tasks send their totals straight to the driver; more use a two-level `treeReduce`.
_MAX_DIRECT_REDUCE_TASKS = 64
# Targets are quantized to multiples of this, so their sums are exact regardless of summation order.
_TARGET_STEP = 2.0**-22


class BoostingConfig(NamedTuple):
    """Settings for one gradient-boosted model."""

    held_out: HeldOutFold
    trees: int
    max_depth: int
    learning_rate: float
    subsample: float
    seed: int


def _merge_totals(totals: dict, more: Mapping) -> dict:
    for run_idx, run_totals in more.items():
        totals[run_idx] = totals.get(run_idx, 0) + run_totals
    return totals


def _compute_level_totals(
    runs: Sequence[BoostingConfig],
    tree_id: int,
    wanted: Mapping[int, tuple],
    blocks: Iterator[tuple],
) -> Iterator[dict]:
    """Yield a partition's histogram totals per run.

    `wanted` maps each run index to (splits so far, nodes to aggregate). Runs whose nodes contain
    the same rows, as is typical at the root, share the row lookup and the counts.
    """
    totals = {}
    for bins, labels, keys, margins in blocks:
        hashes_by_seed = {
            seed: hash_keys(keys, seed, tree_id) for seed in {run.seed for run in runs}
        }
        run_groups = defaultdict(list)
        for run_idx in margins.keys() & wanted.keys():
            splits, nodes = wanted[run_idx]
            split_keys = splits[["node", "feature", "last_left_bin"]].tolist()
            run_groups[
                runs[run_idx].seed,
                runs[run_idx].subsample,
                *split_keys,
                *nodes.tolist(),
            ].append(run_idx)
        for (seed, subsample, *_), run_indices in run_groups.items():
            splits, nodes = wanted[run_indices[0]]
            rows, node_idx = rows_in(
                splits, nodes, bins, hashes_by_seed[seed] < int(subsample * 2**32)
            )
            signed_labels = (2 * take_unchecked(labels, rows) - 1).astype(np.float32)
            histogram_weights = [None]
            for run_idx in run_indices:
                target = (
                    2
                    * (signed_labels - np.tanh(take_unchecked(margins[run_idx], rows)))
                    if tree_id
                    else signed_labels
                )
                histogram_weights.append(
                    (np.rint(target / _TARGET_STEP) * _TARGET_STEP).astype(float)
                )
            candidate_features = np.tile(np.arange(len(bins)), (len(nodes), 1))
            counts, *target_sums = build_histograms(
                bins, rows, node_idx, histogram_weights, candidate_features
            )
            _merge_totals(
                totals,
                {
                    run_idx: pack_totals(counts, sums)
                    for run_idx, sums in zip(run_indices, target_sums)
                },
            )
    yield totals


def _grow_next_trees(
    state: RDD, runs: Sequence[BoostingConfig], tree_id: int
) -> dict[int, tuple]:
    """Grow one more tree per unfinished run and return its splits and weighted node values.

    Only the smaller child of a split is aggregated. Its sibling is derived by histogram subtraction.
    """
    criterion = Criterion()
    reduce_depth = 1 if state.getNumPartitions() <= _MAX_DIRECT_REDUCE_TASKS else 2
    splits = {
        run_idx: np.zeros(0, SPLIT_DTYPE)
        for run_idx, run in enumerate(runs)
        if tree_id < run.trees
    }
    frontier = {
        run_idx: (run_splits, np.array([1])) for run_idx, run_splits in splits.items()
    }
    parent_totals = {}
    root_totals = {}
    while frontier:
        partial_totals = state.mapPartitions(
            partial(_compute_level_totals, runs, tree_id, frontier)
        )
        totals_by_run = partial_totals.treeReduce(_merge_totals, reduce_depth)
        prev_frontier, frontier = frontier, {}
        for run_idx, totals in totals_by_run.items():
            nodes = prev_frontier[run_idx][1]
            if run_idx in parent_totals:
                nodes, order = np.unique([*nodes, *(nodes ^ 1)], return_index=True)
                totals = np.concatenate([totals, parent_totals[run_idx] - totals])[
                    order
                ]
            else:
                root_totals[run_idx] = totals[0, 0].sum() or 1
            candidate_features = np.tile(np.arange(totals.shape[1]), (len(nodes), 1))
            new_splits = criterion.best_splits(nodes, candidate_features, totals)
            new_splits = new_splits[new_splits["node"] < 2 ** runs[run_idx].max_depth]
            splits[run_idx] = np.concatenate([splits[run_idx], new_splits])
            if len(new_splits) and 2 * nodes[0] < 2 ** runs[run_idx].max_depth:
                parent_totals[run_idx] = totals[
                    np.searchsorted(nodes, new_splits["node"])
                ]
                frontier[run_idx] = splits[run_idx], get_child_node_ids(new_splits)[
                    ::2
                ] + new_splits["sides"].real.argmin(1)

    def compute_node_values(run_idx: int) -> np.ndarray:
        weight = runs[run_idx].learning_rate if tree_id else 1
        return weight * criterion.mean(
            np.append(root_totals[run_idx], splits[run_idx]["sides"])
        )

    return {
        run_idx: (run_splits, compute_node_values(run_idx))
        for run_idx, run_splits in splits.items()
    }


def _init_margins(runs: Sequence[BoostingConfig], block: tuple) -> tuple:
    held_out, bins, labels, keys = block
    run_indices = (
        run_idx for run_idx, run in enumerate(runs) if run.held_out == held_out
    )
    return (
        bins,
        labels,
        keys,
        {run_idx: np.zeros(len(keys), np.float32) for run_idx in run_indices},
    )


def _update_margins(trees: Mapping[int, tuple], block: tuple) -> tuple:
    bins, labels, keys, margins = block
    updated_margins = {
        run_idx: margins[run_idx]
        + values.astype(np.float32).take(find_leaf_indices(splits, bins))
        for run_idx, (splits, values) in trees.items()
        if run_idx in margins
    }
    return bins, labels, keys, updated_margins


def boost(
    spark: SparkSession, binned: BinnedDataset, fits: Sequence[BoostingConfig]
) -> list[GrownTrees]:
    """Train one model per config. Configs that differ only in their number of trees share a run."""
    longest_configs = {
        config._replace(trees=0): config
        for config in sorted(fits, key=lambda config: config.trees)
    }
    runs = list(longest_configs.values())
    trees_by_run = {run: [] for run in runs}
    get_checkpoint_dir(spark)
    states = [binned.blocks.map(partial(_init_margins, runs))]
    try:
        for tree_id in range(max(run.trees for run in runs)):
            state = states[-1].persist(BLOCK_STORAGE_LEVEL)
            if tree_id and tree_id % _TREES_PER_CHECKPOINT == 0:
                state.checkpoint()
            trees = _grow_next_trees(state, runs, tree_id)
            for run_idx, (splits, values) in trees.items():
                thresholds = binned.thresholds[runs[run_idx].held_out]
                trees_by_run[runs[run_idx]].append(
                    serialize_tree(tree_id, splits, 2 * values, thresholds)
                )
            if tree_id:
                states.pop(0).unpersist()
            states.append(state.map(partial(_update_margins, trees)))
    finally:
        for state in states:
            state.unpersist()
    rows_per_model = (
        trees_by_run[longest_configs[config._replace(trees=0)]][: config.trees]
        for config in fits
    )
    return [
        GrownTrees(create_local_df(spark, rows, TREE_TABLE_SCHEMA), boosted=True)
        for rows in rows_per_model
    ]
