"""Train decision trees or random forests for all settings and folds of a parameter grid at once.

Each pass aggregates the histograms for one level of every tree, and the task that reduces a tree's
histograms chooses its splits. Only the smaller child of a split is counted; its sibling is derived
by histogram subtraction. Deep in a tree the histograms become larger than the rows themselves, so
the rows of small nodes are instead shuffled once to tasks that grow the remaining subtrees locally.

The models follow Spark ML: Poisson bootstrap sampling of rows, feature subsampling per node, and
pruning of splits whose leaves all predict the same class.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from riskloom.ml.binning import (
    BINS,
    BinnedDataset,
    HeldOutFold,
    hash_keys,
    merge_blocks,
)
from riskloom.ml.grown import TREE_TABLE_SCHEMA, GrownTrees, serialize_tree
from riskloom.ml.routes import RowRouter, build_node_paths
from riskloom.ml.splits import (
    SPLIT_DTYPE,
    Criterion,
    get_child_node_ids,
    class_counts,
    compute_class_totals,
    class_counts_to_totals,
)
from riskloom.ml.trees import take_unchecked
from riskloom.sources.scratch import staged

# In trees deeper than `_MAX_AGGREGATED_DEPTH`, a single task grows the whole subtree of any node
# with up to `BRANCH_ROWS` rows.
BRANCH_ROWS = 100_000
_MAX_AGGREGATED_DEPTH = 10
_TASK_ROWS = 2_000_000
# Limits on the histogram bins computed at once for a subtree, and the 32-bit counts held by a pass.
_BRANCH_CELLS = 2**17
_PASS_CELLS = 2**25
# A pass has a fixed cost per node and block, so blocks are merged until they hold this many values.
_MAX_MERGED_CELLS = 5_000_000
# Histogram subtraction needs counts for all features, so it only pays off when nodes sample at
# least one in this many features.
_FEATURES_PER_CANDIDATE = 6


class BaggingConfig(NamedTuple):
    """Settings for one model. A decision tree is one tree with all features and no `bootstrap`."""

    held_out: HeldOutFold
    trees: int
    max_depth: int
    criterion: Criterion
    tried_features: int
    bootstrap: bool
    seed: int

    def copies(self, tree_id: int, keys: np.ndarray) -> np.ndarray:
        """Return each row's sample count for a tree: Poisson(1) with `bootstrap`, otherwise 1."""
        if not self.bootstrap:
            return np.ones(len(keys), np.uint8)
        hashes = hash_keys(keys, self.seed, tree_id)
        sample_counts = np.zeros(len(keys), np.uint8)
        cdf = 0
        for k in range(12):
            cdf += 2**32 / (math.e * math.factorial(k))
            sample_counts += (hashes >= int(cdf)).view(np.uint8)
        return sample_counts

    def tried(self, tree_id: int, nodes: np.ndarray, features: int) -> np.ndarray:
        """Return the candidate split features for each node."""
        if self.tried_features >= features:
            return np.tile(np.arange(features), (len(nodes), 1))
        hashes = hash_keys(
            hash_keys(nodes, self.seed, tree_id, 1)[:, None] + np.arange(features), 0
        )
        return np.sort(hashes.argsort(1)[:, : self.tried_features])

    def subtracts(self, features: int) -> bool:
        """Return whether to derive the larger child's counts by histogram subtraction."""
        return features <= _FEATURES_PER_CANDIDATE * self.tried_features

    def is_open(self, nodes: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return whether each node is splittable: impure, within the depth limit and large enough."""
        is_impure = (totals.imag > 0) & (totals.imag < totals.real)
        return (
            is_impure
            & (nodes < 2**self.max_depth)
            & (totals.real >= 2 * self.criterion.min_leaf)
        )


class _TreeLevel(NamedTuple):
    """A tree's `splits` so far, the `nodes` to split next, and the nodes `counted` from the rows.

    With histogram subtraction, `parents` holds the index of each node's parent in the previous level.
    """

    splits: np.ndarray
    nodes: np.ndarray
    counted: np.ndarray
    parents: np.ndarray | None = None

    @property
    def uncounted(self) -> np.ndarray:
        return ~np.isin(self.nodes, self.counted)


def _iter_sampled_rows(
    runs: Sequence[BaggingConfig],
    wanted: Mapping[tuple, _TreeLevel],
    features: int,
    blocks: Iterator,
) -> Iterator[tuple]:
    """Yield the sampled rows of the counted nodes for each block and tree.

    Each item is (tree, bins, labels, row indices, node indices, sample counts).
    """
    paths_by_tree = {
        tree: build_node_paths(level.splits, level.counted)
        for tree, level in wanted.items()
    }
    for held_out, bins, labels, keys in merge_blocks(
        blocks, _MAX_MERGED_CELLS // features
    ):
        router = RowRouter(bins)
        for (run_idx, tree_id), paths in paths_by_tree.items():
            if runs[run_idx].held_out == held_out:
                rows, node_idx = router.rows_in(paths)
                sample_counts = runs[run_idx].copies(
                    tree_id, take_unchecked(keys, rows)
                )
                in_bag = np.flatnonzero(sample_counts > 0)
                rows, node_idx, sample_counts = (
                    take_unchecked(x, in_bag) for x in (rows, node_idx, sample_counts)
                )
                yield (run_idx, tree_id), bins, labels, rows, node_idx.astype(
                    np.intp
                ), sample_counts


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _compute_level_counts(
    runs: Sequence[BaggingConfig], wanted: Broadcast, features: int, blocks: Iterator
) -> Iterator[tuple]:
    """Yield a partition's partial (node counts, parent counts) per tree, with parent counts of 0."""
    counts = {}

    def flush_counts() -> Iterator[tuple]:
        while counts:
            tree, tree_counts = counts.popitem()
            yield tree, (_downcast_counts(tree_counts), 0)

    for tree, *sample in _iter_sampled_rows(runs, wanted.value, features, blocks):
        run = runs[tree[0]]
        nodes = wanted.value[tree].counted
        if run.subtracts(features):
            run = run._replace(tried_features=features)
        block_counts = class_counts(
            *sample, run.tried(tree[1], nodes, features)
        ).astype(np.uint32)
        if (
            tree not in counts
            and sum(tree_counts.size for tree_counts in counts.values()) > _PASS_CELLS
        ):
            yield from flush_counts()
        counts[tree] = counts.get(tree, 0) + block_counts
    yield from flush_counts()


def _compute_parent_counts(wanted: Broadcast, pair: tuple) -> Iterator[tuple]:
    """Yield parent counts from the previous level, in the format of `_compute_level_counts`."""
    tree, counts = pair
    level = wanted.value.get(tree)
    if level and level.parents is not None:
        yield tree, (0, _downcast_counts(counts[level.parents[level.uncounted]]))


def _merge_counts(some: tuple, more: tuple) -> tuple:
    return tuple(np.add(*operands, dtype=np.int64) for operands in zip(some, more))


def _resolve_node_counts(wanted: Broadcast, pair: tuple) -> tuple:
    tree, (counts, parent_counts) = pair
    level = wanted.value[tree]
    counts = counts.astype(np.int64)
    if level.parents is not None:
        counts = counts[np.searchsorted(level.counted // 2, level.nodes // 2)]
        counts[level.uncounted] = parent_counts - counts[level.uncounted]
    return tree, counts


def _find_level_splits(
    runs: Sequence[BaggingConfig], wanted: Broadcast, features: int, pair: tuple
) -> tuple:
    tree, counts = pair
    run = runs[tree[0]]
    nodes = wanted.value[tree].nodes
    candidate_features = run.tried(tree[1], nodes, features)
    totals = class_counts_to_totals(counts)
    if run.subtracts(features):
        totals = totals[np.arange(len(nodes))[:, None], candidate_features]
    return (
        tree,
        run.criterion.best_splits(nodes, candidate_features, totals),
        totals[0, 0].sum(),
    )


def _build_next_level(
    prev_level: _TreeLevel,
    new_splits: np.ndarray,
    child_mask: np.ndarray,
    subtract: bool,
) -> _TreeLevel:
    """Build the next level from the children of `new_splits` selected by `child_mask`."""
    splits = np.concatenate([prev_level.splits, new_splits])
    nodes = get_child_node_ids(new_splits)[child_mask]
    if not subtract:
        return _TreeLevel(splits, nodes, nodes)
    smaller_children = get_child_node_ids(new_splits)[::2] + new_splits[
        "sides"
    ].real.argmin(1)
    counted = smaller_children[child_mask.reshape(-1, 2).any(1)]
    return _TreeLevel(
        splits, nodes, counted, np.searchsorted(prev_level.nodes, nodes // 2)
    )


def _iter_subtree_rows(
    runs: Sequence[BaggingConfig], wanted: Broadcast, features: int, blocks: Iterator
) -> Iterator[tuple]:
    """Yield stacked bins, sample counts and labels as bytes, per block, tree and subtree root."""
    samples = _iter_sampled_rows(runs, wanted.value, features, blocks)
    for tree, bins, labels, rows, node_idx, sample_counts in samples:
        nodes = wanted.value[tree].nodes
        order = node_idx.astype(np.min_scalar_type(len(nodes))).argsort(kind="stable")
        rows = take_unchecked(rows, order)
        sample_counts = take_unchecked(sample_counts, order)
        matrix = np.vstack(
            [
                take_unchecked(bins, rows, 1),
                sample_counts,
                take_unchecked(labels, rows).view(np.uint8),
            ]
        )
        for node, chunk in zip(
            nodes.tolist(), np.split(matrix, np.bincount(node_idx).cumsum(), 1)
        ):
            if chunk.size:
                yield (tree, node), chunk.tobytes()


def _grow_subtree(runs: Sequence[BaggingConfig], features: int, pair: tuple) -> tuple:
    (tree, node), chunks = pair
    matrix = np.hstack(
        [np.frombuffer(chunk, np.uint8).reshape(features + 2, -1) for chunk in chunks]
    )
    run, bins, (sample_counts, labels), num_rows = (
        runs[tree[0]],
        matrix[:-2],
        matrix[-2:],
        matrix.shape[1],
    )
    splits = []
    stack = [(np.array([node]), np.arange(num_rows), np.zeros(num_rows, np.intp))]
    while stack:
        nodes, rows, node_idx = stack.pop()
        candidate_features = run.tried(tree[1], nodes, features)
        totals = compute_class_totals(
            bins,
            labels,
            rows,
            node_idx,
            take_unchecked(sample_counts, rows),
            candidate_features,
        )
        new_splits = run.criterion.best_splits(nodes, candidate_features, totals)
        splits.append(new_splits)
        # A node with no split gets two empty children, which are never splittable.
        level = np.zeros(len(nodes), SPLIT_DTYPE)
        level[np.searchsorted(nodes, new_splits["node"])] = new_splits
        row_bins = take_unchecked(
            bins,
            take_unchecked(level["feature"].astype(np.intp) * num_rows, node_idx)
            + rows,
        )
        child_idx = 2 * node_idx + (
            row_bins > take_unchecked(level["last_left_bin"], node_idx)
        )
        children = get_child_node_ids(level)
        splittable_idx = np.flatnonzero(run.is_open(children, level["sides"].ravel()))
        batch_size = max(1, _BRANCH_CELLS // (candidate_features.shape[1] * BINS))
        for start in range(0, len(splittable_idx), batch_size):
            batch = splittable_idx[start : start + batch_size]
            batch_positions = np.full(len(children), -1)
            batch_positions[batch] = np.arange(len(batch))
            node_idx = take_unchecked(batch_positions, child_idx)
            in_batch = np.flatnonzero(node_idx >= 0)
            stack.append(
                (
                    children[batch],
                    take_unchecked(rows, in_batch),
                    take_unchecked(node_idx, in_batch),
                )
            )
    return tree, np.concatenate(splits)


def _prune_splits(splits: np.ndarray, config: BaggingConfig) -> np.ndarray:
    """Drop splits that exceed the maximum depth or whose leaves all predict the same class."""
    splits = splits[splits["node"] < 2**config.max_depth]
    predictions = config.criterion.mean(splits["sides"]) > 0.5
    keep_mask = predictions[:, 0] != predictions[:, 1]
    parents = np.searchsorted(splits["node"], splits["node"] // 2)
    for _ in range(config.max_depth):
        keep_mask[parents[keep_mask]] = True
    return splits[keep_mask]


def _grow_top_levels(
    binned: BinnedDataset, runs: Sequence[BaggingConfig], features: int
) -> tuple:
    """Grow the top of every tree with one distributed aggregation per level.

    Return the root totals, splits and remaining subtree roots, each keyed by tree, and the total
    number of rows in those subtrees.
    """
    sc = binned.blocks.context
    num_partitions = binned.blocks.getNumPartitions()
    trees = [
        (run_idx, tree_id)
        for run_idx, run in enumerate(runs)
        for tree_id in range(run.trees)
    ]
    splits = dict.fromkeys(trees, np.zeros(0, SPLIT_DTYPE))
    root_totals = {}
    root_level = _TreeLevel(np.zeros(0, SPLIT_DTYPE), np.array([1]), np.array([1]))
    levels, subtree_roots, num_subtree_rows = (
        dict.fromkeys(trees, root_level),
        defaultdict(list),
        0,
    )
    counts, broadcasts = None, []
    while levels:
        broadcasts.append(levels_bc := sc.broadcast(levels))
        partial_counts = binned.blocks.mapPartitions(
            partial(_compute_level_counts, runs, levels_bc, features)
        )
        if any(level.parents is not None for level in levels.values()):
            partial_counts += counts.flatMap(partial(_compute_parent_counts, levels_bc))
        merged_counts = partial_counts.reduceByKey(
            _merge_counts, min(len(levels), num_partitions)
        )
        counts = merged_counts.map(partial(_resolve_node_counts, levels_bc))
        level_splits = counts.map(
            partial(_find_level_splits, runs, levels_bc, features)
        ).collect()
        prev_levels, levels = levels, {}
        for tree, new_splits, total in level_splits:
            root_totals.setdefault(tree, total)
            run, nodes, child_totals = (
                runs[tree[0]],
                get_child_node_ids(new_splits),
                new_splits["sides"].ravel(),
            )
            is_splittable = run.is_open(nodes, child_totals)
            is_subtree_root = (
                is_splittable
                & (child_totals.real <= BRANCH_ROWS)
                & (run.max_depth > _MAX_AGGREGATED_DEPTH)
            )
            if is_subtree_root.any():
                subtree_roots[tree].extend(nodes[is_subtree_root])
                num_subtree_rows += child_totals.real[is_subtree_root].sum()
            next_level = _build_next_level(
                prev_levels[tree],
                new_splits,
                is_splittable & ~is_subtree_root,
                run.subtracts(features),
            )
            splits[tree] = next_level.splits
            if len(next_level.nodes):
                levels[tree] = next_level
    # Destroy the broadcasts only now: if an executor is lost, recomputing its counts from lineage
    # needs all the earlier levels.
    for levels_bc in broadcasts:
        levels_bc.destroy()
    return (
        root_totals,
        splits,
        {tree: np.array(node_ids) for tree, node_ids in subtree_roots.items()},
        num_subtree_rows,
    )


def bag(
    spark: SparkSession, binned: BinnedDataset, fits: Sequence[BaggingConfig]
) -> list[GrownTrees]:
    """Train one model per config. Configs that differ only in depth are pruned from the same trees."""
    configs_by_depth = sorted(fits, key=lambda config: config.max_depth)
    deepest_configs = {
        config._replace(max_depth=0): config for config in configs_by_depth
    }
    runs = list(deepest_configs.values())
    thresholds = binned.thresholds
    sc = spark.sparkContext
    run_indices = [
        runs.index(deepest_configs[config._replace(max_depth=0)]) for config in fits
    ]
    num_features = len(thresholds[fits[0].held_out])
    root_totals, top_splits, subtree_roots, num_subtree_rows = _grow_top_levels(
        binned, runs, num_features
    )

    def build_tree_rows(pair: tuple[tuple, Iterable[np.ndarray]]) -> Iterator[tuple]:
        (run_idx, tree_id), split_arrays = pair
        all_splits = np.concatenate(list(split_arrays))
        all_splits = all_splits[all_splits["node"].argsort()]
        for fit_no, config in enumerate(fits):
            if run_indices[fit_no] == run_idx:
                splits = _prune_splits(all_splits, config)
                risks = config.criterion.mean(
                    np.append(root_totals[run_idx, tree_id] or 1, splits["sides"])
                )
                yield *serialize_tree(
                    tree_id, splits, risks.clip(0, 1), thresholds[config.held_out]
                ), fit_no

    num_partitions = max(
        binned.blocks.getNumPartitions(), math.ceil(num_subtree_rows / _TASK_ROWS)
    )
    splits_rdd = sc.parallelize(list(top_splits.items()), 1)
    if subtree_roots:
        levels_bc = sc.broadcast(
            {
                t: _TreeLevel(top_splits[t], nodes, nodes)
                for t, nodes in subtree_roots.items()
            }
        )
        chunks_rdd = binned.blocks.mapPartitions(
            partial(_iter_subtree_rows, runs, levels_bc, num_features)
        )
        splits_rdd += chunks_rdd.groupByKey(num_partitions).map(
            partial(_grow_subtree, runs, num_features)
        )
    trees_rdd = splits_rdd.groupByKey(min(num_partitions, len(top_splits))).flatMap(
        build_tree_rows
    )
    trees_df = staged(
        spark.createDataFrame(trees_rdd, f"{TREE_TABLE_SCHEMA}, fit_no int"), "fit_no"
    )
    return [
        GrownTrees(trees_df.filter(col("fit_no") == fit_no).drop("fit_no"))
        for fit_no in range(len(fits))
    ]
