"""Tests that forest training limits the rows aggregated per pass and still builds exact trees."""

import numpy as np
import pytest

from riskloom.ml import bagging, splits
from riskloom.ml.binning import BINS, BinnedDataset, hash_keys

ROWS, FEATURES, TREES, DEPTH = 3001, 13, 3, 5


@pytest.fixture(scope="module")
def block():
    rng = np.random.default_rng(8)
    bins = rng.integers(0, BINS, (FEATURES, ROWS), np.uint8)
    labels = bins[:4].sum(0) + rng.normal(0, 20, ROWS) > 70
    return bins, labels.astype(np.int8), hash_keys(np.arange(ROWS), 0)


def grow_top_levels(spark, block, config) -> dict:
    chunks = [
        (None, *arrays)
        for arrays in zip(*(np.array_split(array, 7, -1) for array in block))
    ]
    dataset = BinnedDataset(spark.sparkContext.parallelize(chunks, 2), {})
    return bagging._grow_top_levels(dataset, [config], FEATURES)[1]


def grow_reference_tree(block, config, tree_id) -> np.ndarray:
    bins, labels, keys = block
    sample_weights = config.copies(tree_id, keys)
    node_splits = []
    queue = [(np.array([1]), np.arange(ROWS))]
    for node, rows in queue:
        candidate_features = config.tried(tree_id, node, FEATURES)
        totals = splits.compute_class_totals(
            bins,
            labels,
            rows,
            np.zeros_like(rows),
            sample_weights[rows],
            candidate_features,
        )
        node_splits.append(
            config.criterion.best_splits(node, candidate_features, totals)
        )
        if len(node_splits[-1]) and 2 * node[0] < 2**config.max_depth:
            right_mask = (
                bins[node_splits[-1]["feature"][0], rows]
                > node_splits[-1]["last_left_bin"][0]
            )
            queue += [(2 * node, rows[~right_mask]), (2 * node + 1, rows[right_mask])]
    return np.concatenate(node_splits)


def test_passes_below_root_aggregate_at_most_half_the_rows(spark, block):
    rows_processed = spark.sparkContext.accumulator(0)

    class RowCountingConfig(bagging.BaggingConfig):
        def copies(self, tree_id, keys):
            rows_processed.add(len(keys))
            return bagging.BaggingConfig.copies(self, tree_id, keys)

    grow_top_levels(
        spark,
        block,
        RowCountingConfig(None, TREES, DEPTH, splits.Criterion("gini"), 4, True, 1),
    )
    assert 1 < rows_processed.value / (TREES * ROWS) <= 1 + (DEPTH - 1) / 2


@pytest.mark.parametrize("tried", [1, 4, FEATURES])
def test_trees_match_node_by_node_reference(spark, block, tried):
    criterion = splits.Criterion("gini", 3, (0.8, 1.3))
    config = bagging.BaggingConfig(None, TREES, DEPTH, criterion, tried, True, 1)
    top_levels = grow_top_levels(spark, block, config)
    for tree_id in range(TREES):
        assert np.array_equal(
            top_levels[0, tree_id], grow_reference_tree(block, config, tree_id)
        )
