"""Tests for bitset-based routing of rows to decision tree nodes."""

import numpy as np
import pytest

from riskloom.ml import splits
from riskloom.ml.binning import BINS
from riskloom.ml.routes import RowRouter, build_node_paths


@pytest.mark.parametrize("wanted", [1, 2, 7, 256, 257, 700])
def test_bitset_routing_matches_per_row_traversal(wanted):
    rng = np.random.default_rng(wanted)
    bins = rng.integers(0, BINS, (40, 5003), np.uint8)
    tree = np.zeros(699, splits.SPLIT_DTYPE)
    tree["node"], tree["feature"] = np.arange(1, 700), rng.integers(0, 40, 699)
    tree["last_left_bin"] = rng.integers(12, 20, 699)
    nodes = np.sort(rng.choice(np.arange(700, 1400), wanted, replace=False))
    expected = splits.rows_in(tree, nodes, bins, np.ones(5003, bool))
    assert np.array_equal(
        RowRouter(bins).rows_in(build_node_paths(tree, nodes)), expected
    )
