"""Tests for the per-bin histograms used to choose tree splits."""

import numpy as np
import pytest

from riskloom.ml import boosting, splits
from riskloom.ml.binning import BINS, hash_keys


def make_random_block(num_rows: int) -> tuple:
    rng = np.random.default_rng(num_rows)
    bins = rng.integers(0, BINS, (5, num_rows), np.uint8)
    labels = rng.integers(0, 2, num_rows, np.int8)
    return bins, labels, hash_keys(np.arange(num_rows), 0)


def test_boosting_runs_share_row_lookups_but_keep_separate_targets(monkeypatch):
    configs = [
        boosting.BoostingConfig(None, 2, 3, 0.1, subsample, 1)
        for subsample in (0.8, 0.8, 0.8, 1.0)
    ]
    margins = {
        run_idx: np.full(5000, run_idx / 4, np.float32)
        for run_idx in range(len(configs))
    }
    blocks = [(*make_random_block(5000), margins)]
    root = (np.zeros(0, splits.SPLIT_DTYPE), np.array([1]))
    separate_totals = [
        next(boosting._compute_level_totals(configs, 1, {run_idx: root}, blocks))[
            run_idx
        ]
        for run_idx in margins
    ]
    lookup_calls = []
    monkeypatch.setattr(
        boosting,
        "rows_in",
        lambda *args: lookup_calls.append(args) or splits.rows_in(*args),
    )
    (joint_totals,) = boosting._compute_level_totals(
        configs, 1, dict.fromkeys(margins, root), blocks
    )
    assert len(lookup_calls) == 2
    assert all(
        np.array_equal(joint_totals[run_idx], expected)
        for run_idx, expected in enumerate(separate_totals)
    )


@pytest.mark.parametrize("count", [50, 40_000])
@pytest.mark.parametrize("tried", [[[0, 1, 4], [1, 2, 3]], [[0, 1, 2, 3, 4]] * 2])
def test_class_totals_match_row_by_row_sums(count, tried):
    (bins, labels, keys), rows, tried = (
        make_random_block(count),
        np.arange(0, count, 2),
        np.array(tried),
    )
    node_indices = (keys[rows] % 2).astype(np.intp)
    sample_weights = (keys[rows] % 3 + 1).astype(np.uint8)
    expected = np.zeros((*tried.shape, BINS), complex)
    for row, node, weight in zip(rows, node_indices, sample_weights):
        histogram_index = node, range(tried.shape[1]), bins[tried[node], row]
        expected[histogram_index] += weight * (1 + 1j * labels[row])
    assert np.array_equal(
        splits.compute_class_totals(
            bins, labels, rows, node_indices, sample_weights, tried
        ),
        expected,
    )
