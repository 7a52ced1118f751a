"""Histogram-based split finding, using per-bin totals that Spark aggregates across row blocks.

A tree under construction is an array of `SPLIT_DTYPE` sorted by node id: the root is 1, and node k
has children 2k and 2k + 1. Each total is packed into a complex number, so that a single addition
accumulates both the row count (real part) and the target sum (imaginary part).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskloom.ml.binning import BINS
from riskloom.ml.trees import take_unchecked

SPLIT_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("feature", "i4"),
        ("last_left_bin", "u1"),
        ("gain", "f8"),
        ("sides", "c16", 2),
    ],
    align=True,
)

# Minimum gain per unit of weight; anything smaller is floating-point noise.
_MIN_GAIN = 1e-15
# For node ids below this, comparing whole uint8 columns is faster than a per-row split lookup.
_TOP_NODES = 32


class Criterion(NamedTuple):
    """Split quality criterion. For binary targets, 'gini' is twice the 'variance'."""

    impurity: str = "variance"
    min_leaf: int = 1
    class_weights: tuple[float, float] = (1.0, 1.0)

    def weight(self, totals: np.ndarray) -> np.ndarray:
        """Return the class-weighted row count for each total."""
        negative_weight, positive_weight = self.class_weights
        return (
            negative_weight * totals.real
            + (positive_weight - negative_weight) * totals.imag
        )

    def mean(self, totals: np.ndarray) -> np.ndarray:
        """Return the weighted mean target for each total."""
        return self.class_weights[1] * totals.imag / self.weight(totals)

    def _entropy(self, totals: np.ndarray) -> np.ndarray:
        positive_rate = self.mean(totals)
        entropy = sum(
            np.where(p > 0, -p * np.log2(p), 0)
            for p in (positive_rate, 1 - positive_rate)
        )
        return self.weight(totals) * entropy

    def _gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            if self.impurity == "entropy":
                gains = (
                    self._entropy(left + right)
                    - self._entropy(left)
                    - self._entropy(right)
                )
            else:
                left_weight = self.weight(left)
                right_weight = self.weight(right)
                mean_diff = self.class_weights[1] * (
                    left.imag / left_weight - right.imag / right_weight
                )
                gains = (
                    left_weight
                    * right_weight
                    / (left_weight + right_weight)
                    * mean_diff**2
                )
        return np.where(np.minimum(left.real, right.real) < self.min_leaf, 0, gains)

    def best_splits(
        self, node_ids: np.ndarray, candidate_features: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Return the best split for each node, omitting nodes where no split has a positive gain.

        Ties go to the first feature and bin. `totals` is indexed by node, position in that node's
        `candidate_features`, and bin.
        """
        bins_per_node = candidate_features.shape[1] * BINS
        cumulative = totals.cumsum(2).reshape(len(node_ids), bins_per_node)
        # Skip empty bins, the majority in small nodes: they give the same split as the previous bin.
        non_empty_idx = np.flatnonzero(totals.real > 0)
        node_totals = cumulative[:, -1]
        left = cumulative.take(non_empty_idx)
        gains = np.zeros(cumulative.shape)
        gains.put(
            non_empty_idx,
            self._gains(left, node_totals.take(non_empty_idx // bins_per_node) - left),
        )
        node_pos = np.arange(len(node_ids))
        best_idx = gains.argmax(1)
        splits = np.zeros(len(node_ids), SPLIT_DTYPE)
        splits["node"], splits["gain"] = node_ids, gains[node_pos, best_idx]
        splits["feature"], splits["last_left_bin"] = (
            candidate_features[node_pos, best_idx // BINS],
            best_idx % BINS,
        )
        splits["sides"] = np.stack(
            [
                cumulative[node_pos, best_idx],
                node_totals - cumulative[node_pos, best_idx],
            ],
            1,
        )
        return splits[splits["gain"] > _MIN_GAIN * self.weight(node_totals)]


def get_child_node_ids(splits: np.ndarray) -> np.ndarray:
    """Return the left and right child ids of each split, interleaved."""
    return (2 * splits["node"][:, None] + [0, 1]).ravel()


def get_node_indices(splits: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Map node ids to their indices among all the tree's nodes, sorted by id."""
    return np.searchsorted(get_child_node_ids(splits), node_ids, "right")


def _route_top_nodes(splits: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the node index each row reaches using only splits with ids below `_TOP_NODES`."""
    top_splits = splits[splits["node"] < _TOP_NODES]
    node_idx = np.zeros(bins.shape[1], np.uint8)
    conditions = top_splits[["feature", "last_left_bin"]].tolist()
    parents = get_node_indices(top_splits, top_splits["node"]).tolist()
    for split_idx, ((feature, last_left_bin), parent) in enumerate(
        zip(conditions, parents)
    ):
        child_offset = (bins[feature] > last_left_bin).view(np.uint8) + (
            2 * split_idx + 1 - parent
        )
        node_idx += (node_idx == parent).view(np.uint8) * child_offset
    return node_idx


def _route_remaining_nodes(
    splits: np.ndarray, bins: np.ndarray, rows: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    """Route `rows` from `node_idx` through the remaining splits and return their leaf indices."""
    node_idx = node_idx.astype(np.intp)
    if levels := int(splits["node"].max(initial=0) // _TOP_NODES).bit_length():
        internal_idx = get_node_indices(splits, splits["node"])
        left_child = np.arange(2 * len(splits) + 1)
        feature_offset = np.zeros_like(left_child)
        last_left_bin = np.full(len(left_child), BINS, np.uint8)
        feature_offset[internal_idx] = splits["feature"].astype(np.intp) * bins.shape[1]
        left_child[internal_idx], last_left_bin[internal_idx] = (
            2 * np.arange(len(splits)) + 1,
            splits["last_left_bin"],
        )
        for _ in range(levels):
            node_idx = take_unchecked(left_child, node_idx) + (
                take_unchecked(bins, take_unchecked(feature_offset, node_idx) + rows)
                > take_unchecked(last_left_bin, node_idx)
            )
    return node_idx


def find_leaf_indices(splits: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the node index of the leaf that each row reaches."""
    return _route_remaining_nodes(
        splits, bins, np.arange(bins.shape[1]), _route_top_nodes(splits, bins)
    )


def rows_in(
    splits: np.ndarray, leaf_ids: np.ndarray, bins: np.ndarray, sample_mask: np.ndarray
) -> tuple:
    """Return the sampled rows that reach any of `leaf_ids`, and each row's position in `leaf_ids`."""
    pos_by_node_idx = np.full(2 * len(splits) + 1, -1)
    pos_by_node_idx[get_node_indices(splits, leaf_ids)] = np.arange(len(leaf_ids))
    # Below the top of the tree, only route rows that pass through an ancestor of these leaves.
    levels_below = np.frexp(leaf_ids // (2 * _TOP_NODES))[1]
    node_idx = _route_top_nodes(splits, bins)
    ancestor_mask = np.zeros(len(sample_mask), bool)
    for ancestor in get_node_indices(
        splits, np.unique(leaf_ids >> levels_below)
    ).tolist():
        ancestor_mask |= node_idx == ancestor
    rows = np.flatnonzero(ancestor_mask & sample_mask)
    node_pos = take_unchecked(
        pos_by_node_idx,
        _route_remaining_nodes(splits, bins, rows, take_unchecked(node_idx, rows)),
    )
    if not levels_below.any():
        return rows, node_pos
    matched_idx = np.flatnonzero(node_pos >= 0)
    return take_unchecked(rows, matched_idx), take_unchecked(node_pos, matched_idx)


def build_histograms(
    bins: np.ndarray,
    rows: np.ndarray,
    node_pos: np.ndarray,
    weight_arrays: Sequence[np.ndarray | None],
    candidate_features: np.ndarray,
) -> np.ndarray:
    """Sum each of `weight_arrays` over `rows`, grouped by node position, candidate feature and bin.

    An entry of None counts the rows instead. For large nodes, features are processed in pairs:
    building a joint histogram and taking its marginals needs only one addition per row.
    """
    (num_features, num_rows), (num_nodes, num_candidates) = (
        bins.shape,
        candidate_features.shape,
    )
    features_per_pass = 2 if len(rows) >= 2 * num_nodes * BINS**2 else 1
    histograms = np.empty((len(weight_arrays), num_nodes, num_candidates, BINS))
    node_offset = node_pos * BINS**features_per_pass
    same_candidates = (candidate_features == candidate_features[0]).all()

    def combine_bins(feature_bins: Sequence[np.ndarray]) -> np.ndarray:
        return (
            feature_bins[0].astype(np.uint16) * BINS + feature_bins[-1]
            if features_per_pass == 2
            else feature_bins[0]
        )

    for i in range(0, num_candidates, features_per_pass):
        feature_batch = candidate_features.T[i : i + features_per_pass]
        if same_candidates:
            flat_idx = node_offset + take_unchecked(
                combine_bins([bins[feature_ids[0]] for feature_ids in feature_batch]),
                rows,
            )
        else:
            flat_idx = node_offset + combine_bins(
                [
                    take_unchecked(
                        bins, take_unchecked(feature_ids * num_rows, node_pos) + rows
                    )
                    for feature_ids in feature_batch
                ]
            )
        for histogram, weights in zip(histograms, weight_arrays):
            bin_sums = np.bincount(
                flat_idx, weights, num_nodes * BINS**features_per_pass
            ).reshape(num_nodes, BINS, -1)
            if features_per_pass == 2:
                histogram[:, i], histogram[:, i + len(feature_batch) - 1] = (
                    bin_sums.sum(2),
                    bin_sums.sum(1),
                )
            else:
                histogram[:, i] = bin_sums[:, :, 0]
    return histograms


def pack_totals(counts: np.ndarray, target_sums: np.ndarray) -> np.ndarray:
    """Pack row counts and target sums into complex totals."""
    totals = np.empty(counts.shape, complex)
    totals.real, totals.imag = counts, target_sums
    return totals


def class_counts(
    bins: np.ndarray,
    labels: np.ndarray,
    rows: np.ndarray,
    node_pos: np.ndarray,
    sample_counts: np.ndarray,
    candidate_features: np.ndarray,
) -> np.ndarray:
    """Count `rows`, weighted by `sample_counts`, by node position, label, candidate feature and bin."""
    node_class_pos = 2 * node_pos + take_unchecked(labels, rows)
    (histogram,) = build_histograms(
        bins,
        rows,
        node_class_pos,
        [sample_counts.astype(float)],
        candidate_features.repeat(2, 0),
    )
    return histogram.reshape(len(candidate_features), 2, -1, BINS)


def class_counts_to_totals(counts: np.ndarray) -> np.ndarray:
    """Convert the output of `class_counts` to totals indexed by node, candidate feature and bin."""
    return pack_totals(counts[:, 0] + counts[:, 1], counts[:, 1])


def compute_class_totals(
    bins: np.ndarray,
    labels: np.ndarray,
    rows: np.ndarray,
    node_pos: np.ndarray,
    sample_counts: np.ndarray,
    candidate_features: np.ndarray,
) -> np.ndarray:
    """Return totals of `rows`, weighted by `sample_counts`, by node, candidate feature and bin."""
    return class_counts_to_totals(
        class_counts(bins, labels, rows, node_pos, sample_counts, candidate_features)
    )
