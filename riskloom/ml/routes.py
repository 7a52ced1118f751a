"""Route the rows of a binned block to selected nodes of a tree during training.

Row sets are stored as bitmaps. Each split's left and right masks are cached per block and shared by
all trees, so descending one level is a single bitwise AND over one bit per row.
"""

from functools import lru_cache

import numpy as np

_MAX_CACHED_SPLIT_MASKS = 2048

# For each node, the steps from where its path diverges from the next node's path. A step is the
# split's depth and the branch taken: (feature, last left bin, 1 for right or 0 for left).
NodePaths = list[list[tuple[int, tuple[int, int, int]]]]


def build_node_paths(splits: np.ndarray, nodes: np.ndarray) -> NodePaths:
    """Build the paths to `nodes`, none of which may be a descendant of another."""
    splits_by_node = {
        node: split
        for node, *split in splits[["node", "feature", "last_left_bin"]].tolist()
    }
    paths, visited_by_depth = [], {0: 1}
    for node in reversed(nodes.tolist()):
        steps, depth = [], node.bit_length() - 1
        while visited_by_depth.get(depth) != node:
            visited_by_depth[depth] = node
            steps.append((depth - 1, (*splits_by_node[node // 2], node % 2)))
            node, depth = node // 2, depth - 1
        paths.append(steps[::-1])
    return paths[::-1]


class RowRouter:
    """Evaluates the `NodePaths` of any number of trees on one block's (features, rows) bins."""

    def __init__(self, bins: np.ndarray):
        @lru_cache(_MAX_CACHED_SPLIT_MASKS)
        def compute_split_mask(
            feature: int, last_left_bin: int, is_right: int
        ) -> np.ndarray:
            compare = np.greater if is_right else np.less_equal
            return np.packbits(compare(bins[feature], last_left_bin))

        self._side = compute_split_mask
        self._size = bins.shape[1]
        self._all = np.packbits(np.ones(self._size, bool))

    def rows_in(self, paths: NodePaths) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows that reach a target node, and that node's index in `paths`."""
        masks_by_depth, matched_mask, node_mask = (
            {0: self._all},
            np.zeros_like(self._all),
            self._all,
        )
        bit_planes = [
            np.zeros_like(matched_mask) for _ in range((len(paths) - 1).bit_length())
        ]
        for i in reversed(range(len(paths))):
            for depth, branch in paths[i]:
                node_mask = masks_by_depth[depth + 1] = masks_by_depth[
                    depth
                ] & self._side(*branch)
            matched_mask |= node_mask
            # XORing the bits that flip while counting down from an index to 0 yields that index.
            for bit_plane in bit_planes[: (i & -i).bit_length()]:
                bit_plane ^= matched_mask
        path_indices = np.zeros(self._size, np.min_scalar_type(len(paths) - 1))
        for bit_plane in reversed(bit_planes):
            path_indices += path_indices
            path_indices += np.unpackbits(bit_plane, count=self._size)
        row_indices = np.flatnonzero(
            np.unpackbits(matched_mask, count=self._size).view(bool)
        )
        return row_indices, path_indices.take(row_indices)
