"""Scoring with trees that are stored as rows of numbered nodes.

Node 1 is the root. Node k sends a record to 2k if its feature is at most the threshold, and
otherwise to 2k + 1. A node without a feature is a leaf. A missing node, like a leaf without a
finite value, yields 0.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pandas_udf, pmod, size, struct

from riskloom.functions.columns import column

TREE_SCHEMA = (
    "tree_id bigint, "
    "nodes array<struct<node_no: bigint, feature: string, threshold: double, leaf_value: double>>"
)

# A forest is broadcast in chunks of about this many nodes, at 32 bytes each.
CHUNK_NODES = 1_000_000

NO_FEATURE = -1

_TOP_LEVELS = 5


def take_unchecked(
    values: np.ndarray, places: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """`take` in half the time, for places that are known to be in range."""
    return values.take(places, axis, mode="wrap")


class Tree(NamedTuple):
    """One tree as arrays that are indexed by slot, with every parent before its children.

    A right child's slot follows the left one's. A leaf is its own left child and never sends a
    record right, so all records can take the same number of steps.
    """

    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    leaf_value: np.ndarray

    def leaves_of(self, cells: np.ndarray) -> np.ndarray:
        """The slot of the leaf that each row of features reaches."""
        return self._descend(cells, np.zeros(len(cells), dtype=np.intp), self.depth)

    def leaves_by_column(self, cells: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """`leaves_of`, faster: the few splits at the top each compare one of the cells' `columns`."""
        slot, level = np.zeros(len(cells), np.uint8), [0]
        for _ in range(min(self.depth, _TOP_LEVELS)):
            parents, level = level, []
            for parent in parents:
                if (left := int(self.left_child[parent])) != parent:
                    goes_left = columns[self.feature[parent]] <= self.threshold[parent]
                    step = (left + 1 - parent) - goes_left.view(np.uint8)
                    slot += (slot == parent).view(np.uint8) * step
                    level += [left, left + 1]
        return self._descend(cells, slot.astype(np.intp), self.depth - _TOP_LEVELS)

    def _descend(self, cells: np.ndarray, slot: np.ndarray, levels: int) -> np.ndarray:
        if levels <= 0:
            return slot
        flat = cells.ravel()
        row_starts = np.arange(len(cells)) * cells.shape[1]
        for _ in range(levels):
            values = take_unchecked(
                flat, row_starts + take_unchecked(self.feature, slot)
            )
            goes_left = values <= take_unchecked(self.threshold, slot)
            slot = np.add(
                take_unchecked(self.left_child, slot), ~goes_left, dtype=np.intp
            )
        return slot


class Forest:
    """The trees of one model, from a table of `tree_id` and `nodes`.

    A forest is far too large for generated code, so Arrow batches walk it with NumPy. It is fetched
    and broadcast one chunk at a time, and scoring adds the chunks' sums, whatever its size.
    """

    def __init__(self, trees: DataFrame, features: Sequence[str]):
        self.features = list(features)
        self.size, nodes = trees.agg(count("*"), F.sum(size("nodes"))).first()
        self.chunks: list[Broadcast] = []
        chunk_count = max(1, math.ceil((nodes or 0) / CHUNK_NODES))
        used = set()
        for number in range(chunk_count):
            own = trees.where(pmod(F.hash("tree_id"), lit(chunk_count)) == number)
            stored = (
                own.select("tree_id", "nodes").toArrow().sort_by("tree_id")["nodes"]
            )
            chunk = [_nodes_to_tree(tree.as_py(), self.features) for tree in stored]
            used.update(*(tree.feature.tolist() for tree in chunk))
            # Plain tuples can be read by executors that lack this package.
            self.chunks.append(
                trees.sparkSession.sparkContext.broadcast(list(map(tuple, chunk)))
            )
        self.split_features = [
            name for no, name in enumerate(self.features) if no in used
        ]

    def cells(self) -> Column:
        """A record's features, as the struct that `as_matrix` takes."""
        return struct(
            *(column(name).cast("double").alias(name) for name in self.features)
        )

    def leaf_sum(self) -> Column:
        """The sum of the leaves that a record reaches."""

        def chunk_sum(chunk: Broadcast) -> Column:
            @pandas_udf("double")
            def walk(records: pd.DataFrame) -> pd.Series:
                cells = as_matrix(records)
                leaves = (
                    tree.leaf_value[tree.leaves_of(cells)]
                    for tree in iter_trees([chunk])
                )
                return pd.Series(sum(leaves, np.zeros(len(cells))))

            return walk(self.cells())

        return reduce(add, map(chunk_sum, self.chunks))


def as_matrix(records: pd.DataFrame) -> np.ndarray:
    """One row of features per record, with 0 for a gap."""
    return np.ascontiguousarray(np.nan_to_num(records.to_numpy(dtype=np.float64)))


def iter_trees(chunks: Sequence[Broadcast]) -> Iterator[Tree]:
    """The trees of a forest's `chunks`, in a fixed order."""
    return (Tree(*arrays) for chunk in chunks for arrays in chunk.value)


def _nodes_to_tree(nodes: Sequence[dict], features: Sequence[str]) -> Tree:
    by_number = {node["node_no"]: node for node in reversed(nodes) if node}
    numbers, slots = [1], []
    for number in numbers:
        node = by_number.get(number, {})
        if node.get("feature") is None:
            value = node.get("leaf_value")
            usable = value is not None and math.isfinite(value)
            slots.append((NO_FEATURE, math.inf, len(slots), value if usable else 0.0))
            continue
        known = node["feature"] in features
        threshold = (
            node["threshold"] if known and node["threshold"] is not None else math.nan
        )
        feature = features.index(node["feature"]) if known else NO_FEATURE
        slots.append((feature, threshold, len(numbers), 0.0))
        numbers += [2 * number, 2 * number + 1]
    return Tree(numbers[-1].bit_length() - 1, *map(np.array, zip(*slots)))
