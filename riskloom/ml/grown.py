"""Pipeline stage for tree models trained on binned blocks, stored as one row per tree."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count

from riskloom.functions import credit
from riskloom.ml.blocks import Scorer
from riskloom.ml.persistence import Persistable, declare_param
from riskloom.ml.splits import get_node_indices
from riskloom.ml.trees import CHUNK_NODES, NO_FEATURE, Tree, iter_trees, take_unchecked
from riskloom.session import computed_once

# `Tree` arrays are stored as raw bytes because a deep tree can have a million nodes.
_ARRAY_TYPES = {
    "feature": "<i4",
    "threshold": "<f8",
    "left_child": "<i4",
    "leaf_value": "<f8",
}
TREE_TABLE_SCHEMA = (
    "tree_id int, gains array<double>, node_count int, depth int, "
    + ", ".join(f"{name} binary" for name in _ARRAY_TYPES)
)


def serialize_tree(
    tree_id: int, splits: np.ndarray, node_values: np.ndarray, thresholds: np.ndarray
) -> tuple:
    """Build a `TREE_TABLE_SCHEMA` row from a tree's splits and the values of all its nodes."""
    split_idx = get_node_indices(splits, splits["node"])
    num_nodes = len(node_values)
    feature = np.full(num_nodes, NO_FEATURE)
    threshold = np.full(num_nodes, np.inf)
    left = np.arange(num_nodes)
    feature[split_idx], left[split_idx] = (
        splits["feature"],
        2 * np.arange(len(splits)) + 1,
    )
    threshold[split_idx] = thresholds[splits["feature"], splits["last_left_bin"]]
    gains = np.bincount(splits["feature"], splits["gain"], len(thresholds)).astype(
        float
    )
    depth = int(splits["node"].max(initial=0)).bit_length()
    arrays = zip((feature, threshold, left, node_values), _ARRAY_TYPES.values())
    return (
        tree_id,
        gains.tolist(),
        num_nodes,
        depth,
        *(a.astype(dtype).tobytes() for a, dtype in arrays),
    )


def _collect_trees(table: DataFrame) -> list[tuple]:
    return [
        (
            row["depth"],
            *(np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_TYPES.items()),
        )
        for row in table.toArrow().sort_by("tree_id").to_pylist()
    ]


def _sum_leaf_values(chunks: Sequence[Broadcast], values: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values over all trees. `values` has shape (features, rows)."""
    by_feature = np.ascontiguousarray(np.where(np.isnan(values), np.inf, values))
    by_row = np.ascontiguousarray(by_feature.T)

    def sum_chunk(chunk: Broadcast) -> np.ndarray:
        total = np.zeros(len(by_row))
        for tree in iter_trees([chunk]):
            total += take_unchecked(
                tree.leaf_value, tree.leaves_by_column(by_row, by_feature)
            )
        return total

    return reduce(add, map(sum_chunk, chunks))


class GrownTrees(Model, Persistable):
    """Adds `probability` from `features`, as Spark ML's classifiers do. `table` holds the trees."""

    boosted = declare_param(
        "boosted", "whether leaves are log-odds to sum, or probabilities to average"
    )

    def __init__(self, table: DataFrame | None = None, *, boosted: bool = False):
        super().__init__()
        self.table = table
        self._set(boosted=boosted)

    @computed_once
    def _shipped(self) -> tuple[int, list[Broadcast]]:
        """The tree count and the trees, collected and broadcast one chunk at a time."""
        num_trees, num_nodes = self.table.agg(count("*"), F.sum("node_count")).first()
        num_chunks = min(num_trees, math.ceil(num_nodes / CHUNK_NODES))
        # Filtering on explicit IDs lets the scan skip the files of other chunks.
        predicates = (
            col("tree_id").isin(*range(i, num_trees, num_chunks))
            for i in range(num_chunks)
        )
        chunks = (
            _collect_trees(self.table.filter(predicate)) for predicate in predicates
        )
        return num_trees, list(
            map(self.table.sparkSession.sparkContext.broadcast, chunks)
        )

    def release(self) -> None:
        """Unpersist the broadcast trees from the executors. They are re-sent on next use."""
        for chunk in self._shipped[1]:
            chunk.unpersist()

    def scorer(self) -> Scorer:
        """Return a NumPy equivalent of `risk` that can be called inside tasks."""
        (num_trees, chunks), boosted = self._shipped, self.getOrDefault(self.boosted)

        def predict_risk(values: np.ndarray) -> np.ndarray:
            total = _sum_leaf_values(chunks, values)
            return 1 / (1 + np.exp(-total)) if boosted else total / num_trees

        return predict_risk

    def risk(self, features: Column) -> Column:
        """Return the probability of class 1 from an array of doubles.

        Missing values take the right branch at every split.
        """

        def sum_chunk(chunk: Broadcast) -> Column:
            @arrow_udf("double")
            def score_batch(batch: pa.Array) -> pa.Array:
                flat_values = batch.flatten().to_numpy(zero_copy_only=False)
                return pa.array(
                    _sum_leaf_values([chunk], flat_values.reshape(len(batch), -1).T)
                )

            return score_batch(features)

        num_trees, chunks = self._shipped
        total = reduce(add, map(sum_chunk, chunks))
        return (
            credit.logistic(total)
            if self.getOrDefault(self.boosted)
            else total / num_trees
        )

    def _transform(self, table: DataFrame) -> DataFrame:
        risk = col("probability")
        scored_df = table.withColumn(
            "probability", self.risk(vector_to_array(col("features")))
        )
        return scored_df.withColumn(
            "probability", array_to_vector(array(1 - risk, risk))
        )

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the impurity reduction. Forest trees are weighted equally."""
        gains = np.array(
            [
                tree_gains
                for _, tree_gains in sorted(self.table["tree_id", "gains"].collect())
            ]
        )
        gains = gains[gains.any(1)]
        if not self.getOrDefault(self.boosted):
            gains /= gains.sum(1, keepdims=True)
        return DenseVector(gains.sum(0) / (gains.sum() or 1))

    def numbered_nodes(self, features: Sequence[str]) -> Iterator[list[tuple]]:
        """Yield each tree as a list of (node ID, feature, threshold, leaf value)."""
        for tree in map(Tree._make, _collect_trees(self.table)):
            node_ids, nodes = [1], []
            for node_idx, node_id in enumerate(node_ids):
                if tree.feature[node_idx] == NO_FEATURE:
                    nodes.append(
                        (node_id, None, None, float(tree.leaf_value[node_idx]))
                    )
                else:
                    feature = features[tree.feature[node_idx]]
                    nodes.append(
                        (node_id, feature, float(tree.threshold[node_idx]), None)
                    )
                    node_ids += [2 * node_id, 2 * node_id + 1]
            yield nodes
