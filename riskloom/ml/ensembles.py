"""Spark ML random forest and GBT wrappers that avoid two PySpark performance problems.

PySpark discovers a model's params by reading every attribute that is not a plain property. That
wraps each tree in a Python object, which takes seconds per model and blocks all other fits.
PySpark also has no way to truncate a boosted model to its first trees without retraining.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

_PRINTED_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class _LazyTreesMixin:
    @property
    def trees(self) -> list:
        return super().trees


class ForestModel(_LazyTreesMixin, RandomForestClassificationModel):
    """A fitted random forest model."""


class BoostedModel(_LazyTreesMixin, GBTClassificationModel):
    """A fitted gradient-boosted trees model."""

    def first_trees(self, spark: SparkSession, num_trees: int) -> "BoostedModel":
        """Return the model truncated to its first `num_trees` trees."""
        if num_trees == self.getNumTrees:
            return self
        constructor = (
            spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
        )
        trees = self._java_obj.trees()[:num_trees]
        weights = self._java_obj.treeWeights()[:num_trees]
        return BoostedModel(constructor(self.uid, trees, weights))


class ForestClassifier(RandomForestClassifier):
    """Random forest estimator that produces a `ForestModel`."""

    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)


class BoostedClassifier(GBTClassifier):
    """Gradient-boosted trees estimator that produces a `BoostedModel`."""

    def _create_model(self, java_model) -> BoostedModel:
        return BoostedModel(java_model)


def numbered_nodes(
    model: GBTClassificationModel, features: Sequence[str]
) -> Iterator[list[tuple]]:
    """Yield each boosted tree as a list of (node ID, feature, threshold, leaf log-odds)."""
    tree_strings = model.toDebugString.split("  Tree ")[1:]
    for tree_string, weight in zip(tree_strings, model.treeWeights, strict=True):
        nodes, stack = [], [1]
        for feature, threshold, prediction in _PRINTED_NODE.findall(tree_string):
            node_id = stack.pop()
            if prediction:
                # Spark's margin is half the log-odds.
                nodes.append((node_id, None, None, 2 * weight * float(prediction)))
            else:
                nodes.append((node_id, features[int(feature)], float(threshold), None))
                stack += [2 * node_id + 1, 2 * node_id]
        yield nodes
