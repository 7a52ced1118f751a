"""Convert Spark ML tree classifiers to configs trained jointly in shared passes over large data."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import SparkSession

from riskloom.ml.bagging import BaggingConfig, bag
from riskloom.ml.binning import BinnedDataset, HeldOutFold
from riskloom.ml.boosting import BoostingConfig, boost
from riskloom.ml.grown import GrownTrees
from riskloom.ml.splits import Criterion

ClassWeights = tuple[float, float]


class JointTrainer(NamedTuple):
    """A config builder paired with the function that trains those configs jointly.

    `describe` builds a config for `grow` from a classifier, held-out fold, class weights and
    feature count.
    """

    describe: Callable[[Estimator, HeldOutFold, ClassWeights, int], tuple]
    grow: Callable[[SparkSession, BinnedDataset, Sequence], list[GrownTrees]]


def _validate_params(classifier: Estimator) -> Estimator:
    """Return a copy. Copying passes the params to Spark ML, which rejects out-of-range values."""
    return classifier.copy()


def _feature_subset_size(forest: RandomForestClassifier, features: int) -> int:
    strategy = forest.getFeatureSubsetStrategy().lower()
    if strategy.isdigit():
        return int(strategy)
    size_by_strategy = {
        "all": features,
        "auto": features if forest.getNumTrees() == 1 else math.sqrt(features),
        "log2": max(1, math.log2(features)),
        "onethird": features / 3,
        "sqrt": math.sqrt(features),
    }
    return math.ceil(size_by_strategy.get(strategy) or float(strategy) * features)


def _build_bagging_spec(
    classifier: Estimator, held_out: HeldOutFold, weights: ClassWeights, features: int
) -> BaggingConfig:
    validated = _validate_params(classifier)
    is_forest = isinstance(classifier, RandomForestClassifier)
    return BaggingConfig(
        held_out,
        trees=validated.getNumTrees() if is_forest else 1,
        max_depth=validated.getMaxDepth(),
        criterion=Criterion(
            validated.getImpurity().lower(), validated.getMinInstancesPerNode(), weights
        ),
        tried_features=(
            _feature_subset_size(validated, features) if is_forest else features
        ),
        bootstrap=is_forest,
        seed=validated.getSeed(),
    )


def _build_boosting_spec(
    classifier: Estimator, held_out: HeldOutFold, weights: ClassWeights, features: int
) -> BoostingConfig:
    validated = _validate_params(classifier)
    return BoostingConfig(
        held_out,
        trees=validated.getMaxIter(),
        max_depth=validated.getMaxDepth(),
        learning_rate=validated.getStepSize(),
        subsample=validated.getSubsamplingRate(),
        seed=validated.getSeed(),
    )


BAGGING_TRAINER = JointTrainer(_build_bagging_spec, bag)
BOOSTING_TRAINER = JointTrainer(_build_boosting_spec, boost)
