"""The four classifier families, with their hyperparameters and default search grids."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame

from riskloom.ml.ensembles import BoostedClassifier, ForestClassifier
from riskloom.ml.layout import MIN_TASK_ROWS
from riskloom.ml.together import BAGGING_TRAINER, BOOSTING_TRAINER, JointTrainer

Hyperparameters = Mapping[str, float | str]
ParamGrid = Mapping[str, Sequence[float | str]]

# Correlated features make the loss ill-conditioned; a looser tolerance stops far from the minimum.
_REGRESSION_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ModelFamily:
    """A classifier type and its hyperparameter search space.

    `build` creates the estimator from a grid point, the row count and the seed.
    `further` holds defaults for the hyperparameters that are tuned only if a grid lists them.
    `together`, if set, fits multiple classifiers in shared passes over a large training set.
    """

    name: str
    default_grid: ParamGrid
    further: Hyperparameters
    build: Callable[[Hyperparameters, int, int], Estimator]
    class_weighted: bool = True
    smallest_task_rows: int = MIN_TASK_ROWS
    together: JointTrainer | None = None

    def points(self, grid: ParamGrid | None = None) -> list[Hyperparameters]:
        """Return every hyperparameter combination, using defaults for keys missing from `grid`."""
        merged_grid = {**self.default_grid, **(grid or {})}
        valid_params = [*self.default_grid, *self.further]
        if not set(merged_grid) <= set(valid_params) or not all(merged_grid.values()):
            raise ValueError(
                f"A {self.name} grid lists values for any of {valid_params}"
            )
        return [
            dict(zip(merged_grid, values)) for values in product(*merged_grid.values())
        ]


def build_penalised_regression(
    c: float, total_weight: float, max_iter: int = 1000
) -> Estimator:
    """Build an L2-regularised logistic regression with inverse regularisation strength `c`.

    It minimises half the squared norm of the unscaled coefficients plus `c` times the summed log
    loss. Spark regularises the mean loss instead, hence the division by the total sample weight.
    """
    return LogisticRegression(
        regParam=1 / (c * total_weight),
        standardization=False,
        maxIter=max_iter,
        tol=_REGRESSION_TOLERANCE,
    )


def _build_logistic_regression(
    settings: Hyperparameters, rows: int, seed: int
) -> Estimator:
    return build_penalised_regression(settings["c"], rows, settings["max_iter"])


def _build_decision_tree(settings: Hyperparameters, rows: int, seed: int) -> Estimator:
    return DecisionTreeClassifier(
        impurity=settings["criterion"],
        maxDepth=settings["max_depth"],
        minInstancesPerNode=settings["min_leaf"],
        seed=seed,
    )


def _build_random_forest(settings: Hyperparameters, rows: int, seed: int) -> Estimator:
    # Cache node IDs to avoid sending the whole partial forest to every task at every level.
    return ForestClassifier(
        numTrees=settings["trees"],
        impurity=settings["criterion"],
        maxDepth=settings["max_depth"],
        minInstancesPerNode=settings["min_leaf"],
        featureSubsetStrategy=str(settings["max_features"]),
        cacheNodeIds=True,
        seed=seed,
    )


def _build_gradient_boosting(
    settings: Hyperparameters, rows: int, seed: int
) -> Estimator:
    return BoostedClassifier(
        maxIter=settings["trees"],
        stepSize=settings["learning_rate"],
        maxDepth=settings["max_depth"],
        subsamplingRate=settings["subsample"],
        seed=seed,
    )


# Model families and their default grids. `c` is the inverse L2 regularisation strength, and
# `max_features` is 'sqrt', 'log2', 'all', a fraction or a number of features per split.
LOGISTIC_REGRESSION = ModelFamily(
    "logistic_regression",
    {"c": (0.1, 1, 10)},
    {"max_iter": 1000},
    _build_logistic_regression,
)
DECISION_TREE = ModelFamily(
    "decision_tree",
    {"max_depth": (5, 10, 20), "min_leaf": (1, 4)},
    {"criterion": "gini"},
    _build_decision_tree,
    together=BAGGING_TRAINER,
)
RANDOM_FOREST = ModelFamily(
    "random_forest",
    {"trees": (100,), "max_depth": (10, 20), "min_leaf": (1,)},
    {"criterion": "gini", "max_features": "sqrt"},
    _build_random_forest,
    # Each pass grows all trees at once, so the per-row cost is much higher than in other families.
    smallest_task_rows=20_000,
    together=BAGGING_TRAINER,
)
GRADIENT_BOOSTING = ModelFamily(
    "gradient_boosting",
    {"trees": (100, 200), "learning_rate": (0.1, 0.3), "max_depth": (3, 5)},
    {"subsample": 0.8},
    _build_gradient_boosting,
    class_weighted=False,
    together=BOOSTING_TRAINER,
)
MODEL_FAMILIES = {
    family.name: family
    for family in (LOGISTIC_REGRESSION, DECISION_TREE, RANDOM_FOREST, GRADIENT_BOOSTING)
}


def fit_classifier(classifier: Estimator, rows: DataFrame) -> Model:
    """Fit the classifier and drop its training summary.

    The summary references the session and is serialised with the model for every scoring task. In
    Spark 4.1 that fails once the session has used an `Observation`.
    """
    model = classifier.fit(rows)
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    return model
