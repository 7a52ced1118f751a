"""Cross-validated grid search over Spark ML classifiers.

`CrossValidator` runs folds sequentially, hides their scores, and cannot rebalance the class
weights per fold. This module submits all fits across all folds concurrently.

Spark ML scans the data separately for every fit, and keeps every node of a forest on the driver
during training. For datasets with more than `spark.riskloom.separateFitRows` rows, tree models are
therefore trained jointly by `bagging` and `boosting`, which produce equivalent models from
different random samples. Logistic regressions on such datasets also share scans, via `regression`.
"""

import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import batched, product
from statistics import fmean
from typing import NamedTuple, Self

import numpy as np
from pyspark import RDD
from pyspark.ml import Model, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from riskloom.functions.columns import column
from riskloom.ml.binning import (
    BinnedDataset,
    HeldOutFold,
    bin_rows,
    find_thresholds,
    quantile_sample,
)
from riskloom.ml.blocks import pack_rows, count_labels_by_risk, unpack_blocks
from riskloom.ml.families import (
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    ModelFamily,
    ParamGrid,
    Hyperparameters,
    fit_classifier,
)
from riskloom.ml.grown import GrownTrees
from riskloom.ml.layout import repartition_deterministically, task_count
from riskloom.ml.regression import MOST_FEATURES, FittedRegression, Regression, regress
from riskloom.operators.evaluation import roc_auc_from_counts
from riskloom.operators.labels import compute_class_weights
from riskloom.schemas import LABEL_COL
from riskloom.session import computed_once, map_concurrently
from riskloom.sources.tables import create_local_df

PARALLEL_FITS = 16

SEPARATE_FIT_ROWS_SETTING = "spark.riskloom.separateFitRows"
DEFAULT_SEPARATE_FIT_ROWS = 100_000

# Saves each fit a pass to infer the number of classes; a small fold may not contain both.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class GridPoint(NamedTuple):
    """A hyperparameter combination and its ROC-AUC on each held-out fold."""

    settings: Hyperparameters
    fold_aucs: list[float]

    @property
    def mean_auc(self) -> float:
        return fmean(self.fold_aucs)


class TuningResult(NamedTuple):
    """The best hyperparameters and the model refitted on all training rows, with its feature list."""

    model: PipelineModel
    settings: Hyperparameters
    grid: list[GridPoint]


class TrainingSet:
    """The training split from `assign_splits`, assembled once and shared by all fits.

    Use it as a context manager so that cached data is unpersisted on exit. At most `parallel_fits`
    fits run concurrently across all model families, grid points and folds. Jointly trained models
    count as one fit.
    """

    def __init__(
        self,
        split: DataFrame,
        features: Sequence[str],
        label_col: str = LABEL_COL,
        *,
        seed: int = 42,
        class_weighted: bool = True,
        parallel_fits: int = PARALLEL_FITS,
    ):
        train_df = split.filter("split_name = 'train'")
        label_counts = train_df.groupBy("fold_no", label_col).count().collect()
        self._sizes = {(fold_no, label): size for fold_no, label, size in label_counts}
        if {label for _, label in self._sizes} != {0, 1}:
            raise ValueError(
                "Training needs rows labelled 0, rows labelled 1 and no others"
            )
        self.row_count = sum(self._sizes.values())
        self._seed = seed
        self._class_weighted = class_weighted
        self._assembler = VectorAssembler(
            inputCols=list(features), outputCol="features", handleInvalid="keep"
        )
        label = (
            col(label_col)
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        self._rows = self._assembler.transform(train_df).select(
            "features", label, "fold_no", "deal_no"
        )
        feature_cols = [
            column(name).cast("double").alias(f"x{i}")
            for i, name in enumerate(features)
        ]
        self._cells = train_df.select("deal_no", "fold_no", label, *feature_cols)
        self._folds = sorted({fold_no for fold_no, _ in self._sizes})
        row_threshold = split.sparkSession.conf.get(
            SEPARATE_FIT_ROWS_SETTING, str(DEFAULT_SEPARATE_FIT_ROWS)
        )
        self._is_large = self.row_count > int(row_threshold)
        self._binnings: dict[tuple, BinnedDataset] = {}
        self._binning = threading.Lock()
        self._layouts: dict[int, DataFrame] = {}
        self._laying_out = threading.Lock()
        self._packed: RDD | None = None
        self._packing = threading.Lock()
        self._fitting = threading.BoundedSemaphore(parallel_fits)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        for vectors_df in self._layouts.values():
            vectors_df.unpersist()
        for binned in self._binnings.values():
            binned.blocks.unpersist()
        if self._packed is not None:
            self._packed.unpersist()

    def _blocks(self, fold_no: int | None = None) -> RDD:
        """Return the blocks from `unpack_blocks` for one fold, or for all folds by default."""
        with self._packing:
            if self._packed is None:
                self._packed = pack_rows(self._cells)
        return unpack_blocks(self._packed, fold_no)

    def _vectors(self, family: ModelFamily) -> DataFrame:
        """Return the feature vectors, cached with a partition count suited to the model family.

        Large datasets use the same partitioning for all families.
        """
        num_partitions = task_count(self.row_count, family.smallest_task_rows)
        with self._laying_out:
            if num_partitions not in self._layouts:
                partitioned_df = repartition_deterministically(
                    self._rows, num_partitions, "deal_no", xxhash64("features")
                )
                self._layouts[num_partitions] = partitioned_df.drop("deal_no").persist()
            return self._layouts[num_partitions]

    def _class_sizes(self, held_out: HeldOutFold) -> Counter:
        class_sizes = Counter()
        for (fold_no, label), size in self._sizes.items():
            if fold_no != held_out:
                class_sizes[label] += size
        return class_sizes

    def _class_weights(
        self, held_out: HeldOutFold, weighted: bool
    ) -> tuple[float, float]:
        weights = compute_class_weights(self._class_sizes(held_out)) if weighted else {}
        return weights.get(0, 1.0), weights.get(1, 1.0)

    @computed_once
    def _quantile_sample(self) -> np.ndarray:
        sizes = (
            self._class_sizes(held_out).total() for held_out in (None, *self._folds)
        )
        return quantile_sample(self._cells, min(filter(None, sizes)), self._seed)

    def _binned(
        self, weights: Mapping[HeldOutFold, tuple[float, float]]
    ) -> BinnedDataset:
        """Bin the training rows for each held-out fold at their class-weighted quantiles."""
        cache_key = tuple(weights.items())
        with self._binning:
            if cache_key not in self._binnings:
                sizes = {
                    held_out: self._class_sizes(held_out).total()
                    for held_out in weights
                }
                thresholds = find_thresholds(self._quantile_sample, sizes, weights)
                self._binnings[cache_key] = bin_rows(
                    self._blocks(), self.row_count, thresholds
                )
            return self._binnings[cache_key]

    def _grow(
        self,
        family: ModelFamily,
        points: Sequence[Hyperparameters],
        folds: Sequence[HeldOutFold],
    ) -> dict[HeldOutFold, tuple[GrownTrees, ...]]:
        """Train a tree model per held-out fold and grid point, sharing passes over the data."""
        weighted = self._class_weighted and family.class_weighted
        weights = {
            held_out: self._class_weights(held_out, weighted) for held_out in folds
        }
        num_features = len(self._assembler.getInputCols())
        classifiers = [
            family.build({**family.further, **point}, self.row_count, self._seed)
            for point in points
        ]
        fit_specs = [
            family.together.describe(
                classifier, held_out, weights[held_out], num_features
            )
            for held_out, classifier in product(folds, classifiers)
        ]
        binned = self._binned(weights)
        with self._fitting:
            models = family.together.grow(self._cells.sparkSession, binned, fit_specs)
        return dict(zip(folds, batched(models, len(points))))

    def _regress(
        self,
        family: ModelFamily,
        points: Sequence[Hyperparameters],
        folds: Sequence[HeldOutFold],
    ) -> dict[HeldOutFold, tuple[FittedRegression, ...]]:
        """Fit a logistic regression per held-out fold and grid point, sharing passes like `_grow`."""
        weighted = self._class_weighted and family.class_weighted
        fit_specs = []
        for held_out, point in product(folds, points):
            row_count = self._class_sizes(held_out).total()
            classifier = family.build(
                {**family.further, **point}, row_count, self._seed
            )
            weights = self._class_weights(held_out, weighted)
            fit_specs.append(Regression.like(classifier, held_out, weights))
        blocks = self._blocks()
        with self._fitting:
            return dict(zip(folds, batched(regress(blocks, fit_specs), len(points))))

    def _shared_fit(self, family: ModelFamily) -> Callable | None:
        """Return `_grow` or `_regress`, or None if Spark ML should fit each model separately."""
        if not self._is_large:
            return None
        if (
            family is LOGISTIC_REGRESSION
            and len(self._assembler.getInputCols()) <= MOST_FEATURES
        ):
            return self._regress
        return self._grow if family.together else None

    def _validate_together(
        self, family: ModelFamily, points: Sequence[Hyperparameters]
    ) -> list[GridPoint]:
        models = self._shared_fit(family)(family, points, self._folds)
        spark = self._cells.sparkSession

        def evaluate_fold(fold_no: int) -> dict[int, float]:
            scorers = [model.scorer() for model in models[fold_no]]
            counts_df = count_labels_by_risk(spark, self._blocks(fold_no), scorers)
            auc_rows = roc_auc_from_counts(counts_df, "model_no", "risk").collect()
            for model in models[fold_no]:
                model.release()
            # Match Spark ML's evaluator for folds that contain only one class.
            return {
                row.model_no: (
                    float(row.positives > 0) if row.roc_auc is None else row.roc_auc
                )
                for row in auc_rows
            }

        results = map_concurrently(spark, evaluate_fold, self._folds)
        return [
            GridPoint(point, [aucs[i] for aucs in results])
            for i, point in enumerate(points)
        ]

    def _fit(
        self, family: ModelFamily, settings: Hyperparameters, held_out: HeldOutFold
    ) -> Model:
        if shared_fit := self._shared_fit(family):
            return shared_fit(family, [settings], [held_out])[held_out][0]
        class_sizes = self._class_sizes(held_out)
        train_df = self._vectors(family)
        if held_out is not None:
            train_df = train_df.filter(col("fold_no") != held_out)
        classifier = family.build(
            {**family.further, **settings}, class_sizes.total(), self._seed
        )
        if self._class_weighted and family.class_weighted:
            weights = compute_class_weights(class_sizes)
            weight = when(col("label") == 1, weights.get(1)).otherwise(weights.get(0))
            classifier = classifier.setWeightCol("weight")
            train_df = train_df.withColumn("weight", weight)
        with self._fitting:
            return fit_classifier(classifier, train_df)

    def fit(self, family: ModelFamily, settings: Hyperparameters) -> PipelineModel:
        """Fit a model with the given hyperparameters on all training rows."""
        return PipelineModel(
            [self._assembler, self._fit(family, settings, held_out=None)]
        )

    def cross_validate(
        self, family: ModelFamily, grid: ParamGrid | None = None
    ) -> list[GridPoint]:
        """Score every grid point on every fold, with a model fitted on the other folds."""
        spark = self._rows.sparkSession
        points, folds = family.points(grid), self._folds
        if self._shared_fit(family):
            return self._validate_together(family, points)
        # A shorter boosting run is a prefix of a longer one, so grid points that differ only in
        # tree count share a fit.
        is_boosting = family is GRADIENT_BOOSTING
        indices_by_params = defaultdict(list)
        for point_idx, point in enumerate(points):
            fit_params = (
                {**point, "trees": max(p["trees"] for p in points)}
                if is_boosting
                else point
            )
            indices_by_params[tuple(fit_params.items())].append(point_idx)

        def fit_and_evaluate(task: tuple[tuple, int]) -> dict[tuple[int, int], float]:
            fit_params, fold_no = task
            model = self._fit(family, dict(fit_params), held_out=fold_no)
            validation_df = self._vectors(family).filter(col("fold_no") == fold_no)
            return {
                (i, fold_no): _roc_auc(
                    (
                        model.first_trees(spark, points[i]["trees"])
                        if is_boosting
                        else model
                    ),
                    validation_df,
                )
                for i in indices_by_params[fit_params]
            }

        results = map_concurrently(
            spark, fit_and_evaluate, product(indices_by_params, folds)
        )
        aucs = {key: auc for result in results for key, auc in result.items()}
        return [
            GridPoint(point, [aucs[point_idx, fold_no] for fold_no in folds])
            for point_idx, point in enumerate(points)
        ]

    def tune(self, family: ModelFamily, grid: ParamGrid | None = None) -> TuningResult:
        """Refit the grid point with the best mean ROC-AUC, choosing the first on ties.

        Cross-validation is skipped if the grid has only one point.
        """
        best_params, *other_params = family.points(grid)
        scores = self.cross_validate(family, grid) if other_params else []
        if scores:
            best_params = max(scores, key=lambda point: point.mean_auc).settings
        return TuningResult(self.fit(family, best_params), best_params, scores)


def _roc_auc(model: Model, vectors_df: DataFrame) -> float:
    # By default the evaluator bins the scores and ranks decision tree predictions by raw leaf counts.
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    return evaluator.evaluate(model.transform(vectors_df))


def extract_importances(model: PipelineModel) -> dict[str, float]:
    """Return impurity-based importances for tree models, or absolute coefficients for linear ones.

    Any other model type raises `AttributeError`.
    """
    assembler, classifier = model.stages[-2:]
    if hasattr(classifier, "featureImportances"):
        importances = classifier.featureImportances.toArray()
    else:
        importances = abs(classifier.coefficients.toArray())
    return dict(zip(assembler.getInputCols(), importances.tolist()))


def feature_importances(
    spark: SparkSession, models: Mapping[str, PipelineModel], top: int | None = None
) -> DataFrame:
    """Rank each model's features by `extract_importances`, optionally keeping only the `top` ones."""
    rows = []
    for name, model in models.items():
        ranked = sorted(
            extract_importances(model).items(), key=lambda pair: (-pair[1], pair[0])
        )[:top]
        rows += [(name, *pair, rank) for rank, pair in enumerate(ranked, start=1)]
    return create_local_df(
        spark,
        rows,
        "model_type string, feature string, importance double, importance_rank int",
    )
