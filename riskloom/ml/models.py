"""Scoring models. Scoring is row-wise and shuffle-free, and supports batch and streaming input."""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from riskloom.functions import credit
from riskloom.functions.columns import column, quoted
from riskloom.ml.ensembles import numbered_nodes
from riskloom.ml.families import GRADIENT_BOOSTING
from riskloom.ml.grown import GrownTrees
from riskloom.ml.trees import TREE_SCHEMA, Forest
from riskloom.ml.tuning import extract_importances
from riskloom.operators.checks import require_columns
from riskloom.operators.cleaning import is_complete
from riskloom.operators.evaluation import METRIC_COLUMNS
from riskloom.schemas import RISK_COL, SCORING_FEATURES
from riskloom.sources.tables import create_local_df


class RiskModel(ABC):
    """Base class for the model of a logged training run. `run` is its row in the run log.

    `version` is its version in the model registry, or None if it is not registered.
    """

    version: int | None = None

    def __init__(self, run: Row, features: Sequence[str]):
        self.run = run
        self.features = list(features)

    @abstractmethod
    def _with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of high risk as `output_col`."""

    @abstractmethod
    def used_features(self) -> list[str]:
        """Return the features that have a non-zero weight or appear in a split."""

    def describe(self) -> dict[str, Any]:
        """Return the name, registry version, type, logged metrics, training date and features."""
        run_info = self.run.asDict()
        return {
            "model_name": run_info["experiment_name"],
            "model_version": self.version,
            "run_id": run_info["run_id"],
            "model_type": run_info["model_type"],
            "metrics": {name: run_info.get(name) for name in METRIC_COLUMNS},
            "training_date": run_info.get("started_at")
            and run_info["started_at"].date(),
            "features": self.features,
        }

    def with_risk(self, df: DataFrame, output_col: str = RISK_COL) -> DataFrame:
        """Add the unrounded probability of high risk, or null if any feature value is missing."""
        require_columns(df, self.features)
        risk_or_null = when(is_complete(self.features), col(output_col))
        return self._with_probability(df, output_col).withColumn(
            output_col, risk_or_null
        )

    def with_margin(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a decision margin that increases with risk and is positive for high-risk records."""
        margin = col(output_col) - credit.HIGH_RISK_THRESHOLD
        return self.with_risk(df, output_col).withColumn(output_col, margin)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the unrounded `risk`, the four published decision columns and the `run_id`."""
        run_id = lit(self.run.run_id).cast("bigint")
        return self.with_risk(df).withColumns(
            {**credit.verdict(col(RISK_COL)), "run_id": run_id}
        )


def _finite_or_zero(coefficient: float | None) -> float:
    return (
        coefficient if coefficient is not None and math.isfinite(coefficient) else 0.0
    )


class LinearModel(RiskModel):
    """A logistic model read from the run log. Null or non-finite coefficients are treated as 0."""

    def __init__(self, run: Row):
        run_info = run.asDict(recursive=True)
        self.intercept = _finite_or_zero(run_info.get("intercept"))
        self.weights = {
            name: _finite_or_zero(w)
            for name, w in (run_info.get("weights") or {}).items()
        }
        if run_info.get("features") is not None:
            self.weights = {name: self.weights[name] for name in run_info["features"]}
        super().__init__(run, self.weights)

    def used_features(self) -> list[str]:
        return [name for name, weight in self.weights.items() if weight]

    def _log_odds(self) -> Column:
        terms = (
            f"{weight!r}D * {quoted(feature)}"
            for feature, weight in self.weights.items()
        )
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def _with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, credit.logistic(self._log_odds()))

    def with_margin(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the log-odds, which preserve ranking even when probabilities saturate at 0 or 1."""
        return df.withColumn(output_col, self._log_odds())


class StoredTrees(RiskModel):
    """A decision tree, random forest or boosted ensemble stored as rows of nodes."""

    def __init__(self, run: Row, trees: DataFrame):
        super().__init__(run, SCORING_FEATURES)
        self.forest = Forest(trees, self.features)

    def used_features(self) -> list[str]:
        return self.forest.split_features

    def _with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        total = self.forest.leaf_sum()
        if self.run.model_type == GRADIENT_BOOSTING.name:
            probability = credit.logistic(total)
        else:
            probability = least(greatest(total / self.forest.size, lit(0.0)), lit(1.0))
        return df.withColumn(output_col, probability)


class SavedPipeline(RiskModel):
    """A Spark ML classifier that the training job saved together with its feature list."""

    def __init__(self, run: Row, pipeline: PipelineModel):
        super().__init__(run, pipeline.stages[0].getInputCols())
        self.pipeline = pipeline

    def used_features(self) -> list[str]:
        return [
            name
            for name, importance in extract_importances(self.pipeline).items()
            if importance
        ]

    def _with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        return with_predicted_risk(self.pipeline, df, output_col)

    @cached_property
    def forest(self) -> Forest:
        """The boosted model's trees as a `Forest`, for computing Shapley values."""
        boosted_model = self.pipeline.stages[-1]
        extract_nodes = (
            GrownTrees.numbered_nodes
            if isinstance(boosted_model, GrownTrees)
            else numbered_nodes
        )
        trees = enumerate(extract_nodes(boosted_model, self.features))
        return Forest(
            create_local_df(SparkSession.active(), trees, TREE_SCHEMA), self.features
        )


def with_predicted_risk(
    pipeline: PipelineModel, df: DataFrame, output_col: str = RISK_COL
) -> DataFrame:
    """Add the pipeline's probability of class 1 as `output_col`, dropping intermediate columns."""
    select_cols = map(quoted, [*df.columns, output_col])
    match pipeline.stages:
        case [VectorAssembler() as assembler, GrownTrees() as trees]:
            # Skip the assembler: converting to and from vectors costs more than traversing a tree.
            feature_cols = [
                column(feature).cast("double") for feature in assembler.getInputCols()
            ]
            risk = trees.risk(array(feature_cols))
        case _:
            df = pipeline.transform(df)
            risk = vector_to_array(col("probability"))[1]
    return df.withColumn(output_col, risk).selectExpr(*select_cols)


def score_with_models(
    df: DataFrame, models: Sequence[RiskModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Score `df` with all models in a single scan.

    Returns one row of (`keep_cols`..., `run_id`, `model_type`, `risk`) per record and model.
    """
    scores = []
    for i, model in enumerate(models):
        df = model.with_risk(df, f"_risk_{i}")
        run_cols = (lit(model.run.run_id), lit(model.run.model_type))
        scores.append(struct(*run_cols, col(f"_risk_{i}").alias(RISK_COL)))
    score_type = f"struct<run_id: bigint, model_type: string, {RISK_COL}: double>"
    return df.select(*keep_cols, inline(array(*scores).cast(f"array<{score_type}>")))


def score_linear_models(
    df: DataFrame, models: Sequence[LinearModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Score `df` with all linear models in a single scan.

    Returns one row of (`keep_cols`..., `run_id`, `log_odds`) per record and model. Log-odds
    preserve ranking even when probabilities saturate at 0 or 1. The coefficients are passed as data
    to a single expression, so the generated code stays small for any number of models.
    """
    features = list(dict.fromkeys(name for model in models for name in model.features))
    require_columns(df, features)
    coefficients = [
        {
            "run_id": model.run.run_id,
            "_intercept": model.intercept,
            **{
                f"_weight_{i}": model.weights.get(name, 0.0)
                for i, name in enumerate(features)
            },
        }
        for model in models
    ]
    weight_fields = "".join(f", _weight_{i}: double" for i in range(len(features)))
    coefficients_col = from_json(
        lit(json.dumps(coefficients)),
        f"array<struct<run_id: bigint, _intercept: double{weight_fields}>>",
    )
    terms = "".join(
        f" + _weight_{i} * {quoted(name)}" for i, name in enumerate(features)
    )
    exploded_df = df.select("*", inline(coefficients_col))
    return exploded_df.selectExpr(
        *keep_cols, "run_id", f"_intercept{terms} AS log_odds"
    )
