"""Interpretable baseline: logistic regression on weight-of-evidence (WoE) encoded categories."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from riskloom.ml.families import fit_classifier, build_penalised_regression
from riskloom.ml.stages import WoeEncoder
from riskloom.operators.labels import compute_class_weights
from riskloom.schemas import CATEGORICAL_COLUMNS, LABEL_COL
from riskloom.sources.scratch import materialise
from riskloom.sources.tables import create_local_df

# Odds ratios are published, so the solver runs to full convergence.
_TOLERANCE = 1e-14


class Scorecard(NamedTuple):
    """The fitted WoE encoding and regression pipeline, and the odds ratio of each term."""

    model: PipelineModel
    odds_ratios: DataFrame


def fit_scorecard(
    labelled_df: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS,
    c: float = 1.0,
) -> Scorecard:
    """Fit a scorecard with balanced class weights. Labels must be 0 or 1, with both present.

    Rows with the same categories and label are aggregated into one weighted row, so the
    transactions are scanned once and the solver iterates only over distinct combinations.
    """
    counts_df = materialise(labelled_df.groupBy(*categorical_cols, LABEL_COL).count())
    class_counts = dict(counts_df.groupBy(LABEL_COL).sum("count").collect())
    if set(class_counts) != {0, 1}:
        raise ValueError(
            "A scorecard needs rows labelled 0, rows labelled 1 and no others"
        )
    num_rows = sum(class_counts.values())
    class_weights = compute_class_weights(class_counts)
    weight = col("count") * when(col(LABEL_COL) == 1, class_weights[1]).otherwise(
        class_weights[0]
    )
    encoder = WoeEncoder(categorical_cols, weightCol="count").fit(counts_df)
    assembler = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features")
    train_df = assembler.transform(encoder.transform(counts_df)).select(
        "features", col(LABEL_COL).alias("label"), weight.alias("weight")
    )
    estimator = (
        build_penalised_regression(c, num_rows)
        .setTol(_TOLERANCE)
        .setWeightCol("weight")
    )
    lr_model = fit_classifier(estimator, materialise(train_df))
    terms = zip(
        ["intercept", *categorical_cols], [lr_model.intercept, *lr_model.coefficients]
    )
    odds_ratios = create_local_df(
        labelled_df.sparkSession,
        [(term, math.exp(coefficient), num_rows) for term, coefficient in terms],
        "term string, odds_ratio double, training_rows bigint",
    )
    return Scorecard(PipelineModel([encoder, assembler, lr_model]), odds_ratios)
