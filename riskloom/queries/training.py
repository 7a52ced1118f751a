"""Queries for training data preparation, hyperparameter tuning and model explanation."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.ml import families
from riskloom.ml.models import with_predicted_risk
from riskloom.ml.persistence import save_pipeline
from riskloom.ml.scorecard import fit_scorecard
from riskloom.ml.store import ModelStore
from riskloom.ml.tuning import TrainingSet, feature_importances
from riskloom.operators import labels
from riskloom.operators.evaluation import METRIC_COLUMNS
from riskloom.operators.splitting import SplitSettings
from riskloom.plans import end_to_end, reviews, training
from riskloom.plans.training import TrainingSettings
from riskloom.queries import inputs
from riskloom.schemas import CUSTOMER_COL, LABEL_COL, RISK_COL, SCORING_FEATURES
from riskloom.session import run_concurrently
from riskloom.sources.scratch import create_scratch_dir
from riskloom.sources.tables import create_local_df

_NO_HOLDOUT_SPLIT = SplitSettings(test_share=0)


def _split_records(
    spark: SparkSession, data_dir: str, split_settings: SplitSettings
) -> DataFrame:
    settings = TrainingSettings(features=SCORING_FEATURES, split=split_settings)
    return training.split_matrix(
        inputs.load_records_with_labels(spark, data_dir), settings
    ).table


def _engineered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history = inputs.load_history(spark, data_dir)
    labels_df = inputs.load_labels(spark, data_dir)
    return training.engineer_labelled_rows(history, labels_df)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the labelled transactions."""
    return labels.class_weights(inputs.load_labelled_history(spark, data_dir))


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution at customer and transaction grain."""
    return labels.label_distribution(
        {
            "customer": labels.filter_binary_labels(
                inputs.load_labels(spark, data_dir)
            ),
            "transaction": inputs.load_labelled_history(spark, data_dir),
        }
    )


def build_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 23 numeric features for each complete, labelled transaction."""
    return training.prepare_matrix(_engineered_history(spark, data_dir)).table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable records 80/20 into train and test sets, stratified by label."""
    split_df = _split_records(spark, data_dir, SplitSettings())
    return split_df.select("record_id", LABEL_COL, "split_name")


def customer_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable records by customer, holding out 20% of customers to prevent leakage."""
    split_df = _split_records(spark, data_dir, SplitSettings(group_col=CUSTOMER_COL))
    return split_df.select(
        "record_id", CUSTOMER_COL, LABEL_COL, "split_name", "fold_no"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the usable records to three cross-validation folds, stratified by label."""
    folds = _split_records(spark, data_dir, _NO_HOLDOUT_SPLIT)
    return folds.select("record_id", LABEL_COL, "fold_no")


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold ROC-AUC for a decision tree grid search; refit and save the best model."""
    folds = _split_records(spark, data_dir, _NO_HOLDOUT_SPLIT)
    with TrainingSet(folds, SCORING_FEATURES) as training_set:
        model, best_params, grid_results = training_set.tune(families.DECISION_TREE)
    model.save(f"{create_scratch_dir(spark)}/model")
    return create_local_df(
        spark,
        [
            (
                *result.settings.values(),
                training_set.row_count,
                *result.fold_aucs,
                result.mean_auc,
                result.settings == best_params,
            )
            for result in grid_results
        ],
        "max_depth int, min_leaf int, record_count bigint, "
        "fold0_auc double, fold1_auc double, fold2_auc double, mean_auc double, is_best boolean",
    )


def _train_family(
    spark: SparkSession, data_dir: str, family: families.ModelFamily
) -> DataFrame:
    """Tune, save and log a model of the given family, then score every usable record with it."""
    settings = TrainingSettings(grids={family.name: family.default_grid})
    split_df = _split_records(spark, data_dir, settings.split)
    store = ModelStore(spark, create_scratch_dir(spark))
    (trained,) = training.train_families(split_df, SCORING_FEATURES, store, settings)
    return with_predicted_risk(trained.tuned.model, split_df).select(
        "record_id",
        LABEL_COL,
        "split_name",
        col(RISK_COL).alias("risk_probability"),
        lit(json.dumps(trained.tuned.settings)).alias("best_params"),
    )


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a class-weighted logistic regression and predict the risk of each usable record."""
    return _train_family(spark, data_dir, families.LOGISTIC_REGRESSION)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a class-weighted decision tree and predict the risk of each usable record."""
    return _train_family(spark, data_dir, families.DECISION_TREE)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a class-weighted random forest and predict the risk of each usable record."""
    return _train_family(spark, data_dir, families.RANDOM_FOREST)


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune gradient-boosted trees and predict the risk of each usable record."""
    return _train_family(spark, data_dir, families.GRADIENT_BOOSTING)


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune all four model families and compare their metrics on held-out transactions."""
    features_df = _engineered_history(spark, data_dir)
    return training.train_and_compare(features_df, create_scratch_dir(spark)).table


def train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune all four model families, register the best model and score the request log with it."""
    records = inputs.load_records_with_labels(spark, data_dir)
    requests = inputs.load_request_log(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    return end_to_end.train_and_serve(
        records, requests, f"{output_dir}/store", output_dir
    ).table


def backtest_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each family on the oldest 80% of records; return risks and metrics for the rest."""
    records = inputs.load_records_with_labels(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    results = reviews.backtest(records, f"{output_dir}/store", output_dir).table
    risk = col(RISK_COL).alias("risk_probability")
    return results.select(
        "model_type", "record_id", LABEL_COL, risk, "best_params", *METRIC_COLUMNS
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the scoring features by importance in a random forest and a logistic regression."""
    forest = families.RANDOM_FOREST
    regression = families.LOGISTIC_REGRESSION
    records = _split_records(spark, data_dir, _NO_HOLDOUT_SPLIT)
    with TrainingSet(records, SCORING_FEATURES) as training_set:
        models = run_concurrently(
            spark,
            lambda: training_set.fit(
                forest, {"trees": 100, "max_depth": 10, "min_leaf": 1}
            ),
            lambda: training_set.fit(regression, {"c": 1}),
        )
    return feature_importances(spark, dict(zip([forest.name, regression.name], models)))


def fit_woe_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scorecard on the four categorical features and return its odds ratios.

    The model is saved together with its weight of evidence (WoE) mappings.
    """
    scorecard = fit_scorecard(inputs.load_labelled_history(spark, data_dir))
    save_pipeline(spark, scorecard.model, create_scratch_dir(spark))
    return scorecard.odds_ratios


def transactions_to_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw transactions to a credit score per customer."""
    return end_to_end.run_all(
        inputs.load_history(spark, data_dir), create_scratch_dir(spark)
    ).table
