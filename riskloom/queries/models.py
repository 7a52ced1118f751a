"""Queries that evaluate, compare and register logged models."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from riskloom.ml import runs
from riskloom.ml.models import score_linear_models
from riskloom.ml.store import ModelStore, Registry
from riskloom.operators import evaluation
from riskloom.operators.portfolio import tier_outcomes
from riskloom.plans import reviews
from riskloom.plans.training import report_logged_runs
from riskloom.queries import inputs
from riskloom.schemas import LABEL_COL, RISK_COL
from riskloom.sources.scratch import create_scratch_dir
from riskloom.sources.tables import create_local_df


def _evaluate_logistic_models(
    spark: SparkSession, data_dir: str, metric_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Score the usable records and return one row of metrics per stored logistic model."""
    models = ModelStore(spark, data_dir).linear_models()
    metrics = metric_fn(
        score_linear_models(
            inputs.load_usable_records(spark, data_dir), models, [LABEL_COL]
        )
    )
    run_ids = create_local_df(
        spark, [(model.run.run_id,) for model in models], "run_id bigint"
    )
    return run_ids.join(broadcast(metrics), "run_id", "left")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per stored logistic model."""
    predicted = col("log_odds") > 0
    metric_fn = partial(
        evaluation.classification_metrics, model_col="run_id", predicted=predicted
    )
    return _evaluate_logistic_models(spark, data_dir, metric_fn).fillna(0)


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of each stored logistic model and flag the best one."""
    metric_fn = partial(evaluation.roc_auc, model_col="run_id", score_col="log_odds")
    aucs = _evaluate_logistic_models(spark, data_dir, metric_fn).fillna(
        0, ["positives", "negatives"]
    )
    return runs.flag_best_runs(aucs)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's true and false positive rates at each threshold."""
    model = ModelStore(spark, data_dir).load_best()
    return evaluation.roc_curve(
        model.with_risk(inputs.load_usable_records(spark, data_dir)), RISK_COL
    )


def tier_risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served model's predicted risk with the observed high-risk rate per lending tier."""
    model = ModelStore(spark, data_dir).load_best()
    return tier_outcomes(model.with_risk(inputs.load_usable_records(spark, data_dir)))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's confusion matrix and ROC-AUC per customer segment.

    Customers are segmented by their most frequent channel and, separately, product category.
    """
    model = ModelStore(spark, data_dir).load_best()
    records = inputs.load_usable_records(spark, data_dir)
    history = inputs.load_history(spark, data_dir)
    metrics = reviews.evaluate_segments(records, history, model)
    return metrics.select(
        "dimension", "segment", *evaluation.CONFUSION_COLUMNS, "roc_auc"
    )


def replay_registered_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid records with each registered version and count changes from the previous one."""
    store = ModelStore(spark, data_dir)
    output_dir = create_scratch_dir(spark)
    registry = Registry(spark, f"{output_dir}/registry")
    registry.register(store.runs())
    return reviews.replay_versions(
        inputs.load_records(spark, data_dir), store, output_dir, registry
    ).table


def compare_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the finished runs of each training session by logged ROC-AUC."""
    return report_logged_runs(
        ModelStore(spark, data_dir).runs(), create_scratch_dir(spark)
    ).table


def register_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each training session's best run as a model version and return all versions."""
    registry = Registry(spark, create_scratch_dir(spark))
    registry.register(ModelStore(spark, data_dir).runs())
    return registry.versions()


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run selected for serving in each experiment."""
    return runs.get_serving_runs(ModelStore(spark, data_dir).runs())
