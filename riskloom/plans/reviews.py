"""Evaluate stored models without refitting: out of time, by segment and by version."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, col, count, count_if, ifnull, lit, struct

from riskloom.functions import credit
from riskloom.functions.columns import id_columns
from riskloom.ml.explanations import reason_codes, shapley_values
from riskloom.ml.families import GRADIENT_BOOSTING, LOGISTIC_REGRESSION
from riskloom.ml.models import LinearModel, RiskModel, score_with_models
from riskloom.ml.store import SERVED_EXPERIMENT, ModelStore, Registry
from riskloom.operators.aggregates import usual_categories
from riskloom.operators.cleaning import drop_incomplete, nullify_non_finite
from riskloom.operators.counting import unpivot_categories
from riskloom.operators.evaluation import compute_all_metrics
from riskloom.operators.joins import join_lookup
from riskloom.operators.labels import require_label
from riskloom.operators.validation import check_records
from riskloom.plans.result import JobResult, finish_job
from riskloom.plans.training import TrainingSettings, split_matrix, train_families
from riskloom.schemas import CUSTOMER_COL, LABEL_COL, RISK_COL, SCORING_FEATURES
from riskloom.session import map_concurrently
from riskloom.sources.scratch import materialise
from riskloom.sources.tables import create_local_df, write_csv, write_parquet

SEGMENT_DIMENSIONS = ("channel_id", "product_category")
MISSING_SEGMENT = "(none)"

# Tune one hyperparameter per model family, at model sizes that generalise to later records.
BACKTEST_TRAINING = TrainingSettings(
    grids={
        "logistic_regression": {"c": [1], "max_iter": [100, 1000]},
        "decision_tree": {
            "max_depth": [4],
            "min_leaf": [20],
            "criterion": ["gini", "entropy"],
        },
        "random_forest": {
            "trees": [50],
            "max_depth": [6],
            "max_features": ["sqrt", "all"],
        },
        "gradient_boosting": {
            "trees": [50],
            "learning_rate": [0.1],
            "max_depth": [3],
            "subsample": [0.8, 1.0],
        },
    },
    features=SCORING_FEATURES,
)

_REVIEW_SCHEMA = (
    "experiment_name string, model_version int, run_id bigint, run_name string, model_type string, "
    "training_date date, features array<string>, record_count bigint, high_risk_count bigint, "
    "mean_probability double, newly_high bigint, newly_low bigint"
)


def evaluate_stored_models(
    labelled_df: DataFrame,
    store: ModelStore,
    output: str,
    experiment: str = SERVED_EXPERIMENT,
) -> JobResult:
    """Evaluate each stored model of an experiment on the labelled rows that have its features.

    All models share one scan. `<output>/predictions` holds each model's unrounded `risk` per row,
    and `<output>/metrics` holds its hyperparameters, confusion matrix and five metrics as CSV. The
    returned predictions are joined with their model's metrics.
    """
    require_label(labelled_df)
    spark = labelled_df.sparkSession
    models = store.stored_models(experiment)
    if not models:
        raise ValueError(f"Experiment {experiment!r} has no stored model")
    valid_df = nullify_non_finite(labelled_df).filter(col(LABEL_COL).isin(0, 1))
    scores_df = score_with_models(
        valid_df, models, [*id_columns(valid_df), LABEL_COL]
    ).dropna(subset=RISK_COL)
    write_parquet(scores_df, f"{output}/predictions")
    scores_df = spark.read.parquet(f"{output}/predictions")

    params_df = store.runs().select("run_id", col("params").alias("best_params"))
    metrics_df = compute_all_metrics(
        scores_df, "run_id", RISK_COL, credit.is_high_risk(col(RISK_COL))
    )
    summary_df = materialise(params_df.join(metrics_df, "run_id"))
    types_df = store.runs().select("run_id", "model_type")
    model_count = write_csv(
        types_df.join(summary_df, "run_id").coalesce(1), f"{output}/metrics"
    )
    return finish_job(
        "Evaluation", join_lookup(scores_df, summary_df, "run_id"), models=model_count
    )


def backtest(
    records: DataFrame,
    store_path: str,
    output: str,
    settings: TrainingSettings = BACKTEST_TRAINING,
) -> JobResult:
    """Train and store each model family on earlier records, then evaluate on the latest ones."""
    time_split = replace(settings.split, latest_by=("received_at", "record_id"))
    settings = replace(settings, split=time_split)
    store = ModelStore(records.sparkSession, store_path)
    split_df, split_report = split_matrix(records, settings)
    train_families(split_df, split_report["features"], store, settings)
    test_df = split_df.filter("split_name = 'test'")
    scores_df, eval_report = evaluate_stored_models(
        test_df, store, output, settings.experiment
    )
    return finish_job("Back-test", scores_df, **split_report, **eval_report)


def explain_scores(records: DataFrame, model: RiskModel, output: str) -> JobResult:
    """Write score explanations for records with no missing features to `<output>/explanations`.

    Uses `reason_codes` for logistic regression and `shapley_values` for gradient-boosted trees.
    Any other model type raises `ValueError`.
    """
    complete_df = drop_incomplete(records, model.features)
    id_cols = id_columns(records)
    if model.run.model_type == LOGISTIC_REGRESSION.name:
        explanations_df = reason_codes(complete_df, LinearModel(model.run), id_cols)
    elif model.run.model_type == GRADIENT_BOOSTING.name:
        explanations_df = shapley_values(complete_df, model.forest, id_cols)
    else:
        raise ValueError(f"The scores of a {model.run.model_type} cannot be explained")
    row_count = write_parquet(explanations_df, f"{output}/explanations")
    return finish_job(
        "Explanation", explanations_df, rows=row_count, model=model.describe()
    )


def evaluate_segments(
    labelled_df: DataFrame,
    history: DataFrame,
    model: RiskModel,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Compute the confusion matrix and metrics per `dimension` and `segment` on complete records.

    A record's segment is the mode of that column in its customer's history.
    """
    modes_df = materialise(usual_categories(history, dimensions))
    scored_df = model.with_margin(labelled_df, "margin").select(
        CUSTOMER_COL, LABEL_COL, "margin"
    )
    unpivoted_df = unpivot_categories(
        join_lookup(scored_df, modes_df, CUSTOMER_COL),
        dimensions,
        [LABEL_COL, "margin"],
    )
    segment = ifnull("category", lit(MISSING_SEGMENT)).alias("segment")
    group_key = struct(col("feature").alias("dimension"), segment).alias("group")
    segmented_df = materialise(unpivoted_df.select(group_key, LABEL_COL, "margin"))
    metrics_df = compute_all_metrics(segmented_df, "group", "margin", col("margin") > 0)
    return metrics_df.select("group.*", *metrics_df.columns[1:])


def replay_versions(
    records: DataFrame, store: ModelStore, output: str, registry: Registry | None = None
) -> JobResult:
    """Score the valid records with each registered version, and summarise in `<output>/review`.

    `newly_high` and `newly_low` count the predictions that differ from the previous version's.
    They are null unless both models are stored, and a version without a stored model has all-null
    statistics. All versions share one scan.
    """
    spark, registry = records.sparkSession, registry or store.registry
    versions = sorted(
        registry.versions().select("experiment_name", "model_version").collect()
    )

    def load_version(version: Row) -> tuple[Row, RiskModel | None]:
        run = store.registered_run(*version, registry)
        return run, store.load_stored(run)

    loaded_versions = dict(
        zip(map(tuple, versions), map_concurrently(spark, load_version, versions))
    )
    scored_df = check_records(records).valid
    risk_cols = {}
    for i, (version, (_, model)) in enumerate(loaded_versions.items()):
        if model is not None:
            scored_df, risk_cols[version] = model.with_risk(
                scored_df, f"_risk_{i}"
            ), col(f"_risk_{i}")

    def build_stats(experiment: str, version_no: int) -> Column:
        risk = risk_cols[experiment, version_no]
        previous_risk = risk_cols.get((experiment, version_no - 1))
        is_high = credit.is_high_risk(risk)
        change_counts = [lit(None)] * 2
        if previous_risk is not None:
            was_high = credit.is_high_risk(previous_risk)
            change_counts = [
                count_if(is_high & ~was_high),
                count_if(was_high & ~is_high),
            ]
        return struct(count("*"), count_if(is_high), avg(risk), *change_counts)

    valid_count, *stats = scored_df.agg(
        count("*"), *(build_stats(*version) for version in risk_cols)
    ).first()
    stats_by_version = dict(zip(risk_cols, stats))
    rows = [
        (
            *version,
            run.run_id,
            *(
                "unknown" if text is None else text
                for text in (run.run_name, run.model_type)
            ),
            run.started_at.date(),
            model and sorted(model.used_features(), key=records.columns.index),
            *stats_by_version.get(version, [None] * 5),
        )
        for version, (run, model) in loaded_versions.items()
    ]
    review_df = create_local_df(spark, rows, _REVIEW_SCHEMA)
    version_count = write_parquet(review_df.coalesce(1), f"{output}/review")
    return finish_job(
        "Release review", review_df, versions=version_count, valid_records=valid_count
    )
