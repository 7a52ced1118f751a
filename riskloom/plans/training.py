"""Training jobs: prepare the feature matrix, tune and compare model families, and register the best."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from riskloom.functions import credit
from riskloom.functions.columns import numeric_columns, id_columns
from riskloom.functions.numeric import round_half_even
from riskloom.ml import runs as run_log
from riskloom.ml.families import MODEL_FAMILIES, ParamGrid
from riskloom.ml.models import with_predicted_risk
from riskloom.ml.stages import CalendarFeatures, FiniteNumbers, WoeEncoder
from riskloom.ml.store import SERVED_EXPERIMENT, ModelStore, Run, new_session_id
from riskloom.ml.tuning import PARALLEL_FITS, TrainingSet, TuningResult
from riskloom.operators import evaluation
from riskloom.operators.aggregates import AGGREGATE_COLUMNS, value_statistics
from riskloom.operators.checks import require_columns
from riskloom.operators.cleaning import is_complete, nullify_non_finite
from riskloom.operators.evaluation import CONFUSION_COLUMNS, METRIC_COLUMNS
from riskloom.operators.joins import EXPECTED_ROWS, expected_rows_agg, join_lookup
from riskloom.operators.labels import attach_labels, filter_binary_labels, require_label
from riskloom.operators.rfm import RFM_COLUMNS, compute_rfm
from riskloom.operators.splitting import SplitSettings, assign_splits, split_sizes
from riskloom.plans.features import EVIDENCE_CATEGORIES
from riskloom.plans.result import JobResult, finish_job
from riskloom.schemas import (
    CLUSTER_COL,
    CUSTOMER_COL,
    ID_COLUMNS,
    LABEL_COL,
    RISK_COL,
    ROW_ID_COLUMNS,
)
from riskloom.session import map_concurrently, run_concurrently
from riskloom.sources.scratch import materialise, staged
from riskloom.sources.tables import create_local_df, write_csv

log = logging.getLogger(__name__)

_NON_FEATURE_COLUMNS = (*ID_COLUMNS, *ROW_ID_COLUMNS, CLUSTER_COL)


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training job.

    `grids` maps each model family, in order, to its parameter grid, or None for the default grid.
    If `features` is unset, all numeric columns are used except IDs, the cluster, the label and `exclude`.

    Each fit makes many passes over the data. Set `max_fit_rows` (disabled by default) to tune and fit
    on a sample of roughly that many training rows. The test set is never sampled.
    """

    grids: Mapping[str, ParamGrid | None] = field(
        default_factory=lambda: dict.fromkeys(MODEL_FAMILIES)
    )
    features: Sequence[str] | None = None
    exclude: Sequence[str] = ()
    label_col: str = LABEL_COL
    split: SplitSettings = SplitSettings()
    class_weighted: bool = True
    experiment: str = SERVED_EXPERIMENT
    parallel_fits: int = PARALLEL_FITS
    max_fit_rows: int | None = None

    def features_of(self, df: DataFrame) -> list[str]:
        """Return the ordered feature column names for `df`."""
        if self.features is not None:
            require_columns(df, self.features)
            return list(self.features)
        excluded = {*_NON_FEATURE_COLUMNS, *self.exclude, self.label_col}
        return [name for name in numeric_columns(df) if name not in excluded]


class TrainedRun(NamedTuple):
    """A completed run with its tuned model, test-set confusion matrix counts and metrics."""

    run: Run
    tuned: TuningResult
    measures: Mapping[str, float]


def engineer_labelled_rows(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every transaction with all numeric features and its customer's label, if known.

    Aggregates, RFM metrics and the label are combined per customer, then joined to the transactions once.
    """
    rfm, woe_model = run_concurrently(
        history.sparkSession,
        lambda: compute_rfm(history, also=[*value_statistics(), expected_rows_agg()]),
        lambda: WoeEncoder(EVIDENCE_CATEGORIES).fit(attach_labels(history, labels)),
    )
    customer_metrics = rfm.everyone.select(
        CUSTOMER_COL, *AGGREGATE_COLUMNS, *RFM_COLUMNS, EXPECTED_ROWS
    )
    customers = materialise(
        customer_metrics.join(filter_binary_labels(labels), CUSTOMER_COL, "left")
    )
    transactions = PipelineModel([FiniteNumbers(), CalendarFeatures()]).transform(
        history
    )
    return woe_model.transform(
        join_lookup(transactions, customers, CUSTOMER_COL)
    ).select(
        *transactions.columns,
        *AGGREGATE_COLUMNS,
        *woe_model.getOutputCols(),
        *RFM_COLUMNS,
        LABEL_COL,
    )


def prepare_matrix(
    df: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    persist_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> JobResult:
    """Select the IDs, label and features of rows with a 0/1 label and no missing features.

    `persist_fn` can materialise the selected columns so that counts and later reads do not recompute them.
    """
    require_label(df, settings.label_col)
    features = settings.features_of(df)
    split_cols = (settings.split.group_col, *settings.split.latest_by)
    selected_cols = (*id_columns(df), *split_cols, settings.label_col, *features)
    selected_df = persist_fn(
        nullify_non_finite(
            df.select(*dict.fromkeys(name for name in selected_cols if name))
        )
    )
    label = col(settings.label_col)
    has_label = label.isNotNull() & label.isin(0, 1)
    has_features = is_complete(features)
    valid_count, unlabelled_count, incomplete_count = selected_df.agg(
        count_if(has_label & has_features),
        count_if(~has_label),
        count_if(has_label & ~has_features),
    ).first()
    return finish_job(
        "Training matrix",
        selected_df.filter(has_label & has_features),
        features=features,
        rows=valid_count,
        rows_without_label=unlabelled_count,
        rows_with_missing_features=incomplete_count,
    )


def split_matrix(
    df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> JobResult:
    """Run `prepare_matrix`, then assign each row to the test set or a training fold.

    Counting and splitting scan the matrix three times, so it is staged first to run the joins
    upstream of `df` only once.
    """
    matrix, report = prepare_matrix(df, settings, staged)
    key_cols = id_columns(matrix) or matrix.columns
    split_df = assign_splits(matrix, key_cols, settings.split, settings.label_col)
    return finish_job(
        "Split",
        split_df,
        **report,
        class_counts=split_sizes(split_df, settings.label_col),
    )


def _evaluate_model(
    model: PipelineModel, split_df: DataFrame, label_col: str
) -> dict[str, float]:
    predictions = with_predicted_risk(model, split_df.filter("split_name = 'test'"))
    scored_df = materialise(
        predictions.select(lit(0).alias("model"), label_col, RISK_COL)
    )
    predicted_label = credit.is_high_risk(col(RISK_COL))
    metrics = evaluation.classification_metrics(
        scored_df, "model", predicted_label, label_col
    ).first()
    if metrics is None:
        raise ValueError("There are no test rows to measure the model on")
    auc = evaluation.roc_auc(scored_df, "model", RISK_COL, label_col).first()
    return {**metrics.asDict(), "roc_auc": auc.roc_auc}


def _sample_training_rows(split_df: DataFrame, max_rows: int | None) -> DataFrame:
    train_df = split_df.filter("split_name = 'train'")
    if max_rows is None:
        return train_df
    return train_df.filter(
        pmod(xxhash64("deal_no"), lit(max(train_df.count(), 1))) < max_rows
    )


def train_families(
    split_df: DataFrame,
    features: Sequence[str],
    store: ModelStore,
    settings: TrainingSettings,
) -> list[TrainedRun]:
    """Tune, evaluate, save and log each model family concurrently on the output of `split_matrix`.

    Unknown families are skipped, and failed fits are logged without stopping the others. Raises
    `RuntimeError` if no model is trained successfully.
    """
    for unknown_family in settings.grids.keys() - MODEL_FAMILIES.keys():
        log.warning("Skipping the unknown model family %r", unknown_family)
    session_id = new_session_id()
    family_names = [name for name in settings.grids if name in MODEL_FAMILIES]
    runs = [
        Run(session_id + offset, session_id, settings.experiment, name)
        for offset, name in enumerate(family_names, start=1)
    ]
    common_params = {
        "test_size": settings.split.test_share,
        "seed": settings.split.seed,
    }

    def train_family(training_set: TrainingSet, run: Run) -> TrainedRun | None:
        try:
            tuned = training_set.tune(
                MODEL_FAMILIES[run.model_type], settings.grids[run.model_type]
            )
            test_results = _evaluate_model(tuned.model, split_df, settings.label_col)
        except Exception as error:
            log.exception("Training %s failed", run.model_type)
            store.log_failed(run, common_params, error)
            return None
        metrics = {name: test_results[name] for name in METRIC_COLUMNS}
        store.log_finished(
            run, tuned.model, {**tuned.settings, **common_params}, metrics
        )
        return TrainedRun(run, tuned, test_results)

    with TrainingSet(
        _sample_training_rows(split_df, settings.max_fit_rows),
        features,
        settings.label_col,
        seed=settings.split.seed,
        class_weighted=settings.class_weighted,
        parallel_fits=settings.parallel_fits,
    ) as training_set:
        results = map_concurrently(
            split_df.sparkSession, lambda run: train_family(training_set, run), runs
        )
    trained_runs = [result for result in results if result is not None]
    if not trained_runs:
        raise RuntimeError(
            f"No model could be trained; see the run log in {store.path}"
        )
    return trained_runs


def _build_comparison(
    spark: SparkSession,
    trained_runs: Sequence[TrainedRun],
    class_counts: Mapping[str, Mapping[int, int]],
) -> DataFrame:
    """Rank runs by unrounded test ROC-AUC, breaking ties by the order the families are listed in."""
    ranked_runs = sorted(
        trained_runs, key=lambda trained_run: -(trained_run.measures["roc_auc"] or 0)
    )
    rows = [
        (
            trained_run.run.model_type,
            sum(class_counts["train"].values()),
            sum(class_counts["test"].values()),
            json.dumps(trained_run.tuned.settings),
            *(
                trained_run.measures[name]
                for name in (*CONFUSION_COLUMNS, *METRIC_COLUMNS)
            ),
            rank,
            rank == 1,
        )
        for rank, trained_run in enumerate(ranked_runs, start=1)
    ]
    schema_fields = [
        "model_type string, train_rows bigint, test_rows bigint, best_params string",
        *(f"{name} bigint" for name in CONFUSION_COLUMNS),
        *(f"{name} double" for name in METRIC_COLUMNS),
        "model_rank int, is_best boolean",
    ]
    return create_local_df(spark, rows, ", ".join(schema_fields)).withColumns(
        {name: round_half_even(col(name), 4) for name in METRIC_COLUMNS}
    )


def train_and_compare(
    df: DataFrame, store_path: str, settings: TrainingSettings = TrainingSettings()
) -> JobResult:
    """Train every model family on a labelled DataFrame and return the model comparison.

    Saves each run and its model to the store, registers the best model as a new version in
    `registry`, and finally writes the comparison to `comparison` as CSV with a header.
    """
    spark = df.sparkSession
    store = ModelStore(spark, store_path)
    split_df, report = split_matrix(df, settings)
    trained_runs = train_families(split_df, report["features"], store, settings)
    comparison = _build_comparison(spark, trained_runs, report["class_counts"])
    store.registry.register(store.runs())
    write_csv(comparison.coalesce(1), f"{store_path}/comparison")
    return finish_job(
        "Training", comparison, **report, best_model=comparison.first().model_type
    )


def report_logged_runs(runs: DataFrame, output_path: str) -> JobResult:
    """Write each session's ranked runs to `<output_path>/comparison` as CSV. Fails if no run is eligible."""
    comparison = run_log.compare_runs(runs)
    if comparison.isEmpty():
        raise ValueError("No logged run is finished and has a ROC-AUC")
    return finish_job(
        "Run comparison",
        comparison,
        runs=write_csv(comparison, f"{output_path}/comparison"),
    )
