"""File-based store for logged training runs and their models, and the model version registry."""

import json
import logging
import math
import threading
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import StructType

from riskloom.functions.calendar import timestamp_ntz_literal
from riskloom.functions.numeric import is_finite
from riskloom.ml import runs as run_log
from riskloom.ml.families import MODEL_FAMILIES, LOGISTIC_REGRESSION
from riskloom.ml.models import LinearModel, RiskModel, SavedPipeline, StoredTrees
from riskloom.session import map_concurrently
from riskloom.sources.filesystem import exists, find_data_file
from riskloom.sources.scratch import materialise
from riskloom.sources.stored import KeyedTable
from riskloom.sources.tables import create_local_df, read_table, table_path

log = logging.getLogger(__name__)

SERVED_EXPERIMENT = "checkout"
MAX_MODELS = 100_000

_TREE_TYPES = tuple(name for name in MODEL_FAMILIES if name != LOGISTIC_REGRESSION.name)
_RUN_SCHEMA = (
    "run_id bigint, session_id bigint, experiment_name string, run_name string, status string, "
    "model_type string, started_at timestamp_ntz, ended_at timestamp_ntz, params string, "
    "accuracy double, precision_score double, recall_score double, f1_score double, "
    "roc_auc double, model_path string, features array<string>, error string"
)
_REGISTRY_SCHEMA = (
    "experiment_name string, model_version int, session_id bigint, run_id bigint, "
    "model_type string, roc_auc double"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all timestamps in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def new_session_id() -> int:
    """Return epoch microseconds as an increasing session id. Its runs use the ids that follow."""
    return time.time_ns() // 1000


@dataclass(frozen=True)
class Run:
    """A training run that has started."""

    run_id: int
    session_id: int
    experiment: str
    model_type: str
    started_at: datetime = field(default_factory=utc_now)


class ServingInterval(NamedTuple):
    """The half-open interval [`start`, `end`) during which a run was its experiment's champion."""

    run: Row
    start: datetime
    end: datetime

    def overlaps(self, range_start: datetime, range_end: datetime) -> bool:
        """Return whether the interval overlaps the closed range [`range_start`, `range_end`]."""
        return self.start <= range_end and range_start < self.end

    def covers(self, timestamp: Column) -> Column:
        """Return a boolean column that is true where `timestamp` falls within the interval."""
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end)
        )


class ModelStore:
    """A directory holding the `model_runs` table and the runs' models in one of three formats.

    The training job saves Spark ML pipelines under `models/`. Logistic regression runs, including
    the training job's, store their `intercept` and `weights` in the run log. Externally trained
    trees are stored in the `model_trees` table. The `registry` assigns a version to the best run
    of each training session.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.registry = Registry(spark, f"{path}/registry")
        self._appending = threading.Lock()

    def runs(self) -> DataFrame:
        """Read the current run log, merging the schemas of all writers."""
        path = table_path(self.path, "model_runs")
        if not (exists(self.spark, path) and find_data_file(self.spark, path)):
            return create_local_df(self.spark, [], _RUN_SCHEMA)
        return self.spark.read.parquet(path, mergeSchema=True)

    def log_finished(
        self,
        run: Run,
        model: PipelineModel,
        params: Mapping,
        metrics: Mapping[str, float],
    ) -> None:
        """Save the model before logging the run, so that a logged model can always be loaded."""
        model_path = f"models/{run.run_id}"
        model.write().save(f"{self.path}/{model_path}")
        assembler, classifier = model.stages
        features = assembler.getInputCols()
        entry_df = self._entry(
            run,
            run_log.FINISHED,
            params,
            **metrics,
            model_path=model_path,
            features=features,
        )
        if run.model_type == LOGISTIC_REGRESSION.name:
            weights = zip(
                features, classifier.coefficients.toArray().tolist(), strict=True
            )
            weights_struct = struct(
                *(lit(weight).alias(name) for name, weight in weights)
            )
            entry_df = entry_df.withColumns(
                {"intercept": lit(classifier.intercept), "weights": weights_struct}
            )
        self._append(entry_df)
        log.info(
            "Run %d of %s finished: %s %s", run.run_id, run.model_type, params, metrics
        )

    def log_failed(self, run: Run, params: Mapping, error: Exception) -> None:
        """Log a failed run and its error."""
        self._append(self._entry(run, run_log.FAILED, params, error=str(error)))

    def _entry(
        self, run: Run, status: str, params: Mapping, **extra_fields
    ) -> DataFrame:
        fields = {
            "run_id": run.run_id,
            "session_id": run.session_id,
            "experiment_name": run.experiment,
            "run_name": run.model_type,
            "status": status,
            "model_type": run.model_type,
            "started_at": run.started_at,
            "ended_at": utc_now(),
            "params": json.dumps(params),
            **extra_fields,
        }
        schema = StructType.fromDDL(_RUN_SCHEMA)
        return create_local_df(
            self.spark, [[fields.get(name) for name in schema.names]], schema
        )

    def _append(self, entry_df: DataFrame) -> None:
        with self._appending:
            entry_df.write.mode("append").parquet(table_path(self.path, "model_runs"))

    def _experiment(self, experiment: str) -> DataFrame:
        return self.runs().filter(col("experiment_name") == experiment)

    def _trees(self) -> DataFrame | None:
        table_exists = exists(self.spark, table_path(self.path, "model_trees"))
        return (
            read_table(self.spark, self.path, "model_trees") if table_exists else None
        )

    def load(self, run: Row) -> RiskModel:
        """Load the model for a run log row. Raises `ValueError` if its trees are not stored."""
        model = self.load_stored(run)
        if model is None:
            has_weights = run.asDict().get("weights") is not None
            if not has_weights and run.model_type in _TREE_TYPES:
                raise ValueError(
                    f"Run {run.run_id} is a {run.model_type} without stored trees"
                )
            if not has_weights:
                log.warning(
                    "Run %d has no weights, so it gives every record one score",
                    run.run_id,
                )
            model = LinearModel(run)
        model.version = self.registry.version_of(run.run_id)
        return model

    def load_stored(self, run: Row) -> RiskModel | None:
        """Load the run's model, or return None if it has no pipeline, trees or finite intercept."""
        run_fields = run.asDict()
        if run_fields.get("model_path"):
            return SavedPipeline(
                run, PipelineModel.load(f"{self.path}/{run.model_path}")
            )
        if run.model_type == LOGISTIC_REGRESSION.name:
            intercept = run_fields.get("intercept")
            return (
                LinearModel(run)
                if intercept is not None and math.isfinite(intercept)
                else None
            )
        all_trees_df = self._trees() if run.model_type in _TREE_TYPES else None
        if all_trees_df is None:
            return None
        trees_df = all_trees_df.filter(col("run_id") == run.run_id)
        return None if trees_df.isEmpty() else StoredTrees(run, trees_df)

    def load_version(self, experiment: str, version: int | None = None) -> RiskModel:
        """Load a registered model version, by default the latest. Raises `ValueError` if not found."""
        return self.load(self.registered_run(experiment, version))

    def registered_run(
        self,
        experiment: str,
        version: int | None = None,
        registry: "Registry | None" = None,
    ) -> Row:
        """Return the run log row for a version in `registry`, which defaults to the store's own."""
        version_filter = (
            col("is_latest") if version is None else col("model_version") == version
        )
        versions_df = (registry or self.registry).versions()
        entry = versions_df.filter(
            version_filter & (col("experiment_name") == experiment)
        ).first()
        if entry is None:
            raise ValueError(
                f"No version {version or 'at all'} of {experiment!r} is registered"
            )
        return self.runs().filter(col("run_id") == entry.run_id).first()

    def stored_models(self, experiment: str = SERVED_EXPERIMENT) -> list[RiskModel]:
        """Load the stored models, of any family, of the experiment's finished runs, oldest first."""
        finished_df = self._experiment(experiment).filter(
            col("status") == run_log.FINISHED
        )
        models = map_concurrently(
            self.spark, self.load_stored, _collect_runs(finished_df)
        )
        return [model for model in models if model is not None]

    def load_best(self, experiment: str = SERVED_EXPERIMENT) -> RiskModel:
        """Load the experiment's best finished model. Raises `ValueError` if it has none."""
        run = run_log.get_best_run_per_group(
            self._experiment(experiment), "experiment_name"
        ).first()
        if run is None:
            raise ValueError(
                f"Experiment {experiment!r} has no finished run with a ROC-AUC"
            )
        log.info(
            "Serving run %d (%s, ROC-AUC %.4f)", run.run_id, run.model_type, run.roc_auc
        )
        return self.load(run)

    def reigns(self, experiment: str = SERVED_EXPERIMENT) -> list[ServingInterval]:
        """Return the serving intervals of the experiment's champion runs in chronological order."""
        champions = _collect_runs(
            run_log.get_champion_runs(self._experiment(experiment))
        )
        champions.sort(key=lambda run: run.ended_at)
        end_times = [*(run.ended_at for run in champions[1:]), datetime.max]
        return [
            ServingInterval(run, run.ended_at, end)
            for run, end in zip(champions, end_times)
        ]

    def linear_models(self) -> list[LinearModel]:
        """Load all finished logistic regression runs with logged coefficients, across experiments."""
        runs_df = self.runs()
        if "intercept" not in runs_df.columns:
            return []
        is_finished = col("status") == run_log.FINISHED
        is_logistic = col("model_type") == LOGISTIC_REGRESSION.name
        linear_runs_df = runs_df.filter(
            is_finished & is_logistic & is_finite(col("intercept"))
        )
        return [LinearModel(run) for run in _collect_runs(linear_runs_df)]

    def best_tree_models(
        self, families: Sequence[str] = _TREE_TYPES
    ) -> list[RiskModel]:
        """Load the best finished run with stored trees for each tree family, across experiments."""
        runs_df = self.runs().filter(col("model_type").isin(*families))
        trees_df = self._trees()
        is_stored = (
            isnotnull("model_path") if "model_path" in runs_df.columns else lit(False)
        )
        if trees_df is not None:
            is_stored |= col("run_id").isin(trees_df.select("run_id"))
        best_runs = run_log.get_best_run_per_group(
            runs_df.filter(is_stored), "model_type"
        ).collect()
        return map_concurrently(self.spark, self.load, best_runs)


def _collect_runs(runs_df: DataFrame) -> list[Row]:
    """Collect runs, oldest first. The count is capped as each becomes a model in a query plan."""
    rows = runs_df.orderBy("run_id").head(MAX_MODELS + 1)
    if len(rows) > MAX_MODELS:
        raise ValueError(
            f"Cannot hold more than {MAX_MODELS} models at once; archive older runs"
        )
    return rows


class Registry:
    """Model versions numbered per experiment, one for the best run of each training session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = KeyedTable(spark, path, "run_id")

    def _stored(self) -> DataFrame:
        if self._table.exists():
            return self._table.read()
        return create_local_df(self._spark, [], _REGISTRY_SCHEMA)

    def register(self, runs_df: DataFrame) -> int:
        """Register the best run of each unversioned session and return the number added."""
        new_versions_df = materialise(
            run_log.assign_new_versions(runs_df, self._stored())
        )
        return 0 if new_versions_df.isEmpty() else self._table.upsert(new_versions_df)

    def version_of(self, run_id: int) -> int | None:
        """Return the run's model version, or None if it is not registered."""
        entry = (
            self._table.exists()
            and self._table.read().filter(f"run_id = {run_id}").first()
        )
        return entry.model_version if entry else None

    def versions(self) -> DataFrame:
        """Return all versions, with `is_latest` flagging the highest in each experiment."""
        latest_version = F.max("model_version").over(
            Window.partitionBy("experiment_name")
        )
        return self._stored().withColumn(
            "is_latest", col("model_version") == latest_version
        )
