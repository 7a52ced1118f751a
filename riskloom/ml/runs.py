"""Model selection over logged training runs. Only finished runs with a finite ROC-AUC qualify."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    struct,
)

from riskloom.functions.numeric import finite_or_null, is_finite, round_half_even
from riskloom.operators.evaluation import METRIC_COLUMNS

FINISHED = "FINISHED"
FAILED = "FAILED"


def filter_eligible_runs(runs_df: DataFrame) -> DataFrame:
    """Keep finished runs with a finite ROC-AUC."""
    return runs_df.filter((col("status") == FINISHED) & is_finite(col("roc_auc")))


def _serving_sort_key() -> Column:
    """Return the sort key for serving: highest ROC-AUC, with ties broken by the latest run."""
    return struct("roc_auc", "run_id")


def get_best_run_per_group(runs_df: DataFrame, group_col: str) -> DataFrame:
    """Return the full row of the best eligible run in each group, by the serving sort key."""
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(_serving_sort_key().desc())
    )
    return (
        filter_eligible_runs(runs_df)
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_serving_runs(runs_df: DataFrame) -> DataFrame:
    """Return the name, type and metrics of the run that scoring would load for each experiment."""
    return get_best_run_per_group(runs_df, "experiment_name").select(
        "experiment_name",
        "run_id",
        *(
            coalesce(name, lit("unknown")).alias(name)
            for name in ("run_name", "model_type")
        ),
        *(finite_or_null(col(name)).alias(name) for name in METRIC_COLUMNS),
    )


def get_champion_runs(runs_df: DataFrame) -> DataFrame:
    """Return the runs that were the best in their experiment at the time they ended."""
    cumulative_window = Window.partitionBy("experiment_name").orderBy("ended_at")
    return (
        filter_eligible_runs(runs_df)
        .filter("ended_at IS NOT NULL")
        .withColumn(
            "_leader", F.max(_serving_sort_key()).over(cumulative_window)["run_id"]
        )
        .filter("_leader = run_id")
        .drop("_leader")
    )


def _training_rank(*group_cols: str) -> Column:
    """Rank runs for training: highest ROC-AUC first, with ties broken by the earliest run."""
    return row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("roc_auc"), "run_id")
    )


def flag_best_runs(runs_df: DataFrame) -> DataFrame:
    """Add `is_best`, true for the run that training would select. Expects one row per run."""
    return runs_df.withColumn("is_best", isnotnull("roc_auc") & (_training_rank() == 1))


def compare_runs(runs_df: DataFrame) -> DataFrame:
    """Rank each session's runs by unrounded ROC-AUC and round their metrics to 4 decimals."""
    ranked_df = filter_eligible_runs(runs_df).withColumn(
        "model_rank", _training_rank("session_id")
    )
    return ranked_df.select(
        "run_id",
        "session_id",
        "model_type",
        *(
            round_half_even(finite_or_null(col(name)), 4).alias(name)
            for name in METRIC_COLUMNS
        ),
        "model_rank",
        expr("model_rank = 1").alias("is_best"),
    )


def assign_new_versions(runs_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Assign the experiment's next model version to the best run of each unregistered session."""
    session_keys = ["experiment_name", "session_id"]
    latest_versions_df = registry_df.groupBy("experiment_name").agg(
        F.max("model_version").alias("_last")
    )
    version_offset = row_number().over(
        Window.partitionBy("experiment_name").orderBy("run_id")
    )
    return (
        filter_eligible_runs(runs_df)
        .withColumn("_rank", _training_rank(*session_keys))
        .filter("_rank = 1")
        .join(registry_df, session_keys, "left_anti")
        .join(latest_versions_df, "experiment_name", "left")
        .withColumn("model_version", version_offset + coalesce("_last", lit(0)))
        .select(*registry_df.columns)
    )
