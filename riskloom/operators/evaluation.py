"""Binary classification metrics. Class 1 (high risk) is the positive class.

Scores from multiple models are passed in one long-format DataFrame, so all models share each scan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, rint, try_divide

from riskloom.functions.numeric import safe_ratio
from riskloom.operators.ranking import with_running_total
from riskloom.schemas import LABEL_COL

CONFUSION_COLUMNS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
METRIC_COLUMNS = ("accuracy", "precision_score", "recall_score", "f1_score", "roc_auc")


def classification_metrics(
    scored: DataFrame, model_col: str, predicted: Column, label_col: str = LABEL_COL
) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1 (0 if undefined)."""
    actual = col(label_col) == 1
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return (
        scored.groupBy(model_col)
        .agg(
            *(
                count_if(cond).alias(name)
                for cond, name in zip(conditions, CONFUSION_COLUMNS)
            )
        )
        .withColumns(
            {
                "accuracy": safe_ratio(tp + tn, tp + fp + fn + tn),
                "precision_score": safe_ratio(tp, tp + fp),
                "recall_score": safe_ratio(tp, tp + fn),
                "f1_score": safe_ratio(2 * tp, 2 * tp + fp + fn),
            }
        )
    )


def _class_counts(label_col: str) -> list[Column]:
    label = col(label_col)
    return [
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
    ]


def roc_auc(
    scored: DataFrame, model_col: str, score_col: str, label_col: str = LABEL_COL
) -> DataFrame:
    """Compute each model's exact ROC-AUC: the fraction of positive-negative pairs ranked correctly.

    Ties count as half, and the result is null unless both classes are present. Pairs are never
    materialised: the positives at each distinct score are multiplied by the cumulative count of
    negatives with lower scores.
    """
    score_counts_df = scored.groupBy(model_col, score_col).agg(
        *_class_counts(label_col)
    )
    return _aggregate_roc_auc(score_counts_df, model_col, score_col)


def roc_auc_from_counts(
    counts_df: DataFrame, model_col: str, score_col: str
) -> DataFrame:
    """Compute `roc_auc` from pre-aggregated `positives` and `negatives` counts per score."""
    totals = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    return _aggregate_roc_auc(
        counts_df.groupBy(model_col, score_col).agg(*totals), model_col, score_col
    )


def _aggregate_roc_auc(
    score_counts_df: DataFrame, model_col: str, score_col: str
) -> DataFrame:
    negatives_below = col("weight_before") + col("negatives") / 2
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    concordant_pairs = F.sum(col("positives") * negatives_below)
    return (
        with_running_total(score_counts_df, model_col, score_col, "negatives")
        .groupBy(model_col)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
                "roc_auc"
            ),
        )
    )


def compute_all_metrics(
    scored: DataFrame,
    group_col: str,
    score_col: str,
    predicted: Column,
    label_col: str = LABEL_COL,
) -> DataFrame:
    """Join `classification_metrics` and `roc_auc` per group. `scored` is scanned more than once."""
    auc_df = roc_auc(scored, group_col, score_col, label_col).select(
        group_col, "roc_auc"
    )
    return classification_metrics(scored, group_col, predicted, label_col).join(
        auc_df, group_col
    )


def roc_curve(
    scored: DataFrame, risk_col: str, label_col: str = LABEL_COL
) -> DataFrame:
    """Compute true and false positive counts and rates at each probability threshold.

    Probabilities at or above `cutoff_bp` / 10,000 are classified as positive. They are rounded to
    their published precision, so the unpartitioned window processes at most 10,001 rows.
    """
    cutoff = rint(col(risk_col) * 10_000).cast("int").alias("cutoff_bp")
    desc_window = Window.orderBy(desc("cutoff_bp"))
    cumulative_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def cumulative_rate(count_col: str) -> Column:
        return try_divide(
            F.sum(count_col).over(cumulative_window),
            F.sum(count_col).over(total_window),
        )

    return (
        scored.groupBy(cutoff)
        .agg(*_class_counts(label_col))
        .select(
            "cutoff_bp",
            F.sum("positives").over(cumulative_window).alias("true_positives"),
            F.sum("negatives").over(cumulative_window).alias("false_positives"),
            cumulative_rate("positives").alias("true_positive_rate"),
            cumulative_rate("negatives").alias("false_positive_rate"),
        )
    )
