"""Interpretable quality classifier using a sparse rule ensemble (Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics. The path to each node defines a rule: a
conjunction of threshold conditions. Lasso logistic regression selects and weights a small subset
of the rules, which are then compiled into a single column expression.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, exp, expr, lit, xxhash64

from riskloom.llm.frames import unused_column_prefix
from riskloom.llm.rule_fitting import Split, fit_lasso_logistic, generate_tree_paths
from riskloom.llm.text_statistics import STATISTICS, text_statistics

THRESHOLD = 0.7

_MAX_LOG_ODDS = 10.0


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for fitting the rule ensemble.

    Training uses at most `max_rows` labelled documents, sampled by a hash of their id. A rule has
    up to `depth` conditions and matches at least `min_support` of the rows sampled for its tree.
    A larger `penalty` selects fewer rules.
    """

    max_rows: int = 30_000
    trees: int = 30
    depth: int = 3
    min_support: int = 2
    penalty: float = 0.002
    seed: int = 42


class Condition(NamedTuple):
    """A threshold on one statistic; `operator` is '<=' or '>'."""

    statistic: str
    operator: str
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of high quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, stats_col: str) -> Column:
        """Return the predicted probability as one expression over a `text_statistics` column."""
        log_odds = lit(self.intercept)
        for rule, weight in self.weights.items():
            log_odds += expr(_rule_indicator_sql(rule, stats_col)) * weight
        return 1 / (1 + exp(-log_odds))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add or replace `score` (0 to 1) and `predicted` (1 if `score >= threshold`, else 0).

        Only `text` is read, and null is scored as empty text. Rows are scored independently without
        a shuffle, so `docs` may be a streaming DataFrame.
        """
        stats_col = unused_column_prefix(docs)
        return (
            docs.withColumn(stats_col, text_statistics("text"))
            .withColumn("score", self.probability(stats_col))
            .withColumn("predicted", (col("score") >= threshold).cast("int"))
            .drop(stats_col)
        )

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to the rows that `score` predicts as high quality, leaving columns unchanged."""
        stats_col = unused_column_prefix(docs)
        with_stats = docs.withColumn(stats_col, text_statistics("text"))
        return with_stats.filter(self.probability(stats_col) >= threshold).drop(
            stats_col
        )

    def to_json(self) -> str:
        """Serialize the model to JSON for inspection or storage."""
        rules = [
            {"all_of": rule, "weight": weight} for rule, weight in self.weights.items()
        ]
        return json.dumps({"intercept": self.intercept, "rules": rules})

    @classmethod
    def from_json(cls, json_str: str) -> "RuleEnsemble":
        """Deserialize a model written by `to_json`."""
        payload = json.loads(json_str)
        weights = {
            tuple(map(Condition._make, rule["all_of"])): rule["weight"]
            for rule in payload["rules"]
        }
        return cls(payload["intercept"], weights)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the fixed 25% evaluation split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_rule_ensemble(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents (`doc_id`, `text`) with labels (`doc_id`, `quality`).

    Labels other than 0 and 1, and labels with null ids, are ignored. Multiple labels for a document
    are resolved by majority vote, and ties are dropped. Duplicate documents count once. With no
    negative examples every text scores close to 1, and with only negative examples close to 0. The
    model does not depend on how the inputs are partitioned.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [np.column_stack(batch.columns) for batch in batches]
        if arrays:
            yield pa.record_batch(
                {"model": [_fit(np.vstack(arrays), settings).to_json()]}
            )

    model_rows = (
        _build_training_set(docs, labels, settings)
        .coalesce(1)
        .mapInArrow(fit_partition, "model string")
        .collect()
    )
    if not model_rows:
        return RuleEnsemble(_MAX_LOG_ODDS, {})
    return RuleEnsemble.from_json(model_rows[0].model)


def _build_training_set(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Return the label and statistics of at most `max_rows` documents, in deterministic order."""
    sample_key = xxhash64("doc_id", lit(settings.seed))
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(avg("quality").alias("vote"))
        .filter("vote != 0.5")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(settings.max_rows)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with_stats = labelled.select(
        "doc_id",
        F.round("vote").alias("label"),
        text_statistics("text").alias("statistics"),
    )
    ordered = (
        with_stats.distinct().orderBy(sample_key, "statistics").limit(settings.max_rows)
    )
    return ordered.select("label", "statistics.*")


def _fit(examples: np.ndarray, settings: QualitySettings) -> RuleEnsemble:
    labels, features = examples[:, 0], examples[:, 1:]
    if labels.min() == labels.max():
        return RuleEnsemble(_MAX_LOG_ODDS if labels[0] else -_MAX_LOG_ODDS, {})
    tree_params = settings.trees, settings.depth, settings.min_support, settings.seed
    candidates = {
        _path_to_rule(path): mask
        for path, mask in generate_tree_paths(features, labels, *tree_params)
    }
    rule_matrix = np.array(list(candidates.values()), bool).reshape(-1, len(labels)).T
    # A rule's gradient noise scales as 1/sqrt(n), so small training sets need a larger penalty.
    penalty = settings.penalty + 0.1 / math.sqrt(len(labels))
    intercept, *weights = fit_lasso_logistic(rule_matrix, labels, penalty).tolist()
    ranked_rules = sorted(
        zip(candidates, weights, strict=True), key=lambda pair: -abs(pair[1])
    )
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in ranked_rules if weight}
    )


def _path_to_rule(path: tuple[Split, ...]) -> Rule:
    """Convert a tree path to a rule, keeping the last (tightest) bound per statistic and operator."""
    bounds = {
        (STATISTICS[index], ">" if above else "<="): threshold
        for index, above, threshold in path
    }
    return tuple(
        Condition(*key, threshold) for key, threshold in sorted(bounds.items())
    )


def _rule_indicator_sql(rule: Rule, stats_col: str) -> str:
    """Build a SQL expression that is 1 where the rule matches and 0 otherwise."""
    predicates = (
        f"{stats_col}.{name} {operator} {threshold!r}D"
        for name, operator, threshold in rule
    )
    return f"double({' AND '.join(predicates)})"
