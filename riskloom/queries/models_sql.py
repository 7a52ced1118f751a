"""DuckDB reference SQL for the model evaluation and registry queries."""

from riskloom.queries.scoring_sql import IS_VALID, TREE_RISKS
from riskloom.queries.shared_sql import (
    CANDIDATE_RUNS,
    FEATURES,
    HAS_ALL_FEATURES,
    LOG_ODDS,
    PROBABILITY,
    SERVED_MODEL,
    TIER,
    rounded,
    with_served_risk,
)

_METRICS = ("accuracy", "precision_score", "recall_score", "f1_score", "roc_auc")

_USABLE = f"""usable AS (
    SELECT * FROM scoring_records JOIN risk_labels USING (customer_id)
    WHERE is_high_risk IN (0, 1) AND {HAS_ALL_FEATURES})"""

_LINEAR_SCORES = f"""{_USABLE},
linear AS (
    SELECT run_id, intercept, weights FROM model_runs
    WHERE status = 'FINISHED' AND model_type = 'logistic_regression' AND isfinite(intercept)),
scores AS (
    SELECT run_id, is_high_risk = 1 AS positive, {LOG_ODDS} AS z
    FROM (SELECT * EXCLUDE (model), unnest(model)
          FROM (SELECT *, unnest((SELECT list(l) FROM linear l)) AS model FROM usable)))"""

CLASSIFICATION_METRICS = f"""
WITH {_LINEAR_SCORES},
confusion AS (
    SELECT run_id,
           count(*) FILTER (z > 0 AND positive) AS tp,
           count(*) FILTER (z > 0 AND NOT positive) AS fp,
           count(*) FILTER (z <= 0 AND positive) AS fn,
           count(*) FILTER (z <= 0 AND NOT positive) AS tn
    FROM linear LEFT JOIN scores USING (run_id) GROUP BY run_id)
SELECT run_id, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
       tn AS true_negatives, if(tp + tn = 0, 0, (tp + tn) / (tp + fp + fn + tn)) AS accuracy,
       if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
       if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score
FROM confusion
"""

ROC_AUCS = f"""
WITH {_LINEAR_SCORES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id ORDER BY z)
              + (count(*) OVER (PARTITION BY run_id, z) - 1) / 2 AS mid_rank
    FROM scores),
aucs AS (
    SELECT run_id, count(*) FILTER (positive) AS positives,
           count(*) FILTER (NOT positive) AS negatives,
           (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc
    FROM linear LEFT JOIN ranked USING (run_id) GROUP BY run_id)
SELECT *, roc_auc IS NOT NULL
          AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, run_id) = 1 AS is_best
FROM aucs
"""

ROC_CURVE = f"""
WITH {_USABLE}, {SERVED_MODEL},
cutoffs AS (
    SELECT round_even(p * 10000, 0)::INT AS cutoff_bp,
           count(*) FILTER (is_high_risk = 1) AS positives,
           count(*) FILTER (is_high_risk = 0) AS negatives
    FROM {with_served_risk("usable")} GROUP BY 1)
SELECT cutoff_bp,
       sum(positives) OVER (ORDER BY cutoff_bp DESC)::BIGINT AS true_positives,
       sum(negatives) OVER (ORDER BY cutoff_bp DESC)::BIGINT AS false_positives,
       true_positives / nullif(sum(positives) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(sum(negatives) OVER (), 0) AS false_positive_rate
FROM cutoffs
"""

TIER_RISK_RATES = f"""
WITH {_USABLE}, {SERVED_MODEL}
SELECT {TIER}, count(*) AS record_count, avg(p) AS predicted_rate,
       avg(is_high_risk) AS observed_rate
FROM {with_served_risk("usable")} GROUP BY tier
"""

_FINITE_METRICS = {name: f"if(isfinite({name}), {name}, NULL)" for name in _METRICS}

RUN_COMPARISON = f"""
WITH {CANDIDATE_RUNS}
SELECT run_id, session_id, model_type,
       {", ".join(f"{rounded(value, 4)} AS {name}" for name, value in _FINITE_METRICS.items())},
       row_number() OVER (PARTITION BY session_id ORDER BY c.roc_auc DESC, run_id)::INT
           AS model_rank,
       model_rank = 1 AS is_best
FROM contenders c
"""

MODEL_VERSIONS = f"""
WITH {CANDIDATE_RUNS},
winners AS (
    SELECT DISTINCT ON (experiment_name, session_id) * FROM contenders
    ORDER BY roc_auc DESC, run_id)
SELECT experiment_name,
       row_number() OVER (PARTITION BY experiment_name ORDER BY run_id)::INT AS model_version,
       session_id, run_id, model_type, roc_auc,
       run_id = max(run_id) OVER (PARTITION BY experiment_name) AS is_latest
FROM winners
"""

SERVED_RUNS = f"""
WITH {CANDIDATE_RUNS}
SELECT DISTINCT ON (experiment_name) experiment_name, run_id,
       coalesce(run_name, 'unknown') AS run_name, coalesce(model_type, 'unknown') AS model_type,
       {", ".join(f"{value} AS {name}" for name, value in _FINITE_METRICS.items())}
FROM contenders c ORDER BY c.roc_auc DESC, run_id DESC
"""

SEGMENT_PERFORMANCE = f"""
WITH {SERVED_MODEL}, {_USABLE},
usual AS (
    SELECT DISTINCT ON (customer_id, dimension) customer_id, dimension, category
    FROM (UNPIVOT transaction_history ON channel_id, product_category
          INTO NAME dimension VALUE category)
    GROUP BY ALL ORDER BY count(*) DESC, category),
scores AS (
    SELECT customer_id, is_high_risk = 1 AS positive, {LOG_ODDS} AS z,
           unnest(['channel_id', 'product_category']) AS dimension
    FROM (SELECT *, unnest(model) FROM (SELECT *, (SELECT s FROM served s) AS model FROM usable))),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY dimension, segment ORDER BY z)
              + (count(*) OVER (PARTITION BY dimension, segment, z) - 1) / 2 AS mid_rank
    FROM (SELECT *, coalesce(category, '(none)') AS segment
          FROM scores LEFT JOIN usual USING (customer_id, dimension)))
SELECT dimension, segment,
       count(*) FILTER (z > 0 AND positive) AS true_positives,
       count(*) FILTER (z > 0 AND NOT positive) AS false_positives,
       count(*) FILTER (z <= 0 AND positive) AS false_negatives,
       count(*) FILTER (z <= 0 AND NOT positive) AS true_negatives,
       (avg(mid_rank) FILTER (positive) - (true_positives + false_negatives + 1) / 2)
           / nullif(false_positives + true_negatives, 0) AS roc_auc
FROM ranked GROUP BY dimension, segment
"""

_WEIGHTED_FEATURES = ", ".join(
    f"if(isfinite(weights.{name}) AND weights.{name} != 0, '{name}', NULL)"
    for name in FEATURES
)

VERSION_REVIEW = f"""
WITH RECURSIVE versions AS (
    SELECT model_version, model_runs.* FROM ({MODEL_VERSIONS}) JOIN model_runs USING (run_id)),
linear AS (SELECT * FROM versions WHERE model_type = 'logistic_regression' AND isfinite(intercept)),
chosen AS (
    SELECT run_id, model_type FROM versions SEMI JOIN model_trees USING (run_id)
    WHERE model_type IN ('decision_tree', 'random_forest', 'gradient_boosting')),
{TREE_RISKS},
loadable AS (
    SELECT run_id, [{_WEIGHTED_FEATURES}] AS used FROM linear
    UNION ALL
    SELECT run_id, list(feature) FROM trees LEFT JOIN tree_nodes USING (tree_id) GROUP BY run_id),
described AS (
    SELECT *, lag(loadable.run_id) OVER (PARTITION BY experiment_name ORDER BY model_version)
              AS previous_run
    FROM versions LEFT JOIN loadable USING (run_id)),
risks AS (
    SELECT * FROM (SELECT record_id, run_id, p FROM tree_risks
                   UNION ALL
                   SELECT record_id, run_id, {PROBABILITY}
                   FROM (SELECT *, unnest(model) FROM (
                       SELECT *, unnest((SELECT list(l) FROM linear l)) AS model
                       FROM scoring_records)))
    WHERE record_id IN (SELECT record_id FROM scoring_records WHERE {IS_VALID})),
figures AS (
    SELECT d.run_id, count(own.p) AS record_count, count(*) FILTER (own.p > 0.5) AS high_risk_count,
           avg(own.p) AS mean_probability,
           if(previous_run IS NULL, NULL, count(*) FILTER (own.p > 0.5 AND earlier.p <= 0.5))
               AS newly_high,
           if(previous_run IS NULL, NULL, count(*) FILTER (own.p <= 0.5 AND earlier.p > 0.5))
               AS newly_low
    FROM described d LEFT JOIN risks own ON own.run_id = d.run_id
    LEFT JOIN risks earlier ON earlier.run_id = previous_run AND earlier.record_id = own.record_id
    WHERE used IS NOT NULL GROUP BY d.run_id, previous_run)
SELECT experiment_name, model_version, run_id, coalesce(run_name, 'unknown') AS run_name,
       coalesce(model_type, 'unknown') AS model_type, started_at::DATE AS training_date,
       if(used IS NULL, NULL, list_filter({list(FEATURES)}, lambda name: list_contains(used, name)))
           AS features,
       figures.* EXCLUDE (run_id)
FROM described LEFT JOIN figures USING (run_id)
"""
