"""DuckDB reference queries for training data preparation."""

from riskloom.queries.shared_sql import (
    FITTED_STATE,
    HISTORY,
    LABELLED,
    RFM,
    engineered_features_sql,
    percent,
)

CLASS_WEIGHTS = f"""
WITH {HISTORY}, {LABELLED}
SELECT is_high_risk, count(*) AS row_count,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM labelled GROUP BY is_high_risk
"""

LABEL_DISTRIBUTION = f"""
WITH {HISTORY}, {LABELLED},
counts AS (
    SELECT 'customer' AS grain, is_high_risk, count(*) AS row_count
    FROM risk_labels WHERE is_high_risk IN (0, 1) GROUP BY is_high_risk
    UNION ALL
    SELECT 'transaction', is_high_risk, count(*) FROM labelled GROUP BY is_high_risk)
SELECT *, {percent("row_count", "sum(row_count) OVER same_grain")} AS percent_of_grain,
       max(row_count) OVER same_grain / min(row_count) OVER same_grain AS imbalance_ratio,
       imbalance_ratio > 3 AS imbalanced
FROM counts WINDOW same_grain AS (PARTITION BY grain)
"""

TRAINING_MATRIX = f"""
WITH {FITTED_STATE}, {RFM}, {engineered_features_sql("history")}
SELECT transaction_id, is_high_risk,
       e.* EXCLUDE (
           transaction_id, batch_id, account_id, subscription_id, customer_id, currency_code,
           provider_id, product_id, product_category, channel_id, transaction_start_time,
           time_period),
       recency, frequency, monetary
FROM engineered e
JOIN risk_labels l ON l.customer_id = e.customer_id
JOIN rfm r ON r.customer_id = e.customer_id
WHERE is_high_risk IN (0, 1) AND transaction_start_time IS NOT NULL
  AND amount + transaction_value + country_code + pricing_strategy + fraud_result IS NOT NULL
"""
