"""DuckDB reference SQL for the feature queries."""

from riskloom.queries.shared_sql import (
    AGGREGATES,
    CALENDAR_COLUMNS,
    CLASS_COUNTS,
    FEED,
    FITTED_STATE,
    HISTORY,
    LABELLED,
    RFM,
    engineered_features_sql,
    aggregates_sql,
)

PROCESSED_TRANSACTIONS = f"""
WITH {HISTORY}
SELECT *, {CALENDAR_COLUMNS}, transaction_start_time::DATE AS transaction_date,
       ln(abs(amount) + 2) AS amount_log, ln(abs(transaction_value) + 2) AS value_log
FROM history
"""

ENGINEERED_HISTORY = f"WITH {FITTED_STATE}, {engineered_features_sql('history')} SELECT * FROM engineered"

ENGINEERED_FEED = f"""
WITH {FITTED_STATE}, {FEED}, {engineered_features_sql("feed")}
SELECT * EXCLUDE (
    arrived_at, batch_id, account_id, subscription_id, currency_code, country_code, provider_id,
    product_id, product_category, channel_id, amount, transaction_value, transaction_start_time,
    pricing_strategy, fraud_result)
FROM engineered
"""


def _category_code_sql(col_name: str) -> str:
    """Return SQL for the index of `t.<col_name>` among the history's sorted distinct string values."""
    return f"""(
    SELECT code FROM (
        SELECT text, row_number() OVER (ORDER BY text) - 1 AS code
        FROM (SELECT DISTINCT coalesce(h.{col_name}::VARCHAR, 'nan') AS text FROM history h))
    WHERE text = coalesce(t.{col_name}::VARCHAR, 'nan'))"""


def _z_score_sql(col_name: str, fit_table: str) -> str:
    """Return SQL for the z-score of `t.<col_name>`, using the statistics of `fit_table`."""
    return f"""(t.{col_name} - (SELECT avg(f.{col_name}) FROM {fit_table} f))
    / (SELECT if(min(f.{col_name}) = max(f.{col_name}), 1, stddev_pop(f.{col_name})) FROM {fit_table} f)"""


ENCODED_HISTORY = f"""
WITH {HISTORY}, {AGGREGATES},
wide AS (
    SELECT *, (SELECT coalesce(list(DISTINCT h.channel_id ORDER BY h.channel_id), [])
               FROM history h WHERE h.channel_id IS NOT NULL) AS channels
    FROM history LEFT JOIN aggregates USING (customer_id))
SELECT transaction_id, customer_id,
       {_category_code_sql("product_category")} AS product_category_label,
       {_category_code_sql("channel_id")} AS channel_id_label,
       {_category_code_sql("pricing_strategy")} AS pricing_strategy_label,
       list_transform(channels[2:], lambda c: c IS NOT DISTINCT FROM channel_id) AS channel_flags,
       {_z_score_sql("transaction_value", "wide")} AS value_scaled,
       {_z_score_sql("amount", "wide")} AS amount_scaled,
       {_z_score_sql("total_transaction_value", "wide")} AS total_transaction_value_scaled,
       {_z_score_sql("avg_transaction_value", "wide")} AS avg_transaction_value_scaled,
       {_z_score_sql("std_transaction_value", "wide")} AS std_transaction_value_scaled
FROM wide t
"""

SCALED_FEED = f"""
WITH {HISTORY}, {FEED}
SELECT delivery_id,
       {_z_score_sql("amount", "history")} AS amount_scaled,
       {_z_score_sql("transaction_value", "history")} AS value_scaled,
       {_z_score_sql("country_code", "history")} AS country_code_scaled,
       {_z_score_sql("pricing_strategy", "history")} AS pricing_strategy_scaled
FROM feed t
"""

CODED_FEED = f"""
WITH {HISTORY},
coded AS (
    SELECT delivery_id,
           {_category_code_sql("product_category")} AS product_category_encoded,
           {_category_code_sql("provider_id")} AS provider_id_encoded,
           {_category_code_sql("product_id")} AS product_id_encoded,
           {_category_code_sql("pricing_strategy")} AS pricing_strategy_encoded,
           {_category_code_sql("account_id")} AS account_id_encoded
    FROM transaction_feed t)
SELECT *, (5 - list_count(list_value(*COLUMNS('_encoded$'))))::INT AS unseen_count FROM coded
"""

AMOUNT_RATIOS = f"""
WITH {HISTORY}
SELECT transaction_id, amount, transaction_value,
       CASE WHEN transaction_value = 0 THEN 0 ELSE amount / transaction_value END AS amount_ratio
FROM history
"""

CUSTOMER_AGGREGATES = f"""
WITH {HISTORY}
SELECT customer_id, {aggregates_sql("transaction_value")}, count(*) AS transaction_frequency
FROM history WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

ACCOUNT_AGGREGATES = f"""
WITH {HISTORY}
SELECT account_id, {aggregates_sql("amount")}, median(amount) AS median_amount,
       count(DISTINCT amount) AS distinct_amounts, var_samp(amount) AS amount_variance
FROM history WHERE account_id IS NOT NULL GROUP BY account_id
"""

MERGED_CUSTOMER_FEATURES = f"""
WITH {HISTORY}, {AGGREGATES}, {RFM},
merged AS (
    SELECT * FROM (SELECT delivery_id, transaction_id, customer_id FROM transaction_feed)
    LEFT JOIN aggregates USING (customer_id)
    LEFT JOIN (SELECT * FROM rfm LEFT JOIN risk_labels USING (customer_id)) USING (customer_id))
SELECT *,
       (12 - list_count(list_value(*COLUMNS(* EXCLUDE (delivery_id, transaction_id, customer_id))))
       )::INT AS null_cells
FROM merged
"""

DELIVERED_RECORDS = f"""{HISTORY}, {FEED}, {RFM},
delivered AS (
    SELECT delivery_id, transaction_id, account_id, customer_id, amount, transaction_value,
           transaction_hour, day(transaction_start_time)::INT AS transaction_day,
           transaction_month, transaction_year, is_weekend,
           monetary AS total_transaction_value, monetary / frequency AS avg_transaction_value,
           frequency AS transaction_count, recency, frequency, monetary
    FROM (SELECT *, {CALENDAR_COLUMNS} FROM feed) LEFT JOIN rfm USING (customer_id))"""

FEED_AS_SCORING_RECORDS = f"WITH {DELIVERED_RECORDS} SELECT * FROM delivered"

SMOOTHED_WOE = f"""
WITH {FITTED_STATE} SELECT * FROM evidence WHERE feature <> 'pricing_strategy'
"""

_RAW_WOE_CTES = f"""{HISTORY}, {LABELLED}, {CLASS_COUNTS},
shares AS (
    SELECT feature, category,
           positives / nullif(sum(positives) OVER (PARTITION BY feature), 0) AS positive_share,
           negatives / nullif(sum(negatives) OVER (PARTITION BY feature), 0) AS negative_share
    FROM class_counts),
raw_evidence AS (
    SELECT *,
           CASE WHEN negative_share = 0 THEN 0 WHEN positive_share = 0 THEN '-inf'::DOUBLE
                ELSE ln(positive_share / negative_share) END AS woe,
           (positive_share - negative_share) * woe AS iv_term
    FROM shares WHERE positive_share + negative_share IS NOT NULL)"""

RAW_WOE = f"WITH {_RAW_WOE_CTES} SELECT * FROM raw_evidence"

INFORMATION_VALUES = f"""
WITH {_RAW_WOE_CTES}
SELECT feature, count(*) AS categories, sum(iv_term) AS information_value,
       CASE WHEN information_value >= 0.3 THEN 'Strong predictor'
            WHEN information_value >= 0.1 THEN 'Medium predictor'
            WHEN information_value >= 0.02 THEN 'Weak predictor'
            ELSE 'Not predictive' END AS strength
FROM raw_evidence GROUP BY feature
"""

POPULATION_STABILITY = f"""
WITH labelled AS (
    SELECT *, 0 AS is_high_risk FROM transaction_history
    UNION ALL BY NAME SELECT *, 1 AS is_high_risk FROM transaction_feed),
{CLASS_COUNTS},
shares AS (
    SELECT feature, negatives = 0 AS is_new,
           (positives + 0.5) / nullif(sum(positives) OVER (PARTITION BY feature), 0) AS recent,
           (negatives + 0.5) / nullif(sum(negatives) OVER (PARTITION BY feature), 0) AS past
    FROM class_counts)
SELECT feature, count(*) FILTER (is_new) AS new_categories,
       coalesce(sum((recent - past) * ln(recent / past)), 0) AS stability_index,
       CASE WHEN stability_index >= 0.25 THEN 'refit' WHEN stability_index >= 0.1 THEN 'watch'
            ELSE 'stable' END AS drift
FROM shares GROUP BY feature
"""

POINT_IN_TIME_FEATURES = f"""
WITH {HISTORY}
SELECT transaction_id, customer_id, transaction_start_time, transaction_value,
       count(transaction_value) OVER past AS transaction_count,
       coalesce(sum(transaction_value) OVER past, 0) AS total_transaction_value,
       avg(transaction_value) OVER past AS avg_transaction_value,
       coalesce(stddev_samp(transaction_value) OVER past, 0) AS std_transaction_value,
       (moment - max(moment) OVER past) // 86400000000 AS days_since_last,
       (moment - min(moment) OVER past) // 86400000000 AS tenure_days,
       if(is_high_risk IN (0, 1), is_high_risk, NULL) AS is_high_risk
FROM (SELECT *, epoch_us(transaction_start_time) AS moment FROM history)
LEFT JOIN risk_labels USING (customer_id)
WHERE customer_id IS NOT NULL AND moment IS NOT NULL
WINDOW past AS (
    PARTITION BY customer_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
