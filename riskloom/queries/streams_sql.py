"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from riskloom.queries.features_sql import DELIVERED_RECORDS
from riskloom.queries.scoring_sql import DECODED_REQUESTS, IS_VALID
from riskloom.queries.shared_sql import (
    CANDIDATE_RUNS,
    FEED,
    HISTORY,
    PROBABILITY,
    SERVED_MODEL,
    DECISION_COLUMNS,
    rfm_sql,
    with_served_risk,
)

SINGLE_REQUEST_SCORES = f"""
WITH {DECODED_REQUESTS}, {SERVED_MODEL}
SELECT request_id, customer_id, transaction_id, {DECISION_COLUMNS}, run_id
FROM {with_served_risk("decoded")} WHERE endpoint = 'single' AND {IS_VALID}
"""

POINT_IN_TIME_SCORES = f"""
WITH {CANDIDATE_RUNS},
matched AS (
    SELECT DISTINCT ON (record_id) record_id, run_id, {PROBABILITY} AS p
    FROM scoring_records JOIN contenders ON ended_at <= received_at
    WHERE experiment_name = 'checkout' AND {IS_VALID}
    ORDER BY roc_auc DESC, run_id DESC)
SELECT record_id, run_id, {DECISION_COLUMNS} FROM matched
"""

DELIVERY_SCORES = f"""
WITH {DELIVERED_RECORDS}, {SERVED_MODEL}
SELECT delivery_id, customer_id, risk_probability, credit_score
FROM (SELECT *, {DECISION_COLUMNS} FROM {with_served_risk("delivered")} WHERE {IS_VALID})
"""

HOURLY_SCORES = f"""
WITH {SERVED_MODEL}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS received_count,
       count(*) FILTER (NOT is_valid) AS rejected_count,
       count(*) FILTER (is_valid AND p > 0.5) AS high_risk_count,
       count(*) FILTER (is_valid AND p BETWEEN 0.4 AND 0.6) AS review_count,
       avg(p) FILTER (is_valid) AS mean_probability
FROM (SELECT *, {IS_VALID} AS is_valid FROM {with_served_risk("scoring_records")})
GROUP BY hour_start
"""

CURRENT_RFM = f"""
WITH {HISTORY}, {FEED},
everything AS (SELECT * FROM history UNION ALL BY NAME SELECT * FROM feed)
{rfm_sql("everything")}
"""
