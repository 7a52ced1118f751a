"""DuckDB reference SQL for the RFM queries."""

from riskloom.queries.shared_sql import WOE, HISTORY, RFM

RFM_METRICS = f"WITH {HISTORY}, {RFM} SELECT * FROM rfm"

RFM_RULE_VIOLATIONS = """
WITH customers AS (
    SELECT max(transaction_start_time) AS last_time,
           count(transaction_value) FILTER (NOT isnan(transaction_value)) AS frequency,
           sum(transaction_value) FILTER (NOT isnan(transaction_value)) AS monetary
    FROM transaction_history WHERE customer_id IS NOT NULL GROUP BY customer_id),
counts AS (
    SELECT count(*) AS customers_checked,
           count(*) FILTER (last_time IS NULL) AS null_recency,
           count(*) FILTER (last_time > (SELECT max(transaction_start_time) + INTERVAL 24 HOUR
                                         FROM transaction_history)) AS negative_recency,
           count(*) FILTER (frequency = 0) AS zero_frequency,
           count(*) FILTER (NOT isfinite(monetary)) AS infinite_monetary
    FROM customers)
SELECT rule_name, customers_checked, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (customers_checked)) INTO NAME rule_name VALUE violations)
"""

RFM_SUMMARY = f"""
WITH {HISTORY}, {RFM}
SELECT count(*) AS customers,
       avg(recency) AS recency_mean, median(recency::DOUBLE) AS recency_median,
       avg(frequency) AS frequency_mean, median(frequency::DOUBLE) AS frequency_median,
       avg(monetary) AS monetary_mean, median(monetary) AS monetary_median
FROM rfm
"""

RFM_BAND_WOE = f"""
WITH {HISTORY}, {RFM},
cells AS (
    UNPIVOT (SELECT is_high_risk, recency::DOUBLE AS recency, frequency::DOUBLE AS frequency,
                    monetary
             FROM rfm JOIN risk_labels USING (customer_id) WHERE is_high_risk IN (0, 1))
    ON recency, frequency, monetary INTO NAME feature VALUE x),
cuts AS (SELECT feature, quantile_cont(x, [0.25, 0.5, 0.75]) AS quartiles FROM cells GROUP BY 1),
class_counts AS (
    SELECT feature, len(list_filter(quartiles, lambda q: q < x))::INT AS band,
           count(*) FILTER (is_high_risk = 1) AS positives,
           count(*) FILTER (is_high_risk = 0) AS negatives
    FROM cells JOIN cuts USING (feature) GROUP BY 1, 2),
{WOE}
SELECT * EXCLUDE (iv_term), sum(iv_term) OVER (PARTITION BY feature) AS information_value
FROM evidence
"""
