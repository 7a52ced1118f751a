"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB queries."""


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio as a percentage, rounded half-even to 2 decimal places."""
    return (
        f"round_even(({numerator})::DOUBLE * 10000 / nullif({denominator}, 0), 0) / 100"
    )


def rounded(expr: str, decimals: int) -> str:
    """Return SQL that rounds `expr` half-even to `decimals` decimal places."""
    return f"round_even(({expr})::DOUBLE * {10**decimals}, 0) / {10**decimals}"


_FINITE_MONEY = """* REPLACE (
    CASE WHEN isfinite(amount) THEN amount END AS amount,
    CASE WHEN isfinite(transaction_value) THEN transaction_value END AS transaction_value)"""

HISTORY = f"history AS (SELECT {_FINITE_MONEY} FROM transaction_history)"
FEED = f"feed AS (SELECT {_FINITE_MONEY} FROM transaction_feed)"

LABELLED = """labelled AS (
    SELECT * FROM history JOIN risk_labels USING (customer_id) WHERE is_high_risk IN (0, 1))"""

CALENDAR_COLUMNS = """
    hour(transaction_start_time)::INT AS transaction_hour,
    (isodow(transaction_start_time) - 1)::INT AS transaction_day,
    month(transaction_start_time)::INT AS transaction_month,
    year(transaction_start_time)::INT AS transaction_year,
    coalesce(isodow(transaction_start_time) >= 6, false)::INT AS is_weekend,
    CASE WHEN hour(transaction_start_time) BETWEEN 0 AND 6 THEN 'night'
         WHEN hour(transaction_start_time) BETWEEN 7 AND 12 THEN 'morning'
         WHEN hour(transaction_start_time) BETWEEN 13 AND 18 THEN 'afternoon'
         WHEN hour(transaction_start_time) BETWEEN 19 AND 23 THEN 'evening' END AS time_period"""


def aggregates_sql(value_col: str) -> str:
    """Return the SELECT expressions for the eight standard aggregates of `value_col`."""
    return f"""
    coalesce(sum({value_col}), 0) AS total_transaction_value,
    if(min({value_col}) = max({value_col}), min({value_col}), avg({value_col})) AS avg_transaction_value,
    coalesce(stddev_samp({value_col}), 0) AS std_transaction_value,
    min({value_col}) AS min_transaction_value,
    max({value_col}) AS max_transaction_value,
    count({value_col}) AS transaction_count,
    max({value_col}) - min({value_col}) AS value_range,
    CASE WHEN avg({value_col}) > 0 THEN coalesce(stddev_samp({value_col}), 0) / avg({value_col})
         ELSE 0 END AS value_cv"""


AGGREGATES = f"""aggregates AS (
    SELECT customer_id, {aggregates_sql("transaction_value")}
    FROM history WHERE customer_id IS NOT NULL GROUP BY customer_id)"""


def rfm_sql(table: str) -> str:
    """Return a query for `last_time` and the RFM metrics of each customer in `table`.

    Customers need at least one non-null timestamp and one non-null value to be included.
    """
    return f"""
    SELECT customer_id,
           max(transaction_start_time) AS last_time,
           1 + (epoch_us((SELECT max(transaction_start_time) FROM {table}))
                - epoch_us(max(transaction_start_time))) // 86400000000 AS recency,
           count(transaction_value) AS frequency,
           sum(transaction_value) AS monetary
    FROM {table} WHERE customer_id IS NOT NULL GROUP BY customer_id
    HAVING count(transaction_start_time) > 0 AND count(transaction_value) > 0"""


RFM = f"rfm AS (SELECT * EXCLUDE (last_time) FROM ({rfm_sql('history')}))"

_UNPIVOTED_CATEGORIES = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {name}::VARCHAR AS category, is_high_risk FROM labelled"
    for name in (
        "product_category",
        "channel_id",
        "provider_id",
        "product_id",
        "pricing_strategy",
    )
)

CLASS_COUNTS = f"""class_counts AS (
    SELECT feature, category,
           count(*) FILTER (is_high_risk = 1) AS positives,
           count(*) FILTER (is_high_risk = 0) AS negatives
    FROM ({_UNPIVOTED_CATEGORIES}) WHERE category IS NOT NULL GROUP BY feature, category)"""

WOE = """evidence AS (
    SELECT * EXCLUDE (e, n), coalesce(ln(e / n), 0) AS woe,
           coalesce((e - n) * ln(e / n), 0) AS iv_term
    FROM (SELECT *,
                 (positives + 1e-10) / nullif(sum(positives) OVER (PARTITION BY feature), 0) AS e,
                 (negatives + 1e-10) / nullif(sum(negatives) OVER (PARTITION BY feature), 0) AS n
          FROM class_counts))"""


def engineered_features_sql(table: str) -> str:
    """Return a CTE that adds calendar features, customer aggregates and WoE values to `table`.

    The aggregates and weight of evidence (WoE) values are fitted on the transaction history.
    """
    return f"""engineered AS (
    SELECT t.*, {CALENDAR_COLUMNS}, a.* EXCLUDE (customer_id),
           coalesce(p.woe, 0) AS product_category_woe, coalesce(c.woe, 0) AS channel_id_woe
    FROM {table} t
    LEFT JOIN aggregates a ON a.customer_id = t.customer_id
    LEFT JOIN evidence p ON p.feature = 'product_category' AND p.category = t.product_category
    LEFT JOIN evidence c ON c.feature = 'channel_id' AND c.category = t.channel_id)"""


FITTED_STATE = f"{HISTORY}, {AGGREGATES}, {LABELLED}, {CLASS_COUNTS}, {WOE}"

FEATURES = (
    "amount",
    "transaction_value",
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
    "is_weekend",
    "total_transaction_value",
    "avg_transaction_value",
    "transaction_count",
    "recency",
    "frequency",
    "monetary",
)

HAS_ALL_FEATURES = " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)

CANDIDATE_RUNS = """contenders AS (
    SELECT * FROM model_runs WHERE status = 'FINISHED' AND isfinite(roc_auc))"""

SERVED_MODEL = f"""{CANDIDATE_RUNS}, served AS (
    SELECT run_id, intercept, weights FROM contenders WHERE experiment_name = 'checkout'
    ORDER BY roc_auc DESC, run_id DESC LIMIT 1)"""

LOG_ODDS = "if(isfinite(intercept), intercept, 0) + " + " + ".join(
    f"if(isfinite(weights.{name}), weights.{name}, 0) * {name}" for name in FEATURES
)

PROBABILITY = f"1 / (1 + exp(-({LOG_ODDS})))"


def with_served_risk(table: str) -> str:
    """Return a subquery that adds the served model's `run_id` and probability `p` to `table`."""
    return f"""(
    SELECT * EXCLUDE (intercept, weights), {PROBABILITY} AS p
    FROM (SELECT * EXCLUDE (model), unnest(model)
          FROM (SELECT *, (SELECT s FROM served s) AS model FROM {table})))"""


TIER = """CASE WHEN p > 0.85 THEN 'rejected' WHEN p > 0.5 THEN 'high_risk'
    WHEN p >= 0.3 THEN 'medium_risk' ELSE 'low_risk' END AS tier"""

DECISION_COLUMNS = f"""
    {rounded("p", 4)} AS risk_probability,
    CASE WHEN p > 0.5 THEN 'high' ELSE 'low' END AS risk_category,
    floor(850 - 550 * p)::INT AS credit_score,
    CASE WHEN p < 0.3 OR p > 0.7 THEN 'high' WHEN p < 0.4 OR p > 0.6 THEN 'medium'
         ELSE 'low' END AS confidence"""
