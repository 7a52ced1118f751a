"""DuckDB reference SQL for the validation and scoring queries."""

from riskloom.queries.shared_sql import (
    CANDIDATE_RUNS,
    FEATURES,
    HAS_ALL_FEATURES,
    SERVED_MODEL,
    TIER,
    DECISION_COLUMNS,
    with_served_risk,
)

# SQL type and validation rule for each request field.
_FIELDS = {
    "transaction_id": ("VARCHAR", "transaction_id IS NOT NULL"),
    "account_id": ("VARCHAR", "account_id IS NOT NULL"),
    "customer_id": ("VARCHAR", "customer_id IS NOT NULL"),
    "amount": ("DOUBLE", "isfinite(amount) AND amount > 0"),
    "transaction_value": ("DOUBLE", "isfinite(transaction_value)"),
    "transaction_hour": ("INT", "transaction_hour BETWEEN 0 AND 23"),
    "transaction_day": ("INT", "transaction_day BETWEEN 1 AND 31"),
    "transaction_month": ("INT", "transaction_month BETWEEN 1 AND 12"),
    "transaction_year": ("INT", "transaction_year BETWEEN 2000 AND 2100"),
    "is_weekend": ("INT", "is_weekend IN (0, 1)"),
    "total_transaction_value": ("DOUBLE", "isfinite(total_transaction_value)"),
    "avg_transaction_value": (
        "DOUBLE",
        "isfinite(avg_transaction_value) AND avg_transaction_value > 0",
    ),
    "transaction_count": ("BIGINT", "transaction_count > 0"),
    "recency": ("BIGINT", "recency >= 0"),
    "frequency": ("BIGINT", "frequency > 0"),
    "monetary": ("DOUBLE", "isfinite(monetary)"),
}

IS_VALID = f"coalesce({' AND '.join(rule for _, rule in _FIELDS.values())}, false)"


def _decode_field_sql(name: str, sql_type: str) -> str:
    text = f"(record ->> '$.{name}')"
    json_type = f"json_type(record, '$.{name}')"
    if sql_type == "VARCHAR":
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END AS {name}"
    number = f"try_cast({text} AS DOUBLE)"
    matches_type = (
        f"isfinite({number})" if sql_type == "DOUBLE" else f"{number} = floor({number})"
    )
    is_number = (
        rf"regexp_full_match({text}, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    )
    return f"CASE WHEN {is_number} AND {matches_type} THEN try_cast({text} AS {sql_type}) END AS {name}"


def _deduplicate_json_keys(json_expr: str) -> str:
    """Build a SQL expression that keeps the last value of each duplicate JSON key.

    DuckDB reads the first occurrence, but merge-patching an empty object keeps the last.
    """
    return f"json_merge_patch('{{}}', {json_expr})"


DECODED_REQUESTS = f"""
bodies AS (
    SELECT DISTINCT request_id, received_at, endpoint,
           CASE WHEN json_valid(body) THEN {_deduplicate_json_keys("body")} END AS document
    FROM scoring_requests),
requests AS (
    SELECT request_id, received_at, endpoint,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN NULL
                WHEN endpoint = 'single' THEN [document]
                WHEN endpoint = 'batch' AND json_type(document, '$.transactions') = 'ARRAY'
                    THEN json_extract(document, '$.transactions[*]') END AS entries
    FROM bodies),
decoded AS (
    SELECT request_id, record_no, received_at, endpoint,
           {", ".join(_decode_field_sql(name, sql_type) for name, (sql_type, _) in _FIELDS.items())}
    FROM (SELECT * EXCLUDE (entries), (generate_subscripts(entries, 1) - 1)::INT AS record_no,
                 {_deduplicate_json_keys("unnest(entries)")} AS record
          FROM requests))"""

REQUEST_RECORDS = f"WITH {DECODED_REQUESTS} SELECT * EXCLUDE (endpoint) FROM decoded"

REQUEST_VALIDATION_RESULTS = f"""
WITH {DECODED_REQUESTS},
counts AS (
    SELECT request_id, count(*) AS records, count(*) FILTER (NOT {IS_VALID}) AS invalid
    FROM decoded GROUP BY request_id)
SELECT request_id, endpoint, coalesce(records, 0) AS record_count,
       coalesce(invalid, 0) AS invalid_count,
       CASE WHEN invalid = 0 THEN 'accepted' WHEN invalid > 0 THEN 'rejected'
            WHEN entries IS NULL THEN 'unreadable' ELSE 'empty' END AS verdict
FROM requests LEFT JOIN counts USING (request_id)
"""

_INVALID_FIELDS = ", ".join(
    f"if({rule}, NULL, '{name}')" for name, (_, rule) in _FIELDS.items()
)

RECORD_VALIDATION_RESULTS = f"""
SELECT record_id, {IS_VALID} AS is_valid,
       list_filter([{_INVALID_FIELDS}], lambda field: field IS NOT NULL) AS broken_fields
FROM scoring_records
"""

_SCORED_RECORDS = f"""{SERVED_MODEL},
scored AS (
    SELECT *, {DECISION_COLUMNS} FROM {with_served_risk("scoring_records")} WHERE {IS_VALID})"""

RECORD_SCORES = f"""
WITH {_SCORED_RECORDS}
SELECT record_id, customer_id, transaction_id, risk_probability, risk_category, credit_score,
       confidence, run_id
FROM scored
"""

BATCH_SCORES = f"""
WITH {DECODED_REQUESTS}, {SERVED_MODEL}
SELECT request_id, record_no, customer_id, transaction_id, {DECISION_COLUMNS},
       count(*) OVER (PARTITION BY request_id) AS total_processed, run_id
FROM {with_served_risk("decoded")} WHERE endpoint = 'batch'
QUALIFY bool_and({IS_VALID}) OVER (PARTITION BY request_id)
"""

# CTEs that compute each complete record's risk probability for every tree model in `chosen`.
TREE_RISKS = f"""trees AS (SELECT * FROM model_trees JOIN chosen USING (run_id)),
tree_nodes AS (
    SELECT *, list_position({list(FEATURES)}, feature) AS feature_no
    FROM (SELECT tree_id, unnest(nodes, recursive := true) FROM trees)),
complete AS (
    SELECT record_id, [{", ".join(FEATURES)}]::DOUBLE[] AS cells
    FROM scoring_records WHERE {HAS_ALL_FEATURES}),
walks AS (
    SELECT record_id, unnest((SELECT list(tree_id) FROM trees)) AS tree_id, 1::BIGINT AS node_no
    FROM complete
    UNION ALL
    SELECT record_id, tree_id, 2 * node_no + if(cells[feature_no] <= threshold, 0, 1)
    FROM walks JOIN tree_nodes USING (tree_id, node_no) JOIN complete USING (record_id)
    WHERE feature IS NOT NULL),
totals AS (
    SELECT record_id, model_type, run_id, count(*) FILTER (node_no = 1) AS tree_count,
           coalesce(sum(leaf_value ORDER BY tree_id)
                    FILTER (feature IS NULL AND isfinite(leaf_value)), 0) AS total
    FROM walks JOIN (SELECT tree_id, model_type, run_id FROM trees) USING (tree_id)
    LEFT JOIN tree_nodes USING (tree_id, node_no)
    GROUP BY record_id, model_type, run_id),
tree_risks AS (
    SELECT *, if(model_type = 'gradient_boosting', 1 / (1 + exp(-total)),
                 greatest(0, least(1, total / tree_count))) AS p
    FROM totals)"""

TREE_SCORES = f"""
WITH RECURSIVE {CANDIDATE_RUNS},
chosen AS (
    SELECT DISTINCT ON (model_type) run_id, model_type
    FROM contenders SEMI JOIN model_trees USING (run_id)
    WHERE model_type IN ('decision_tree', 'random_forest', 'gradient_boosting')
    ORDER BY roc_auc DESC, run_id DESC),
{TREE_RISKS}
SELECT record_id, model_type, run_id, {DECISION_COLUMNS} FROM tree_risks
"""

_CONTRIBUTIONS = " UNION ALL ".join(
    f"""SELECT record_id, '{name}' AS feature, customer_id, run_id, credit_score,
               {name}::DOUBLE AS feature_value, avg({name}) OVER () AS baseline,
               (SELECT weights.{name} FROM served) * (feature_value - baseline) AS contribution
        FROM scored""" for name in FEATURES
)

REASON_CODES = f"""
WITH {_SCORED_RECORDS}
SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY contribution DESC, feature)::INT
          AS reason_rank
FROM ({_CONTRIBUTIONS})
WHERE contribution > 0 AND isfinite(contribution)
  AND record_id IN (SELECT record_id FROM scored WHERE p > 0.5)
"""

CUSTOMER_SCORES = f"""
WITH {_SCORED_RECORDS}
SELECT DISTINCT ON (customer_id) customer_id, record_id, risk_probability, credit_score,
       count(*) OVER customer AS scored_records,
       min(credit_score) OVER customer AS lowest_score,
       max(credit_score) OVER customer AS highest_score
FROM scored WINDOW customer AS (PARTITION BY customer_id)
ORDER BY received_at DESC, record_id DESC
"""

LENDING_TIERS = f"""
WITH {_SCORED_RECORDS}
SELECT {TIER}, count(*) AS record_count, count(DISTINCT customer_id) AS customers,
       sum(amount) AS total_amount, avg(p) AS mean_probability,
       avg(credit_score) AS mean_credit_score, count(*) FILTER (confidence = 'low') AS review_count
FROM scored GROUP BY tier
"""
