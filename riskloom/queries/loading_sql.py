"""DuckDB reference SQL for the loading and cleaning queries."""

from riskloom.queries.shared_sql import FEED, HISTORY, aggregates_sql
from riskloom.schemas import TRANSACTION_COLUMNS

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z?"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_TYPES = {
    "country_code": ("INT", _INTEGER_PATTERN),
    "amount": ("DOUBLE", _DECIMAL_PATTERN),
    "transaction_value": ("DOUBLE", _DECIMAL_PATTERN),
    "transaction_start_time": ("TIMESTAMP", _TIMESTAMP_PATTERN),
    "pricing_strategy": ("INT", _INTEGER_PATTERN),
    "fraud_result": ("INT", _INTEGER_PATTERN),
}
_NUMERIC_COLUMNS = [
    name for name, (sql_type, _) in _TYPES.items() if sql_type != "TIMESTAMP"
]
_REQUIRED_COLUMNS = str(list(TRANSACTION_COLUMNS))

_LINES = f"""
lines AS (
    SELECT file_name, line_no,
           list_transform(
               regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
               lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM transaction_csv_lines
    WHERE line_text <> '' AND regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')),
headers AS (SELECT file_name, fields AS names FROM lines WHERE line_no = 1),
well_formed AS (
    SELECT * FROM lines JOIN headers USING (file_name)
    WHERE line_no > 1 AND len(fields) = len(names))"""

_FIELD_TEXTS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in TRANSACTION_COLUMNS
)
_TYPED_FIELDS = ", ".join(
    f"try_cast({name} AS {sql_type}) AS {name}"
    for name, (sql_type, _) in _TYPES.items()
)
_FIELDS_VALID = " AND ".join(
    f"({name} IS NULL OR regexp_full_match({name}, '{pattern}') "
    f"AND isfinite(try_cast({name} AS {sql_type})))"
    for name, (sql_type, pattern) in _TYPES.items()
)

LOADED_LINES = f"""
WITH {_LINES},
texts AS (
    SELECT file_name, line_no, {_FIELD_TEXTS} FROM well_formed
    WHERE list_sort(list_filter(names, lambda n: n IN {_REQUIRED_COLUMNS})) = list_sort({_REQUIRED_COLUMNS}))
SELECT * REPLACE ({_TYPED_FIELDS}) FROM (SELECT * FROM texts WHERE {_FIELDS_VALID})
"""

FILE_VALIDATION_RESULTS = f"""
WITH {_LINES},
files AS (
    SELECT file_name, count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
    FROM transaction_csv_lines GROUP BY file_name)
SELECT file_name, data_lines,
       list_filter({_REQUIRED_COLUMNS}, lambda n: NOT coalesce(list_contains(names, n), false))
           AS missing_columns,
       CASE WHEN data_lines = 0 THEN 'empty' WHEN len(missing_columns) > 0 THEN 'missing_columns'
            ELSE 'ok' END AS verdict
FROM files LEFT JOIN headers USING (file_name)
"""

INFERRED_COLUMN_TYPES = f"""
WITH {_LINES},
cells AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no,
           unnest(names) AS column_name, unnest(fields) AS f
    FROM well_formed)
SELECT file_name, column_no, column_name,
       count(*) FILTER (f <> '') AS filled_count, count(*) FILTER (f = '') AS empty_count,
       CASE WHEN bool_and(regexp_full_match(f, '{_INTEGER_PATTERN}') AND try_cast(f AS BIGINT) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(f = '' OR regexp_full_match(f, '{_DECIMAL_PATTERN}')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_name, column_no, column_name
"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in TRANSACTION_COLUMNS
    if name not in _TYPES
)

HISTORY_AFTER_CSV = f"WITH {HISTORY} SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM history"

COMPLETE_ROWS = f"WITH {HISTORY} SELECT * FROM history WHERE COLUMNS(*) IS NOT NULL"


def _fill_numeric_sql(agg_func: str) -> str:
    imputed_cols = ", ".join(
        f"coalesce({name}::DOUBLE, (SELECT {agg_func}({name}::DOUBLE) FROM history)) AS {name}"
        for name in _NUMERIC_COLUMNS
    )
    return f"WITH {HISTORY} SELECT * REPLACE ({imputed_cols}) FROM history"


MEAN_FILLED = _fill_numeric_sql("avg")

MEDIAN_FILLED = _fill_numeric_sql("median")

_MODES = ", ".join(
    f"""coalesce({name}, (SELECT h.{name} FROM history h WHERE h.{name} IS NOT NULL
                          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {name}"""
    for name in TRANSACTION_COLUMNS
)

MODE_FILLED = f"WITH {HISTORY} SELECT {_MODES} FROM history"

_MERGED = f"""{HISTORY}, {FEED},
merged AS (
    SELECT *, NULL::BIGINT AS delivery_id FROM history ANTI JOIN feed USING (transaction_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (arrived_at) FROM feed
    WHERE delivery_id IN (SELECT max(delivery_id) FROM feed GROUP BY transaction_id))"""

MERGED_TRANSACTIONS = f"WITH {_MERGED} SELECT * FROM merged"

REFRESHED_AGGREGATES = f"""
WITH {_MERGED}
SELECT customer_id, {aggregates_sql("transaction_value")}
FROM merged WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
