"""DuckDB reference SQL for the profiling queries."""

from collections.abc import Iterable
from itertools import combinations, product

from riskloom.queries.shared_sql import FEATURES, FEED, HISTORY, percent, rounded
from riskloom.schemas import TRANSACTION_COLUMNS

_NUMERIC_COLUMNS = (
    "country_code",
    "amount",
    "transaction_value",
    "pricing_strategy",
    "fraud_result",
)
_COLUMN_KINDS = (
    dict.fromkeys(TRANSACTION_COLUMNS, "text")
    | dict.fromkeys(_NUMERIC_COLUMNS, "number")
    | {"transaction_start_time": "time"}
)
_TOTAL_ROW_COUNT = "(SELECT count(*) FROM history)"


def _union(selects: Iterable[str]) -> str:
    return "\n    UNION ALL ".join(selects)


_COLUMN_COUNTS = _union(
    f"""SELECT '{name}' AS column_name, '{kind}' AS kind, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count({name}) AS filled_count,
        count(DISTINCT {name}) AS distinct_count FROM history"""
    for name, kind in _COLUMN_KINDS.items()
)
_VALUE_COUNTS = _union(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS value_text, count(*) AS row_count
        FROM history WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in TRANSACTION_COLUMNS
)
_NUMERIC_VALUES = _union(
    f"SELECT '{name}' AS column_name, {name}::DOUBLE AS x FROM history WHERE {name} IS NOT NULL"
    for name in _NUMERIC_COLUMNS
)

_PROFILE = f"""{HISTORY},
column_counts AS ({_COLUMN_COUNTS}),
value_counts AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value_text)::INT
              AS value_rank
    FROM ({_VALUE_COUNTS})),
numbers AS ({_NUMERIC_VALUES}),
described AS (
    SELECT column_name, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
           max(x) AS max_value
    FROM numbers GROUP BY column_name),
moments AS (
    SELECT column_name,
           avg((x - mean_value) ** 3) / avg((x - mean_value) ** 2) ** 1.5 AS skew,
           avg((x - mean_value) ** 4) / avg((x - mean_value) ** 2) ** 2 - 3 AS excess_kurtosis
    FROM numbers JOIN described USING (column_name) WHERE min_value < max_value GROUP BY 1),
boxes AS (
    SELECT column_name, q1, median_value, q3, low_fence, high_fence,
           count(*) FILTER (x < low_fence) AS low_outliers,
           count(*) FILTER (x > high_fence) AS high_outliers,
           low_outliers + high_outliers AS outlier_count,
           least(q1, min(x) FILTER (x >= low_fence)) AS lower_whisker,
           greatest(q3, max(x) FILTER (x <= high_fence)) AS upper_whisker
    FROM (SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
          FROM numbers JOIN described USING (column_name))
    GROUP BY column_name, q1, median_value, q3, low_fence, high_fence),
calendar AS (
    SELECT calendar_unit, unit_value::INT AS unit_value, count(*) AS row_count
    FROM (UNPIVOT (SELECT hour(transaction_start_time) AS hour,
                          isodow(transaction_start_time) - 1 AS weekday,
                          month(transaction_start_time) AS month,
                          year(transaction_start_time) AS year FROM history)
          ON COLUMNS(*) INTO NAME calendar_unit VALUE unit_value)
    GROUP BY 1, 2),
money AS (SELECT * FROM numbers WHERE column_name IN ('amount', 'transaction_value')),
magnitudes AS (SELECT column_name, log10(x) AS x FROM money WHERE x > 0)"""

COLUMN_PROFILE = f"""
WITH {_PROFILE} SELECT * FROM column_counts LEFT JOIN described USING (column_name)
"""

FIRST_DELIVERIES = f"WITH {FEED} SELECT * FROM feed ORDER BY delivery_id LIMIT 5"

TABLE_SUMMARY = f"""
WITH {_PROFILE}
SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
       kind, row_count, null_count, filled_count
FROM column_counts JOIN (DESCRIBE transaction_history) USING (column_name)
"""

NULL_FRACTIONS = f"""
WITH {_PROFILE}
SELECT column_name, null_count / row_count AS null_fraction,
       2 * null_count > row_count AS over_threshold
FROM column_counts
"""

MISSING_VALUES = f"""
WITH {_PROFILE}
SELECT column_name, kind, null_count AS missing_count,
       {percent("null_count", "row_count")} AS missing_percent,
       CASE WHEN missing_percent > 50 THEN 'drop'
            ELSE if(kind = 'number', 'median', 'mode')
                 || if(missing_percent > 10, '_with_indicator', '') END AS advice,
       row_number() OVER (ORDER BY missing_percent DESC, column_name)::INT AS report_rank
FROM column_counts WHERE null_count > 0
"""

DUPLICATE_COUNTS = f"""
WITH {HISTORY},
counts AS (
    SELECT count(*) AS row_count, count(*) - count(DISTINCT transaction_id) AS duplicate_ids,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM history)) AS duplicate_rows
    FROM history)
SELECT row_count, duplicate_rows, {percent("duplicate_rows", "row_count")} AS duplicate_percent,
       duplicate_ids
FROM counts
"""

CARDINALITIES = f"""
WITH {_PROFILE}
SELECT column_name, distinct_count, null_count AS missing_count,
       {percent("null_count", "row_count")} AS missing_percent,
       CASE WHEN distinct_count >= 50 THEN 'high' WHEN distinct_count >= 10 THEN 'medium'
            ELSE 'low' END AS cardinality_class
FROM column_counts WHERE kind = 'text'
"""

HIGH_CARDINALITIES = f"""
WITH {_PROFILE}
SELECT column_name, distinct_count, v.row_count AS top_count,
       {percent("v.row_count", "c.row_count")} AS top_percent
FROM column_counts c JOIN value_counts v USING (column_name)
WHERE kind = 'text' AND distinct_count >= 50 AND value_rank = 1
"""

TOP_VALUES = f"""
WITH {_PROFILE}
SELECT column_name, value_rank, value_text, row_count,
       {percent("row_count", _TOTAL_ROW_COUNT)} AS percent_of_rows
FROM value_counts
WHERE value_rank <= 10 AND column_name IN (
    'product_category', 'channel_id', 'provider_id', 'currency_code', 'pricing_strategy')
"""

FREQUENT_IDS = f"""
WITH {_PROFILE}
SELECT column_name, value_text, row_count AS count_estimate
FROM value_counts
WHERE 100 * row_count >= {_TOTAL_ROW_COUNT} AND column_name IN (
    'batch_id', 'account_id', 'subscription_id', 'customer_id', 'provider_id', 'product_id')
"""

TIME_SPAN = """
SELECT min(transaction_start_time) AS first_time, max(transaction_start_time) AS last_time,
       (epoch_us(last_time) - epoch_us(first_time)) // 86400000000 AS span_days
FROM transaction_history
"""

CALENDAR_COUNTS = f"WITH {_PROFILE} SELECT * FROM calendar"

SAMPLE_SKEWNESS = f"""
WITH {_PROFILE}
SELECT column_name, filled_count AS value_count,
       CASE WHEN filled_count >= 3 THEN
           coalesce(skew, 0) * sqrt(filled_count * (filled_count - 1)) / (filled_count - 2)
       END AS sample_skewness,
       coalesce(abs(sample_skewness) > 1, false) AS highly_skewed
FROM column_counts LEFT JOIN moments USING (column_name) WHERE kind = 'number'
"""

DISTRIBUTION_SHAPES = f"""
WITH {_PROFILE}
SELECT column_name, mean_value, median_value, std_value,
       std_value / nullif(mean_value, 0) AS variation, skew, excess_kurtosis,
       CASE WHEN skew >= 0.5 THEN 'right-skewed' WHEN skew <= -0.5 THEN 'left-skewed'
            WHEN skew IS NOT NULL THEN 'symmetric' END AS shape
FROM column_counts LEFT JOIN described USING (column_name) LEFT JOIN moments USING (column_name)
WHERE kind = 'number'
"""


def _histogram_sql(table: str, bins: int) -> str:
    return f"""(
    WITH spans AS (
        SELECT column_name, count(*) AS n, min(x) < max(x) AS varies,
               if(varies, min(x), min(x) - 0.5) AS low, if(varies, max(x) - min(x), 1) AS span
        FROM {table} GROUP BY column_name),
    filled AS (
        SELECT column_name, least(floor((x - low) * {bins} / span), {bins - 1})::INT AS bin_no,
               count(*) AS found
        FROM {table} JOIN spans USING (column_name) GROUP BY 1, 2)
    SELECT column_name, bin_no, low + bin_no * (span / {bins}) AS bin_start,
           low + (bin_no + 1) * (span / {bins}) AS bin_end, coalesce(found, 0) AS row_count,
           row_count / (n * span / {bins}) AS density, varies
    FROM (SELECT *, unnest(range({bins}))::INT AS bin_no FROM spans)
    LEFT JOIN filled USING (column_name, bin_no))"""


DENSITY_HISTOGRAM = f"""
WITH {_PROFILE} SELECT * EXCLUDE (varies) FROM {_histogram_sql("numbers", 50)} WHERE varies
"""

LOG_HISTOGRAM = (
    f"WITH {_PROFILE} SELECT * EXCLUDE (varies) FROM {_histogram_sql('magnitudes', 50)}"
)

SIGN_DISTRIBUTION = f"""
WITH {HISTORY}
SELECT direction, count(amount) AS row_count,
       {percent("count(amount)", _TOTAL_ROW_COUNT)} AS percent_of_rows
FROM (VALUES ('debit', 1), ('credit', -1), ('zero', 0)) directions(direction, its_sign)
LEFT JOIN history ON sign(amount) = its_sign GROUP BY direction
"""


def _correlations_sql(table: str, pairs: Iterable[tuple[str, str]]) -> str:
    return _union(
        f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS pair_count,
            CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
                AS pearson_r
        FROM {table} WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
        for a, b in pairs
    )


FEATURE_CORRELATIONS = _correlations_sql("scoring_records", product(FEATURES, repeat=2))

CORRELATED_PAIRS = f"""
WITH ranked AS (
    SELECT feature_a, feature_b, pearson_r, abs(pearson_r) > 0.7 AS is_strong
    FROM ({_correlations_sql("transaction_history", combinations(_NUMERIC_COLUMNS, 2))})
    WHERE pearson_r IS NOT NULL
    QUALIFY is_strong = bool_or(is_strong) OVER ())
SELECT *, row_number() OVER (ORDER BY pearson_r DESC, feature_a, feature_b)::INT AS pair_rank
FROM ranked QUALIFY is_strong OR pair_rank <= 5
"""

OUTLIER_FLAGS = f"""
WITH {_PROFILE}
SELECT transaction_id, amount, transaction_value,
       EXISTS (SELECT 1 FROM boxes WHERE column_name = 'amount'
               AND amount NOT BETWEEN low_fence AND high_fence) AS amount_outlier,
       EXISTS (SELECT 1 FROM boxes WHERE column_name = 'transaction_value'
               AND transaction_value NOT BETWEEN low_fence AND high_fence) AS value_outlier
FROM history
"""

OUTLIER_SUMMARY = f"""
WITH {_PROFILE},
report AS (
    SELECT column_name, {rounded("low_fence", 2)} AS lower_bound,
           {rounded("high_fence", 2)} AS upper_bound, low_outliers, high_outliers,
           outlier_count AS total_outliers, {percent("outlier_count", _TOTAL_ROW_COUNT)} AS outlier_percent
    FROM boxes)
SELECT *,
       CASE WHEN outlier_percent <= 1 THEN 'keep' WHEN outlier_percent <= 5 THEN 'keep_and_scale'
            WHEN outlier_percent <= 10 THEN 'winsorize' ELSE 'log_or_winsorize' END AS advice,
       row_number() OVER (ORDER BY outlier_percent DESC, column_name)::INT AS report_rank
FROM report
"""

BOX_PLOTS = f"""
WITH {_PROFILE}
SELECT column_name, q1, median_value, q3, q3 - q1 AS iqr, lower_whisker, upper_whisker,
       outlier_count, {percent("outlier_count", _TOTAL_ROW_COUNT)} AS outlier_percent
FROM boxes
"""

FIGURE_POINTS = f"""
WITH {_PROFILE}
SELECT 'histogram' AS figure, column_name AS series, bin_no::VARCHAR AS item,
       row_count::DOUBLE AS measure
FROM {_histogram_sql("money", 100)}
UNION ALL
SELECT 'log_histogram', column_name, bin_no::VARCHAR, row_count FROM {_histogram_sql("magnitudes", 50)}
UNION ALL
SELECT 'calendar', calendar_unit, unit_value::VARCHAR, row_count FROM calendar
UNION ALL
SELECT 'top_values', column_name, value_text, row_count FROM value_counts
WHERE value_rank <= 15
  AND column_name IN ('product_category', 'channel_id', 'provider_id', 'product_id')
UNION ALL
SELECT 'correlation', feature_a, feature_b, pearson_r
FROM ({_correlations_sql("history", product(_NUMERIC_COLUMNS, repeat=2))})
UNION ALL
SELECT 'outliers', column_name, 'count', coalesce(outlier_count, 0)
FROM column_counts LEFT JOIN boxes USING (column_name)
WHERE kind = 'number' AND column_name <> 'country_code'
"""
