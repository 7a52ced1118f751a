"""Check that every query expressible in SQL matches its reference SQL run in DuckDB."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.queries import (
    features,
    features_sql,
    labelling,
    labelling_sql,
    loading,
    loading_sql,
    models,
    models_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    configured,
    get_physical_plan,
    connect_duckdb,
)

SQL_BY_QUERY = {
    loading.ingest_transaction_csv: loading_sql.LOADED_LINES,
    loading.validate_transaction_files: loading_sql.FILE_VALIDATION_RESULTS,
    loading.infer_csv_column_types: loading_sql.INFERRED_COLUMN_TYPES,
    loading.export_transactions_csv: loading_sql.HISTORY_AFTER_CSV,
    loading.drop_incomplete_rows: loading_sql.COMPLETE_ROWS,
    loading.impute_mean: loading_sql.MEAN_FILLED,
    loading.impute_median: loading_sql.MEDIAN_FILLED,
    loading.impute_mode: loading_sql.MODE_FILLED,
    loading.upsert_transaction_feed: loading_sql.MERGED_TRANSACTIONS,
    loading.refresh_customer_aggregates: loading_sql.REFRESHED_AGGREGATES,
    features.process_transactions: features_sql.PROCESSED_TRANSACTIONS,
    features.build_engineered_features: features_sql.ENGINEERED_HISTORY,
    features.build_encoded_features: features_sql.ENCODED_HISTORY,
    features.build_point_in_time_features: features_sql.POINT_IN_TIME_FEATURES,
    features.apply_fitted_features: features_sql.ENGINEERED_FEED,
    features.scale_with_saved_fit: features_sql.SCALED_FEED,
    features.label_encode_with_saved_fit: features_sql.CODED_FEED,
    features.safe_amount_ratio: features_sql.AMOUNT_RATIOS,
    features.customer_aggregates: features_sql.CUSTOMER_AGGREGATES,
    features.account_custom_aggregates: features_sql.ACCOUNT_AGGREGATES,
    features.merge_customer_features: features_sql.MERGED_CUSTOMER_FEATURES,
    features.build_scoring_records: features_sql.FEED_AS_SCORING_RECORDS,
    features.woe_fit: features_sql.SMOOTHED_WOE,
    features.woe_iv_table: features_sql.RAW_WOE,
    features.iv_strength: features_sql.INFORMATION_VALUES,
    features.category_drift: features_sql.POPULATION_STABILITY,
    labelling.rfm_metrics: labelling_sql.RFM_METRICS,
    labelling.rfm_checks: labelling_sql.RFM_RULE_VIOLATIONS,
    labelling.rfm_summary: labelling_sql.RFM_SUMMARY,
    labelling.rfm_information_value: labelling_sql.RFM_BAND_WOE,
    profiling.profile_transactions: profiling_sql.COLUMN_PROFILE,
    profiling.build_figure_tables: profiling_sql.FIGURE_POINTS,
    profiling.preview_rows: profiling_sql.FIRST_DELIVERIES,
    profiling.table_summary: profiling_sql.TABLE_SUMMARY,
    profiling.null_fractions: profiling_sql.NULL_FRACTIONS,
    profiling.missing_value_report: profiling_sql.MISSING_VALUES,
    profiling.duplicate_counts: profiling_sql.DUPLICATE_COUNTS,
    profiling.cardinality_profile: profiling_sql.CARDINALITIES,
    profiling.high_cardinality_columns: profiling_sql.HIGH_CARDINALITIES,
    profiling.top_values: profiling_sql.TOP_VALUES,
    profiling.approx_top_values: profiling_sql.FREQUENT_IDS,
    profiling.time_span: profiling_sql.TIME_SPAN,
    profiling.temporal_counts: profiling_sql.CALENDAR_COUNTS,
    profiling.sample_skewness: profiling_sql.SAMPLE_SKEWNESS,
    profiling.shape_stats: profiling_sql.DISTRIBUTION_SHAPES,
    profiling.density_histogram: profiling_sql.DENSITY_HISTOGRAM,
    profiling.log_histogram: profiling_sql.LOG_HISTOGRAM,
    profiling.amount_sign_distribution: profiling_sql.SIGN_DISTRIBUTION,
    profiling.correlation_matrix: profiling_sql.FEATURE_CORRELATIONS,
    profiling.correlated_pairs: profiling_sql.CORRELATED_PAIRS,
    profiling.flag_outliers: profiling_sql.OUTLIER_FLAGS,
    profiling.outlier_summary: profiling_sql.OUTLIER_SUMMARY,
    profiling.boxplot_stats: profiling_sql.BOX_PLOTS,
    training.class_weights: training_sql.CLASS_WEIGHTS,
    training.target_distribution: training_sql.LABEL_DISTRIBUTION,
    training.build_training_matrix: training_sql.TRAINING_MATRIX,
    models.classification_metrics: models_sql.CLASSIFICATION_METRICS,
    models.model_roc_auc: models_sql.ROC_AUCS,
    models.roc_curve: models_sql.ROC_CURVE,
    models.tier_risk_rates: models_sql.TIER_RISK_RATES,
    models.segment_performance: models_sql.SEGMENT_PERFORMANCE,
    models.replay_registered_versions: models_sql.VERSION_REVIEW,
    models.compare_logged_runs: models_sql.RUN_COMPARISON,
    models.register_model_versions: models_sql.MODEL_VERSIONS,
    models.best_run_per_experiment: models_sql.SERVED_RUNS,
    scoring.parse_scoring_requests: scoring_sql.REQUEST_RECORDS,
    scoring.validate_scoring_requests: scoring_sql.REQUEST_VALIDATION_RESULTS,
    scoring.validate_scoring_records: scoring_sql.RECORD_VALIDATION_RESULTS,
    scoring.score_records: scoring_sql.RECORD_SCORES,
    scoring.score_request_batches: scoring_sql.BATCH_SCORES,
    scoring.score_with_tree_models: scoring_sql.TREE_SCORES,
    scoring.score_reason_codes: scoring_sql.REASON_CODES,
    scoring.customer_credit_scores: scoring_sql.CUSTOMER_SCORES,
    scoring.lending_tier_summary: scoring_sql.LENDING_TIERS,
    streams.score_request_stream: streams_sql.SINGLE_REQUEST_SCORES,
    streams.stream_score_with_model_reload: streams_sql.POINT_IN_TIME_SCORES,
    streams.stream_score_transactions: streams_sql.DELIVERY_SCORES,
    streams.stream_hourly_score_monitor: streams_sql.HOURLY_SCORES,
    streams.stream_rfm_metrics: streams_sql.CURRENT_RFM,
}

# Synthetic edge cases, by table and column, that overwrite some cells of the test data.
# 02:30 on 8 March 2026 falls in the DST gap in New York, the session time zone set below.
EDGE_CASE_VALUES = {
    "transaction_history": {
        "amount": [math.inf, -math.inf, -0.0, 0.0, 1e-9],
        "transaction_value": [math.inf, math.nan, -1e6, 0.0],
        "customer_id": ["", " C-417", "c-417"],
        "channel_id": ["ch-1", "a.b`c", "nan", ""],
        "product_category": ["line\nbreak", "tab\t", "\U0001f68c", "\uff54"],
        "pricing_strategy": [-1, 2**31 - 1],
        "transaction_start_time": [
            datetime(2026, 3, 8, 2, 30),
            datetime(1969, 12, 31, 23, 59),
        ],
    },
    "transaction_feed": {
        "amount": [math.inf, 0.0],
        "transaction_value": [-math.inf],
        "customer_id": ["", None, "never seen"],
        "transaction_id": ["T-1", "T-1", "T-2"],
        "transaction_start_time": [datetime(1999, 12, 31), datetime(2026, 3, 8, 2, 30)],
    },
    "transaction_csv_lines": {"line_text": [None, "", '"', ",,,,,,,,,,,,,,,", 'a"b,c']},
    "risk_labels": {"is_high_risk": [2, -1]},
    "scoring_records": {
        "monetary": [math.inf, -1e9],
        "amount": [math.nan, 0.0],
        "customer_id": ["", None],
        "recency": [0, -1, 10**6],
        "received_at": [datetime(2026, 3, 8, 2, 30), datetime(2020, 1, 1)],
    },
    "scoring_requests": {},
    "model_runs": {"accuracy": [math.nan], "roc_auc": [math.inf, math.nan]},
    "model_trees": {},
}
NON_DEFAULT_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module")
def damaged_data(tiny_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("damaged")
    for table_name, edge_cases in EDGE_CASE_VALUES.items():
        table = pq.read_table(f"{tiny_data}/{table_name}.parquet")
        rows = table.to_pylist()
        overrides = [
            (column, value)
            for column, column_values in edge_cases.items()
            for value in column_values
        ]
        for i, (column, value) in enumerate(overrides):
            rows[(7 * i + 3) % len(rows)][column] = value
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module", params=["small_data", "damaged_data"])
def outcomes(request, spark):
    """Run the queries concurrently; return a DuckDB connection and a (plan, rows) future per query."""
    data_dir = request.getfixturevalue(request.param)

    def run_query(query):
        result_df = query(spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    with configured(
        spark, NON_DEFAULT_SETTINGS if request.param == "damaged_data" else {}
    ):
        with ThreadPoolExecutor(4) as pool:
            return connect_duckdb(data_dir), {
                query: pool.submit(run_query, query) for query in SQL_BY_QUERY
            }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(outcomes, query):
    connection, futures = outcomes
    plan, rows = futures[query].result()
    assert_same_rows(rows, connection.sql(SQL_BY_QUERY[query]).to_arrow_table())
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in plan
