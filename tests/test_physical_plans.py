"""Check physical plan properties that only affect performance at scale."""

import re

import pytest
from riskloom.operators import deliveries
from riskloom.operators.profiling.categories import frequent_values
from riskloom.operators.profiling.numbers import NumericProfile
from riskloom.operators.ranking import with_running_total
from riskloom.plans import reports
from riskloom.plans.loading import ingest_exports
from riskloom.queries import features, inputs, profiling
from riskloom.streaming.micro_batches import read_stream, start
from tests.support import (
    LARGE_DATA_SETTINGS,
    configured,
    with_scan_counter,
    jobs_run,
    get_physical_plan,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def get_scanned_columns(df) -> list[list[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [re.findall(r"(\w+):", schema) for schema in schemas]


def test_aggregates_read_two_columns_and_shuffle_once(spark, tiny_data):
    aggregates_df = features.customer_aggregates(spark, tiny_data)
    assert get_scanned_columns(aggregates_df) == [["customer_id", "transaction_value"]]
    assert "PushedFilters: [IsNotNull(customer_id)]" in get_physical_plan(aggregates_df)
    assert get_physical_plan(aggregates_df).count("Exchange") == 1


def test_top_n_queries_apply_window_group_limit_before_shuffle(spark, tiny_data):
    stored_df = deliveries.to_stored_schema(inputs.load_history(spark, tiny_data))
    new_deliveries_df = deliveries.get_new_deliveries(
        stored_df, inputs.load_feed(spark, tiny_data)
    )
    for df in (new_deliveries_df, profiling.top_values(spark, tiny_data)):
        assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(df))


def test_running_total_spreads_single_group_across_partitions(spark):
    df = spark.range(4000).selectExpr("0 AS g", "id", "1 AS w")
    with configured(spark, LARGE_DATA_SETTINGS):
        totals_df = with_running_total(df, "g", "id", "w")
        partition_ids = (
            totals_df.selectExpr("*", "spark_partition_id() AS task").toPandas().task
        )
    assert partition_ids.value_counts().max() < 1.5 * 4000 / 8


def test_profiling_job_count_is_independent_of_column_count(spark):
    def count_jobs(num_columns: int) -> int:
        df = spark.range(1000).selectExpr(
            *(f"id % {i + 3} AS c{i}" for i in range(num_columns))
        )
        with jobs_run(spark) as job_ids:
            profile = NumericProfile(df)
            for report_df in (
                profile.shape(),
                profile.box_plots(),
                profile.histogram(5),
            ):
                report_df.collect()
        return len(job_ids)

    assert count_jobs(12) == count_jobs(2)


@pytest.mark.parametrize(
    "job", [reports.profile_transactions, reports.build_figure_tables]
)
def test_reports_share_input_scans(spark, tiny_data, tmp_path, job):
    history_df, get_scan_count = with_scan_counter(
        inputs.load_history(spark, tiny_data)
    )
    job(history_df, str(tmp_path))
    row_count_scans = 1
    assert get_scan_count() <= 7 + row_count_scans


def test_frequent_values_scans_twice_and_includes_nulls_in_row_count(spark):
    mostly_null_expr = (
        "CASE WHEN id < 10 THEN 'often' WHEN id < 19 THEN 'rare' END AS a"
    )
    df, get_scan_count = with_scan_counter(
        spark.range(1000).selectExpr(mostly_null_expr)
    )
    assert frequent_values(df, ["a"]).collect() == [("a", "often", 10)]
    assert get_scan_count() == 2


def test_ingest_scans_input_twice(spark, tiny_data, tmp_path):
    lines_df, get_scan_count = with_scan_counter(
        inputs.load_export_lines(spark, tiny_data)
    )
    ingest_exports(lines_df, str(tmp_path))
    assert get_scan_count() == 2
