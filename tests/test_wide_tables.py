"""Tests that wide tables run the customer join only once and are written as compressed CSV."""

import pytest
from riskloom.plans.labelling import build_modeling_table
from riskloom.sources.tables import read_input
from tests.builders import make_segmented_transactions
from tests.support import assert_same_rows, with_scan_counter


@pytest.fixture
def labels(spark):
    label_expr = "int(customer_id LIKE 'lapsed%') AS is_high_risk"
    return (
        make_segmented_transactions(spark)
        .selectExpr("customer_id", label_expr)
        .distinct()
    )


def assert_written_and_returned_from_one_join(spark, job, output_dir):
    history_df, get_scan_count = with_scan_counter(make_segmented_transactions(spark))
    result_df = job(history_df).table
    scan_count_after_job = get_scan_count()
    assert_same_rows(result_df, read_input(spark, str(output_dir), result_df.schema))
    assert get_scan_count() == scan_count_after_job
    assert list(output_dir.glob("*.csv.gz")) and not list(output_dir.glob("*.csv"))


def test_modeling_table_is_joined_once_and_written_as_gzip_csv(spark, tmp_path):
    assert_written_and_returned_from_one_join(
        spark, lambda df: build_modeling_table(df, str(tmp_path)), tmp_path / "modeling"
    )
