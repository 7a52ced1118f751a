"""Queries for ingesting, exporting, cleaning and upserting transactions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import handle_missing
from riskloom.operators.deliveries import to_stored_schema
from riskloom.plans import loading
from riskloom.queries import inputs
from riskloom.sources import csv_exports
from riskloom.sources.scratch import create_scratch_dir


def ingest_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CSV export lines into typed transactions, with file name and line number."""
    return loading.ingest_exports(
        inputs.load_export_lines(spark, data_dir), create_scratch_dir(spark)
    ).table


def validate_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export file is empty, missing columns or ready to load."""
    files = csv_exports.describe_files(inputs.load_export_lines(spark, data_dir))
    return csv_exports.check_files(files).drop("last_line_no")


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export file to detect schema drift."""
    return csv_exports.infer_column_types(inputs.load_export_lines(spark, data_dir))


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as CSV with a header and read it back."""
    return loading.export_csv(
        inputs.load_history(spark, data_dir), create_scratch_dir(spark)
    ).table


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop transactions with a missing value in any column."""
    history = inputs.load_history(spark, data_dir)
    return loading.clean_transactions(history, create_scratch_dir(spark), "drop").table


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the history with the column mean."""
    return handle_missing(inputs.load_history(spark, data_dir), "mean")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the history with the exact column median."""
    return handle_missing(inputs.load_history(spark, data_dir), "median")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing values in the history with the column mode."""
    return handle_missing(inputs.load_history(spark, data_dir), "mode")


def upsert_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's transactions and corrections into the stored history and return the result."""
    target_table = loading.get_or_create_transaction_table(
        inputs.load_history(spark, data_dir), create_scratch_dir(spark)
    )
    return loading.merge_feed(target_table, inputs.load_feed(spark, data_dir)).table


def refresh_customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer aggregates after recomputing those affected by the feed."""
    history = to_stored_schema(inputs.load_history(spark, data_dir))
    feed = inputs.load_feed(spark, data_dir)
    return loading.refresh_aggregates(history, feed, create_scratch_dir(spark)).table
