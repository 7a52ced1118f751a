"""Loaders for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import drop_incomplete
from riskloom.operators.labels import attach_labels
from riskloom.schemas import SCORING_FEATURES, TRANSACTION_SCHEMA
from riskloom.sources.tables import conform_to_schema, read_table


def load_history(
    spark: SparkSession, data_dir: str, *, lenient_times: bool = False
) -> DataFrame:
    """Load historical transactions as exported, including missing values and duplicates."""
    raw_df = read_table(spark, data_dir, "transaction_history")
    return conform_to_schema(raw_df, TRANSACTION_SCHEMA, lenient_times=lenient_times)


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incremental feed of transactions and corrections delivered after the history."""
    return read_table(spark, data_dir, "transaction_feed")


def load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports of additional transactions, one row per line, including headers."""
    return read_table(spark, data_dir, "transaction_csv_lines")


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the known customer risk labels."""
    return read_table(spark, data_dir, "risk_labels")


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed, unvalidated records to be scored."""
    return read_table(spark, data_dir, "scoring_records")


def load_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scoring requests with their raw JSON bodies."""
    return read_table(spark, data_dir, "scoring_requests")


def load_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions of labelled customers, joined with their risk label."""
    return attach_labels(load_history(spark, data_dir), load_labels(spark, data_dir))


def load_records_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all scoring records with their customer's label, or null if unlabelled."""
    return attach_labels(
        load_records(spark, data_dir), load_labels(spark, data_dir), "left"
    )


def load_usable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scoring records that have a label and no missing features, for model evaluation."""
    complete_df = drop_incomplete(load_records(spark, data_dir), SCORING_FEATURES)
    return attach_labels(complete_df, load_labels(spark, data_dir))
