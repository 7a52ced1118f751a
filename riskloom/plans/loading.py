"""Transaction I/O jobs: ingest CSV exports, merge the feed, and export to CSV."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import deliveries
from riskloom.operators.aggregates import aggregate_values
from riskloom.operators.checks import require_columns, validate_table
from riskloom.operators.cleaning import handle_missing, nullify_non_finite
from riskloom.operators.joins import join_lookup
from riskloom.plans.result import JobResult, finish_job
from riskloom.schemas import CUSTOMER_COL, LINE_SCHEMA
from riskloom.session import run_concurrently
from riskloom.sources import csv_exports
from riskloom.sources.scratch import cached, materialise
from riskloom.sources.stored import BatchTable, KeyedTable
from riskloom.sources.tables import (
    conform_to_schema,
    read_csv,
    write_csv,
    write_parquet,
)

_LINE_KEY = ["file_name", "line_no"]


def ingest_exports(lines: DataFrame, output: str) -> JobResult:
    """Append CSV export lines that no earlier run has loaded to `<output>/transactions`.

    Every non-empty data line is either loaded or quarantined with a reason (see
    `read_quarantined_lines`). Lines may arrive late or out of order. Those not yet loaded are
    revalidated on each delivery, so a corrected file can be loaded under its original name.
    `<output>/files` logs the validation results for each delivery's files. The job is idempotent:
    rerunning completes an interrupted run without loading duplicates.
    """
    require_columns(lines, LINE_SCHEMA.names)
    spark = lines.sparkSession
    files_df = materialise(csv_exports.describe_files(lines))
    validate_table(files_df)
    transactions = BatchTable(spark, f"{output}/transactions")
    quarantine = _quarantine_table(spark, output)
    batch_no = transactions.next_batch_no()
    pending_df = lines
    if batch_no:
        file_names_df = files_df.select("file_name")
        existing_df = join_lookup(
            transactions.read(), file_names_df, "file_name", "left_semi"
        )
        pending_df = lines.join(existing_df, _LINE_KEY, "left_anti")
    with cached(csv_exports.parse_lines(pending_df, files=files_df)) as parsed_df:
        valid_df = parsed_df.filter("reason IS NULL").drop("reason", "line_text")
        invalid_df = parsed_df.filter("reason IS NOT NULL").select(
            *LINE_SCHEMA.names, "reason"
        )
        if quarantine.exists():
            invalid_df = invalid_df.unionByName(
                quarantine.read().join(lines, _LINE_KEY, "left_anti")
            )
        loaded_count = transactions.write(valid_df, batch_no)
        file_checks_df = csv_exports.check_files(files_df)
        quarantined_count, file_count = run_concurrently(
            spark,
            lambda: quarantine.replace(invalid_df),
            lambda: BatchTable(spark, f"{output}/files").write(
                file_checks_df, batch_no
            ),
        )
    return finish_job(
        "Ingest",
        transactions.read(),
        files=file_count,
        loaded=loaded_count,
        quarantined=quarantined_count,
    )


def _quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/quarantine", "file_name")


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return the lines that `ingest_exports` rejected on their latest delivery, with reasons."""
    return _quarantine_table(spark, output).read()


def export_csv(df: DataFrame, output: str) -> JobResult:
    """Overwrite `<output>/csv` with `df` as CSV with a header, and return the data read back."""
    path = f"{output}/csv"
    row_count = write_csv(nullify_non_finite(df), path)
    return finish_job(
        "Export",
        conform_to_schema(read_csv(df.sparkSession, path), df.schema),
        rows=row_count,
    )


def clean_transactions(
    transactions: DataFrame, output: str, strategy: str = "drop"
) -> JobResult:
    """Write `<output>/cleaned`, with missing values dropped or imputed by mean, median or mode."""
    cleaned_df = handle_missing(transactions, strategy)
    row_count = write_parquet(cleaned_df, f"{output}/cleaned")
    return finish_job("Cleaning", cleaned_df, strategy=strategy, rows=row_count)


def get_or_create_transaction_table(history: DataFrame, path: str) -> KeyedTable:
    """Return the transaction table at `path`, initialising it from `history` if it is missing."""
    table = KeyedTable(history.sparkSession, path, deliveries.TRANSACTION_ID)
    if not table.exists():
        table.replace(deliveries.to_stored_schema(history))
    return table


def merge_feed(transactions: KeyedTable, feed: DataFrame) -> JobResult:
    """Upsert deliveries into the stored transactions. Idempotent and order-independent."""
    merged_count = transactions.upsert(
        deliveries.get_new_deliveries(transactions.read(), feed)
    )
    return finish_job(
        "Feed merge", transactions.read(), transactions_merged=merged_count
    )


def refresh_aggregates(stored_df: DataFrame, feed: DataFrame, path: str) -> JobResult:
    """Incrementally update the customer aggregates at `path` for the feed's changes to `stored_df`.

    Only customers who gain or lose a transaction are recomputed and written. Run this before
    `merge_feed`, while `stored_df` still holds the previous customer of each corrected transaction.
    """
    aggregates = KeyedTable(stored_df.sparkSession, path, CUSTOMER_COL)
    if not aggregates.exists():
        aggregates.replace(aggregate_values(stored_df))
    updates_df = materialise(deliveries.get_new_deliveries(stored_df, feed))
    affected_customers = materialise(
        deliveries.get_affected_customers(stored_df, updates_df)
    )
    affected_transactions = join_lookup(
        stored_df, affected_customers, CUSTOMER_COL, "left_semi"
    )
    refreshed_df = materialise(
        aggregate_values(
            deliveries.upsert_deliveries(affected_transactions, updates_df)
        )
    )
    changed_count = aggregates.upsert(
        refreshed_df,
        deleted=affected_customers.join(refreshed_df, CUSTOMER_COL, "left_anti"),
    )
    return finish_job(
        "Aggregate refresh", aggregates.read(), customers_changed=changed_count
    )


def apply_feed(history: DataFrame, feed: DataFrame, output: str) -> JobResult:
    """Apply the feed to `<output>/transactions` and `<output>/customer_aggregates`."""
    transactions = get_or_create_transaction_table(history, f"{output}/transactions")
    refresh_result = refresh_aggregates(
        transactions.read(), feed, f"{output}/customer_aggregates"
    )
    merge_result = merge_feed(transactions, feed)
    return JobResult(
        merge_result.table, {**merge_result.report, **refresh_result.report}
    )
