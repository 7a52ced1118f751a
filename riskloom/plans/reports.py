"""Exploratory analysis jobs: data-quality reports and the data for the standard charts."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.columns import text_columns
from riskloom.operators.checks import require_columns
from riskloom.operators.profiling import categories, quality, times
from riskloom.operators.profiling.correlation import Correlations
from riskloom.operators.profiling.numbers import (
    NumericProfile,
    log_histogram,
    sign_distribution,
)
from riskloom.operators.profiling.value_counts import ValueCounts
from riskloom.plans.result import JobResult, finish_job
from riskloom.schemas import (
    CATEGORICAL_COLUMNS,
    TIME_COL,
    TRANSACTION_COLUMNS,
    VALUE_COL,
)
from riskloom.session import at_least_tasks, map_concurrently
from riskloom.sources.tables import create_local_df, write_csv

KEY_CATEGORIES = (
    "product_category",
    "channel_id",
    "provider_id",
    "currency_code",
    "pricing_strategy",
)
MONEY_COLUMNS = ("amount", VALUE_COL)
BOX_PLOT_COLUMNS = (*MONEY_COLUMNS, "pricing_strategy", "fraud_result")

# IDs and full rows are nearly unique, so a task counting them holds about one key per input row.
COUNTING_TASK_ROWS = 400_000

# Computes a group of reports that share their passes over the data.
Section = Callable[[], Mapping[str, DataFrame]]


def _write_reports(
    spark: SparkSession, output: str, *sections: Section
) -> dict[str, DataFrame]:
    """Run the sections concurrently, and write each report as one CSV file under its name.

    A report's size depends on the number of columns, bins or grid points, never on the row count.
    """

    def write_report(named_report: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, report_df = named_report
        local_df = create_local_df(spark, report_df.collect(), report_df.schema)
        write_csv(local_df.coalesce(1), f"{output}/{name}")
        return name, local_df

    def run_section(section: Section) -> list[tuple[str, DataFrame]]:
        return map_concurrently(spark, write_report, section().items())

    return dict(
        pair
        for pairs in map_concurrently(spark, run_section, sections)
        for pair in pairs
    )


def _top_values(
    value_counts: ValueCounts, columns: Sequence[str], top: int
) -> DataFrame:
    counts_df = value_counts.of(columns, "string").withColumnRenamed(
        "value", "value_text"
    )
    return categories.rank_values(counts_df, lit(value_counts.table_rows), top)


def profile_transactions(transactions: DataFrame, output: str) -> JobResult:
    """Write all data-quality and distribution reports, and return the per-column profile."""
    require_columns(transactions, TRANSACTION_COLUMNS)
    spark = transactions.sparkSession
    value_counts = ValueCounts(transactions)
    numeric_profile = NumericProfile(transactions, counts=value_counts)

    def profile_nulls() -> dict[str, DataFrame]:
        null_counts_df = quality.null_counts(transactions, value_counts.statistics)
        return {
            "null_counts": null_counts_df,
            "null_fractions": quality.null_fractions(null_counts_df),
            "missing_values": quality.missing_value_report(null_counts_df),
        }

    def profile_quartiles() -> dict[str, DataFrame]:
        return {
            "shape": numeric_profile.shape(),
            "outliers": numeric_profile.outliers(),
            "box_plots": numeric_profile.box_plots(),
        }

    def profile_density() -> dict[str, DataFrame]:
        return {
            "skewness": numeric_profile.skewness(),
            "density_histogram": numeric_profile.histogram(50, keep_constant=False),
            "density_curve": numeric_profile.density_curve(),
        }

    def profile_cardinality() -> dict[str, DataFrame]:
        text_stats_df = value_counts.statistics.filter(
            col("column_name").isin(text_columns(transactions))
        )
        return {
            "distinct_counts": value_counts.statistics.select(
                "column_name", "distinct_count"
            ),
            "cardinality": categories.cardinality_report(text_stats_df),
            "high_cardinality": categories.high_cardinality_report(text_stats_df),
        }

    def profile_correlations() -> dict[str, DataFrame]:
        correlations = Correlations(transactions)
        return {
            "correlation": correlations.matrix(),
            "correlated_pairs": correlations.strong_pairs(),
        }

    def profile_top_values_and_time_span() -> dict[str, DataFrame]:
        return {
            "top_values": _top_values(value_counts, KEY_CATEGORIES, 10),
            "time_span": times.time_span(
                value_counts.of([TIME_COL], "timestamp_ntz"), "value"
            ),
        }

    def profile_counts() -> dict[str, DataFrame]:
        return {
            "duplicates": quality.duplicate_counts(transactions),
            "signs": sign_distribution(transactions),
            "calendar_counts": times.calendar_counts(transactions),
        }

    sections = (
        profile_nulls,
        profile_quartiles,
        profile_density,
        profile_cardinality,
        profile_correlations,
        profile_top_values_and_time_span,
        profile_counts,
    )
    with at_least_tasks(spark, math.ceil(value_counts.table_rows / COUNTING_TASK_ROWS)):
        reports = _write_reports(spark, output, *sections)
    profile_df = quality.column_profile(
        reports["null_counts"], value_counts.statistics, numeric_profile
    )
    reports |= _write_reports(spark, output, lambda: {"column_profile": profile_df})
    return finish_job("Profiling", reports["column_profile"], reports=sorted(reports))


def build_figure_tables(transactions: DataFrame, output: str) -> JobResult:
    """Write one table per chart, and return all their points as (figure, series, item, measure)."""
    require_columns(transactions, TRANSACTION_COLUMNS)
    spark = transactions.sparkSession
    value_counts = ValueCounts(
        transactions.select(*CATEGORICAL_COLUMNS, *BOX_PLOT_COLUMNS)
    )
    money_profile = NumericProfile(transactions, MONEY_COLUMNS, counts=value_counts)

    def build_top_values() -> DataFrame:
        cardinality_df = value_counts.statistics.select("column_name", "distinct_count")
        return _top_values(value_counts, CATEGORICAL_COLUMNS, 15).join(
            cardinality_df, "column_name"
        )

    def build_box_plots() -> DataFrame:
        columns_df = create_local_df(
            spark, [(name,) for name in BOX_PLOT_COLUMNS], "column_name string"
        )
        stats_df = NumericProfile(
            transactions, BOX_PLOT_COLUMNS, counts=value_counts
        ).box_plots()
        return columns_df.join(stats_df, "column_name", "left").fillna(
            0, ["outlier_count"]
        )

    figures = _write_reports(
        spark,
        output,
        lambda: {"histogram": money_profile.histogram(100)},
        lambda: {"log_histogram": log_histogram(transactions, MONEY_COLUMNS, 50)},
        lambda: {"calendar": times.calendar_counts(transactions)},
        lambda: {"top_values": build_top_values()},
        lambda: {"correlation": Correlations(transactions).matrix()},
        lambda: {"outliers": build_box_plots()},
    )

    def select_points(
        figure: str, series_col: str, item: Column, measure_col: str
    ) -> DataFrame:
        return figures[figure].select(
            lit(figure).alias("figure"),
            col(series_col).alias("series"),
            item.cast("string").alias("item"),
            col(measure_col).cast("double").alias("measure"),
        )

    point_dfs = [
        select_points("histogram", "column_name", col("bin_no"), "row_count"),
        select_points("log_histogram", "column_name", col("bin_no"), "row_count"),
        select_points("calendar", "calendar_unit", col("unit_value"), "row_count"),
        select_points("top_values", "column_name", col("value_text"), "row_count"),
        select_points("correlation", "feature_a", col("feature_b"), "pearson_r"),
        select_points("outliers", "column_name", lit("count"), "outlier_count"),
    ]
    return finish_job(
        "Figure tables", reduce(DataFrame.union, point_dfs), figures=sorted(figures)
    )
