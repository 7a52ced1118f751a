"""Queries that profile the quality and distributions of the raw data."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import nullify_non_finite
from riskloom.operators.deliveries import DELIVERY_ID
from riskloom.operators.profiling import categories, numbers, quality, times
from riskloom.operators.profiling.correlation import Correlations
from riskloom.operators.profiling.numbers import NumericProfile
from riskloom.plans import reports
from riskloom.queries import inputs
from riskloom.schemas import CUSTOMER_COL, SCORING_FEATURES, VALUE_COL
from riskloom.sources.scratch import create_scratch_dir


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and summary statistics per transaction history column."""
    history = inputs.load_history(spark, data_dir, lenient_times=True)
    return reports.profile_transactions(history, create_scratch_dir(spark)).table


def build_figure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for the distribution, calendar, category, correlation and outlier charts."""
    history = inputs.load_history(spark, data_dir, lenient_times=True)
    return reports.build_figure_tables(history, create_scratch_dir(spark)).table


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the feed, ordered by delivery ID."""
    return quality.preview(inputs.load_feed(spark, data_dir), DELIVERY_ID)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its row, null and non-null counts."""
    return quality.null_counts(inputs.load_history(spark, data_dir))


def null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null fraction and flag columns that are more than 50% null."""
    return quality.null_fractions(
        quality.null_counts(inputs.load_history(spark, data_dir))
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns with nulls by missing percentage and recommend how to handle each."""
    return quality.missing_value_report(
        quality.null_counts(inputs.load_history(spark, data_dir))
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate transaction IDs."""
    return quality.duplicate_counts(inputs.load_history(spark, data_dir))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct and null counts per string column to guide the choice of encoding."""
    statistics = categories.category_statistics(inputs.load_history(spark, data_dir))
    return categories.cardinality_report(statistics)


def high_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string columns whose cardinality is too high for one-hot encoding."""
    statistics = categories.category_statistics(inputs.load_history(spark, data_dir))
    return categories.high_cardinality_report(statistics)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each key categorical column."""
    return categories.top_values(
        inputs.load_history(spark, data_dir), reports.KEY_CATEGORIES
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column in a single scan."""
    return categories.estimate_cardinality(inputs.load_history(spark, data_dir))


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IDs that occur in at least 1% of rows without counting every distinct ID."""
    id_cols = [
        "batch_id",
        "account_id",
        "subscription_id",
        CUSTOMER_COL,
        "provider_id",
        "product_id",
    ]
    frequent_ids = categories.frequent_values(
        inputs.load_history(spark, data_dir), id_cols
    )
    return frequent_ids.withColumnRenamed("row_count", "count_estimate")


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range covered by the transaction history."""
    return times.time_span(inputs.load_history(spark, data_dir))


def temporal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by hour, weekday, month and year."""
    return times.calendar_counts(inputs.load_history(spark, data_dir))


def sample_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias-corrected skewness per numeric column and flag those needing a transformation."""
    return NumericProfile(inputs.load_history(spark, data_dir)).skewness()


def shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute central tendency, dispersion, skewness and kurtosis for each numeric column."""
    return NumericProfile(inputs.load_history(spark, data_dir)).shape()


def density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each non-constant numeric column."""
    return NumericProfile(inputs.load_history(spark, data_dir)).histogram(
        50, keep_constant=False
    )


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin log10 histograms of positive transaction amounts and values."""
    return numbers.log_histogram(
        inputs.load_history(spark, data_dir), reports.MONEY_COLUMNS
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density at 1,000 points for each non-constant numeric column."""
    return NumericProfile(inputs.load_history(spark, data_dir)).density_curve()


def amount_sign_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count debit, credit and zero-amount transactions."""
    return numbers.sign_distribution(inputs.load_history(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the scoring features to identify redundant inputs."""
    return Correlations(inputs.load_records(spark, data_dir), SCORING_FEATURES).matrix()


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strongly correlated numeric column pairs, or the top five if none is strong."""
    return Correlations(inputs.load_history(spark, data_dir)).strong_pairs()


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transaction amounts and values that fall outside the IQR fences."""
    history = inputs.load_history(spark, data_dir)
    profile = NumericProfile(history, reports.MONEY_COLUMNS)
    return nullify_non_finite(history).select(
        "transaction_id",
        *reports.MONEY_COLUMNS,
        profile.is_outlier("amount").alias("amount_outlier"),
        profile.is_outlier(VALUE_COL).alias("value_outlier"),
    )


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric columns by outlier percentage and recommend how to handle each."""
    return NumericProfile(inputs.load_history(spark, data_dir)).outliers()


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric column."""
    return NumericProfile(inputs.load_history(spark, data_dir)).box_plots()


def approx_quartiles_and_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles (0.1% rank error), IQR fences and outliers for each numeric column."""
    return NumericProfile(
        inputs.load_history(spark, data_dir), rank_error=0.001
    ).quartiles_and_fences()
