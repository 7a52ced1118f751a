"""Queries for transaction features, customer features and weight of evidence (WoE) analysis."""

import logging

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from riskloom.functions.calendar import CALENDAR_COLUMNS
from riskloom.functions.columns import column
from riskloom.functions.numeric import safe_ratio
from riskloom.ml.persistence import save_pipeline
from riskloom.ml.stages import LabelEncoder, Standardiser, WoeEncoder
from riskloom.operators import aggregates, evidence
from riskloom.operators.cleaning import row_null_count, nullify_non_finite
from riskloom.operators.deliveries import DELIVERY_ID, to_scoring_records
from riskloom.operators.rfm import compute_rfm
from riskloom.plans import features
from riskloom.queries import inputs
from riskloom.schemas import CATEGORICAL_COLUMNS, CUSTOMER_COL, VALUE_COL
from riskloom.sources.scratch import create_scratch_dir
from riskloom.sources.tables import write_parquet

log = logging.getLogger(__name__)

_DELIVERY_IDS = (DELIVERY_ID, "transaction_id", CUSTOMER_COL)
_DOCUMENTED_CATEGORIES = (*CATEGORICAL_COLUMNS, "pricing_strategy")


def _save_and_reload(spark: SparkSession, model: Model) -> Model:
    path = f"{create_scratch_dir(spark)}/model"
    model.save(path)
    return type(model).load(path)


def process_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with calendar features and log-transformed amounts."""
    history = inputs.load_history(spark, data_dir)
    return features.process_transactions(history, create_scratch_dir(spark)).table


def build_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with calendar features, customer aggregates and WoE encodings."""
    history = inputs.load_history(spark, data_dir)
    labels = inputs.load_labels(spark, data_dir)
    return features.engineer_features(history, labels, create_scratch_dir(spark)).table


def build_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's label-encoded categories, one-hot channel flags and z-scores."""
    history = inputs.load_history(spark, data_dir)
    labels = inputs.load_labels(spark, data_dir)
    encoded_df, report = features.encode_features(
        history, labels, create_scratch_dir(spark)
    )
    channel_flags = array(*map(column, report["channel_columns"])).cast(
        "array<boolean>"
    )
    return encoded_df.select(
        "transaction_id",
        CUSTOMER_COL,
        *(f"{name}_label" for name in features.LABELLED_CATEGORIES),
        channel_flags.alias("channel_flags"),
        *features.SCALED_COLUMNS.values(),
    )


def build_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with customer totals, recency and tenure from earlier transactions only."""
    history = inputs.load_history(spark, data_dir)
    labels = inputs.load_labels(spark, data_dir)
    return features.build_point_in_time_table(
        history, labels, create_scratch_dir(spark)
    ).table


def apply_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature pipeline on the history, save and reload it, then apply it to the feed."""
    model = features.fit_features(
        inputs.load_history(spark, data_dir), inputs.load_labels(spark, data_dir)
    )
    model_path = create_scratch_dir(spark)
    save_pipeline(spark, model, model_path)
    features_df = features.apply_saved_features(
        inputs.load_feed(spark, data_dir), model_path
    )
    woe_cols = model.stages[-1].getOutputCols()
    return features_df.select(
        *_DELIVERY_IDS, *CALENDAR_COLUMNS, *aggregates.AGGREGATE_COLUMNS, *woe_cols
    )


def scale_with_saved_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the feed's numeric columns using the history's means and standard deviations."""
    output_cols = {
        "amount": "amount_scaled",
        VALUE_COL: "value_scaled",
        "country_code": "country_code_scaled",
        "pricing_strategy": "pricing_strategy_scaled",
    }
    scaler = Standardiser(list(output_cols), list(output_cols.values()))
    model = _save_and_reload(spark, scaler.fit(inputs.load_history(spark, data_dir)))
    return model.transform(inputs.load_feed(spark, data_dir)).select(
        DELIVERY_ID, *output_cols.values()
    )


def label_encode_with_saved_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the feed's categories and accounts with the history's mappings; null if unseen."""
    input_cols = [
        "product_category",
        "provider_id",
        "product_id",
        "pricing_strategy",
        "account_id",
    ]
    model = _save_and_reload(
        spark, LabelEncoder(input_cols).fit(inputs.load_history(spark, data_dir))
    )
    feed = inputs.load_feed(spark, data_dir)
    output_cols = model.getOutputCols()
    unseen_count = write_parquet(
        model.unseen(feed), f"{create_scratch_dir(spark)}/unseen_values"
    )
    log.info("The feed holds %d values that the dictionaries lack", unseen_count)
    return model.transform(feed).select(
        DELIVERY_ID, *output_cols, row_null_count(output_cols).alias("unseen_count")
    )


def safe_amount_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's amount-to-value ratio, which shows direction and fee; 0 if the value is 0."""
    ratio = safe_ratio(col("amount"), col(VALUE_COL)).alias("amount_ratio")
    history = nullify_non_finite(inputs.load_history(spark, data_dir))
    return history.select("transaction_id", "amount", VALUE_COL, ratio)


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, mean, dispersion, counts and volatility of transaction values per customer."""
    return aggregates.customer_summary(inputs.load_history(spark, data_dir))


def account_custom_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all supported statistics of the signed amounts per account."""
    history = inputs.load_history(spark, data_dir)
    account_stats = aggregates.aggregate_values(
        history, "account_id", "amount", aggregates.STATISTICS
    )
    extra_cols = ["median_amount", "distinct_amounts", "amount_variance"]
    return account_stats.select(
        "account_id", *aggregates.AGGREGATE_COLUMNS, *extra_cols
    )


def merge_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each feed record with its customer's aggregates, RFM metrics and label, plus a null count."""
    feed = inputs.load_feed(spark, data_dir).select(*_DELIVERY_IDS)
    history = inputs.load_history(spark, data_dir)
    labels = inputs.load_labels(spark, data_dir)
    return features.merge_customer_features(feed, history, labels).table


def build_scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feed record to a scoring record, with customer metrics from the history."""
    customers = compute_rfm(inputs.load_history(spark, data_dir)).usable
    return to_scoring_records(inputs.load_feed(spark, data_dir), customers)


def woe_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved encoder's mappings: class counts and smoothed WoE per category."""
    model = WoeEncoder(CATEGORICAL_COLUMNS).fit(
        inputs.load_labelled_history(spark, data_dir)
    )
    return _save_and_reload(spark, model).table


def woe_iv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsmoothed class proportions, WoE and information value per category."""
    labelled_df = inputs.load_labelled_history(spark, data_dir)
    return evidence.raw_evidence(
        evidence.class_counts(labelled_df, _DOCUMENTED_CATEGORIES)
    )


def iv_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total information value and predictive strength of each categorical feature."""
    labelled_df = inputs.load_labelled_history(spark, data_dir)
    return evidence.predictive_strength(
        evidence.class_counts(labelled_df, _DOCUMENTED_CATEGORIES)
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of feed vs. history to flag encodings to refit."""
    history = inputs.load_history(spark, data_dir)
    feed = inputs.load_feed(spark, data_dir)
    return evidence.population_stability(history, feed, _DOCUMENTED_CATEGORIES)
