"""Queries for RFM metrics, customer segments and the proxy risk label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.ml import segmentation
from riskloom.ml.segmentation import RiskSegmenter
from riskloom.operators import rfm
from riskloom.operators.checks import validate_table
from riskloom.operators.evaluation import classification_metrics
from riskloom.operators.evidence import quartile_evidence
from riskloom.operators.labels import filter_binary_labels
from riskloom.operators.rfm import RFM_COLUMNS
from riskloom.plans import labelling
from riskloom.queries import inputs
from riskloom.schemas import CUSTOMER_COL, LABEL_COL
from riskloom.sources.scratch import materialise, create_scratch_dir


def _load_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.compute_rfm(inputs.load_history(spark, data_dir)).usable.select(
        CUSTOMER_COL, *RFM_COLUMNS
    )


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value per customer. Fails if the history is empty."""
    validate_table(inputs.load_history(spark, data_dir))
    return _load_customer_rfm(spark, data_dir)


def rfm_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers that violate each data quality rule required for clustering."""
    return rfm.check_raw_transactions(inputs.load_history(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and the mean and median of each RFM metric."""
    return rfm.summarise_rfm(_load_customer_rfm(spark, data_dir))


def rfm_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value of RFM quartile bins against known labels to validate the proxy."""
    labels = filter_binary_labels(inputs.load_labels(spark, data_dir))
    labelled_df = materialise(
        _load_customer_rfm(spark, data_dir).join(labels, CUSTOMER_COL)
    )
    return quartile_evidence(labelled_df, RFM_COLUMNS)


def label_customers_by_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics and segment, labelling the least engaged segment high risk."""
    return labelling.label_customers(
        inputs.load_history(spark, data_dir), create_scratch_dir(spark)
    ).table


def repeatable_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and label customers using deterministic initialisation, reproducible from the data alone."""
    customers = _load_customer_rfm(spark, data_dir)
    return RiskSegmenter(seed=None).fit(customers).transform(customers)


def proxy_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the proxy labels from seeded and deterministic initialisation against known labels."""
    customers = _load_customer_rfm(spark, data_dir)

    def build_proxy_labels(init_mode: str, segmenter: RiskSegmenter) -> DataFrame:
        labelled_df = segmenter.fit(customers).transform(customers)
        return labelled_df.select(
            CUSTOMER_COL, lit(init_mode).alias("start"), col(LABEL_COL).alias("proxy")
        )

    proxy_df = build_proxy_labels("seeded", RiskSegmenter()).union(
        build_proxy_labels("seedless", RiskSegmenter(seed=None))
    )
    joined_df = proxy_df.join(
        filter_binary_labels(inputs.load_labels(spark, data_dir)), CUSTOMER_COL
    )
    return classification_metrics(joined_df, "start", col("proxy") == 1)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, statistics and risk score of each of the three segments."""
    rfm_result = rfm.compute_rfm(inputs.load_history(spark, data_dir))
    segmented_df = RiskSegmenter().fit(rfm_result.usable).transform(rfm_result.usable)
    return segmentation.cluster_profiles(segmented_df, rfm_result.reference_time)


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fit quality and segment sizes, including the high-risk segment's, for two to six clusters."""
    return segmentation.sweep_cluster_counts(_load_customer_rfm(spark, data_dir))


def build_modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled customers' transactions with engineered features, label, cluster and RFM metrics."""
    history = inputs.load_history(spark, data_dir)
    return labelling.build_modeling_table(history, create_scratch_dir(spark)).table


def relabel_with_saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment before and after the feed, using the model fitted on the history."""
    history = inputs.load_history(spark, data_dir)
    feed = inputs.load_feed(spark, data_dir)
    return labelling.relabel_customers(history, feed, create_scratch_dir(spark)).table
