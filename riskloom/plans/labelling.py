"""Labelling jobs: assign each customer a proxy risk label and build the modelling table."""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, when

from riskloom.functions.columns import column, quoted
from riskloom.ml.persistence import save_stage
from riskloom.ml.segmentation import RiskSegmenter, RiskSegmentModel, cluster_profiles
from riskloom.ml.stages import CalendarFeatures, FiniteNumbers, WoeEncoder
from riskloom.operators import deliveries
from riskloom.operators.aggregates import AGGREGATE_COLUMNS, value_statistics
from riskloom.operators.checks import require_columns, validate_table
from riskloom.operators.joins import EXPECTED_ROWS, join_lookup
from riskloom.operators.labels import IMBALANCE_THRESHOLD
from riskloom.operators.rfm import RFM_COLUMNS, PurchaseColumns, compute_rfm
from riskloom.plans.features import EVIDENCE_CATEGORIES
from riskloom.plans.result import JobResult, Writer, finish_job
from riskloom.schemas import CLUSTER_COL, CUSTOMER_COL, LABEL_COL, TRANSACTION_COLUMNS
from riskloom.session import run_concurrently
from riskloom.sources.scratch import materialise, staged
from riskloom.sources.tables import write_csv, write_gzipped_csv

log = logging.getLogger(__name__)

SEGMENT_COLUMNS = (*RFM_COLUMNS, CLUSTER_COL, LABEL_COL)
TARGET_COLUMNS = (LABEL_COL, CLUSTER_COL, *RFM_COLUMNS)


def _run_labelling(
    transactions: DataFrame,
    output: str,
    segmenter: RiskSegmenter | None,
    writer: Writer,
    also: Sequence[Column] = (),
    names: PurchaseColumns = PurchaseColumns(),
) -> JobResult:
    validate_table(transactions, names)
    rfm = compute_rfm(transactions, *names, also)
    if not rfm.usable_count:
        raise ValueError("No customer has both a time and a value")
    segmenter = segmenter or RiskSegmenter()
    fitted_model = segmenter.fit(rfm.usable, {segmenter.keyCol: names.customer})
    model = fitted_model.measured_at(rfm.reference_time)
    customers, _ = run_concurrently(
        transactions.sparkSession,
        lambda: materialise(model.transform(rfm.usable)),
        lambda: save_stage(transactions.sparkSession, model, f"{output}/segment_model"),
    )
    writer(
        customers.select(column(names.customer), *SEGMENT_COLUMNS),
        f"{output}/customers",
    )
    class_counts = dict(sorted(customers.groupBy(LABEL_COL).count().collect()))
    imbalance = max(class_counts.values()) / min(class_counts.values())
    if imbalance > IMBALANCE_THRESHOLD:
        log.warning(
            "The classes are imbalanced by %.1f to 1; train with class weights",
            imbalance,
        )
    return finish_job(
        "Labelling",
        customers,
        customers_by_label=class_counts,
        customers_set_aside=rfm.set_aside_count,
        imbalance_ratio=imbalance,
        high_risk_cluster=model.getOrDefault(model.riskyCluster),
        reference_time=rfm.reference_time,
    )


def label_customers(
    transactions: DataFrame,
    output: str,
    segmenter: RiskSegmenter | None = None,
    writer: Writer = write_csv,
    names: PurchaseColumns = PurchaseColumns(),
) -> JobResult:
    """Write `<output>/customers` with RFM metrics, cluster and label.

    Customers with no timestamp or no value are excluded and counted. `<output>/segment_model`
    stores the scaling parameters, centroids, high-risk cluster and recency reference time.
    """
    customers, report = _run_labelling(
        transactions, output, segmenter, writer, names=names
    )
    return JobResult(customers.select(column(names.customer), *SEGMENT_COLUMNS), report)


def relabel_customers(
    history: DataFrame,
    feed: DataFrame,
    output: str,
    writer: Writer = write_csv,
    names: PurchaseColumns = PurchaseColumns(),
) -> JobResult:
    """Label the history using seedless initialisation, then report label changes from the feed.

    The saved segment model is applied, without refitting, to the history after upserting the
    feed's transactions and corrections. `<output>/relabelled` has the new metrics, the old and
    new cluster and label, and the `movement`: 'new', 'gone', 'worse', 'better' or 'same'.
    """
    before_df, _ = label_customers(
        history, output, RiskSegmenter(seed=None), writer, names
    )
    stored_df = deliveries.to_stored_schema(
        history, [deliveries.TRANSACTION_ID, *names]
    )
    merged_df = deliveries.upsert_deliveries(
        stored_df, materialise(deliveries.get_new_deliveries(stored_df, feed))
    )
    segment_model = RiskSegmentModel.load(f"{output}/segment_model")
    after_df = segment_model.transform(compute_rfm(merged_df, *names).usable)

    def prefix_labels(prefix: str) -> list[Column]:
        return [
            col(name).alias(f"{prefix}_{name}") for name in (CLUSTER_COL, LABEL_COL)
        ]

    customer = column(names.customer)
    old = col(f"old_{LABEL_COL}")
    new = col(f"new_{LABEL_COL}")
    movement = (
        when(old.isNull(), "new")
        .when(new.isNull(), "gone")
        .when(new > old, "worse")
        .when(new < old, "better")
        .otherwise("same")
    )
    joined_df = after_df.select(customer, *RFM_COLUMNS, *prefix_labels("new")).join(
        before_df.select(customer, *prefix_labels("old")), names.customer, "full"
    )
    comparison_df = joined_df.select(
        customer, *RFM_COLUMNS, f"old_{CLUSTER_COL}", old, f"new_{CLUSTER_COL}", new
    )
    relabelled_df = materialise(comparison_df.withColumn("movement", movement))
    writer(relabelled_df, f"{output}/relabelled")
    movement_counts = dict(sorted(relabelled_df.groupBy("movement").count().collect()))
    return finish_job(
        "Relabelling", relabelled_df, customers_by_movement=movement_counts
    )


def attach_target(
    df: DataFrame, customers: DataFrame, how: str = "inner", also: Sequence[str] = ()
) -> DataFrame:
    """Join each customer's label, cluster, RFM metrics and the columns in `also` onto `df`.

    Only a 'left' join keeps unlabelled rows.
    """
    row_count = col("frequency").alias(EXPECTED_ROWS)
    lookup_df = customers.select(CUSTOMER_COL, *also, *TARGET_COLUMNS, row_count)
    return join_lookup(df, lookup_df, CUSTOMER_COL, how)


def build_modeling_table(
    transactions: DataFrame,
    output: str,
    features_df: DataFrame | None = None,
    segmenter: RiskSegmenter | None = None,
    writer: Writer = write_gzipped_csv,
) -> JobResult:
    """Run `label_customers`, then write the labelled feature rows to `<output>/modeling`.

    Without `features_df`, the features are derived here and the customer aggregates are computed
    together with the RFM metrics, for a total of one shuffle by customer and one join. In both
    cases the weight-of-evidence (WoE) encoder is fitted on the new label.
    """
    if features_df is None:
        require_columns(transactions, TRANSACTION_COLUMNS)
        customers, report = _run_labelling(
            transactions, output, segmenter, writer, value_statistics()
        )
        features_df = PipelineModel([FiniteNumbers(), CalendarFeatures()]).transform(
            transactions
        )
        joined_df = attach_target(
            features_df, customers, "left", also=AGGREGATE_COLUMNS
        )
    else:
        customers, report = _run_labelling(transactions, output, segmenter, writer)
        joined_df = attach_target(features_df, customers, "left")

    # Stage the join so that the WoE fit, the write and the returned DataFrame all reuse it.
    joined_df, label = staged(joined_df), col(LABEL_COL)
    woe_model, profiles = run_concurrently(
        transactions.sparkSession,
        lambda: WoeEncoder(EVIDENCE_CATEGORIES).fit(joined_df),
        lambda: cluster_profiles(customers, report["reference_time"]).collect(),
    )
    encoded_df = woe_model.transform(joined_df)
    feature_cols = [name for name in encoded_df.columns if name not in TARGET_COLUMNS]
    modelling_df = encoded_df.selectExpr(*map(quoted, feature_cols), *TARGET_COLUMNS)

    observation = Observation()
    counts = (
        count_if(label.isNull()).alias("unlabelled"),
        count_if(label == 1).alias("risky"),
    )
    row_count = writer(
        modelling_df.observe(observation, *counts).dropna(subset=LABEL_COL),
        f"{output}/modeling",
    )
    return finish_job(
        "Modelling table",
        modelling_df.dropna(subset=LABEL_COL),
        **report,
        rows=row_count,
        rows_without_label=observation.get["unlabelled"],
        rows_by_label={
            0: row_count - observation.get["risky"],
            1: observation.get["risky"],
        },
        cluster_profiles=[profile.asDict() for profile in profiles],
    )
