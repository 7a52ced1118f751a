"""Queries that validate and score typed records and JSON requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.credit import PREDICTION_COLUMNS, verdict
from riskloom.ml.explanations import reason_codes, shapley_values
from riskloom.ml.families import GRADIENT_BOOSTING
from riskloom.ml.models import LinearModel, score_with_models
from riskloom.ml.store import ModelStore
from riskloom.operators.cleaning import drop_incomplete
from riskloom.operators.portfolio import tier_summary
from riskloom.operators.validation import check_records
from riskloom.plans import scoring
from riskloom.queries import inputs
from riskloom.schemas import CUSTOMER_COL, RISK_COL, SCORING_FEATURES
from riskloom.sources.requests import check_requests, decode_requests
from riskloom.sources.scratch import create_scratch_dir
from riskloom.sources.tables import create_local_df

_EXPLANATION_SCHEMA = (
    "record_id bigint, feature string, run_id bigint, "
    "contribution double, base_log_odds double, log_odds double"
)


def parse_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all single and batch requests into typed records, including invalid ones."""
    return scoring.parse_requests(
        inputs.load_request_log(spark, data_dir), create_scratch_dir(spark)
    ).table


def validate_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's validation status with its total and invalid record counts."""
    validated = check_requests(
        decode_requests(inputs.load_request_log(spark, data_dir))
    )
    return validated.select(
        "request_id", "endpoint", "record_count", "invalid_count", "verdict"
    )


def validate_scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each typed record and list its invalid fields."""
    validated = scoring.validate_records(
        inputs.load_records(spark, data_dir), create_scratch_dir(spark)
    ).table
    return validated.select("record_id", "is_valid", "broken_fields")


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk probability, risk category, credit score and confidence for each valid record."""
    records = inputs.load_records(spark, data_dir)
    model = ModelStore(spark, data_dir).load_best()
    return scoring.score_records(records, model, create_scratch_dir(spark)).table


def score_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the batch requests in which every record is valid."""
    request_log = inputs.load_request_log(spark, data_dir)
    model = ModelStore(spark, data_dir).load_best()
    return scoring.score_batches(request_log, model, create_scratch_dir(spark)).table


def score_with_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score complete records with the best stored decision tree, random forest and GBT models."""
    records = drop_incomplete(inputs.load_records(spark, data_dir), SCORING_FEATURES)
    predictions = score_with_models(
        records, ModelStore(spark, data_dir).best_tree_models(), ["record_id"]
    )
    scored = predictions.withColumns(verdict(col(RISK_COL)))
    return scored.select("record_id", "model_type", "run_id", *PREDICTION_COLUMNS)


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by contribution for each high-risk prediction of the served logistic model."""
    valid_records = check_records(inputs.load_records(spark, data_dir)).valid
    model = LinearModel(ModelStore(spark, data_dir).load_best().run)
    reasons = reason_codes(valid_records, model, ["record_id", CUSTOMER_COL])
    return reasons.select(
        "record_id", "feature", *reasons.drop("record_id", "feature").columns
    )


def explain_boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley values for each complete record using the best GBT model."""
    records = drop_incomplete(inputs.load_records(spark, data_dir), SCORING_FEATURES)
    explanations = create_local_df(spark, [], _EXPLANATION_SCHEMA)
    for model in ModelStore(spark, data_dir).best_tree_models([GRADIENT_BOOSTING.name]):
        contributions = shapley_values(records, model.forest, ["record_id"])
        explanations = explanations.unionByName(
            contributions.withColumn("run_id", lit(model.run.run_id))
        )
    return explanations


def customer_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's score from their latest valid record, with their min and max to date."""
    records = inputs.load_records(spark, data_dir)
    model = ModelStore(spark, data_dir).load_best()
    return scoring.update_customer_scores(
        records, model, create_scratch_dir(spark)
    ).table


def lending_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, scores and manual review counts of valid applications by lending tier."""
    valid_records = check_records(inputs.load_records(spark, data_dir)).valid
    return tier_summary(
        ModelStore(spark, data_dir).load_best().with_risk(valid_records)
    )
