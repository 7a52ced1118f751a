"""Aggregations of scored records by customer, lending tier and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
    window,
)

from riskloom.functions import credit
from riskloom.functions.numeric import round_half_even
from riskloom.schemas import CUSTOMER_COL, LABEL_COL, RISK_COL


def get_latest_scores(scored_df: DataFrame) -> DataFrame:
    """Return each customer's latest score, along with their minimum and maximum scores."""
    score = credit.credit_score(col(RISK_COL))
    latest_risk = col(f"latest.{RISK_COL}")
    return (
        scored_df.groupBy(CUSTOMER_COL)
        .agg(
            F.max(struct("received_at", "record_id", RISK_COL)).alias("latest"),
            count("*").alias("scored_records"),
            F.min(score).alias("lowest_score"),
            F.max(score).alias("highest_score"),
        )
        .select(
            CUSTOMER_COL,
            "latest.record_id",
            round_half_even(latest_risk, 4).alias("risk_probability"),
            credit.credit_score(latest_risk).alias("credit_score"),
            "scored_records",
            "lowest_score",
            "highest_score",
        )
    )


def tier_summary(scored_df: DataFrame) -> DataFrame:
    """Aggregate applications, customers, amount, mean risk and score, and reviews by tier."""
    risk = col(RISK_COL)
    return scored_df.groupBy(credit.lending_tier(risk).alias("tier")).agg(
        count("*").alias("record_count"),
        count_distinct(CUSTOMER_COL).alias("customers"),
        F.sum("amount").alias("total_amount"),
        avg(risk).alias("mean_probability"),
        avg(credit.credit_score(risk)).alias("mean_credit_score"),
        count_if(credit.needs_review(risk)).alias("review_count"),
    )


def tier_outcomes(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed high-risk rates of labelled records by lending tier.

    Class weights bias predicted probabilities, so base lending terms on the observed rate.
    """
    return scored_df.groupBy(credit.lending_tier(col(RISK_COL)).alias("tier")).agg(
        count("*").alias("record_count"),
        avg(RISK_COL).alias("predicted_rate"),
        avg(LABEL_COL).alias("observed_rate"),
    )


def hourly_summary(scored_df: DataFrame, is_valid: Column) -> DataFrame:
    """Aggregate volume, rejections and risk decisions by hour received, in batch or streaming."""
    risk = when(is_valid, col(RISK_COL))
    # Avoid `date_trunc`, which would convert TIMESTAMP_NTZ values via the session time zone.
    hourly_window = window("received_at", "1 hour")
    return (
        scored_df.groupBy(hourly_window.alias("hour_start"))
        .agg(
            count("*").alias("received_count"),
            count_if(~is_valid).alias("rejected_count"),
            count_if(credit.is_high_risk(risk)).alias("high_risk_count"),
            count_if(credit.needs_review(risk)).alias("review_count"),
            avg(risk).alias("mean_probability"),
        )
        .withColumn("hour_start", col("hour_start.start"))
    )
