"""Credit scores and lending decisions derived from a risk probability. Nulls propagate."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, floor, when

from riskloom.functions.numeric import round_half_even

# The credit score range, and the probability above which a customer is classified as high risk.
MIN_CREDIT_SCORE = 300
MAX_CREDIT_SCORE = 850
HIGH_RISK_THRESHOLD = 0.5

PREDICTION_COLUMNS = ("risk_probability", "risk_category", "credit_score", "confidence")


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def credit_score(risk: Column) -> Column:
    """Map the probability linearly to a score from 850 (risk 0) to 300 (risk 1), rounding down."""
    score = floor(MAX_CREDIT_SCORE - risk * (MAX_CREDIT_SCORE - MIN_CREDIT_SCORE)).cast(
        "int"
    )
    return (
        when(risk <= 0, MAX_CREDIT_SCORE)
        .when(risk >= 1, MIN_CREDIT_SCORE)
        .otherwise(score)
    )


def is_high_risk(risk: Column) -> Column:
    """Return whether the model predicts the high-risk class."""
    return risk > HIGH_RISK_THRESHOLD


def risk_category(risk: Column) -> Column:
    """Return 'high' above `HIGH_RISK_THRESHOLD`, otherwise 'low'."""
    return when(is_high_risk(risk), "high").when(risk.isNotNull(), "low")


def needs_review(risk: Column) -> Column:
    """Return whether the probability is close enough to 0.5 to require manual review."""
    return risk.between(0.4, 0.6)


def confidence(risk: Column) -> Column:
    """Return 'low' within 0.4-0.6, 'medium' elsewhere within 0.3-0.7, otherwise 'high'."""
    return (
        when(needs_review(risk), "low")
        .when(risk.between(0.3, 0.7), "medium")
        .when(risk.isNotNull(), "high")
    )


def lending_tier(risk: Column) -> Column:
    """Return the tier that determines the loan terms, or 'rejected' above 0.85."""
    return (
        when(risk < 0.3, "low_risk")
        .when(risk <= 0.5, "medium_risk")
        .when(risk <= 0.85, "high_risk")
        .when(risk > 0.85, "rejected")
    )


def verdict(risk: Column) -> dict[str, Column]:
    """Return the rounded probability and the columns derived from its unrounded value, by name."""
    return {
        "risk_probability": round_half_even(risk, 4),
        "risk_category": risk_category(risk),
        "credit_score": credit_score(risk),
        "confidence": confidence(risk),
    }
