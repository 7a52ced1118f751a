import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from riskloom.functions import calendar, credit, numeric
from riskloom.sources.tables import create_local_df
from tests.builders import make_numeric_df
from tests.support import configured, values


def evaluate_expression(df, expression) -> list:
    return values(df.select(expression.alias("result")), "result")


def test_time_periods_are_right_inclusive(spark):
    hours = [0, 6, 7, 12, 13, 18, 19, 23]
    timestamps = [(datetime(2024, 1, 1, hour, 59),) for hour in hours] + [(None,)]
    periods = evaluate_expression(
        create_local_df(spark, timestamps, "t timestamp_ntz"),
        calendar.time_period(col("t")),
    )
    assert periods == [
        *["night"] * 2,
        *["morning"] * 2,
        *["afternoon"] * 2,
        *["evening"] * 2,
        None,
    ]


def test_week_starts_on_monday_and_null_timestamp_is_not_weekend(spark):
    days = [(datetime(2024, 1, day),) for day in (1, 5, 6, 7)] + [(None,)]
    df = create_local_df(spark, days, "t timestamp_ntz")
    features_df = df.withColumns(calendar.calendar_features(col("t")))
    assert values(features_df, "transaction_day") == [0, 4, 5, 6, None]
    assert values(features_df, "is_weekend") == [0, 0, 1, 1, 0]


def test_elapsed_days_ignores_date_boundaries_and_dst(spark):
    intervals = [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 3, 1)),
        (datetime(2024, 1, 1, 0, 0, 0, 1), datetime(2024, 1, 2)),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 30)),
    ]
    df = create_local_df(spark, intervals, "a timestamp_ntz, b timestamp_ntz")
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate_expression(df, calendar.elapsed_days(col("a"), col("b"))) == [
            1,
            0,
            1,
        ]


def test_parse_timestamp_ignores_offset_and_raises_on_invalid_unless_lenient(spark):
    df = create_local_df(
        spark, [("2024-01-01T05:00:00+03:00",), ("soon",), (None,)], "t string"
    )
    lenient_results = evaluate_expression(
        df, calendar.parse_timestamp_ntz(df, "t", lenient=True)
    )
    assert lenient_results == [datetime(2024, 1, 1, 5), None, None]
    with pytest.raises(PySparkException, match="Unreadable time in t: soon"):
        evaluate_expression(df, calendar.parse_timestamp_ntz(df, "t"))


def test_finite_or_null_replaces_nan_and_infinity(spark):
    df = make_numeric_df(spark, x=[1.5, math.nan, math.inf, -math.inf, None])
    assert evaluate_expression(df, numeric.finite_or_null(col("x"))) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_log_magnitude_ignores_sign(spark):
    log_values = evaluate_expression(
        make_numeric_df(spark, x=[0, -100, 100, None]), numeric.log_magnitude(col("x"))
    )
    assert log_values == pytest.approx(
        [math.log(2), math.log(102), math.log(102), None]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_safe_ratio_returns_default_only_for_zero_denominator(spark, ansi):
    df = make_numeric_df(spark, a=[9, 7, None, None, 1], b=[3, 0, 0, 2, None])
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        ratios = evaluate_expression(
            df, numeric.safe_ratio(col("a"), col("b"), default=-1.0)
        )
    assert ratios == [3, -1, -1, None, None]


def test_percent_rounds_half_to_even(spark):
    df = make_numeric_df(spark, part=[1, 3, 1, 0], whole=[800, 800, 3, 0])
    percentages = evaluate_expression(df, numeric.percent(col("part"), col("whole")))
    assert percentages == [0.12, 0.38, 33.33, None]


@pytest.mark.parametrize(
    "risk, score, category, confidence, tier",
    [
        (0.0, 850, "low", "high", "low_risk"),
        (0.23, 723, "low", "high", "low_risk"),
        (0.3, 685, "low", "medium", "medium_risk"),
        (0.4, 630, "low", "low", "medium_risk"),
        (0.5, 575, "low", "low", "medium_risk"),
        (0.50001, 574, "high", "low", "high_risk"),
        (0.6, 520, "high", "low", "high_risk"),
        (0.7, 465, "high", "medium", "high_risk"),
        (0.85, 382, "high", "high", "high_risk"),
        (1.0, 300, "high", "high", "rejected"),
        (None, None, None, None, None),
    ],
)
def test_credit_outputs_at_risk_band_boundaries(
    spark, risk, score, category, confidence, tier
):
    output_columns = {**credit.verdict(col("p")), "tier": credit.lending_tier(col("p"))}
    row = make_numeric_df(spark, p=[risk]).withColumns(output_columns).first()
    actual = (row.credit_score, row.risk_category, row.confidence, row.tier)
    assert actual == (score, category, confidence, tier)
