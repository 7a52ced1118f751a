import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from riskloom.operators.quantiles import column_quantiles, median_by_key
from riskloom.operators.ranking import with_row_index, with_running_total
from tests.builders import make_numeric_df
from tests.support import LARGE_DATA_SETTINGS, configured, collect_by_key

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 0.999, 1]


def test_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng, size = np.random.default_rng(1), 20_000
    pdf = pd.DataFrame(
        {
            "long_tail": rng.lognormal(0, 8, size) * rng.choice([-1, 1], size),
            "tight": 1e9 + rng.random(size) * 1e-3,
            "neighbours": 1 + rng.integers(0, 50, size) * 2.0**-52,
            "mostly_tied": np.where(rng.random(size) < 0.6, 0.0, rng.normal(size=size)),
            "constant": np.full(size, 0.1),
        }
    )
    actual = column_quantiles(spark.createDataFrame(pdf), list(pdf), PROBABILITIES)
    for name in pdf:
        assert actual[name] == pytest.approx(
            np.quantile(pdf[name], PROBABILITIES), rel=1e-14
        )


@given(sample=st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=60))
def test_quantiles_match_numpy_on_arbitrary_doubles(spark, sample):
    actual = column_quantiles(make_numeric_df(spark, x=sample), ["x"], [0.25, 0.5, 1])
    assert actual["x"] == pytest.approx(np.quantile(sample, [0.25, 0.5, 1]))


def test_approximate_quantiles_are_within_rank_error(spark):
    sample = np.random.default_rng(7).normal(size=5000)
    actual = column_quantiles(
        make_numeric_df(spark, x=sample), ["x"], PROBABILITIES, rank_error=0.02
    )["x"]
    assert actual == sorted(actual) != list(np.quantile(sample, PROBABILITIES))
    assert [(sample < x).mean() for x in actual] == pytest.approx(
        PROBABILITIES, abs=0.02
    )


def test_quantiles_skip_null_and_non_finite_values_and_all_null_columns(spark):
    df = make_numeric_df(spark, x=[5, None, math.nan, 8, math.inf], none=[None] * 5)
    assert column_quantiles(df, ["x", "none"], [0.5]) == {"x": [6.5]}


def test_row_index_follows_sort_order_and_ties_do_not_skew_partitions(spark):
    df = spark.range(4000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 7, hash(id)) AS x"
    )
    with configured(spark, LARGE_DATA_SETTINGS):
        indexed_df, row_count = with_row_index(df, ["x"], "position")
        pdf = indexed_df.withColumn("task", spark_partition_id()).toPandas()
    assert row_count == 4000
    assert sorted(pdf.position) == list(range(4000))
    assert pdf.sort_values("position").x.is_monotonic_increasing
    assert pdf.task.value_counts().max() < 4000 / 4


def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 > 0, -1, id % 90) AS g", "id", "id % 5 AS w"
    )
    with configured(spark, LARGE_DATA_SETTINGS):
        pdf = with_running_total(df, "g", "id", "w").toPandas().sort_values("id")
    weights = pdf.groupby("g").w
    assert (pdf.weight_before == weights.cumsum() - pdf.w).all()
    assert (pdf.weight_total == weights.transform("sum")).all()


def test_row_index_and_running_total_handle_empty_input(spark):
    empty_df = make_numeric_df(spark, g=[], x=[], w=[])
    assert with_row_index(empty_df, ["x"], "position")[1] == 0
    assert with_running_total(empty_df, "g", "x", "w").isEmpty()


def test_median_by_key_matches_pandas_with_hot_key(spark):
    rng = np.random.default_rng(2)
    keys = np.where(rng.random(3000) < 0.5, 0, rng.integers(1, 700, 3000))
    pdf = pd.DataFrame(
        {"k": keys, "x": rng.integers(-400, 400, 3000) // (1 + 99 * (keys % 2))}
    )
    with configured(spark, LARGE_DATA_SETTINGS):
        actual = collect_by_key(
            median_by_key(spark.createDataFrame(pdf), "k", "x", "middle"), "k"
        )
    assert {key: row.middle for key, row in actual.items()} == dict(
        pdf.groupby("k").x.median()
    )
