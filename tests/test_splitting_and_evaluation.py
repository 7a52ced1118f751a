import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskloom.operators import evaluation
from riskloom.queries import inputs, training
from riskloom.sources.tables import create_local_df
from tests.brute_force import pairwise_auc
from tests.support import LARGE_DATA_SETTINGS, configured, collect_by_key


def make_labelled_df(spark, num_rows: int, num_positives: int):
    return spark.range(num_rows).withColumn(
        "is_high_risk", (col("id") < num_positives).cast("int")
    )


def assert_stratified_split(split: pd.DataFrame):
    test_rows = split[split.split_name == "test"]
    assert len(test_rows) == math.ceil(len(split) / 5)
    for label, class_size in split.is_high_risk.value_counts().items():
        assert (
            abs(
                (test_rows.is_high_risk == label).sum()
                - len(test_rows) * class_size / len(split)
            )
            < 1
        )


def assert_even_folds(folds: pd.DataFrame):
    for rows in [
        folds,
        *(class_rows for _, class_rows in folds.groupby("is_high_risk")),
    ]:
        fold_sizes = [(rows.fold_no == fold_no).sum() for fold_no in range(3)]
        assert max(fold_sizes) - min(fold_sizes) <= 1 and sum(fold_sizes) == len(rows)


def test_holdout_split_reserves_a_fifth_of_customers_without_overlap(spark, tiny_data):
    split = training.customer_holdout_split(spark, tiny_data).toPandas()
    assert len(split) == inputs.load_usable_records(spark, tiny_data).count()
    customers = split.drop(columns="record_id").drop_duplicates()
    assert customers.customer_id.is_unique
    assert_stratified_split(customers)


def test_split_and_fold_assignments_are_stratified_and_random(spark, small_data):
    usable_records = inputs.load_usable_records(spark, small_data).toPandas()
    split = training.stratified_split(spark, small_data).toPandas()
    folds = training.stratified_folds(spark, small_data).toPandas()
    assert (
        sorted(split.record_id)
        == sorted(folds.record_id)
        == sorted(usable_records.record_id)
    )
    assert_stratified_split(split)
    assert_even_folds(folds)
    joined = usable_records.merge(split).merge(folds)
    for column in ("record_id", "amount", "recency"):
        assert pairwise_auc(
            joined.split_name == "test", joined[column]
        ) == pytest.approx(0.5, abs=0.04)
        assert pairwise_auc(joined.fold_no == 0, joined[column]) == pytest.approx(
            0.5, abs=0.04
        )


@pytest.fixture
def scores(spark):
    rows = [
        ("tied", 0, 0.1),
        ("tied", 0, 0.6),
        ("tied", 1, 0.6),
        ("tied", 1, 0.9),
        ("lone", 0, 0.2),
    ]
    return create_local_df(spark, rows, "model string, is_high_risk int, risk double")


def test_auc_counts_ties_as_half_and_is_null_for_single_class(scores):
    actual = collect_by_key(evaluation.roc_auc(scores, "model", "risk"), "model")
    assert actual["tied"][1:] == (2, 2, 0.875)
    assert actual["lone"][1:] == (0, 1, None)


def test_undefined_metrics_default_to_zero(scores):
    actual = collect_by_key(
        evaluation.classification_metrics(scores, "model", col("risk") > 0.5), "model"
    )
    assert actual["tied"][1:] == pytest.approx((2, 1, 0, 1, 0.75, 2 / 3, 1, 0.8))
    assert actual["lone"][1:] == (0, 0, 0, 1, 1, 0, 0, 0)


def test_roc_curve_accumulates_counts_by_descending_threshold(scores):
    curve = evaluation.roc_curve(scores.where("model = 'tied'"), "risk").collect()
    assert sorted(map(tuple, curve)) == [
        (1000, 2, 2, 1, 1),
        (6000, 2, 1, 1, 0.5),
        (9000, 1, 0, 0.5, 0),
    ]


def test_auc_matches_brute_force_pairwise_auc(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {"model": rng.integers(0, 3, 4000), "is_high_risk": rng.integers(0, 2, 4000)}
    )
    pdf["score"] = np.maximum(0, rng.normal(pdf.is_high_risk * pdf.model).round(2))
    with configured(spark, LARGE_DATA_SETTINGS):
        actual = collect_by_key(
            evaluation.roc_auc(spark.createDataFrame(pdf), "model", "score"), "model"
        )
    for model, rows in pdf.groupby("model"):
        assert actual[model].roc_auc == pytest.approx(
            pairwise_auc(rows.is_high_risk, rows.score)
        )
