"""Compare logistic regressions fitted jointly in shared passes over large datasets with Spark ML."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from riskloom.ml import tuning
from riskloom.ml.families import LOGISTIC_REGRESSION
from riskloom.ml.store import ModelStore
from riskloom.ml.tuning import TrainingSet
from riskloom.plans.training import TrainingSettings, split_matrix, train_and_compare
from tests.brute_force import pairwise_auc
from tests.support import configured, jobs_run
from tests.test_large_training_sets import (
    FEATURES,
    JOINT_FIT_SETTINGS,
    make_large_training_set,
)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"record_id": range(2000), "signal": rng.normal(2020, 1, 2000)})
    pdf["weak"], pdf["noise"] = rng.integers(0, 5, 2000), rng.lognormal(8, 2, 2000)
    pdf["constant"] = 0.1
    latent_score = pdf.signal + 0.2 * pdf.weak + rng.normal(0, 0.6, 2000)
    pdf["is_high_risk"] = (latent_score > 2021).astype("int32")
    return spark.createDataFrame(pdf)


@pytest.fixture(scope="module")
def split(planted):
    return split_matrix(planted).table


def test_grid_search_matches_spark_ml_with_bounded_job_count(spark, split, monkeypatch):
    family = LOGISTIC_REGRESSION
    grid = {"c": [0.01, 10]}
    with TrainingSet(split, FEATURES) as training_set:
        expected = training_set.tune(family, grid)
    monkeypatch.delattr(tuning, "fit_classifier")
    with make_large_training_set(split) as training_set:
        actual = training_set.tune(family, grid)
        with jobs_run(spark) as job_ids:
            training_set._regress(family, family.points(), [0, 1, 2])
    assert len(job_ids) <= 12
    for actual_fit, expected_fit in zip(actual.grid, expected.grid, strict=True):
        assert actual_fit.fold_aucs == pytest.approx(expected_fit.fold_aucs, abs=1e-4)
    actual_fit = actual.model.stages[-1]
    expected_fit = expected.model.stages[-1]
    assert np.allclose(
        actual_fit.coefficients.values,
        expected_fit.coefficients.values,
        rtol=1e-4,
        atol=1e-9,
    )
    assert actual_fit.intercept == pytest.approx(expected_fit.intercept, rel=1e-4)
    assert actual_fit.coefficients[FEATURES.index("constant")] == 0


def test_fit_respects_max_iter(split):
    with make_large_training_set(split) as training_set:
        models = [
            training_set.fit(LOGISTIC_REGRESSION, {"c": 1, "max_iter": max_iter})
            for max_iter in (0, 1, 100)
        ]
    initial_coef, one_step_coef, final_coef = (
        model.stages[-1].coefficients[0] for model in models
    )
    assert 0 == initial_coef < one_step_coef < final_coef


def test_fit_rejects_null_features(split):
    df_with_nulls = split.withColumn("weak", when(col("record_id") > 20, col("weak")))
    with make_large_training_set(df_with_nulls) as training_set, pytest.raises(
        ValueError, match="finite"
    ):
        training_set.fit(LOGISTIC_REGRESSION, {"c": 1})


def test_saved_model_reproduces_logged_roc_auc(spark, planted, split, tmp_path):
    with configured(spark, JOINT_FIT_SETTINGS):
        settings = TrainingSettings({"logistic_regression": {"c": [1]}})
        train_and_compare(planted, str(tmp_path), settings)
    model = ModelStore(spark, str(tmp_path)).load_best()
    scored = model.with_risk(split.where("split_name = 'test'")).toPandas()
    assert pairwise_auc(scored.is_high_risk, scored.risk) == pytest.approx(
        model.run.roc_auc
    )
