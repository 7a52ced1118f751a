"""Tests for joint tree training on large datasets, compared with Spark ML on a small dataset."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import IllegalArgumentException

from riskloom.ml import bagging, binning, families, tuning
from riskloom.ml.models import with_predicted_risk
from riskloom.ml.store import ModelStore
from riskloom.ml.tuning import TrainingSet, extract_importances
from riskloom.plans.reviews import explain_scores
from riskloom.plans.training import TrainingSettings, split_matrix, train_and_compare
from tests.brute_force import pairwise_auc
from tests.support import configured, jobs_run

FEATURES = ["signal", "weak", "noise", "constant"]
JOINT_FIT_SETTINGS = {"spark.riskloom.separateFitRows": "0"}


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"record_id": range(3001), "signal": rng.normal(0, 1, 3001)})
    pdf["weak"], pdf["noise"] = rng.integers(0, 5, 3001), rng.exponential(50, 3001)
    pdf["constant"] = 7
    latent_score = pdf.signal + 0.2 * pdf.weak + rng.normal(0, 0.6, 3001)
    pdf["is_high_risk"] = (latent_score > 1).astype("int32")
    return spark.createDataFrame(pdf)


@pytest.fixture(scope="module")
def split(planted):
    return split_matrix(planted).table


def make_large_training_set(split_df) -> TrainingSet:
    with configured(split_df.sparkSession, JOINT_FIT_SETTINGS):
        return TrainingSet(split_df, FEATURES)


def predict_risks(model, df) -> pd.DataFrame:
    return with_predicted_risk(model, df).toPandas().set_index("record_id").sort_index()


def assert_equals_spark_ml(split_df, family, settings):
    with TrainingSet(split_df, FEATURES) as small_set, make_large_training_set(
        split_df
    ) as large_set:
        expected = small_set.fit(family, settings)
        actual = large_set.fit(family, settings)
    assert type(actual.stages[-1]) is not type(expected.stages[-1])
    train_df = split_df.where("split_name = 'train'")
    assert np.allclose(
        predict_risks(actual, train_df).risk,
        predict_risks(expected, train_df).risk,
        rtol=0,
        atol=1e-6,
    )
    return actual, expected


def test_forest_is_independent_of_partitioning_and_branch_thresholds(
    split, monkeypatch
):
    monkeypatch.delattr(tuning, "fit_classifier")
    settings = {"trees": 20, "max_depth": 12, "min_leaf": 1}
    with make_large_training_set(split) as training_set:
        expected = predict_risks(
            training_set.fit(families.RANDOM_FOREST, settings), split
        )
    monkeypatch.setattr(bagging, "BRANCH_ROWS", 150)
    monkeypatch.setattr(bagging, "_BRANCH_CELLS", 200)
    monkeypatch.setattr(bagging, "_PASS_CELLS", 2000)
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 300)
    monkeypatch.setattr(binning, "_SMALLEST_TASK_ROWS", 1000)
    with make_large_training_set(split.repartition(7)) as training_set:
        actual = predict_risks(
            training_set.fit(families.RANDOM_FOREST, settings), split
        )
    assert list(actual.risk) == list(expected.risk)
    test_predictions = actual[actual.split_name == "test"]
    assert pairwise_auc(test_predictions.is_high_risk, test_predictions.risk) > 0.88


def test_row_and_feature_sampling_is_uniform_and_independent_per_tree():
    config = bagging.BaggingConfig(
        None, 2, 5, None, tried_features=4, bootstrap=True, seed=1
    )
    keys = binning.hash_keys(np.arange(200_000), 0)
    first_weights, second_weights = (
        config.copies(tree_id, keys) for tree_id in range(2)
    )
    stats = [
        first_weights.mean(),
        first_weights.var(),
        (first_weights == 0).mean(),
        np.corrcoef(first_weights, second_weights)[0, 1],
    ]
    assert stats == pytest.approx([1, 1, 1 / np.e, 0], abs=0.01)
    candidate_features = config.tried(0, np.arange(1, 50_001), 13)
    assert (np.diff(candidate_features) > 0).all()
    assert np.bincount(candidate_features.ravel()) / 50_000 == pytest.approx(
        [4 / 13] * 13, abs=0.01
    )


def test_out_of_range_hyperparameters_raise(split):
    with make_large_training_set(split) as training_set, pytest.raises(
        IllegalArgumentException, match="numTrees"
    ):
        training_set.fit(
            families.RANDOM_FOREST, {"trees": 0, "max_depth": 3, "min_leaf": 1}
        )


def test_boosting_without_subsampling_matches_spark_ml(split):
    settings = {"trees": 23, "learning_rate": 0.3, "max_depth": 3, "subsample": 1.0}
    assert_equals_spark_ml(split, families.GRADIENT_BOOSTING, settings)


def test_boosting_grid_shares_passes_and_matches_separate_fits(spark, split):
    family = families.GRADIENT_BOOSTING
    grid = {"trees": [3, 6]}
    with make_large_training_set(split) as training_set:
        with jobs_run(spark) as job_ids:
            training_set._grow(family, family.points(grid), [0, 1, 2])
        cv_result = training_set.cross_validate(family, grid)[1]
    assert len(job_ids) <= 6 * 5 + 3
    with make_large_training_set(split.where("fold_no != 1")) as train_folds:
        held_out = predict_risks(
            train_folds.fit(family, cv_result.settings), split.where("fold_no = 1")
        )
    assert cv_result.fold_aucs[1] == pytest.approx(
        pairwise_auc(held_out.is_high_risk, held_out.risk)
    )


def test_boosted_trees_are_stored_served_and_explained(spark, planted, split, tmp_path):
    grids = {
        "gradient_boosting": {"trees": [4], "learning_rate": [0.3], "max_depth": [3]}
    }
    with configured(spark, JOINT_FIT_SETTINGS):
        train_and_compare(planted, str(tmp_path), TrainingSettings(grids))
    model = ModelStore(spark, str(tmp_path)).load_best()
    assert (
        model.pipeline.stages[-1].table.count() == 4
        and "constant" not in model.used_features()
    )
    test_df = split.where("split_name = 'test'")
    predictions = model.with_risk(test_df).toPandas().set_index("record_id")
    assert pairwise_auc(predictions.is_high_risk, predictions.risk) == pytest.approx(
        model.run.roc_auc
    )
    explanations = explain_scores(test_df, model, str(tmp_path)).table.toPandas()
    assert np.allclose(
        1 / (1 + np.exp(-explanations.log_odds)),
        predictions.risk[explanations.record_id],
    )
    null_feature_df = test_df.selectExpr(
        "signal", "weak", "noise", "CAST(NULL AS INT) AS constant"
    )
    assert model.score(null_feature_df).where("credit_score IS NOT NULL").isEmpty()


@pytest.mark.parametrize(
    "criterion, depth, leaf", [("gini", 20, 25), ("entropy", 7, 40)]
)
def test_decision_tree_matches_spark_ml(split, criterion, depth, leaf):
    settings = {"criterion": criterion, "max_depth": depth, "min_leaf": leaf}
    actual, expected = assert_equals_spark_ml(split, families.DECISION_TREE, settings)
    assert extract_importances(actual) == pytest.approx(extract_importances(expected))


def test_trees_truncated_from_deeper_tree_match_separate_fits(split, monkeypatch):
    monkeypatch.delattr(tuning, "fit_classifier")
    family = families.DECISION_TREE
    with make_large_training_set(split) as training_set, make_large_training_set(
        split.where("fold_no != 2")
    ) as train_folds:
        for cv_result in training_set.cross_validate(family)[::5]:
            held_out = predict_risks(
                train_folds.fit(family, cv_result.settings), split.where("fold_no = 2")
            )
            auc = pairwise_auc(held_out.is_high_risk, held_out.risk)
            assert cv_result.fold_aucs[2] == pytest.approx(auc)
