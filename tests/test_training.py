import json
import math
import threading
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr, lit

from riskloom.ml import families, tuning
from riskloom.ml.models import with_predicted_risk
from riskloom.ml.persistence import save_pipeline
from riskloom.ml.scorecard import fit_scorecard
from riskloom.ml.store import ModelStore, Registry
from riskloom.ml.tuning import TrainingSet, feature_importances
from riskloom.plans.training import (
    TrainingSettings,
    prepare_matrix,
    split_matrix,
    train_and_compare,
)
from riskloom.queries import inputs, training
from riskloom.queries.scoring import parse_scoring_requests
from riskloom.schemas import CATEGORICAL_COLUMNS, SCORING_FEATURES
from riskloom.sources.tables import create_local_df, read_input
from tests.brute_force import fit_balanced_logistic, pairwise_auc
from tests.support import assert_same_rows, collect_by_key, values

FEATURES = ["signal", "noise", "constant"]
SMALL_GRIDS = {
    "logistic_regression": {"c": [0.1, 10]},
    "decision_tree": {"max_depth": [1, 4], "min_leaf": [4]},
    "random_forest": {"trees": [10], "max_depth": [4]},
    "gradient_boosting": {"trees": [2, 6], "learning_rate": [0.1], "max_depth": [2]},
}


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic dataset whose label depends only on `signal` plus random noise."""
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame({"record_id": range(900), "signal": rng.normal(0, 0.1, 900)})
    pdf["noise"], pdf["constant"] = rng.exponential(5000, 900), 999
    pdf["is_high_risk"] = (pdf.signal + rng.normal(0, 0.04, 900) > 0.06).astype("int32")
    return spark.createDataFrame(pdf)


@pytest.fixture(scope="module")
def split(planted):
    return split_matrix(planted).table


@pytest.fixture(scope="module")
def rows(split):
    with TrainingSet(split, FEATURES) as training_set:
        yield training_set


@pytest.fixture(scope="module")
def session(planted, tmp_path_factory):
    store_path = str(tmp_path_factory.mktemp("store"))
    return (
        store_path,
        train_and_compare(planted, store_path, TrainingSettings(SMALL_GRIDS)).table,
    )


def test_grids_apply_defaults_and_reject_unknown_hyperparameters():
    assert [len(family.points()) for family in families.MODEL_FAMILIES.values()] == [
        3,
        6,
        2,
        8,
    ]
    assert families.DECISION_TREE.points({"max_depth": [3]})[1] == {
        "max_depth": 3,
        "min_leaf": 4,
    }
    with pytest.raises(ValueError, match="max_depth"):
        families.DECISION_TREE.points({"depth": [3]})


def test_logistic_regression_converges_to_reference_solution(split, rows):
    train_pdf = split.where("split_name = 'train'").toPandas()
    expected = fit_balanced_logistic(
        train_pdf[FEATURES[:2]].to_numpy(), train_pdf.is_high_risk.to_numpy(), 0.1
    )
    model = rows.fit(families.LOGISTIC_REGRESSION, {"c": 0.1}).stages[-1]
    assert [model.intercept, *model.coefficients] == pytest.approx(
        [*expected, 0], rel=0.01
    )


def test_cross_validation_scores_match_independent_fits(split, rows):
    boosting = families.GRADIENT_BOOSTING
    fewest_trees_result, _ = rows.cross_validate(boosting, SMALL_GRIDS[boosting.name])
    with TrainingSet(split.where("fold_no != 1"), FEATURES) as train_folds:
        model = train_folds.fit(boosting, fewest_trees_result.settings)
    holdout_pdf = with_predicted_risk(model, split.where("fold_no = 1")).toPandas()
    assert fewest_trees_result.fold_aucs[1] == pytest.approx(
        pairwise_auc(holdout_pdf.is_high_risk, holdout_pdf.risk)
    )


def test_fits_receive_extra_hyperparameters_and_share_concurrency_limit(
    planted, tmp_path, monkeypatch
):
    semaphore = threading.BoundedSemaphore(2)
    seen_params = set()

    def spy_fit(classifier, vectors):
        assert semaphore.acquire(blocking=False)
        seen_params.update(
            (param.name, value) for param, value in classifier.extractParamMap().items()
        )
        model = families.fit_classifier(classifier, vectors)
        semaphore.release()
        return model

    monkeypatch.setattr(tuning, "fit_classifier", spy_fit)
    extra_params = [
        {"max_iter": [7]},
        {"criterion": ["entropy"]},
        {"max_features": ["all"]},
    ]
    extra_params.append({"subsample": [0.5]})
    grids = {
        name: grid | extra
        for (name, grid), extra in zip(SMALL_GRIDS.items(), extra_params)
    }
    settings = TrainingSettings(grids, parallel_fits=2)
    assert train_and_compare(planted, str(tmp_path), settings).table.count() == 4
    assert seen_params >= {
        ("maxIter", 7),
        ("impurity", "entropy"),
        ("featureSubsetStrategy", "all"),
        ("subsamplingRate", 0.5),
    }


def test_seeded_fit_is_independent_of_test_labels_and_partitioning(split, rows):
    params = {"trees": 5, "max_depth": 4, "min_leaf": 1}
    flipped_label = expr("if(split_name = 'test', 1 - is_high_risk, is_high_risk)")
    with TrainingSet(
        split.withColumn("is_high_risk", flipped_label).repartition(5), FEATURES
    ) as modified_set:
        forests = [
            training_set.fit(families.RANDOM_FOREST, params)
            for training_set in (rows, modified_set)
        ]
    assert_same_rows(*(with_predicted_risk(forest, split) for forest in forests))


def test_importance_is_highest_for_signal_and_zero_for_constant(spark, rows):
    models = {
        "forest": rows.fit(
            families.RANDOM_FOREST, {"trees": 10, "max_depth": 4, "min_leaf": 1}
        ),
        "linear": rows.fit(families.LOGISTIC_REGRESSION, {"c": 1}),
    }
    importances_pdf = feature_importances(spark, models).toPandas()
    assert list(importances_pdf.feature) == FEATURES * 2
    assert list(importances_pdf.importance[2::3]) == [0, 0]
    assert importances_pdf.importance[:3].sum() == pytest.approx(1)
    assert (
        values(feature_importances(spark, models, top=1), "feature") == ["signal"] * 2
    )


def test_every_model_family_learns_the_signal(spark, session):
    store_path, comparison_df = session
    ranked_pdf = comparison_df.orderBy("model_rank").toPandas()
    assert set(ranked_pdf.model_type) == set(SMALL_GRIDS)
    assert (
        ranked_pdf.roc_auc.is_monotonic_decreasing and ranked_pdf.roc_auc.min() > 0.88
    )
    assert list(ranked_pdf.is_best) == [True, False, False, False]
    assert set(ranked_pdf.loc[:, "true_positives":"true_negatives"].sum(axis=1)) == {
        180
    }
    assert set(zip(ranked_pdf.train_rows, ranked_pdf.test_rows)) == {(720, 180)}
    assert_same_rows(
        read_input(spark, f"{store_path}/comparison", comparison_df.schema),
        comparison_df,
    )


def test_best_model_is_logged_registered_and_loadable(spark, session, split):
    store_path, comparison_df = session
    best_row = comparison_df.where("is_best").first()
    model = ModelStore(spark, store_path).load_best()
    assert (model.run.model_type, model.features) == (best_row.model_type, FEATURES)
    expected_params = {**json.loads(best_row.best_params), "test_size": 0.2, "seed": 42}
    assert json.loads(model.run.params) == expected_params
    test_pdf = model.with_risk(split.where("split_name = 'test'")).toPandas()
    assert pairwise_auc(test_pdf.is_high_risk, test_pdf.risk) == pytest.approx(
        model.run.roc_auc
    )
    assert values(Registry(spark, f"{store_path}/registry").versions(), "run_id") == [
        model.run.run_id
    ]
    null_feature_df = split.limit(1).withColumn("signal", lit(None).cast("double"))
    assert model.score(null_feature_df).first().credit_score is None
    with pytest.raises(KeyError, match="noise"):
        model.score(split.drop("noise"))


def test_failed_fit_is_logged_without_aborting_other_fits(spark, planted, tmp_path):
    grids = {
        "logistic_regression": {"c": [0]},
        "crystal_ball": None,
        "decision_tree": {"max_depth": [1], "min_leaf": [1]},
    }
    comparison_df = train_and_compare(
        planted, str(tmp_path), TrainingSettings(grids)
    ).table
    assert values(comparison_df, "model_type") == ["decision_tree"]
    runs = collect_by_key(ModelStore(spark, str(tmp_path)).runs(), "model_type")
    assert {name: run.status for name, run in runs.items()} == {
        "logistic_regression": "FAILED",
        "decision_tree": "FINISHED",
    }
    assert "division by zero" in runs["logistic_regression"].error


def test_training_requires_both_classes(planted, tmp_path):
    with pytest.raises(ValueError, match="labelled 1"):
        train_and_compare(planted.where("is_high_risk = 0"), str(tmp_path))


def best_single_feature_auc(records: pd.DataFrame) -> float:
    aucs = (
        pairwise_auc(records.is_high_risk, records[name]) for name in SCORING_FEATURES
    )
    return max(max(auc, 1 - auc) for auc in aucs)


SINGLE_FAMILY_QUERIES = [
    training.train_gradient_boosting,
    training.train_random_forest,
    training.train_logistic_regression,
    training.train_decision_tree,
]


@pytest.fixture(scope="module")
def tuned(spark, tiny_data, small_data):
    """Run the tuning queries concurrently, since each full grid launches thousands of short jobs."""
    other_queries = (training.backtest_trained_models, training.grid_search_scores)
    data_dir_by_query = {
        training.train_and_compare_models: tiny_data,
        **dict.fromkeys(
            [*SINGLE_FAMILY_QUERIES, *other_queries, training.feature_importance],
            small_data,
        ),
    }
    with ThreadPoolExecutor(3) as pool:
        return {
            query: pool.submit(query, spark, data_dir)
            for query, data_dir in data_dir_by_query.items()
        }


@pytest.mark.parametrize("query", SINGLE_FAMILY_QUERIES)
def test_tuned_models_meet_baseline_auc_on_holdout_records(
    spark, small_data, tuned, query
):
    usable_pdf = inputs.load_usable_records(spark, small_data).toPandas()
    predictions_pdf = (
        tuned[query].result().toPandas().merge(usable_pdf, validate="one_to_one")
    )
    assert (
        len(predictions_pdf) == len(usable_pdf)
        and predictions_pdf.risk_probability.between(0, 1).all()
    )
    test_pdf = predictions_pdf[predictions_pdf.split_name == "test"]
    auc = pairwise_auc(test_pdf.is_high_risk, test_pdf.risk_probability)
    assert auc >= best_single_feature_auc(test_pdf) - 0.05


@pytest.mark.slow
def test_served_model_meets_baseline_auc_on_request_log(spark, small_data):
    served_pdf = training.train_and_serve(spark, small_data).toPandas()
    assert set(served_pdf.model_version) == {1} and served_pdf.model_type.nunique() == 1
    requests_pdf = parse_scoring_requests(spark, small_data).toPandas()
    labelled_pdf = served_pdf.merge(requests_pdf).merge(
        inputs.load_labels(spark, small_data).toPandas()
    )
    auc = pairwise_auc(labelled_pdf.is_high_risk, labelled_pdf.risk_probability)
    assert auc >= best_single_feature_auc(labelled_pdf) - 0.05


def test_backtested_models_meet_baseline_auc_on_latest_records(
    spark, small_data, tuned
):
    usable_pdf = inputs.load_usable_records(spark, small_data).toPandas()
    latest_pdf = usable_pdf.sort_values(["received_at", "record_id"]).tail(
        math.ceil(len(usable_pdf) / 5)
    )
    backtest_pdf = tuned[training.backtest_trained_models].result().toPandas()
    assert set(backtest_pdf.model_type) == set(families.MODEL_FAMILIES)
    for _, model_pdf in backtest_pdf.groupby("model_type"):
        assert sorted(model_pdf.record_id) == sorted(latest_pdf.record_id)
        auc = pairwise_auc(model_pdf.is_high_risk, model_pdf.risk_probability)
        accuracy = ((model_pdf.risk_probability > 0.5) == model_pdf.is_high_risk).mean()
        assert np.allclose(model_pdf[["accuracy", "roc_auc"]], [accuracy, auc])
        assert auc >= best_single_feature_auc(latest_pdf) - 0.05


def test_all_families_meet_baseline_auc_on_holdout_transactions(
    spark, tiny_data, tuned
):
    comparison_pdf = tuned[training.train_and_compare_models].result().toPandas()
    matrix_pdf = training.build_training_matrix(spark, tiny_data).toPandas()
    assert set(comparison_pdf.model_type) == set(families.MODEL_FAMILIES)
    assert set(comparison_pdf.train_rows + comparison_pdf.test_rows) == {
        len(matrix_pdf)
    }
    assert comparison_pdf.roc_auc.min() >= best_single_feature_auc(matrix_pdf) - 0.05


def test_grid_search_report_flags_highest_mean_auc(spark, small_data, tuned):
    grid_pdf = tuned[training.grid_search_scores].result().toPandas()
    usable_pdf = inputs.load_usable_records(spark, small_data).toPandas()
    assert grid_pdf.mean_auc.max() >= best_single_feature_auc(usable_pdf) - 0.05
    assert list(zip(grid_pdf.max_depth, grid_pdf.min_leaf)) == [
        (d, n) for d in (5, 10, 20) for n in (1, 4)
    ]
    assert list(grid_pdf.mean_auc) == pytest.approx(
        list(grid_pdf.filter(like="fold").mean(axis=1))
    )
    assert list(grid_pdf.index[grid_pdf.is_best]) == [grid_pdf.mean_auc.idxmax()]


def test_importances_cover_all_scoring_features_and_match_newton_fit(
    spark, small_data, tuned
):
    importances = collect_by_key(
        tuned[training.feature_importance].result(), "model_type", "feature"
    )
    model_types = ("random_forest", "logistic_regression")
    assert set(importances) == {
        (model_type, name) for model_type in model_types for name in SCORING_FEATURES
    }
    usable_pdf = inputs.load_usable_records(spark, small_data).toPandas()
    feature_matrix = usable_pdf[list(SCORING_FEATURES)].to_numpy(float)
    _, *expected = fit_balanced_logistic(
        feature_matrix - feature_matrix[0], usable_pdf.is_high_risk.to_numpy(), 1
    )
    actual = [
        importances["logistic_regression", name].importance for name in SCORING_FEATURES
    ]
    assert actual == pytest.approx(np.abs(expected), rel=0.01)


def test_scorecard_odds_ratios_match_newton_fit_on_all_rows(spark, small_data):
    history_pdf = inputs.load_labelled_history(spark, small_data).toPandas()
    woe_columns = []
    for name in CATEGORICAL_COLUMNS:
        counts = pd.crosstab(history_pdf[name], history_pdf.is_high_risk)
        proportions = (counts + 1e-10) / counts.sum()
        woe_columns.append(
            history_pdf[name].map(np.log(proportions[1] / proportions[0])).fillna(0)
        )
    expected = fit_balanced_logistic(
        np.column_stack(woe_columns), history_pdf.is_high_risk.to_numpy(), 1
    )
    scorecard_pdf = training.fit_woe_scorecard(spark, small_data).toPandas()
    assert list(scorecard_pdf.term) == ["intercept", *CATEGORICAL_COLUMNS]
    assert list(scorecard_pdf.odds_ratio) == pytest.approx(np.exp(expected), rel=1e-7)
    assert set(scorecard_pdf.training_rows) == {len(history_pdf)}


def test_saved_scorecard_scores_raw_categories(spark, tmp_path):
    data = [("a", 1)] * 6 + [("a", 0), ("b", 1)] + [("b", 0)] * 6 + [(None, 0)]
    df = create_local_df(spark, data, "c string, is_high_risk int")
    save_pipeline(spark, fit_scorecard(df, ["c"]).model, str(tmp_path))
    loaded_model = PipelineModel.load(str(tmp_path))
    risks = dict(with_predicted_risk(loaded_model, df.select("c").distinct()).collect())
    assert risks["a"] > risks[None] > risks["b"]
    with pytest.raises(ValueError, match="labelled 1"):
        fit_scorecard(df.where("is_high_risk = 0"), ["c"])
