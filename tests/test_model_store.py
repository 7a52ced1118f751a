import math
from datetime import timedelta

import pytest

from riskloom.ml import trees
from riskloom.ml.models import score_linear_models, score_with_models
from riskloom.ml.store import ModelStore, Registry
from riskloom.plans.training import report_logged_runs
from riskloom.schemas import SCORING_RECORD_SCHEMA
from riskloom.sources.tables import create_local_df
from tests.builders import BASE_TIME, log_runs, make_record, make_df
from tests.support import collect_by_key, values

TREE_SCHEMA = (
    "tree_id bigint, run_id bigint, "
    "nodes array<struct<node_no bigint, feature string, threshold double, leaf_value double>>"
)


def make_leaf_node(node_no, value):
    return {"node_no": node_no, "leaf_value": value}


def make_split_node(node_no, feature, threshold):
    return {"node_no": node_no, "feature": feature, "threshold": threshold}


@pytest.fixture
def records(spark):
    rows = [
        make_record(0, recency=10),
        make_record(1, recency=11),
        make_record(2, recency=11, amount=9999.0),
    ]
    return make_df(spark, rows, SCORING_RECORD_SCHEMA)


def test_loads_best_finished_run_and_breaks_ties_by_latest(spark, tmp_path):
    store = log_runs(
        spark,
        tmp_path,
        {"run_id": 1, "roc_auc": 0.8},
        {"run_id": 2, "roc_auc": 0.8},
        {"run_id": 3, "roc_auc": 0.9, "status": "FAILED"},
        {"run_id": 4, "roc_auc": math.nan},
        {"run_id": 5, "roc_auc": 0.9, "experiment_name": "Checkout"},
        {"run_id": 6, "experiment_name": "sandbox", "status": "RUNNING"},
    )
    assert store.load_best().run.run_id == 2
    for experiment in ("sandbox", "unheard of"):
        with pytest.raises(ValueError, match=experiment):
            store.load_best(experiment)


def test_empty_store_has_no_model_report_or_scores(spark, tmp_path, records):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no finished run"):
        store.load_best()
    with pytest.raises(ValueError, match="No logged run"):
        report_logged_runs(store.runs(), str(tmp_path / "comparison"))
    assert score_linear_models(records, store.linear_models(), []).isEmpty()
    assert score_with_models(records, store.best_tree_models(), []).isEmpty()


def test_null_and_non_finite_coefficients_default_to_zero(spark, tmp_path, records):
    weights = {"recency": 0.1, "amount": math.nan, "monetary": -math.inf}
    store = log_runs(
        spark, tmp_path, {"run_id": 1, "intercept": None, "weights": weights}
    )
    assert store.load_best().with_risk(records).first().risk == pytest.approx(
        1 / (1 + math.exp(-1))
    )
    log_runs(spark, tmp_path, {"run_id": 2, "intercept": -1e4, "weights": None})
    assert values(store.load_best().score(records), "credit_score") == [850] * 3


def test_run_is_champion_from_completion_until_better_run_completes(spark, tmp_path):
    days = [BASE_TIME + timedelta(days=day) for day in range(3)]
    store = log_runs(
        spark,
        tmp_path,
        {"run_id": 1, "roc_auc": 0.7, "ended_at": days[0]},
        {"run_id": 2, "roc_auc": 0.6, "ended_at": days[1]},
        {"run_id": 3, "roc_auc": 0.9, "ended_at": days[2]},
        {"run_id": 4, "roc_auc": 0.8, "ended_at": days[2]},
        {"run_id": 5, "roc_auc": 1.0, "ended_at": None},
    )
    first_period, second_period = store.reigns()
    assert (
        first_period.run.run_id,
        first_period.start,
        first_period.end,
        second_period.run.run_id,
    ) == (1, days[0], days[2], 3)


@pytest.fixture
def tree_store(spark, tmp_path):
    unbalanced_tree = [
        make_split_node(1, "recency", 10.0),
        make_leaf_node(2, 0.2),
        make_split_node(3, "amount", 500.0),
        make_leaf_node(6, 0.6),
    ]
    malformed_tree = [
        make_split_node(1, "unheard_of", 0.0),
        make_leaf_node(2, 9.0),
        make_leaf_node(3, math.nan),
    ]
    tree_rows = [
        (1, 1, unbalanced_tree),
        (2, 2, unbalanced_tree),
        (3, 2, [make_leaf_node(1, 1.6)]),
        (4, 3, unbalanced_tree),
        (5, 3, malformed_tree),
        (6, 3, []),
    ]
    create_local_df(spark, tree_rows, TREE_SCHEMA).write.parquet(
        str(tmp_path / "model_trees.parquet")
    )
    model_types = (
        "decision_tree",
        "random_forest",
        "gradient_boosting",
        "decision_tree",
    )
    runs = (
        {"run_id": run_id, "model_type": model_type}
        for run_id, model_type in enumerate(model_types, start=1)
    )
    return log_runs(spark, tmp_path, *runs)


def test_traverses_stored_trees_and_scores_invalid_paths_as_zero(tree_store, records):
    scored_df = score_with_models(records, tree_store.best_tree_models(), ["record_id"])
    risks = values(scored_df.orderBy("run_id", "record_id"), "risk")
    boosted_risks = [1 / (1 + math.exp(-log_odds)) for log_odds in (0.2, 0.6, 0)]
    assert risks == pytest.approx([0.2, 0.6, 0, 0.9, 1, 0.8, *boosted_risks])


def test_forest_scores_are_independent_of_chunk_size(tree_store, records, monkeypatch):
    def compute_risks():
        scored_df = score_with_models(
            records, tree_store.best_tree_models(), ["record_id"]
        )
        return values(scored_df.orderBy("run_id", "record_id"), "risk")

    single_chunk_risks = compute_risks()
    monkeypatch.setattr(trees, "CHUNK_NODES", 2)
    assert compute_risks() == pytest.approx(single_chunk_risks)


def test_loading_tree_run_without_stored_trees_raises(spark, tmp_path):
    store = log_runs(
        spark, tmp_path, {"run_id": 1, "model_type": "random_forest", "weights": None}
    )
    with pytest.raises(ValueError, match="without stored trees"):
        store.load_best()


def test_best_run_per_session_is_registered_once(spark, tmp_path):
    store = log_runs(spark, tmp_path, {"run_id": 1}, {"run_id": 2})
    registry = Registry(spark, str(tmp_path / "registry"))
    assert [registry.register(store.runs()) for _ in range(2)] == [1, 0]
    later_run = {"run_id": 3, "session_id": 2, "roc_auc": 0.1}
    log_runs(spark, tmp_path, later_run, {"run_id": 4, "experiment_name": "other"})
    assert registry.register(store.runs()) == 2
    versions = collect_by_key(registry.versions(), "run_id")
    actual = {
        run_id: (row.model_version, row.is_latest) for run_id, row in versions.items()
    }
    assert actual == {1: (1, False), 3: (2, True), 4: (1, True)}
    assert [
        store.load_version("checkout", version).run.run_id for version in (1, 2, None)
    ] == [1, 3, 3]
    with pytest.raises(ValueError, match="No version 3"):
        store.load_version("checkout", 3)
