import math
from itertools import permutations

import numpy as np
import pytest

from riskloom.ml import trees
from riskloom.ml.explanations import shapley_values
from riskloom.ml.store import ModelStore
from riskloom.ml.trees import Forest
from riskloom.plans.reviews import explain_scores
from riskloom.plans.training import TrainingSettings, train_and_compare
from riskloom.queries import inputs, scoring
from riskloom.sources.tables import create_local_df
from tests.builders import log_runs
from tests.support import collect_by_key
from tests.test_model_store import TREE_SCHEMA, make_split_node, make_leaf_node

FEATURES = ["a", "b", "c", "d"]


def make_random_tree(rng, node_no=1):
    """Build a random tree that can repeat features along a path and have unreachable branches.

    Feature 'd' is never used.
    """
    if node_no >= 16 or (node_no > 1 and rng.random() < 0.2):
        return [make_leaf_node(node_no, rng.normal())]
    split_node = make_split_node(
        node_no, str(rng.choice(FEATURES[:3])), float(rng.integers(-1, 5))
    )
    return [
        split_node,
        *make_random_tree(rng, 2 * node_no),
        *make_random_tree(rng, 2 * node_no + 1),
    ]


def coalition_value(nodes, node_no, node_records, record, coalition):
    node = nodes[node_no]
    if "feature" not in node:
        return node["leaf_value"]
    feature = node["feature"]
    threshold = node["threshold"]
    total = 0.0
    for side in (0, 1):
        child_records = [
            other for other in node_records if (other[feature] > threshold) == side
        ]
        child_fraction = len(child_records) / len(node_records) if node_records else 0.5
        weight = (
            (record[feature] > threshold) == side
            if feature in coalition
            else child_fraction
        )
        total += weight * coalition_value(
            nodes, 2 * node_no + side, child_records, record, coalition
        )
    return total


def test_shapley_values_equal_mean_marginal_contribution_over_permutations(
    spark, monkeypatch
):
    monkeypatch.setattr(trees, "CHUNK_NODES", 30)
    rng = np.random.default_rng(3)
    stored_trees = [make_random_tree(rng) for _ in range(3)] + [
        [make_leaf_node(1, 0.25)]
    ]
    records = [dict(zip(FEATURES, rng.integers(0, 5, 4).tolist())) for _ in range(12)]
    tree_rows = [(tree_id, 1, nodes) for tree_id, nodes in enumerate(stored_trees)]
    forest = Forest(create_local_df(spark, tree_rows, TREE_SCHEMA), FEATURES)
    rows = [(record_id, *record.values()) for record_id, record in enumerate(records)]
    df = create_local_df(spark, rows, "no int, a int, b int, c int, d int")
    actual = collect_by_key(shapley_values(df, forest, ["no"]), "no", "feature")

    def forest_value(record, coalition):
        indexed_trees = (
            {node["node_no"]: node for node in tree} for tree in stored_trees
        )
        return sum(
            coalition_value(nodes, 1, records, record, coalition)
            for nodes in indexed_trees
        )

    assert len(actual) == len(records) * len(FEATURES)
    for (record_id, feature), row in actual.items():
        prefixes = [order[: order.index(feature)] for order in permutations(FEATURES)]
        record = records[record_id]
        contributions = [
            forest_value(record, (*prefix, feature)) - forest_value(record, prefix)
            for prefix in prefixes
        ]
        expected = (
            np.mean(contributions),
            forest_value(record, ()),
            forest_value(record, FEATURES),
        )
        assert row[2:] == pytest.approx(expected)


def test_contributions_sum_to_boosted_scores(spark, tiny_data):
    explanations = (
        scoring.explain_boosted_scores(spark, tiny_data).toPandas().groupby("record_id")
    )
    log_odds = explanations.log_odds.first()
    assert set(explanations.size()) == {13}
    assert np.allclose(explanations.base_log_odds.first(), log_odds.mean())
    assert np.allclose(explanations.contribution.sum(), log_odds - log_odds.mean())
    scores_df = scoring.score_with_tree_models(spark, tiny_data)
    for row in scores_df.where("model_type = 'gradient_boosting'").collect():
        assert row.risk_probability == round(
            1 / (1 + math.exp(-log_odds.pop(row.record_id))), 4
        )
    assert log_odds.empty


@pytest.mark.parametrize(
    "grids",
    [
        {"gradient_boosting": {"trees": [4], "learning_rate": [0.3], "max_depth": [3]}},
        {"logistic_regression": {"c": [1], "max_iter": [20]}},
    ],
)
def test_explains_newly_trained_models(spark, tiny_data, tmp_path, grids):
    records_df = inputs.load_usable_records(spark, tiny_data)
    train_and_compare(
        records_df, str(tmp_path), TrainingSettings(grids, ["recency", "amount"])
    )
    model = ModelStore(spark, str(tmp_path)).load_best()
    explanations = explain_scores(records_df, model, str(tmp_path)).table.toPandas()
    risks = (
        model.with_risk(records_df)
        .toPandas()
        .set_index("record_id")
        .risk[explanations.record_id]
    )
    assert len(explanations) and set(explanations.feature) <= {"recency", "amount"}
    if "gradient_boosting" in grids:
        assert np.allclose(1 / (1 + np.exp(-explanations.log_odds)), risks)
    else:
        assert list(explanations.credit_score) == list(np.floor(850 - 550 * risks))


def test_explanations_are_empty_without_boosted_model(spark, tiny_data, tmp_path):
    log_runs(spark, tmp_path, {"run_id": 1})
    (tmp_path / "scoring_records.parquet").symlink_to(
        f"{tiny_data}/scoring_records.parquet"
    )
    assert scoring.explain_boosted_scores(spark, str(tmp_path)).isEmpty()
