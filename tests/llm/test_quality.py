import math
import random
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from riskloom.llm import queries, recipes
from riskloom.llm.quality import (
    QualitySettings,
    RuleEnsemble,
    fit_rule_ensemble,
    is_held_out,
)
from riskloom.llm.rule_fitting import fit_lasso_logistic
from riskloom.llm.text_statistics import text_statistics
from riskloom.sources.tables import create_local_df, read_table
from tests.llm.corpus import make_documents, prose, with_conflicting_columns
from tests.support import collect_by_key, values

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_labelled_texts(seed, count):
    """Yield (doc_id, text, label) rows of synthetic prose, half corrupted in one of three ways."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: text[:30] * 20,
    ]
    for doc_id in range(count):
        text = prose(rng, rng.randint(3, 12))
        yield (
            (doc_id, text, 1)
            if doc_id % 2
            else (doc_id, rng.choice(corruptions)(text), 0)
        )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        *make_labelled_texts(15, 300),
        (300, None, 0),
        (301, "", 0),
        (None, "no id", 1),
    ]
    labels = [(doc_id, label) for doc_id, _, label in rows] + [
        (1, 1),
        (1, 0),
        (3, None),
        (999, 1),
    ]
    docs = make_documents(spark, [row[:2] for row in rows + rows[:9]])
    return docs, create_local_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return recipes.fit_quality_model(*examples)


def test_computes_text_statistics_for_short_texts(spark):
    docs = make_documents(
        spark, [(1, "Go on. Go on.\n\n#1\n#1"), (2, None), (3, "a b a b a b")]
    )
    stats = dict(docs.select("doc_id", text_statistics("text")).collect())
    assert set(stats[2]) == {0} and stats[3].repeated_triple_share == 0.5
    expected = {
        "chars": 20,
        "words": 6,
        "letter_share": 0.4,
        "capital_share": 0.1,
        "symbol_share": 0.1,
        "distinct_word_share": 0.5,
        "sentence_end_share": 0.1,
        "repeated_line_share": 1 / 3,
    }
    assert {name: stats[1][name] for name in expected} == pytest.approx(expected)


def test_lasso_converges_to_sparse_optimum():
    rng = np.random.default_rng(20)
    features = rng.random((2000, 30)) < rng.uniform(0.05, 0.6, 30)
    labels = (features[:, :3] @ [3, -2, 1] + rng.logistic(size=2000) > 1).astype(float)
    intercept, *weights = fit_lasso_logistic(features, labels, penalty=0.02)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    scaled_gradients = residuals @ features / 2000 / (0.02 * features.std(axis=0))
    active_set = np.flatnonzero(weights)
    assert abs(residuals.mean()) < 1e-6 and abs(scaled_gradients).max() < 1.001
    assert scaled_gradients[active_set] == pytest.approx(
        -np.sign(weights)[active_set], abs=1e-3
    )
    assert {0, 1, 2} <= set(active_set) and len(active_set) < 8


def test_sparse_model_classifies_unseen_texts(spark, model):
    rows = list(make_labelled_texts(16, 200))
    docs = with_conflicting_columns(
        make_documents(spark, [row[:2] for row in rows]), "score", "statistics"
    )
    scored = collect_by_key(model.score(docs), "doc_id")
    filtered_df = model.keep_good(docs)
    assert 0 < len(model.weights) < 30
    assert sum(scored[doc_id].predicted == label for doc_id, _, label in rows) >= 196
    assert set(values(filtered_df, "doc_id")) == {
        doc_id for doc_id in scored if scored[doc_id].predicted
    }
    assert set(values(filtered_df, "score")) == {"theirs"}


def test_line_wrapping_does_not_change_prediction(spark, model):
    texts = [text for _, text, label in make_labelled_texts(21, 40) if label]
    wrapped = [textwrap.fill(text, 60) for text in texts]
    scored_dfs = [
        model.score(make_documents(spark, enumerate(variant)))
        for variant in (texts, wrapped)
    ]
    assert values(scored_dfs[0], "predicted") == values(scored_dfs[1], "predicted")


def test_compiled_score_matches_python_rule_evaluation(spark, model):
    texts = [
        None,
        "",
        "word " * 300_000,
        *(text for _, text, _ in make_labelled_texts(17, 20)),
    ]
    docs = make_documents(spark, enumerate(texts)).withColumn(
        "measured", text_statistics("text")
    )
    for row in RuleEnsemble.from_json(model.to_json()).score(docs).collect():
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                (row.measured[name] > threshold) == (op == ">")
                for name, op, threshold in rule
            )
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_model_is_independent_of_held_out_labels_and_partitioning(examples, model):
    docs, labels = examples
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    assert (
        recipes.fit_quality_model(
            docs.repartition(7), labels.withColumn("quality", flipped_label)
        )
        == model
    )


def test_max_rows_limits_training_set(examples):
    assert not fit_rule_ensemble(*examples, QualitySettings(max_rows=3)).weights


@pytest.mark.parametrize(
    "labels, predicted", [([], 1), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_prediction_is_constant_when_a_class_is_missing(spark, labels, predicted):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    fitted_model = fit_rule_ensemble(docs, create_local_df(spark, labels, LABEL_SCHEMA))
    assert values(fitted_model.score(docs), "predicted") == [predicted] * 2
    assert fitted_model.score(make_documents(spark, [])).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, small_data):
    scored = collect_by_key(queries.quality_scores(spark, small_data), "doc_id")
    assert len(scored) == read_table(spark, small_data, "documents").count()
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = read_table(spark, small_data, "labels").collect()
    is_correct = [
        scored[doc_id].predicted == quality
        for doc_id, quality, _ in labels
        if scored[doc_id].held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.95
