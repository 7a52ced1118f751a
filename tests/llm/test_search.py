import math
import random

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.ball_tree import HIGHEST, LOWEST, TopKSearch, build_tree
from riskloom.llm.search import SearchLayout, quantise_vector, top_k_inner_product
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, connect_duckdb

MANY_SMALL_TASKS = SearchLayout(
    task_components=64, min_shards=2, wave_growth=3, leaf_rows=2
)


def make_vectors(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, vector array<double>")


def brute_force_top_k(query_rows, corpus_rows, k):
    def filter_valid(rows):
        non_null = (
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None
        )
        return [
            (vec_id, v)
            for vec_id, v in non_null
            if all(x is not None and math.isfinite(x) for x in v)
        ]

    results = []
    for query_id, query in filter_valid(query_rows):
        scores = [
            (
                max(
                    LOWEST,
                    min(HIGHEST, sum(int(a) * int(b) for a, b in zip(query, vector))),
                ),
                vec_id,
            )
            for vec_id, vector in filter_valid(corpus_rows)
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("layout", [SearchLayout(), MANY_SMALL_TASKS])
def test_search_matches_brute_force_on_ties_duplicates_and_edge_cases(spark, layout):
    rng = random.Random(3)
    rows = [
        (vec_id, [float(rng.randint(-3, 3)) for _ in range(4)]) for vec_id in range(100)
    ]
    rows += [(vec_id, [2.0, 2.0, -1.0, 0.0]) for vec_id in range(100, 150)]
    edge_cases = [
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [],
        [5.0],
        [0.0] * 4,
        [3.0] * 5,
    ]
    rows += [*enumerate(edge_cases, start=150), (None, [9.0] * 4), rows[4], rows[4]]
    query_rows = rows[::4] + rows[150:]
    corpus_df = with_conflicting_columns(
        make_vectors(spark, rows), "row", "shard", "block", "score"
    )
    result_df = top_k_inner_product(
        make_vectors(spark, query_rows), corpus_df, 5, layout
    )
    assert sorted(result_df.collect()) == brute_force_top_k(query_rows, rows, 5)


def test_large_scores_are_exact_and_all_candidates_returned_when_fewer_than_k(spark):
    rows = [
        (1, [2.0**31 + 1, 1.0]),
        (2, [2.0**31 - 1, 0.0]),
        (3, [2.0**31 - 1, 1.0]),
        (4, [-1e30]),
    ]
    result_df = top_k_inner_product(
        make_vectors(spark, rows), make_vectors(spark, rows), 5
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows, rows, 5)


def test_returns_empty_result_without_queries_or_candidates(spark):
    empty_df = make_vectors(spark, [])
    single_row_df = make_vectors(spark, [(1, [1.0])])
    for query_df, corpus_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_inner_product(query_df, corpus_df, 3).isEmpty()


def test_bounds_prune_clustered_points_and_score_thresholds_prune_further():
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(40, 16)) * 100).repeat(100, axis=0) + rng.normal(
        size=(4000, 16)
    ) * 3
    points, ids = points.round(), np.arange(4000)
    root = build_tree(points, 16)

    def run_search(min_scores):
        search = TopKSearch(
            ids[::50], points[::50], min_scores, np.full(80, HIGHEST), 5
        )
        return search, search.run(root, ids, points)

    baseline, (_, _, scores) = run_search(np.full(80, LOWEST))
    inner_products = points[::50] @ points.T
    inner_products[np.arange(80), ids[::50]] = -np.inf
    assert (scores.reshape(80, 5) == -np.sort(-inner_products)[:, :5]).all()
    assert baseline.scored_pairs < 0.2 * inner_products.size

    thresholded, (matched_queries, _, _) = run_search(2 * scores[::5])
    assert (
        len(matched_queries) == 0
        and thresholded.scored_pairs < baseline.scored_pairs / 2
    )


def test_quantise_vector_rounds_down(spark):
    df = make_vectors(spark, [(1, [0.5, -0.001, 1e30, None, math.inf])])
    assert df.select(quantise_vector("vector")).first()[0] == [
        128,
        -1,
        256e30,
        None,
        math.inf,
    ]


def test_query_matches_reference_sql(spark, tiny_data):
    expected = (
        connect_duckdb(tiny_data).sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    )
    assert_same_rows(queries.nearest_embeddings(spark, tiny_data), expected)
