import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskloom.ml.segmentation import (
    RiskSegmenter,
    RiskSegmentModel,
    compute_cluster_risk_scores,
    find_riskiest_cluster,
    sweep_cluster_counts,
)
from riskloom.operators.rfm import (
    RFM_COLUMNS,
    check_raw_transactions,
    compute_rfm,
    summarise_rfm,
)
from riskloom.plans.labelling import label_customers
from riskloom.queries import features, inputs, labelling, loading, streams, training
from riskloom.sources.tables import create_local_df, read_input
from tests import brute_force
from tests.builders import BASE_TIME, make_segmented_transactions, make_transactions
from tests.support import assert_same_rows, collect_by_key, values

METRICS = list(RFM_COLUMNS)


def make_rfm_customers(spark, *points):
    rows = [(f"C-{i}", *point) for i, point in enumerate(points)]
    return create_local_df(
        spark, rows, "customer_id string, recency long, frequency long, monetary double"
    )


def make_purchase(customer_id, start_time, value):
    return {
        "customer_id": customer_id,
        "transaction_start_time": start_time,
        "transaction_value": value,
    }


def standardise_rfm(customers: pd.DataFrame) -> np.ndarray:
    return brute_force.standardise(customers[METRICS].to_numpy(float))


@pytest.fixture
def patchy(spark):
    return make_transactions(
        spark,
        make_purchase(None, datetime(2024, 1, 3, 1), 1.0),
        make_purchase("split", datetime(2024, 1, 1, 23), None),
        make_purchase("split", None, 5.0),
        make_purchase("split", None, math.inf),
        make_purchase("timeless", None, 1.0),
        make_purchase("valueless", BASE_TIME, math.nan),
    )


def test_recency_counts_whole_days_from_global_reference_time(patchy):
    rfm = compute_rfm(patchy)
    assert [tuple(row) for row in rfm.usable.select(METRICS).collect()] == [(2, 1, 5.0)]
    assert rfm.reference_time == datetime(2024, 1, 4, 1)
    assert sorted(values(rfm.set_aside, "customer_id")) == ["timeless", "valueless"]
    assert (rfm.usable_count, rfm.set_aside_count) == (1, 2)


def test_checks_count_violations_per_rule_and_raise_in_strict_mode(patchy):
    assert [tuple(row) for row in check_raw_transactions(patchy).collect()] == [
        ("null_recency", 3, 1, False),
        ("negative_recency", 3, 0, True),
        ("zero_frequency", 3, 1, False),
        ("infinite_monetary", 3, 1, False),
    ]
    with pytest.raises(ValueError, match="zero_frequency"):
        check_raw_transactions(patchy, strict=True)


def test_recency_handles_far_future_sentinel_date(spark):
    df = make_transactions(spark, make_purchase("far", datetime(9999, 12, 31), 1.0), {})
    days = (datetime(9999, 12, 31) - BASE_TIME).days
    assert sorted(values(compute_rfm(df).usable, "recency")) == [1, days + 1]
    assert all(values(check_raw_transactions(df), "passed"))


@pytest.mark.parametrize(
    "rows", [[], [make_purchase("timeless", None, 1.0)]], ids=["empty", "unusable"]
)
def test_queries_on_history_without_valid_customers(spark, tiny_data, tmp_path, rows):
    for table_path in Path(tiny_data).glob("*.parquet"):
        if table_path.stem != "transaction_history":
            (tmp_path / table_path.name).symlink_to(table_path)
    make_transactions(spark, *rows).write.parquet(
        f"{tmp_path}/transaction_history.parquet"
    )
    data_dir = str(tmp_path)
    feed_count = inputs.load_feed(spark, tiny_data).count()
    assert labelling.rfm_summary(spark, data_dir).collect() == [(0, *[None] * 6)]
    for query in (features.build_scoring_records, features.merge_customer_features):
        assert values(query(spark, data_dir), "recency") == [None] * feed_count
    for query in (
        streams.stream_score_transactions,
        training.build_training_matrix,
        labelling.rfm_information_value,
        labelling.cluster_count_sweep,
        labelling.repeatable_rfm_segments,
    ):
        assert query(spark, data_dir).isEmpty()
    failing_queries = [
        labelling.label_customers_by_rfm,
        labelling.relabel_with_saved_segments,
    ]
    for query in failing_queries if rows else [*failing_queries, labelling.rfm_metrics]:
        with pytest.raises(ValueError, match="No customer" if rows else "empty"):
            query(spark, data_dir)


def test_compute_rfm_requires_columns_but_allows_no_valid_customers(spark, patchy):
    with pytest.raises(KeyError, match="customer_id"):
        compute_rfm(patchy.drop("customer_id"))
    empty_df = compute_rfm(
        make_transactions(spark, make_purchase("timeless", None, 1.0))
    ).usable
    assert tuple(summarise_rfm(empty_df).first()) == (0, *[None] * 6)


def test_least_engaged_cluster_is_riskiest_with_ties_broken_by_lowest_id():
    cluster_means = {0: (10, 5, 100), 1: (30, 10, 200), 2: (15, 25, 500)}
    assert compute_cluster_risk_scores(cluster_means) == pytest.approx(
        {0: 0, 1: 0.5, 2: -1.75}
    )
    assert find_riskiest_cluster(cluster_means) == 1
    assert find_riskiest_cluster({2: (1.004, 1, 1), 1: (1.001, 1, 1)}) == 1


def test_labelling_job_flags_lapsed_customers_as_high_risk(spark, tmp_path):
    customers_df, report = label_customers(
        make_segmented_transactions(spark), str(tmp_path)
    )
    assignments = {
        (row.customer_id.split("-")[0], *row[-2:]) for row in customers_df.collect()
    }
    assert sorted((segment, label) for segment, _, label in assignments) == [
        ("casual", 0),
        ("lapsed", 1),
        ("loyal", 0),
    ]
    assert {cluster_id for _, cluster_id, _ in assignments} == {0, 1, 2}
    assert report["customers_by_label"] == {0: 40, 1: 20}
    assert_same_rows(
        read_input(spark, str(tmp_path / "customers"), customers_df.schema),
        customers_df,
    )
    saved_model = RiskSegmentModel.load(str(tmp_path / "segment_model"))
    assert (
        saved_model.getOrDefault(saved_model.referenceTime)
        == report["reference_time"].isoformat()
    )
    new_customers_df = saved_model.transform(
        make_rfm_customers(spark, (200, 1, 5.0), (1, 30, 1e4), (None, 1, 1.0))
    )
    assert values(new_customers_df, "is_high_risk") == [1, 0, None]


def test_clustering_rejects_too_few_or_invalid_customers(spark):
    with pytest.raises(ValueError, match="at least 3"):
        RiskSegmenter().fit(make_rfm_customers(spark, (1, 1, 1.0), (2, 2, 2.0)))
    with pytest.raises(ValueError, match="null_recency"):
        RiskSegmenter().fit(make_rfm_customers(spark, *[(None, 1, 1.0)] * 3))


@pytest.mark.parametrize("seed", [42, None])
def test_identical_customers_form_one_cluster(spark, seed):
    identical_df = make_rfm_customers(spark, *[(3, 2, 0.1)] * 5)
    segmented_df = (
        RiskSegmenter(seed=seed, starts=2).fit(identical_df).transform(identical_df)
    )
    assert {row[-2:] for row in segmented_df.collect()} == {(0, 1)}


def test_clusters_are_separated_despite_extreme_outlier(spark):
    monetary_values = [*range(20), *range(1000, 1020), 1e9]
    customers_df = make_rfm_customers(
        spark, *((1, 1, float(x)) for x in monetary_values)
    )
    segmented_df = RiskSegmenter(starts=3).fit(customers_df).transform(customers_df)
    assert values(segmented_df, "cluster_id") == [0] * 20 + [1] * 20 + [2]


@pytest.fixture(scope="module")
def segmented(spark, small_data):
    return labelling.label_customers_by_rfm(spark, small_data)


def test_seeded_clustering_converges_to_near_optimal_inertia(segmented):
    customers = segmented.toPandas()
    points = standardise_rfm(customers)
    cluster_ids = customers.cluster_id.to_numpy()
    assert (
        brute_force.assign_nearest_centroid(points, cluster_ids) == cluster_ids
    ).all()
    assert brute_force.inertia(points, cluster_ids) <= 1.02 * brute_force.min_inertia(
        points, 3
    )


def test_seeded_labels_are_independent_of_partitioning(segmented):
    repartitioned_df = segmented.select("customer_id", *METRICS).repartition(5)
    assert_same_rows(
        RiskSegmenter().fit(repartitioned_df).transform(repartitioned_df), segmented
    )


def test_proxy_label_agreement_matches_confusion_matrix(spark, small_data, segmented):
    true_labels = pd.read_parquet(f"{small_data}/risk_labels.parquet")
    joined = segmented.toPandas().merge(
        true_labels, on="customer_id", suffixes=("_proxy", "")
    )
    counts = joined.value_counts(["is_high_risk_proxy", "is_high_risk"])
    actual = collect_by_key(labelling.proxy_label_agreement(spark, small_data), "start")
    assert actual["seeded"][1:5] == (
        counts[1, 1],
        counts[1, 0],
        counts[0, 1],
        counts[0, 0],
    )
    assert sum(actual["seedless"][1:5]) == len(joined)


def test_cluster_profiles_match_pandas(spark, small_data, segmented):
    profiles = collect_by_key(
        labelling.cluster_profiles(spark, small_data), "cluster_id"
    )
    latest_time = (
        inputs.load_history(spark, small_data)
        .selectExpr("max(transaction_start_time)")
        .first()[0]
    )
    for cluster_id, members in segmented.toPandas().groupby("cluster_id"):
        profile = profiles.pop(cluster_id)
        assert profile.cluster_size == len(members)
        assert profile.is_high_risk == members.is_high_risk.max()
        assert profile.reference_date == latest_time.date() + timedelta(days=1)
        expected = members[METRICS].agg(["mean", "median", "std"]).round(2).unstack()
        for (metric, statistic), value in expected.items():
            assert profile[f"{metric}_{statistic}"] == (
                None if math.isnan(value) else value
            )
    assert not profiles


def test_seedless_segments_match_reference_lloyd_algorithm(spark, small_data):
    customers = labelling.repeatable_rfm_segments(spark, small_data).toPandas()
    customers["disengagement"] = standardise_rfm(customers) @ [1, -1, -1]
    customers = customers.sort_values(["disengagement", "customer_id"])
    tertiles = 3 * np.arange(len(customers)) // len(customers)
    assert list(customers.cluster_id) == list(
        brute_force.run_lloyd(standardise_rfm(customers), tertiles)
    )


def test_relabelling_reuses_scaling_and_centroids_fitted_on_history(spark, small_data):
    old_segments = (
        labelling.repeatable_rfm_segments(spark, small_data)
        .toPandas()
        .set_index("customer_id")
    )
    merged_df = loading.upsert_transaction_feed(spark, small_data)
    new_rfm = compute_rfm(merged_df).usable.toPandas().set_index("customer_id")[METRICS]
    centroids = old_segments.groupby("cluster_id")[METRICS].mean()
    scaled_diffs = (new_rfm.to_numpy()[:, None] - centroids.to_numpy()) / old_segments[
        METRICS
    ].std(ddof=0).to_numpy()
    new_clusters = dict(
        zip(
            new_rfm.index, centroids.index[(scaled_diffs**2).sum(axis=2).argmin(axis=1)]
        )
    )
    labels = {**old_segments.groupby("cluster_id").is_high_risk.max(), None: None}

    actual = collect_by_key(
        labelling.relabel_with_saved_segments(spark, small_data), "customer_id"
    )
    assert actual.keys() == {*old_segments.index, *new_rfm.index}
    for customer_id, row in actual.items():
        old_cluster = old_segments.cluster_id.get(customer_id)
        new_cluster = new_clusters.get(customer_id)
        label_change = {(0, 1): "worse", (1, 0): "better"}.get(
            (labels[old_cluster], labels[new_cluster]), "same"
        )
        movement = (
            "new"
            if old_cluster is None
            else "gone" if new_cluster is None else label_change
        )
        assert row[4:] == (
            old_cluster,
            labels[old_cluster],
            new_cluster,
            labels[new_cluster],
            movement,
        )
        assert row[1:4] == pytest.approx(
            [None] * 3 if new_cluster is None else list(new_rfm.loc[customer_id])
        )


def test_sweep_inertia_is_near_optimal_for_every_cluster_count(spark, tiny_data):
    sweep = labelling.cluster_count_sweep(spark, tiny_data).toPandas()
    points = standardise_rfm(labelling.rfm_metrics(spark, tiny_data).toPandas())
    assert list(sweep.n_clusters) == [2, 3, 4, 5, 6]
    assert sweep.inertia.is_monotonic_decreasing
    for row in sweep.itertuples():
        assert row.inertia == pytest.approx(
            brute_force.min_inertia(points, row.n_clusters), rel=0.1
        )
        assert (
            1 <= row.smallest_cluster <= row.high_risk_customers <= row.largest_cluster
        )


def test_sweep_stops_at_number_of_distinct_points(spark):
    customers_df = make_rfm_customers(
        spark, (9, 1, 1.0), (9, 1, 1.0), (1, 5, 9.0), (2, 5, 9.0)
    )
    sweep = sweep_cluster_counts(customers_df, starts=1).collect()
    assert [row.n_clusters for row in sweep] == [2, 3]
    assert tuple(sweep[-1]) == (3, 4, 0, 1, 2, 2)
    assert sweep_cluster_counts(make_rfm_customers(spark)).isEmpty()
