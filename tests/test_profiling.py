import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.profiling import categories, quality
from riskloom.operators.profiling.correlation import Correlations
from riskloom.operators.profiling.numbers import NumericProfile
from riskloom.plans import reports
from riskloom.queries import profiling
from riskloom.sources.tables import create_local_df
from tests.builders import make_numeric_df, make_transactions
from tests.support import collect_by_key, values

VALUES_WITH_OUTLIER = [1, 2, 2, 3, 3, 3, 4, 4, 5, 100]


@pytest.fixture(scope="module")
def history(small_data) -> pd.DataFrame:
    return pd.read_parquet(f"{small_data}/transaction_history.parquet")


@pytest.fixture(scope="module")
def profile(spark) -> NumericProfile:
    sparse_values = [-1, 1] + [math.nan] * 8
    return NumericProfile(
        make_numeric_df(
            spark,
            x=VALUES_WITH_OUTLIER,
            same=[0.1] * 10,
            two=sparse_values,
            none=[None] * 10,
        )
    )


def test_skewness_of_typical_constant_sparse_and_all_null_columns(profile):
    assert [row[1:] for row in profile.skewness().collect()] == [
        (10, pytest.approx(3.153891), True),
        (10, 0, False),
        (2, None, False),
        (0, None, False),
    ]
    shapes = collect_by_key(profile.shape(), "column_name")
    assert shapes["x"][-3:] == (
        pytest.approx(2.659594),
        pytest.approx(5.089119),
        "right-skewed",
    )
    assert shapes["same"][3:] == (0, 0, None, None, None)
    assert shapes["two"].variation is None
    assert set(shapes["none"][1:]) == {None}


def test_box_plot_stats_and_outlier_summary(profile):
    box_plots = collect_by_key(profile.box_plots(), "column_name")
    assert box_plots["x"][1:] == (2.25, 3, 4, 1.75, 1, 5, 1, 10.0)
    assert "none" not in box_plots
    top_ranked = collect_by_key(profile.outliers(), "report_rank")[1]
    assert tuple(top_ranked) == ("x", -0.38, 6.62, 0, 1, 1, 10.0, "winsorize", 1)


def test_boundary_and_missing_values_are_not_outliers(spark):
    df = make_numeric_df(spark, x=[-2, 1, 2, 3, 6.5, None, math.inf], none=[None] * 7)
    numeric_profile = NumericProfile(df)
    flags = df.select(
        numeric_profile.is_outlier("x"), numeric_profile.is_outlier("none")
    ).collect()
    assert [tuple(row) for row in flags] == [(i == 4, False) for i in range(7)]


def test_histograms_match_numpy(profile):
    bins = profile.histogram(4).orderBy("bin_no").toPandas().groupby("column_name")
    for name, sample in {
        "x": VALUES_WITH_OUTLIER,
        "same": [0.1] * 10,
        "two": [-1, 1],
    }.items():
        densities, edges = np.histogram(sample, 4, density=True)
        assert list(bins.get_group(name).density) == pytest.approx(densities)
        assert list(bins.get_group(name).bin_end) == pytest.approx(edges[1:])
    assert set(values(profile.histogram(4, keep_constant=False), "column_name")) == {
        "x",
        "two",
    }


def test_constant_column_is_assigned_to_middle_bin(spark):
    constants = {f"c{i}": [x] for i, x in enumerate([0.1, 0.2, 1e-20, -0.7, 1e18, 999])}
    non_empty_bins_df = (
        NumericProfile(make_numeric_df(spark, **constants))
        .histogram(100)
        .where("row_count > 0")
    )
    assert values(non_empty_bins_df, "bin_no") == [50] * len(constants)


def assert_density_is_close(curves: pd.DataFrame, samples: pd.DataFrame):
    non_constant_columns = {name for name in samples if samples[name].nunique() > 1}
    assert set(curves.column_name) == non_constant_columns
    for name, curve in curves.sort_values("point_no").groupby("column_name"):
        sample = samples[name].dropna().to_numpy(float)
        margin, bandwidth = np.ptp(sample) / 2, sample.std(ddof=1) * len(sample) ** -0.2
        grid = np.linspace(sample.min() - margin, sample.max() + margin, 1000)
        kernel_means = [
            np.exp(-(((point - sample) / bandwidth) ** 2) / 2).mean() for point in grid
        ]
        exact_density = np.array(kernel_means) / (bandwidth * math.sqrt(2 * math.pi))
        assert list(curve.grid_value) == pytest.approx(grid, abs=1e-9 * margin)
        assert (
            np.abs(curve.density - exact_density).max() <= 0.003 * exact_density.max()
        )


def test_density_curves_match_exact_kde(spark, small_data, history):
    curves = profiling.density_curve(spark, small_data).toPandas()
    assert_density_is_close(curves, history.select_dtypes("number"))


def test_density_is_accurate_when_grid_is_much_coarser_than_bandwidth(spark):
    normal_sample = np.random.default_rng(3).normal(size=100_000)
    samples = pd.DataFrame(
        {"bell": normal_sample, "spiked": np.append(normal_sample[1:], 1e4)}
    )
    curves = NumericProfile(spark.createDataFrame(samples)).density_curve().toPandas()
    assert_density_is_close(curves, samples)


def test_approx_quartiles_are_within_rank_error(spark, small_data, history):
    for row in profiling.approx_quartiles_and_fences(spark, small_data).collect():
        sample = history[row.column_name].dropna()
        assert row[1:4] == (len(sample), sample.min(), sample.max())
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75), (row.q1, row.median_value, row.q3)
        ):
            lower_rank = (sample < estimate).mean()
            upper_rank = (sample <= estimate).mean()
            assert lower_rank - 0.001 <= quantile <= upper_rank + 0.001
        assert (
            row.outlier_count
            == (~sample.between(row.lower_bound, row.upper_bound)).sum()
        )


def test_approx_cardinality_is_within_tolerance(spark, small_data, history):
    rows = profiling.approx_cardinality(spark, small_data).collect()
    assert len(rows) == 10
    for name, non_null_count, estimate, _ in rows:
        assert non_null_count == history[name].count()
        assert estimate == pytest.approx(history[name].nunique(), rel=0.03)


def test_sketches_count_empty_strings_but_not_nulls(spark):
    df = create_local_df(
        spark, [("", None), ("a", None), (None, None)], "a string, b string"
    )
    assert values(categories.estimate_cardinality(df), "distinct_estimate") == [2, 0]
    assert sorted(values(categories.frequent_values(df, ["a", "b"]), "value_text")) == [
        "",
        "a",
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    columns = {
        "a": [1, 2, 3, 4, 5],
        "b": [9, 7, 4, math.nan, 0],
        "flat_beside_b": [0.1, 0.1, 0.1, 8, 0.1],
        "once": [None, None, 1, None, None],
    }
    correlations = Correlations(make_numeric_df(spark, **columns))
    expected = pd.DataFrame(columns, dtype=float).corr()
    for a, b, _, pearson_r in correlations.matrix().collect():
        expected_r = expected.loc[a, b]
        assert pearson_r == (
            None if math.isnan(expected_r) else pytest.approx(expected_r)
        )
    (strong_pair,) = correlations.strong_pairs().collect()
    assert tuple(strong_pair) == (
        "a",
        "b",
        pytest.approx(expected.loc["a", "b"]),
        True,
        1,
    )
    fallback_df = correlations.strong_pairs(threshold=1.0)
    assert values(fallback_df, "feature_b") == ["flat_beside_b", "b"]


def test_duplicate_counts_treat_null_nan_and_inf_as_equal(spark):
    duplicates = [
        {"transaction_id": "T", "amount": missing}
        for missing in (None, math.nan, math.inf)
    ]
    df = make_transactions(spark, *duplicates, {"transaction_id": "T"}, {})
    assert tuple(quality.duplicate_counts(df).first()) == (5, 2, 40.0, 3)


def test_missing_value_advice_changes_above_ten_and_fifty_percent(spark):
    df = make_numeric_df(
        spark, **{f"gaps_{n}": [None] * n + [1] * (10 - n) for n in (0, 1, 5, 6)}
    )
    report_df = quality.missing_value_report(quality.null_counts(df)).orderBy(
        "report_rank"
    )
    assert values(report_df, "advice") == ["drop", "median_with_indicator", "median"]


@pytest.mark.parametrize("rows", [0, 1])
def test_all_reports_are_written_for_empty_or_single_row_input(spark, tmp_path, rows):
    df = make_transactions(spark, *[{"amount": None}] * rows)
    overview_df, profile_report = reports.profile_transactions(
        df, str(tmp_path / "reports")
    )
    assert values(overview_df, "row_count") == [rows] * 16
    figure_report = reports.build_figure_tables(df, str(tmp_path / "figures")).report
    for subdir, names in {**profile_report, **figure_report}.items():
        assert (
            sorted(path.parent.name for path in tmp_path.glob(f"{subdir}/*/*.csv"))
            == names
        )


def test_shuffle_partitions_scale_with_row_count(spark, tmp_path, monkeypatch):
    df = make_transactions(spark, *({"transaction_id": f"T-{i}"} for i in range(40)))
    original_duplicate_counts = quality.duplicate_counts
    partition_counts = []

    def spy_duplicate_counts(input_df):
        partition_counts.append(
            input_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return original_duplicate_counts(input_df)

    monkeypatch.setattr(quality, "duplicate_counts", spy_duplicate_counts)
    monkeypatch.setattr(reports, "COUNTING_TASK_ROWS", 2)
    original_conf = spark.conf.getAll
    column_profiles = collect_by_key(
        reports.profile_transactions(df, str(tmp_path)).table, "column_name"
    )
    assert partition_counts == ["20"] and spark.conf.getAll == original_conf
    assert column_profiles["transaction_id"].distinct_count == 40
