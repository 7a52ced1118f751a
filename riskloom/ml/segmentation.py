"""Derive a proxy default label from RFM segmentation when no repayment history exists.

Customers are clustered on standardised recency, frequency and monetary value. The least engaged
cluster (least recent, least frequent and lowest spend) is labelled high risk.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_samp,
    var_pop,
)

from riskloom.functions.calendar import timestamp_ntz_literal
from riskloom.functions.columns import column
from riskloom.functions.numeric import zero_if_constant, percent, round_half_even
from riskloom.ml import clustering
from riskloom.ml.persistence import Persistable, declare_param
from riskloom.operators.encoding import ScalerStats, fit_scaler_stats
from riskloom.operators.quantiles import group_quantiles, unpivot_numeric
from riskloom.operators.ranking import with_row_index
from riskloom.operators.rfm import RFM_COLUMNS, check_rfm
from riskloom.schemas import CLUSTER_COL, CUSTOMER_COL, LABEL_COL
from riskloom.sources.scratch import cached
from riskloom.sources.tables import create_local_df

_COORDINATES = tuple(f"_{metric}_score" for metric in RFM_COLUMNS)

# Avoids division by zero in min-max scaling when all clusters have the same mean.
_RANGE_PADDING = 1e-10


def compute_cluster_risk_scores(
    cluster_means: Mapping[int, Sequence[float]],
) -> dict[int, float]:
    """Return each cluster's risk score: recency minus frequency minus monetary value.

    Each mean is first rounded to 2 decimals, to match the reported value, and min-max scaled
    across the clusters.
    """

    def min_max_scale(values: Sequence[float]) -> list[float]:
        rounded = [round(value * 100) / 100 for value in values]
        low, high = min(rounded), max(rounded)
        return [(value - low) / (high - low + _RANGE_PADDING) for value in rounded]

    recency, frequency, monetary = map(min_max_scale, zip(*cluster_means.values()))
    return {
        cluster_id: r - f - m
        for cluster_id, r, f, m in zip(cluster_means, recency, frequency, monetary)
    }


def find_riskiest_cluster(cluster_means: Mapping[int, Sequence[float]]) -> int:
    """Return the id of the cluster with the highest risk score, breaking ties by lowest id."""
    scores = compute_cluster_risk_scores(cluster_means)
    return max(sorted(scores), key=scores.get)


def _standardise_rfm(
    rfm_df: DataFrame, scaler_stats: Mapping[str, Sequence[float]]
) -> DataFrame:
    z_scores = (
        ScalerStats(*scaler_stats[metric]).standardise(metric) for metric in RFM_COLUMNS
    )
    return rfm_df.withColumns(dict(zip(_COORDINATES, z_scores)))


def _validate_and_count(rfm_df: DataFrame) -> int:
    return check_rfm(rfm_df, strict=True).first().customers_checked


class RiskSegmenter(Estimator, Persistable):
    """Fit k-means segments on a DataFrame with one row of RFM metrics per customer.

    With a seed, the best of several random initialisations is kept. With `seed=None`, centres are
    initialised from equal-sized groups of customers ranked by disengagement. This may converge to
    a worse local optimum, but is reproducible from the data alone. Only the unseeded
    initialisation accepts fewer than k customers.
    """

    k = declare_param("k", "number of clusters")
    seed = declare_param(
        "seed", "seed of the first start, or None for the seedless start"
    )
    starts = declare_param("starts", "number of seeded starts")
    maxIter = declare_param("maxIter", "most iterations of one start")
    keyCol = declare_param("keyCol", "the column that identifies a customer")

    def __init__(
        self,
        k: int = 3,
        *,
        seed: int | None = 42,
        starts: int = clustering.NUM_STARTS,
        maxIter: int = clustering.MAX_ITERATIONS,
        keyCol: str = CUSTOMER_COL,
    ):
        super().__init__()
        self._set(k=k, seed=seed, starts=starts, maxIter=maxIter, keyCol=keyCol)

    def _fit(self, rfm_df: DataFrame) -> "RiskSegmentModel":
        k, seed, starts, max_iter, key_col = map(
            self.getOrDefault,
            (self.k, self.seed, self.starts, self.maxIter, self.keyCol),
        )
        num_customers = _validate_and_count(rfm_df)
        if seed is not None and num_customers < k:
            raise ValueError(
                f"Clustering needs at least {k} usable customers, not {num_customers}"
            )
        scaler_stats = fit_scaler_stats(rfm_df, RFM_COLUMNS)
        if num_customers == 0:
            return RiskSegmentModel()._set(
                scales=scaler_stats, centres=[], riskyCluster=0
            )
        standardised_df = _standardise_rfm(rfm_df, scaler_stats)
        points_df = standardised_df.select(
            column(key_col).alias(CUSTOMER_COL), *_COORDINATES
        )
        if seed is None:
            centres = _fit_unseeded_centres(points_df, k, max_iter)
        else:
            centres = _fit_seeded(points_df, [k], seed, starts, max_iter)[k].centres
        by_cluster = standardised_df.groupBy(
            clustering.nearest_centre(_COORDINATES, centres)
        )
        cluster_means = {
            cluster_id: mean
            for cluster_id, *mean in by_cluster.avg(*RFM_COLUMNS).collect()
        }
        return RiskSegmentModel()._set(
            scales=scaler_stats,
            centres=sorted(centres.items()),
            riskyCluster=find_riskiest_cluster(cluster_means),
        )


def _fit_seeded(
    points_df: DataFrame, k_values: Sequence[int], seed: int, starts: int, max_iter: int
) -> dict[int, clustering.Clustering]:
    with cached(points_df.select(CUSTOMER_COL, *_COORDINATES)) as cached_df:
        return clustering.fit_seeded_kmeans(
            cached_df, CUSTOMER_COL, _COORDINATES, k_values, seed, starts, max_iter
        )


def _fit_unseeded_centres(
    points_df: DataFrame, k: int, max_iter: int
) -> clustering.Centres:
    disengagement = expr(" - ".join(_COORDINATES))
    ranked_df, num_rows = with_row_index(
        points_df.withColumn("_disengagement", disengagement),
        ["_disengagement", CUSTOMER_COL],
        "_rank",
    )
    group_means_df = ranked_df.groupBy(expr(f"int({k} * _rank DIV {num_rows})")).avg(
        *_COORDINATES
    )
    initial_centres = {
        cluster_id: mean for cluster_id, *mean in group_means_df.collect()
    }
    with cached(ranked_df.select(*_COORDINATES)) as cached_df:
        return clustering.run_lloyd_iterations(
            cached_df, _COORDINATES, [initial_centres], max_iter
        )[0].centres


class RiskSegmentModel(Model, Persistable):
    """Add `cluster_id` and `is_high_risk` columns to a DataFrame of RFM metrics."""

    scales = declare_param("scales", "each metric's mean and deviation")
    centres = declare_param(
        "centres", "pairs of a cluster id and its standardised centre"
    )
    riskyCluster = declare_param(
        "riskyCluster", "the cluster that is labelled high risk"
    )
    referenceTime = declare_param(
        "referenceTime", "the moment up to which recency was measured"
    )

    def measured_at(self, reference_time: datetime) -> "RiskSegmentModel":
        """Set the training data's recency reference time so that it is saved with the model."""
        return self._set(referenceTime=reference_time.isoformat())

    def _transform(self, rfm_df: DataFrame) -> DataFrame:
        cluster_id = clustering.nearest_centre(
            _COORDINATES, dict(self.getOrDefault(self.centres))
        )
        return (
            _standardise_rfm(rfm_df, self.getOrDefault(self.scales))
            .withColumn(CLUSTER_COL, cluster_id)
            .withColumn(
                LABEL_COL,
                (col(CLUSTER_COL) == self.getOrDefault(self.riskyCluster)).cast("int"),
            )
            .drop(*_COORDINATES)
        )


def cluster_profiles(segmented_df: DataFrame, reference_time: datetime) -> DataFrame:
    """Return one row per cluster with its size, risk score and each metric's mean, median and std."""
    stddev_exprs = (
        zero_if_constant(stddev_samp(name), col(name)) for name in RFM_COLUMNS
    )
    cluster_stats = sorted(
        segmented_df.groupBy(CLUSTER_COL)
        .agg(count("*"), array(*map(avg, RFM_COLUMNS)), array(*stddev_exprs))
        .collect()
    )
    unpivoted_df = unpivot_numeric(segmented_df, RFM_COLUMNS, keep=[CLUSTER_COL])
    medians = group_quantiles(unpivoted_df, [CLUSTER_COL, "column_no"], [0.5])
    cluster_means = {cluster_id: mean for cluster_id, _, mean, _ in cluster_stats}
    scores = compute_cluster_risk_scores(cluster_means)
    profiles_df = create_local_df(
        segmented_df.sparkSession,
        [
            (
                cluster_id,
                size,
                mean,
                [medians[cluster_id, i][0] for i in range(len(mean))],
                stddev,
                scores[cluster_id],
            )
            for cluster_id, size, mean, stddev in cluster_stats
        ],
        f"{CLUSTER_COL} int, cluster_size bigint, "
        "mean array<double>, median array<double>, std array<double>, risk_score double",
    )
    total_customers = lit(sum(size for _, size, _, _ in cluster_stats)).cast("bigint")
    return profiles_df.select(
        CLUSTER_COL,
        "cluster_size",
        total_customers.alias("total_customers"),
        percent(col("cluster_size"), total_customers).alias("percent_of_customers"),
        *(
            round_half_even(col(statistic)[metric_idx], 2).alias(
                f"{metric}_{statistic}"
            )
            for metric_idx, metric in enumerate(RFM_COLUMNS)
            for statistic in ("mean", "median", "std")
        ),
        "risk_score",
        (col(CLUSTER_COL) == find_riskiest_cluster(cluster_means))
        .cast("int")
        .alias(LABEL_COL),
        timestamp_ntz_literal(reference_time).cast("date").alias("reference_date"),
    )


def sweep_cluster_counts(
    rfm_df: DataFrame,
    k_values: Sequence[int] = range(2, 7),
    *,
    seed: int = 42,
    starts: int = clustering.NUM_STARTS,
) -> DataFrame:
    """Fit k-means for each candidate k and return one row of metrics per k for model selection.

    Values of k above the number of distinct points are skipped. `inertia` is the within-cluster
    sum of squared distances, computed on the standardised metrics.
    """
    num_customers = _validate_and_count(rfm_df)
    points_df = _standardise_rfm(rfm_df, fit_scaler_stats(rfm_df, RFM_COLUMNS))
    num_distinct = rfm_df.select(*RFM_COLUMNS).distinct().count()
    valid_k_values = [k for k in k_values if k <= num_distinct]
    fits_by_k = _fit_seeded(
        points_df, valid_k_values, seed, starts, clustering.MAX_ITERATIONS
    )
    return create_local_df(
        rfm_df.sparkSession,
        [
            (k, num_customers, *_summarise_clusters(points_df, fit.centres))
            for k, fit in fits_by_k.items()
        ],
        "n_clusters int, customers bigint, inertia double, "
        "smallest_cluster bigint, largest_cluster bigint, high_risk_customers bigint",
    )


def _summarise_clusters(
    points_df: DataFrame, centres: clustering.Centres
) -> tuple[float, int, int, int]:
    """Return the inertia and the sizes of the smallest, largest and riskiest clusters."""
    sum_of_squares = count("*") * sum(map(var_pop, _COORDINATES))
    cluster_stats = (
        points_df.groupBy(clustering.nearest_centre(_COORDINATES, centres).alias("no"))
        .agg(
            count("*").alias("size"),
            sum_of_squares.alias("scatter"),
            array(*map(avg, RFM_COLUMNS)).alias("means"),
        )
        .collect()
    )
    sizes = {cluster.no: cluster.size for cluster in cluster_stats}
    riskiest_id = find_riskiest_cluster(
        {cluster.no: cluster.means for cluster in cluster_stats}
    )
    inertia = sum(sorted(cluster.scatter for cluster in cluster_stats))
    return inertia, min(sizes.values()), max(sizes.values()), sizes[riskiest_id]
