"""K-means over coordinate columns, with all initializations sharing each pass over the data.

Spark ML's `KMeans` runs one initialization per fit and does not accept initial centres.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    from_json,
    inline,
    lit,
    log,
    max_by,
    shiftrightunsigned,
    when,
    xxhash64,
)

from riskloom.functions.columns import column
from riskloom.operators.cleaning import is_complete

# Maps each cluster ID to the coordinates of its centre.
Centres = Mapping[int, Sequence[float]]

NUM_STARTS = 10
MAX_ITERATIONS = 300

# A smaller shift in a mean is floating-point noise from summation order: no point changed cluster.
_ROUNDING_TOLERANCE = 1e-11


class Clustering(NamedTuple):
    """Cluster centres and their cost, the sum of squared distances to each point's nearest centre."""

    cost: float
    centres: Centres


def _squared_distance_sql(coordinates: Sequence[str], centre: Sequence[str]) -> str:
    diffs = (
        f"({name} - {position})"
        for name, position in zip(coordinates, centre, strict=True)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def nearest_centre(coordinates: Sequence[str], centres: Centres) -> Column:
    """Return the ID of the nearest centre, breaking ties by lowest ID.

    The result is null if a coordinate is null or there are no centres.
    """
    if not centres:
        return lit(None).cast("int")
    candidates = (
        f"struct({_squared_distance_sql(coordinates, [f'{float(x)!r}D' for x in centre])}, {cluster_id} AS id)"
        for cluster_id, centre in centres.items()
    )
    return when(
        is_complete(coordinates), expr(f"array_min(array({', '.join(candidates)})).id")
    )


def _assign_clusters(
    points: DataFrame,
    coordinates: Sequence[str],
    centres_by_attempt: Mapping[int, Centres],
) -> DataFrame:
    """Return one row per point and `attempt`, with the nearest `cluster` and squared `distance`.

    The exploded rows feed straight into an aggregation and are never materialized. The centres are
    passed as data to a fixed expression, so every iteration reuses the same generated code.
    """
    max_clusters = max(map(len, centres_by_attempt.values()))
    axes = range(len(coordinates))
    rows = []
    for attempt, centres in centres_by_attempt.items():
        ids = (sorted(centres) * max_clusters)[:max_clusters]
        rows.append(
            {
                "attempt": attempt,
                "ids": ids,
                "at": [x for cluster_id in ids for x in centres[cluster_id]],
            }
        )
    row_type = "struct<attempt: int, ids: array<int>, at: array<double>>"
    distances = [
        _squared_distance_sql(
            coordinates, [f"at[{slot * len(axes) + axis}]" for axis in axes]
        )
        for slot in range(max_clusters)
    ]
    distance_cols = [f"distance_{slot}" for slot in range(max_clusters)]
    when_clauses = " ".join(
        f"WHEN {name} THEN ids[{slot}]" for slot, name in enumerate(distance_cols)
    )
    return (
        points.select(
            "*", inline(from_json(lit(json.dumps(rows)), f"array<{row_type}>"))
        )
        .selectExpr(
            "*",
            *(
                f"{distance} AS {name}"
                for distance, name in zip(distances, distance_cols)
            ),
        )
        .selectExpr("*", f"least(NULL, {', '.join(distance_cols)}) AS distance")
        .selectExpr(
            *points.columns,
            "attempt",
            "distance",
            f"CASE distance {when_clauses} END cluster",
        )
    )


def run_lloyd_iterations(
    points: DataFrame,
    coordinates: Sequence[str],
    initial_centres: Sequence[Centres],
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres until convergence or `max_iterations`.

    Each iteration is a single aggregation over all unconverged attempts. Empty clusters are dropped.
    """
    points, unconverged = points.select(*coordinates), dict(enumerate(initial_centres))
    results: dict[int, Clustering] = {}
    for _ in range(max_iterations):
        if not unconverged:
            break
        cluster_stats_df = (
            _assign_clusters(points, coordinates, unconverged)
            .groupBy("attempt", "cluster")
            .agg(F.sum("distance"), *map(avg, coordinates))
        )
        means, costs = defaultdict(dict), defaultdict(float)
        for attempt, cluster_id, cost, *mean in sorted(cluster_stats_df.collect()):
            means[attempt][cluster_id] = mean
            costs[attempt] += cost
        for attempt, centres in unconverged.items():
            non_empty_centres = {
                cluster_id: centres[cluster_id] for cluster_id in means[attempt]
            }
            results[attempt] = Clustering(costs[attempt], non_empty_centres)
        unconverged = {
            attempt: centres
            for attempt, centres in means.items()
            if any(
                math.dist(centres[i], unconverged[attempt][i]) > _ROUNDING_TOLERANCE
                for i in centres
            )
        }
    return [results[attempt] for attempt in range(len(initial_centres))]


def fit_seeded_kmeans(
    points: DataFrame,
    key: str,
    coordinates: Sequence[str],
    k_values: Sequence[int],
    seed: int,
    num_starts: int = NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Fit k-means on all points for each k, keeping the best of `num_starts` k-means++ starts.

    Sampling hashes each point's `key`, so the result does not depend on the partitioning. A result
    has fewer than k clusters only if there are too few distinct points, and the cost never
    increases with k. Cluster IDs follow the sort order of the centres.
    """
    if not k_values:
        return {}
    sampled_centres = _init_kmeans_plus_plus(
        points, key, coordinates, max(k_values), seed, num_starts
    )
    initial_centres = [
        dict(enumerate(centres[:k])) for k in k_values for centres in sampled_centres
    ]
    results_per_k = batched(
        run_lloyd_iterations(points, coordinates, initial_centres, max_iterations),
        num_starts,
    )
    best_by_k: dict[int, Clustering] = {}
    for k, results in sorted(zip(k_values, results_per_k)):
        best = min(
            [*results, *best_by_k.values()], key=lambda clustering: clustering.cost
        )
        while len(best.centres) < k:
            extended_centres = _add_farthest_centre(points, coordinates, best.centres)
            (refitted,) = run_lloyd_iterations(
                points, coordinates, [extended_centres], max_iterations
            )
            if len(refitted.centres) <= len(best.centres):
                break
            best = refitted
        best_by_k[k] = Clustering(
            best.cost, dict(enumerate(sorted(best.centres.values())))
        )
    return best_by_k


def _init_kmeans_plus_plus(
    points: DataFrame,
    key: str,
    coordinates: Sequence[str],
    k: int,
    seed: int,
    num_starts: int,
) -> list[list[list[float]]]:
    """Sample `k` centres per start, weighted by squared distance to the nearest centre so far."""
    points = points.select(xxhash64(column(key)).alias("identity"), *coordinates)
    origin = [0.0] * len(coordinates)
    sampled_centres: list[list[list[float]]] = [[] for _ in range(num_starts)]
    for step in range(k):
        centres_by_attempt = {
            i: dict(enumerate(centres or [origin]))
            for i, centres in enumerate(sampled_centres)
        }
        hash_bits = xxhash64("identity", lit(seed), "attempt", lit(step))
        uniform = (shiftrightunsigned(hash_bits, 12) + 0.5) / 2**52
        # Weighted sampling: maximizing weight / Exp(1) selects a point in proportion to its weight.
        priority = (col("distance") if step else lit(1.0)) / -log(uniform)
        next_centres_df = (
            _assign_clusters(points, coordinates, centres_by_attempt)
            .withColumn("priority", priority)
            .groupBy("attempt")
            .agg(*(max_by(name, "priority") for name in coordinates))
        )
        for attempt, *point in next_centres_df.collect():
            sampled_centres[attempt].append(point)
    return sampled_centres


def _add_farthest_centre(
    points: DataFrame, coordinates: Sequence[str], centres: Centres
) -> Centres:
    """Return `centres` plus a new one at the point farthest from its nearest centre."""
    assigned_df = _assign_clusters(
        points.select(*coordinates), coordinates, {0: centres}
    )
    farthest = (
        assigned_df.orderBy(desc("distance"), *coordinates).select(*coordinates).first()
    )
    return dict(enumerate([*centres.values(), list(farthest)]))
