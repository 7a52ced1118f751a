"""Score explanations: reason codes for logistic models and Shapley values for boosted trees."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    inline,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    when,
)

from riskloom.functions import credit
from riskloom.functions.columns import column
from riskloom.functions.numeric import has_multiple_values
from riskloom.ml.models import LinearModel
from riskloom.ml.trees import NO_FEATURE, Forest, Tree, as_matrix, iter_trees
from riskloom.schemas import RISK_COL


def reason_codes(
    df: DataFrame, model: LinearModel, keep_cols: Sequence[str]
) -> DataFrame:
    """Return the features that raise each high-risk record's risk above the average record's.

    A feature's `contribution`, in log-odds, is its weight times its deviation from `baseline`, its
    mean over all of `df`. `reason_rank` orders by descending contribution, then by feature name.
    """

    def feature_mean(name: str) -> Column:
        value_col = column(name).cast("double")
        return when(has_multiple_values(value_col), avg(value_col)).otherwise(
            F.min(value_col)
        )

    _, *baselines = df.agg(count("*"), *map(feature_mean, model.features)).first()
    reasons = []
    for (name, weight), baseline in zip(model.weights.items(), baselines, strict=True):
        value = column(name).cast("double")
        baseline = lit(baseline).cast("double")
        reasons.append(struct(-weight * (value - baseline), lit(name), value, baseline))
    fields = "relief: double, feature: string, feature_value: double, baseline: double"
    sorted_reasons = sort_array(array(*reasons).cast(f"array<struct<{fields}>>"))
    high_risk_df = model.score(df).where(credit.is_high_risk(col(RISK_COL)))
    exploded_reasons = posexplode(sorted_reasons).alias("place", "reason")
    return (
        high_risk_df.select(*keep_cols, "run_id", "credit_score", exploded_reasons)
        .where("reason.relief < 0")
        .select("*", "reason.*")
        .withColumns({"contribution": -col("relief"), "reason_rank": col("place") + 1})
        .drop("place", "reason", "relief")
    )


def shapley_values(
    df: DataFrame, forest: Forest, keep_cols: Sequence[str]
) -> DataFrame:
    """Compute exact path-dependent Shapley values, with one row per record and feature.

    The output columns are `keep_cols`, `feature`, `contribution`, `base_log_odds` and `log_odds`.

    Splits on a feature in the coalition follow the record's value. Other splits average both
    branches, weighted by their cover in `df`. A record's contributions therefore sum to the
    difference between its own `log_odds` and the mean, `base_log_odds`.

    The first pass counts records per leaf, and the second explains each record without a shuffle.
    """
    chunks = forest.chunks
    covers = df.sparkSession.sparkContext.broadcast(_compute_node_covers(df, forest))

    @pandas_udf("contributions array<double>, base_log_odds double, log_odds double")
    def explain(features: pd.DataFrame) -> pd.DataFrame:
        matrix = as_matrix(features)
        contributions = np.zeros(matrix.T.shape)
        base = 0.0
        log_odds = np.zeros(len(matrix))
        for tree, cover in zip(iter_trees(chunks), covers.value, strict=True):
            log_odds += tree.leaf_value[tree.leaves_of(matrix)]
            base += tree.leaf_value @ cover / cover[0]
            _add_contributions(tree, cover, matrix, contributions)
        return pd.DataFrame(
            {
                "contributions": list(contributions.T),
                "base_log_odds": base,
                "log_odds": log_odds,
            }
        )

    feature_contributions = arrays_zip(lit(forest.features), "explained.contributions")
    return df.select(*keep_cols, explain(forest.cells()).alias("explained")).select(
        *keep_cols,
        inline(feature_contributions).alias("feature", "contribution"),
        "explained.base_log_odds",
        "explained.log_odds",
    )


def _compute_node_covers(df: DataFrame, forest: Forest) -> list[np.ndarray]:
    """Count the records that reach each node of each tree. The result is bounded by forest size."""
    chunks = forest.chunks

    def count_leaf_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [np.zeros(len(tree.feature), np.int64) for tree in iter_trees(chunks)]
        for matrix in map(as_matrix, batches):
            for tree, tree_counts in zip(iter_trees(chunks), counts):
                tree_counts += np.bincount(
                    tree.leaves_of(matrix), minlength=len(tree_counts)
                )
        flat_counts = np.concatenate(counts)
        yield pd.DataFrame(
            {
                "place": np.flatnonzero(flat_counts),
                "records": flat_counts[flat_counts > 0],
            }
        )

    features_df = df.select(forest.cells().alias("cells")).select("cells.*")
    partial_counts_df = features_df.mapInPandas(
        count_leaf_records, "place bigint, records bigint"
    )
    leaf_indices, totals = (
        partial_counts_df.groupBy("place").sum("records").toArrow().columns
    )
    end_offsets = np.cumsum([len(tree.feature) for tree in iter_trees(chunks)])
    flat_counts = np.zeros(end_offsets[-1])
    flat_counts[leaf_indices.to_numpy()] = totals.to_numpy()
    covers = np.split(flat_counts, end_offsets[:-1])
    for tree, cover in zip(iter_trees(chunks), covers):
        for node_idx, left in reversed(list(enumerate(tree.left_child))):
            if left != node_idx:
                cover[node_idx] = cover[left] + cover[left + 1]
    return covers


def _add_contributions(
    tree: Tree, cover: np.ndarray, matrix: np.ndarray, contributions: np.ndarray
) -> None:
    """Add the Shapley values of each leaf to `contributions` in place.

    Only the features on a leaf's path contribute. `path` maps each of them to the fraction of the
    cover that satisfies its splits and a mask of the records that do.
    """
    stack: list[tuple[int, dict]] = [(0, {})]
    while stack:
        node_idx, path = stack.pop()
        left = tree.left_child[node_idx]
        feature = tree.feature[node_idx]
        if left != node_idx:
            goes_left = matrix[:, feature] <= tree.threshold[node_idx]
            fraction, masks = path.get(feature, (1.0, True))
            for child, child_mask in ((left, goes_left), (left + 1, ~goes_left)):
                child_fraction = (
                    cover[child] / cover[node_idx] if cover[node_idx] else 0.5
                )
                stack.append(
                    (
                        child,
                        {
                            **path,
                            feature: (fraction * child_fraction, masks & child_mask),
                        },
                    )
                )
            continue
        value = tree.leaf_value[node_idx] * path.pop(NO_FEATURE, (1.0,))[0]
        if path and value:
            fractions, masks = zip(*path.values())
            bitmask = sum(mask.astype(np.intp) << bit for bit, mask in enumerate(masks))
            for feature, shapley_lookup in zip(
                path, _leaf_shapley_values(np.array(fractions))
            ):
                contributions[feature] += (value * shapley_lookup)[bitmask]


def _leaf_shapley_values(cover_fractions: np.ndarray) -> np.ndarray:
    """Return each feature's Shapley value for every bitmask of features whose splits are satisfied.

    The value function is a product of one factor per feature: its cover fraction outside the
    coalition, and 0 or 1 inside. If every other feature joins with probability t, a feature's
    marginal contribution is a polynomial in t, whose integral from 0 to 1 is the Shapley value
    (Owen, 1972).
    """
    num_features = len(cover_fractions)
    deltas = (
        np.arange(2**num_features) >> np.arange(num_features)[:, None] & 1
    ) - cover_fractions[:, None]
    coefficients = np.zeros((num_features, num_features, 2**num_features))
    coefficients[0] = deltas
    for other_feature in range(num_features):
        product = coefficients * cover_fractions[other_feature]
        product[1:] += coefficients[:-1] * deltas[other_feature]
        product[:, other_feature] = coefficients[:, other_feature]
        coefficients = product
    return np.tensordot(1 / np.arange(1, num_features + 1), coefficients, axes=1)
