"""Pairwise Pearson correlation, using the rows where both columns are non-null and finite."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.columns import column, numeric_columns
from riskloom.sources.tables import create_local_df


class Correlations:
    """Pairwise correlations between columns, computed eagerly in one scan on construction.

    A correlation is null if the pair has fewer than two valid rows, or if either column is constant
    over those rows. The built-ins are unsuitable: Spark ML's correlation matrix would drop rows
    with a null in any column, and `corr` fails on constant columns.
    """

    def __init__(self, table: DataFrame, columns: Sequence[str] | None = None):
        self.columns = list(numeric_columns(table) if columns is None else columns)
        self._spark = table.sparkSession
        self._pairs: dict[tuple[str, str], tuple[int, float | None]] = {}
        for idx_a, idx_b, count, pearson_r in _compute_pairwise_comoments(
            table, self.columns
        ).collect():
            a, b = self.columns[idx_a], self.columns[idx_b]
            self._pairs[a, b] = self._pairs[b, a] = count, pearson_r

    def _of(self, a: str, b: str) -> tuple[int, float | None]:
        return self._pairs.get((a, b), (0, None))

    def matrix(self) -> DataFrame:
        """Return the correlation matrix as one row per ordered pair, including the diagonal."""
        return create_local_df(
            self._spark,
            [(a, b, *self._of(a, b)) for a, b in product(self.columns, repeat=2)],
            "feature_a string, feature_b string, pair_count bigint, pearson_r double",
        )

    def strong_pairs(
        self, threshold: float = 0.7, fallback_count: int = 5
    ) -> DataFrame:
        """Return pairs with |r| above `threshold`, or the top `fallback_count` by r if none."""
        correlations = (
            (a, b, self._of(a, b)[1]) for a, b in combinations(self.columns, 2)
        )
        sorted_pairs = sorted(
            (
                (a, b, r, abs(r) > threshold)
                for a, b, r in correlations
                if r is not None
            ),
            key=lambda pair: (-pair[2], pair[0], pair[1]),
        )
        selected_pairs = [pair for pair in sorted_pairs if pair[3]] or sorted_pairs[
            :fallback_count
        ]
        return create_local_df(
            self._spark,
            [(*pair, rank) for rank, pair in enumerate(selected_pairs, start=1)],
            "feature_a string, feature_b string, pearson_r double, "
            "is_strong boolean, pair_rank int",
        )


class _CoMoments(NamedTuple):
    """Count, means, and centred sums of squares and cross-products for (x, y) observations."""

    count: float = 0.0
    mean_x: float = 0.0
    mean_y: float = 0.0
    xx: float = 0.0
    yy: float = 0.0
    xy: float = 0.0

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray) -> "_CoMoments":
        """Compute co-moments, shifting by the first value so constants get exactly 0 variance."""
        if not len(x):
            return cls()
        mean_x, mean_y = (values[0] + (values - values[0]).mean() for values in (x, y))
        x, y = x - mean_x, y - mean_y
        return cls(
            float(len(x)), mean_x, mean_y, (x * x).sum(), (y * y).sum(), (x * y).sum()
        )

    def merged(self, other: "_CoMoments") -> "_CoMoments":
        if not (self.count and other.count):
            return self if self.count else other
        other_fraction = other.count / (self.count + other.count)
        dx = other.mean_x - self.mean_x
        dy = other.mean_y - self.mean_y
        weight = self.count * other_fraction
        return _CoMoments(
            self.count + other.count,
            self.mean_x + dx * other_fraction,
            self.mean_y + dy * other_fraction,
            self.xx + other.xx + dx * dx * weight,
            self.yy + other.yy + dy * dy * weight,
            self.xy + other.xy + dx * dy * weight,
        )

    def pearson_r(self) -> float | None:
        if not (self.xx > 0 and self.yy > 0):
            return None
        denominator = (
            self.xx if self.xx == self.yy else math.sqrt(self.xx) * math.sqrt(self.yy)
        )
        return max(-1.0, min(1.0, self.xy / denominator))


def _compute_pairwise_comoments(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column pair's row count and Pearson r from per-partition co-moments.

    Each task pre-aggregates to one row per pair before the shuffle. With native Spark aggregates, a
    dozen columns would need a thousand aggregation buffers, too many for code generation.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = defaultdict(_CoMoments)
        for batch in batches:
            arrays = [values.to_numpy(zero_copy_only=False) for values in batch.columns]
            finite_masks = list(map(np.isfinite, arrays))
            for a, b in pairs:
                mask = finite_masks[a] & finite_masks[b]
                moments[a, b] = moments[a, b].merged(
                    _CoMoments.of(arrays[a][mask], arrays[b][mask])
                )
        if moments:
            yield pa.record_batch(
                [*zip(*moments), [*moments.values()]], ["a", "b", "moments"]
            )

    def merge_partials(partials: pa.Table) -> pa.Table:
        merged = reduce(
            _CoMoments.merged, map(_CoMoments._make, partials["moments"].to_pylist())
        )
        pearson_r = pa.array([merged.pearson_r()], pa.float64())
        pair = partials.select(["a", "b"]).slice(0, 1)
        return pair.append_column("rows", [[int(merged.count)]]).append_column(
            "r", pearson_r
        )

    return (
        table.select(*(column(name).cast("double") for name in columns))
        .mapInArrow(aggregate_partition, "a bigint, b bigint, moments array<double>")
        .groupBy("a", "b")
        .applyInArrow(merge_partials, "a bigint, b bigint, rows bigint, r double")
    )
