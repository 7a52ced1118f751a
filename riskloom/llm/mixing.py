"""Sample a corpus to match target token shares across multiple dimensions using raking.

Each value of a dimension, such as source, language or topic, has a factor. A document's sampling
probability is the product of its factors, capped at 1. Iterative proportional fitting (Deming and
Stephan, 1940) adjusts the factors one dimension at a time until the expected token counts meet
all targets.
"""

import logging
import math
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exp,
    isnotnull,
    least,
    lit,
    when,
)

from riskloom.functions.columns import column
from riskloom.llm.frames import uniform_hash
from riskloom.llm.texts import map_text

log = logging.getLogger(__name__)

_MIN_KEYWORD_LENGTH = 6


@dataclass(frozen=True)
class Margin:
    """One dimension of a mixture. Arrays align with `values`, plus a final "other" bucket."""

    values: list[str]
    log_factors: np.ndarray
    target_tokens: np.ndarray
    expected_tokens: np.ndarray


@dataclass(frozen=True)
class Mixture:
    """Calibrated factors for each dimension, and whether the fit converged on all targets."""

    margins: dict[str, Margin]
    converged: bool

    def probability(self) -> Column:
        """Return each document's sampling probability, computed from the dimension columns."""
        log_factors = (
            lit(margin.log_factors.tolist())[_value_index(name, margin.values)]
            for name, margin in self.margins.items()
        )
        return least(exp(sum(log_factors, lit(0.0))), lit(1.0))

    def sample(self, docs: DataFrame, seed: int = 42) -> DataFrame:
        """Return the sampled rows with their columns unchanged. Requires no shuffle.

        Sampling is deterministic, based on a hash of `doc_id` and `seed`. Rows with the same id,
        including null, get the same hash value.
        """
        return docs.filter(sampling_hash(seed) < self.probability())


def sampling_hash(seed: int) -> Column:
    """Return a uniform hash in [0, 1). A document is sampled if its probability exceeds it."""
    return uniform_hash("doc_id", lit(f"mixture {seed}"))


def rake(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]],
    keep_share: float,
    max_rounds: int = 2000,
    tolerance: float = 1e-9,
) -> Mixture:
    """Fit a mixture that samples the fraction `keep_share` of the documents' total `n_tokens`.

    `targets` maps each dimension column to the target shares of its values, compared as strings.
    Unlisted values and nulls form an "other" bucket that gets the remaining share. Token counts are
    aggregated per combination of values, so the size of the raked table is bounded by `targets`.

    Documents are never upsampled: a value with too few tokens is kept in full, and its shortfall is
    redistributed proportionally to the other values. If dimensions conflict, the last one takes
    precedence and `converged` is false. Null and negative `n_tokens` count as 0, and duplicate rows
    are counted. If there are no tokens, every probability is 1.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "Give at least one dimension, and a keep_share above 0 and at most 1"
        )
    shares = [
        _shares_with_remainder(name, target_shares)
        for name, target_shares in targets.items()
    ]
    index_cols = [
        _value_index(name, list(target_shares))
        for name, target_shares in targets.items()
    ]
    cells = (
        docs.filter("n_tokens > 0")
        .groupBy(*index_cols)
        .agg(F.sum("n_tokens"))
        .collect()
    )
    *codes, tokens = np.array(sorted(cells), np.int64).reshape(-1, len(targets) + 1).T
    fitted, converged = fit_factors(
        codes, tokens, shares, keep_share, max_rounds, tolerance
    )
    if not converged:
        log.warning("The targets of %s cannot all be met at once", ", ".join(targets))
    margins = {
        name: Margin(list(targets[name]), *arrays)
        for name, arrays in zip(targets, fitted)
    }
    return Mixture(margins, converged)


def fit_factors(
    codes: Sequence[np.ndarray],
    tokens: np.ndarray,
    shares: Sequence[np.ndarray],
    keep_share: float,
    max_rounds: int,
    tolerance: float,
) -> tuple[list[tuple[np.ndarray, ...]], bool]:
    """Return (log factors, target tokens, expected tokens) per dimension, and a convergence flag.

    `tokens` has one entry per cell, and `codes` gives each cell's index into every dimension's
    `shares`.
    """

    def marginal_totals(dim: int, cell_tokens: np.ndarray) -> np.ndarray:
        return np.bincount(codes[dim], cell_tokens, len(shares[dim])).astype(float)

    def expected_tokens(dim: int) -> np.ndarray:
        log_probs = sum(factors[code] for factors, code in zip(log_factors, codes))
        return marginal_totals(dim, tokens * np.exp(np.minimum(log_probs, 0)))

    budget = keep_share * tokens.sum()
    targets = [
        _allocate_budget(dim_shares, marginal_totals(dim, tokens), budget)
        for dim, dim_shares in enumerate(shares)
    ]
    log_factors = [
        np.where((target == 0) & (marginal_totals(dim, tokens) > 0), -np.inf, 0.0)
        for dim, target in enumerate(targets)
    ]
    converged = False
    for _ in range(max_rounds):
        for dim, target in enumerate(targets):
            current = expected_tokens(dim)
            log_factors[dim][current > 0] += np.log(target[current > 0]) - np.log(
                current[current > 0]
            )
        max_error = max(
            np.abs(expected_tokens(dim) - target).max(initial=0)
            for dim, target in enumerate(targets)
        )
        if converged := bool(max_error <= tolerance * budget):
            break
    return [
        (log_factors[dim], target, expected_tokens(dim))
        for dim, target in enumerate(targets)
    ], converged


def compute_tempered_shares(docs: DataFrame, dimension: str, power: float) -> DataFrame:
    """Return each `value`, its `tokens`, and a `share` proportional to `tokens ** power`.

    A power of 0 gives uniform shares, and 1 the observed ones. Null keeps its observed share.
    """
    grouped = docs.filter("n_tokens > 0").groupBy(
        column(dimension).cast("string").alias("value")
    )
    token_counts = grouped.agg(F.sum("n_tokens").alias("tokens"))
    tokens = col("tokens")
    is_not_null = isnotnull("value")
    weight = when(is_not_null, F.pow(tokens, float(power)))
    sums = token_counts.agg(
        F.sum(tokens), F.sum(when(is_not_null, tokens)), F.sum(weight)
    ).first()
    total_tokens, non_null_tokens, total_weight = (
        lit(value).cast("double") for value in sums
    )
    return token_counts.withColumn(
        "share",
        coalesce(weight / total_weight * non_null_tokens, tokens) / total_tokens,
    )


def collect_tempered_shares(
    docs: DataFrame, dimension: str, power: float
) -> dict[str, float]:
    """Collect the result of `compute_tempered_shares` as targets for `rake`.

    For high-cardinality dimensions, use `rake_tempered` instead.
    """
    non_null_shares = compute_tempered_shares(docs, dimension, power).dropna()
    return dict(sorted(non_null_shares.select("value", "share").collect()))


def keyword_topic(text: Column | str, topics: int = 8) -> Column:
    """Return the hash bucket of the most frequent long word, as a proxy for missing topic labels.

    Ties go to the earliest word. The result is null if no word has at least six characters.
    """
    return map_text(partial(_keyword_topic, topics=topics), text, "int")


def _keyword_topic(text: str, topics: int) -> int | None:
    counts = Counter(
        [word for word in text.lower().split() if len(word) >= _MIN_KEYWORD_LENGTH]
    )
    return zlib.crc32(counts.most_common(1)[0][0].encode()) % topics if counts else None


def _value_index(dimension: str, values: Sequence[str]) -> Column:
    """Return the index of a row's value in `values`, or `len(values)` for the "other" bucket."""
    values_array = lit(list(values)).cast("array<string>")
    position = array_position(values_array, column(dimension).cast("string"))
    return when(position > 0, position - 1).otherwise(len(values)).cast("int")


def _shares_with_remainder(
    dimension: str, target_shares: Mapping[str, float]
) -> np.ndarray:
    remainder = round(1 - math.fsum(target_shares.values()), 9)
    shares = np.array([*target_shares.values(), remainder], float)
    if not (shares >= 0).all():
        raise ValueError(
            f"The shares of {dimension} must not be negative or add up to over 1"
        )
    return shares


def _allocate_budget(
    shares: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to `shares`, capping each value at its available tokens."""
    allocations = np.zeros(len(shares))
    active = shares > 0
    while active.any():
        remaining = budget - allocations[~active].sum()
        allocations[active] = remaining * shares[active] / shares[active].sum()
        exhausted = allocations > available
        if not exhausted.any():
            break
        allocations[exhausted] = available[exhausted]
        active &= ~exhausted
    return allocations
