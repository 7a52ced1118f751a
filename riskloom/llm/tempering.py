"""Raking (iterative proportional fitting) to temperature-scaled token shares.

Every dimension value gets its own target and factor, however rare it is. A cell is a combination of
dimension values with its token count. Cells and factors are stored as DataFrames, and the factors
are joined to the documents, so dimensions can have any cardinality.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    least,
    lit,
    make_valid_utf8,
    when,
)

from riskloom.functions.columns import column
from riskloom.llm.frames import join_lookup, unused_column_prefix
from riskloom.llm.mixing import sampling_hash, fit_factors, compute_tempered_shares
from riskloom.sources.scratch import staged
from riskloom.sources.tables import create_local_df

log = logging.getLogger(__name__)

_MARGIN_SCHEMA = "value string, target_tokens double, log_factor double"


@dataclass(frozen=True)
class TemperedMixture:
    """A fitted mixture with one (`value`, `target_tokens`, `log_factor`) DataFrame per dimension."""

    margins: dict[str, DataFrame]
    converged: bool

    def with_probability(self, docs: DataFrame, name: str = "probability") -> DataFrame:
        """Add or replace the sampling probability column. Values with no tokens get a factor of 1."""
        return _with_probability(docs, self.margins, name)

    def sample(self, docs: DataFrame, seed: int = 42) -> DataFrame:
        """Sample rows deterministically by a hash of `doc_id` and `seed`, preserving the schema."""
        prob_col = unused_column_prefix(docs)
        return (
            self.with_probability(docs, prob_col)
            .filter(sampling_hash(seed) < col(prob_col))
            .drop(prob_col)
        )


def rake_tempered(
    docs: DataFrame,
    powers: Mapping[str, float],
    keep_share: float,
    max_rounds: int = 2000,
    tolerance: float = 1e-9,
    cells_in_memory: int = 500_000,
) -> TemperedMixture:
    """Fit a mixture like `rake`, with temperature-scaled targets.

    Each value's target is proportional to its `n_tokens` raised to its dimension's exponent in
    `powers`. Nulls are not tempered and keep their share. Up to `cells_in_memory` cells are fitted
    on the driver with NumPy. Larger inputs are fitted on the cluster, which gives the same factors
    but costs several jobs per iteration.
    """
    if not powers or not 0 < keep_share <= 1:
        raise ValueError(
            "Give at least one dimension, and a keep_share above 0 and at most 1"
        )
    per_cell = docs.filter("n_tokens > 0").groupBy(
        *(_dimension_value(name).alias(name) for name in powers)
    )
    cells = staged(per_cell.agg(F.sum("n_tokens").alias("n_tokens")))
    shares = {
        name: compute_tempered_shares(cells, name, power)
        for name, power in powers.items()
    }
    fit = _fit_in_memory if cells.count() <= cells_in_memory else _fit_distributed
    mixture = fit(cells, shares, keep_share, max_rounds, tolerance)
    if not mixture.converged:
        log.warning("The targets of %s cannot all be met at once", ", ".join(powers))
    return mixture


def _dimension_value(dimension: str) -> Column:
    return make_valid_utf8(column(dimension).cast("string"))


def _with_probability(
    df: DataFrame, margins: Mapping[str, DataFrame], name: str
) -> DataFrame:
    prefix = unused_column_prefix(df)
    factor_cols = [f"{prefix}{i}" for i in range(len(margins))]
    for factor_col, (dimension, margin) in zip(factor_cols, margins.items()):
        lookup = margin.select("value", col("log_factor").alias(factor_col))
        df = join_lookup(df, lookup, {"value": _dimension_value(dimension)})
    log_prob = sum(
        (coalesce(factor_col, lit(0.0)) for factor_col in factor_cols), lit(0.0)
    )
    return df.withColumn(name, least(exp(log_prob), lit(1.0))).drop(*factor_cols)


def _fit_in_memory(
    cells: DataFrame,
    shares: Mapping[str, DataFrame],
    keep_share: float,
    max_rounds: int,
    tolerance: float,
) -> TemperedMixture:
    table = cells.toArrow().sort_by([(name, "ascending") for name in shares])
    values, codes, target_shares = [], [], []
    for name, shares_df in shares.items():
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        share_by_value = dict(shares_df.select("value", "share").collect())
        values.append(encoded.dictionary.to_pylist())
        codes.append(encoded.indices.to_numpy())
        target_shares.append(np.array([share_by_value[value] for value in values[-1]]))
    token_counts = table["n_tokens"].to_numpy()
    fitted, converged = fit_factors(
        codes, token_counts, target_shares, keep_share, max_rounds, tolerance
    )
    margins = {
        name: create_local_df(
            cells.sparkSession, zip(dim_values, targets, log_factors), _MARGIN_SCHEMA
        )
        for name, dim_values, (log_factors, targets, _) in zip(shares, values, fitted)
    }
    return TemperedMixture(margins, converged)


def _fit_distributed(
    cells: DataFrame,
    shares: Mapping[str, DataFrame],
    keep_share: float,
    max_rounds: int,
    tolerance: float,
) -> TemperedMixture:
    budget = keep_share * cells.agg(F.sum("n_tokens")).first()[0]
    margins = {
        name: _allocate_budget(staged(shares_df), budget)
        for name, shares_df in shares.items()
    }

    def with_expected_tokens(name: str) -> DataFrame:
        prob_col = unused_column_prefix(cells)
        per_value = _with_probability(cells, margins, prob_col).groupBy(
            column(name).alias("value")
        )
        expected = per_value.agg(
            F.sum(col("n_tokens") * col(prob_col)).alias("expected")
        )
        return join_lookup(margins[name], expected, "value")

    updated_log_factor = expr(
        "log_factor + if(expected > 0, ln(target_tokens) - ln(expected), 0)"
    )
    max_error = expr("max(abs(expected - target_tokens))")
    for _ in range(max_rounds):
        for name in shares:
            margin = with_expected_tokens(name).withColumn(
                "log_factor", updated_log_factor
            )
            margins[name] = staged(margin.drop("expected"))
        if all(
            with_expected_tokens(name).agg(max_error).first()[0] <= tolerance * budget
            for name in shares
        ):
            return TemperedMixture(margins, True)
    return TemperedMixture(margins, False)


def _allocate_budget(shares: DataFrame, budget: float) -> DataFrame:
    """Return an initial margin that splits the budget by share, capped at each value's token count."""
    scale = budget
    while True:
        is_capped = col("share") * scale > col("tokens")
        capped_tokens, uncapped_share = shares.agg(
            F.sum(when(is_capped, col("tokens")).otherwise(0)),
            F.sum(when(~is_capped, col("share"))),
        ).first()
        if not uncapped_share or (budget - capped_tokens) / uncapped_share <= scale:
            break
        scale = (budget - capped_tokens) / uncapped_share
    target = least(col("share") * scale, col("tokens").cast("double"))
    return shares.select(
        "value", target.alias("target_tokens"), lit(0.0).alias("log_factor")
    )
