"""Numeric column profiling: moments, quartiles, outliers, histograms and density estimates."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log10,
    sequence,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from riskloom.functions.columns import column, numeric_columns
from riskloom.functions.numeric import finite_or_null, percent, round_half_even
from riskloom.operators.profiling.value_counts import ValueCounts
from riskloom.operators.quantiles import QUARTILES, group_quantiles, unpivot_numeric
from riskloom.operators.ranking import ranked_report
from riskloom.session import computed_once
from riskloom.sources.tables import create_local_df

# Beyond this many bandwidths, a Gaussian kernel underflows to zero in double precision.
_KERNEL_SUPPORT = 39

_UNBOUNDED_FENCES = (-math.inf, math.inf)

_COUNT_AND_RANGE_EXPRS = (
    "count(*) AS table_rows",
    "count({x}) AS value_count",
    "min({x}) AS min_value",
    "max({x}) AS max_value",
)
# Merging partial aggregates adds floating-point error, so detect constant columns with min and max.
_MOMENT_EXPRS = (
    "avg({x}) AS mean_value",
    "stddev_samp({x}) * double(min({x}) < max({x})) AS std_value",
    "if(min({x}) < max({x}), skewness({x}), NULL) AS skew",
    "if(min({x}) < max({x}), kurtosis({x}), NULL) AS excess_kurtosis",
)


class NumericProfile:
    """Distribution reports over the finite values of a table's numeric columns.

    The underlying statistics have one row per column. Each is computed lazily, for all columns at
    once, and cached for reuse across reports.

    Quartiles are exact, or approximate with a relative rank error of at most `rank_error`. Outliers
    lie more than `fence_multiplier` interquartile ranges outside the quartiles. If `counts` is
    given, quartiles, histograms and densities use those value counts instead of scanning the table.
    """

    def __init__(
        self,
        table: DataFrame,
        columns: Sequence[str] | None = None,
        *,
        fence_multiplier: float = 1.5,
        rank_error: float = 0.0,
        counts: ValueCounts | None = None,
    ):
        self.table = table
        self.columns = list(numeric_columns(table) if columns is None else columns)
        if not self.columns:
            raise ValueError("There is no numeric column to profile")
        self.fence_multiplier = fence_multiplier
        self.rank_error = rank_error
        self._spark = table.sparkSession
        self._slots = {name: f"slot_{idx}" for idx, name in enumerate(self.columns)}
        self._finite = table.select(
            *(
                finite_or_null(column(name).cast("double")).alias(alias)
                for name, alias in self._slots.items()
            )
        )
        self._counts = counts

    @property
    def _numbers(self) -> DataFrame:
        if self._counts is None:
            return unpivot_numeric(self.table, self.columns).withColumn(
                "row_count", lit(1)
            )
        return self._counts.of(self.columns, "double").drop("column_name")

    def _per_column(self, build_exprs: Callable[[str], Sequence[str]]) -> DataFrame:
        """Run the SQL aggregates from `build_exprs` in one scan, with `{x}` set to each column."""
        struct_exprs = (
            f"struct({', '.join(build_exprs(name)).format(x=alias)})"
            for name, alias in self._slots.items()
        )
        agg_df = self._finite.selectExpr(*struct_exprs)
        rows = [
            (idx, self.columns[idx], *stats) for idx, stats in enumerate(agg_df.first())
        ]
        schema = StructType().add("column_no", "integer").add("column_name", "string")
        return create_local_df(
            self._spark, rows, StructType([*schema, *agg_df.schema[0].dataType])
        )

    def _beside(self, stats_df: DataFrame) -> DataFrame:
        """Broadcast-join each finite `value` to `stats_df`, which has one row per column."""
        return self._numbers.join(broadcast(stats_df), "column_no")

    @computed_once
    def _moments(self) -> DataFrame:
        return self._per_column(lambda name: _COUNT_AND_RANGE_EXPRS + _MOMENT_EXPRS)

    @computed_once
    def _quartiles(self) -> dict[str, list[float]]:
        quartiles_by_key = group_quantiles(
            self._numbers, ["column_no"], QUARTILES, self.rank_error
        )
        return {
            self.columns[idx]: quartiles
            for (idx,), quartiles in quartiles_by_key.items()
        }

    @computed_once
    def fences(self) -> dict[str, tuple[float, float]]:
        """Lower and upper outlier fences for each column with at least one finite value."""
        multiplier = self.fence_multiplier
        return {
            name: (q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))
            for name, (q1, _, q3) in self._quartiles.items()
        }

    def _with_quartiles(self, stats_df: DataFrame) -> DataFrame:
        field_names = ("q1", "median_value", "q3", "lower_bound", "upper_bound")
        stats_by_column = {
            name: (*quartiles, *self.fences[name])
            for name, quartiles in self._quartiles.items()
        }
        rows = [
            (*row, *stats_by_column.get(row.column_name, [None] * len(field_names)))
            for row in stats_df.collect()
        ]
        new_fields = (StructField(name, DoubleType()) for name in field_names)
        return create_local_df(
            self._spark, rows, StructType([*stats_df.schema, *new_fields])
        )

    @computed_once
    def _boxes(self) -> DataFrame:
        def build_exprs(name: str) -> Sequence[str]:
            lower, upper = (
                f"double('{fence}')"
                for fence in self.fences.get(name, _UNBOUNDED_FENCES)
            )
            return (
                *_COUNT_AND_RANGE_EXPRS,
                f"count_if({{x}} < {lower}) AS low_outliers",
                f"count_if({{x}} > {upper}) AS high_outliers",
                f"min({{x}}) FILTER (WHERE {{x}} >= {lower}) AS lowest_inside",
                f"max({{x}}) FILTER (WHERE {{x}} <= {upper}) AS highest_inside",
            )

        outlier_count = expr("low_outliers + high_outliers")
        return (
            self._with_quartiles(self._per_column(build_exprs))
            .filter("value_count > 0")
            .withColumn("outlier_count", outlier_count)
            .withColumn("outlier_percent", percent(outlier_count, col("table_rows")))
        )

    def describe(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, max and quartiles."""
        return self._with_quartiles(self._moments).select(
            "column_name",
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            "q1",
            "median_value",
            "q3",
            "max_value",
        )

    def skewness(self) -> DataFrame:
        """Return bias-corrected skewness, flagging |skew| > 1, where a transform is advisable."""
        count = col("value_count").cast("double")
        correction = sqrt(count * (count - 1)) / (count - 2)
        skewness = when(count >= 3, coalesce("skew", lit(0.0)) * correction)
        return self._moments.select(
            "column_name",
            "value_count",
            skewness.alias("sample_skewness"),
            coalesce(F.abs(skewness) > 1, lit(False)).alias("highly_skewed"),
        )

    def shape(self) -> DataFrame:
        """Return centre, spread, uncorrected skewness and excess kurtosis, and a shape label."""
        skew = col("skew")
        shape_label = (
            when(F.abs(skew) < 0.5, "symmetric")
            .when(skew > 0, "right-skewed")
            .when(skew < 0, "left-skewed")
        )
        return self._with_quartiles(self._moments).select(
            "column_name",
            "mean_value",
            "median_value",
            "std_value",
            try_divide("std_value", "mean_value").alias("variation"),
            "skew",
            "excess_kurtosis",
            shape_label.alias("shape"),
        )

    def quartiles_and_fences(self) -> DataFrame:
        """Return the min, max, quartiles, fences and exact count of values outside the fences."""
        return self._boxes.select(
            "column_name",
            "value_count",
            "min_value",
            "max_value",
            "q1",
            "median_value",
            "q3",
            "lower_bound",
            "upper_bound",
            "outlier_count",
        )

    def box_plots(self) -> DataFrame:
        """Return quartiles, whiskers (most extreme values within the fences) and outlier counts."""
        return self._boxes.select(
            "column_name",
            "q1",
            "median_value",
            "q3",
            expr("q3 - q1").alias("iqr"),
            least("lowest_inside", "q1").alias("lower_whisker"),
            greatest("highest_inside", "q3").alias("upper_whisker"),
            "outlier_count",
            "outlier_percent",
        )

    def outliers(self) -> DataFrame:
        """Return outlier counts and a recommended treatment, highest outlier percentage first."""
        outlier_percent = col("outlier_percent")
        recommendation = (
            when(outlier_percent > 10, "log_or_winsorize")
            .when(outlier_percent > 5, "winsorize")
            .when(outlier_percent > 1, "keep_and_scale")
            .otherwise("keep")
        )
        report_df = self._boxes.select(
            "column_name",
            round_half_even(col("lower_bound"), 2).alias("lower_bound"),
            round_half_even(col("upper_bound"), 2).alias("upper_bound"),
            "low_outliers",
            "high_outliers",
            col("outlier_count").alias("total_outliers"),
            outlier_percent,
            recommendation.alias("advice"),
        )
        sort_order = [desc("outlier_percent"), "column_name"]
        return ranked_report(report_df, sort_order, "report_rank", len(self.columns))

    def is_outlier(self, name: str) -> Column:
        """Return a non-null predicate for rows where the column is strictly outside its fences."""
        lower, upper = self.fences.get(name, _UNBOUNDED_FENCES)
        return coalesce(~finite_or_null(column(name)).between(lower, upper), lit(False))

    def histogram(self, bins: int, *, keep_constant: bool = True) -> DataFrame:
        """Return counts and densities for equal-width bins from min to max, including empty bins.

        Bins are half-open, [start, end), except the last, which includes its end. A constant column
        gets a unit-width range centred on its value, or is omitted if `keep_constant` is false.
        """
        min_value = col("min_value")
        max_value = col("max_value")
        padding = when(min_value == max_value, 0.5).otherwise(0.0)
        ranges_df = self._moments.filter(
            (min_value <= max_value) if keep_constant else (min_value < max_value)
        ).select(
            "column_no",
            "column_name",
            "value_count",
            (min_value - padding).alias("start"),
            (max_value - min_value + 2 * padding).alias("span"),
            (min_value == max_value).alias("constant"),
        )
        start, span = col("start"), col("span")
        clamped_bin = least(floor((col("value") - start) * bins / span), lit(bins - 1))
        assigned_bin = when(col("constant"), bins // 2).otherwise(clamped_bin)
        bin_counts_df = (
            self._beside(ranges_df)
            .groupBy("column_no", assigned_bin.cast("int").alias("bin_no"))
            .agg(F.sum("row_count").alias("row_count"))
        )
        bin_no = col("bin_no")
        width = span / bins
        count = coalesce("row_count", lit(0))
        return (
            _explode_index(ranges_df, "bin_no", bins)
            .join(broadcast(bin_counts_df), ["column_no", "bin_no"], "left")
            .select(
                "column_name",
                "bin_no",
                (start + bin_no * width).alias("bin_start"),
                (start + (bin_no + 1) * width).alias("bin_end"),
                count.alias("row_count"),
                try_divide(count, col("value_count") * width).alias("density"),
            )
        )

    def density_curve(self, num_points: int = 1000) -> DataFrame:
        """Compute a Gaussian kernel density estimate per non-constant column, using Scott's rule.

        The grid extends half the value range past each end. Values are first aggregated into bins
        much narrower than the bandwidth, and each bin contributes only to grid points within the
        kernel cutoff. After the scan, the cost is independent of the row count, and the error stays
        below 0.3% of the peak density.
        """
        count = col("value_count")
        value_range = expr("max_value - min_value")
        grids_df = self._moments.filter("std_value > 0").select(
            "column_no",
            "column_name",
            count,
            (col("min_value") - value_range / 2).alias("start"),
            (2 * value_range / (num_points - 1)).alias("step"),
            (col("std_value") * count**-0.2).alias("bandwidth"),
        )
        start = col("start")
        step = col("step")
        bandwidth = col("bandwidth")
        # At least one value lies within half a step of a grid point. Together, all values beyond
        # the cutoff contribute less than 0.1% of that value's kernel weight.
        cutoff = sqrt((step / bandwidth / 2) ** 2 + 2 * log(count * 1000.0))
        grids_df = grids_df.withColumn("reach", least(cutoff, lit(_KERNEL_SUPPORT)))
        cutoff = col("reach")
        centroid = col("centre")
        point_no = col("point_no")
        first_point = greatest(
            ceil((centroid - cutoff * bandwidth - start) / step), lit(0)
        )
        last_point = least(
            floor((centroid + cutoff * bandwidth - start) / step), lit(num_points - 1)
        )
        grid_value = start + point_no * step
        kernel = exp(-(((grid_value - centroid) / bandwidth) ** 2) / 2)
        kernel_sums_df = (
            self._beside(grids_df)
            .groupBy(
                "column_no", floor((col("value") - start) * 8 * cutoff / bandwidth)
            )
            .agg(
                expr("sum(value * row_count) / sum(row_count) AS centre"),
                F.sum("row_count").alias("pooled"),
            )
            .join(broadcast(grids_df), "column_no")
            .filter(first_point <= last_point)
            .withColumn(
                "point_no",
                explode(sequence(first_point.cast("int"), last_point.cast("int"))),
            )
            .groupBy("column_no", "point_no")
            .agg(F.sum(col("pooled") * kernel).alias("mass"))
        )
        density = coalesce("mass", lit(0.0)) / (
            count * bandwidth * math.sqrt(2 * math.pi)
        )
        return (
            _explode_index(grids_df, "point_no", num_points)
            .join(broadcast(kernel_sums_df), ["column_no", "point_no"], "left")
            .select(
                "column_name",
                "point_no",
                grid_value.alias("grid_value"),
                "bandwidth",
                density.alias("density"),
            )
        )


def _explode_index(table: DataFrame, index_col: str, count: int) -> DataFrame:
    return table.withColumn(index_col, explode(sequence(lit(0), lit(count - 1))))


def log_histogram(
    table: DataFrame, columns: Sequence[str], bins: int = 50
) -> DataFrame:
    """Return a log10 histogram of each column's positive values, suited to long-tailed data."""
    log_df = table.select(*(log10(column(name)).alias(name) for name in columns))
    return NumericProfile(log_df).histogram(bins)


def sign_distribution(table: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Count debits (positive), credits (negative) and zeros, with their percentage of all rows."""
    amount = finite_or_null(column(amount_col))
    counts = table.agg(
        F.count("*").alias("all_rows"),
        count_if(amount > 0).alias("debit"),
        count_if(amount < 0).alias("credit"),
        count_if(amount == 0).alias("zero"),
    )
    return counts.unpivot("all_rows", None, "direction", "row_count").select(
        "direction",
        "row_count",
        percent(col("row_count"), col("all_rows")).alias("percent_of_rows"),
    )
