"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    ifnull,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
)

from riskloom.functions.columns import column, quoted, id_columns, text_columns
from riskloom.operators.checks import require_columns
from riskloom.sources.scratch import materialise

BROADCAST_SETTING = "spark.riskloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Join keys whose expected row count exceeds this threshold are salted.
TASK_ROWS_SETTING = "spark.riskloom.taskRows"
DEFAULT_TASK_ROWS = 2_000_000

# Optional lookup column holding the number of rows expected to match each join key.
EXPECTED_ROWS = "_expected_rows"

_SALT, _SALTS = "_salt", "_salts"
_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 8


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's size in a broadcast hash table."""
    nested_columns = [
        f.name for f in df.schema if f.dataType.typeName() in ("array", "map", "struct")
    ]
    string_cols = [
        *map(column, text_columns(df)),
        *(to_json(column(name)) for name in nested_columns),
    ]
    fixed_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast(
        "bigint"
    )
    return reduce(
        add, (coalesce(octet_length(col), lit(0)) for col in string_cols), fixed_bytes
    )


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's size as a broadcast hash table in a single pass."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "left",
    *,
    lookup_bytes: int | None = None,
    few_rows: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key, preserving the column order of `df`.

    Unless `lookup_bytes` is given, the lookup's size is estimated first, so it should be cheap to
    scan twice. Lookups up to `spark.riskloom.broadcastBytes` are broadcast to avoid shuffling `df`.
    For larger lookups both sides are shuffled: keys whose `EXPECTED_ROWS` exceeds the per-task limit
    are salted, and adaptive query execution handles any remaining skew. Neither strategy triggers a
    job on `df`, so it may be a streaming DataFrame, and later filters are pushed down to its scan.

    Set `few_rows` when `df` is small, such as a micro-batch, to first filter a large lookup to the
    keys in `df`. `how` is 'left', 'inner', 'left_semi' or 'left_anti'. Null keys never match.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = (
        estimate_table_bytes(lookup_df) if lookup_bytes is None else lookup_bytes
    )
    if size_bytes <= broadcast_threshold:
        joined_df = df.join(broadcast(lookup_df), join_key, how)
    elif few_rows and not df.isStreaming:
        filtered_lookup_df = join_lookup(
            lookup_df, df.select(column(join_key)).distinct(), join_key, "left_semi"
        )
        return join_lookup(df, materialise(filtered_lookup_df), join_key, how)
    elif EXPECTED_ROWS in lookup_df.columns:
        joined_df = _salted_join(df, lookup_df, join_key, how)
    else:
        joined_df = df.join(lookup_df.hint("merge"), join_key, how)
    added_columns = [
        name for name in joined_df.columns if name not in (*df.columns, EXPECTED_ROWS)
    ]
    return joined_df.selectExpr(*map(quoted, [*df.columns, *added_columns]))


def expected_rows_agg() -> Column:
    """Return the `EXPECTED_ROWS` aggregate for a lookup built from data like that it will join."""
    return count("*").alias(EXPECTED_ROWS)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join by spreading each hot key's rows across salts and replicating its lookup row per salt."""
    rows_per_task = int(
        df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    num_salts = greatest(ceil(F.col(EXPECTED_ROWS) / rows_per_task), lit(1))
    hot_keys_df = lookup_df.filter(num_salts > 1).select(
        column(join_key), num_salts.alias(_SALTS)
    )
    # Hash only the ID columns, if there are any, so that the other columns can still be pruned.
    hashable_columns = [
        field.name for field in df.schema if "map<" not in field.simpleString()
    ]
    row_hash = xxhash64(*map(column, id_columns(df) or hashable_columns))
    salt = when(column(join_key).isNull(), row_hash).otherwise(
        pmod(row_hash, ifnull(_SALTS, lit(1)))
    )
    salted_lookup_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    # Safe to broadcast: each hot key fills a task, so there are fewer hot keys than tasks.
    return (
        df.join(broadcast(hot_keys_df), join_key, "left")
        .withColumn(_SALT, salt)
        .join(salted_lookup_df.hint("merge"), [join_key, _SALT], how)
        .drop(_SALT, _SALTS)
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise `ValueError` if the `key` column contains duplicates."""
    duplicates_df = (
        df.groupBy(column(key)).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    duplicate = duplicates_df.first()
    if duplicate is not None:
        raise ValueError(
            f"{key} {duplicate[0]!r} occurs {duplicate[1]} times in a lookup table"
        )


def merge_lookups(
    df: DataFrame, lookup_dfs: Sequence[DataFrame], join_key: str
) -> DataFrame:
    """Left-join multiple lookup tables to `df`, failing if any of them has duplicate join keys.

    The lookups are combined first, so `df` is joined only once. When column names collide, the
    earlier column gets the suffix `_x` and the later one `_y`.
    """
    combined_df = None
    for lookup_df in lookup_dfs:
        require_columns(lookup_df, [join_key])
        require_unique(lookup_df, join_key)
        existing_columns = {
            *df.columns,
            *(() if combined_df is None else combined_df.columns),
        } - {join_key}
        collisions = existing_columns.intersection(lookup_df.columns)
        left_renames = {name: f"{name}_x" for name in collisions}
        df = df.withColumnsRenamed(left_renames)
        lookup_df = lookup_df.withColumnsRenamed(
            {name: f"{name}_y" for name in collisions}
        )
        if combined_df is None:
            combined_df = lookup_df
        else:
            combined_df = combined_df.withColumnsRenamed(left_renames).join(
                lookup_df, join_key, "full"
            )
    return (
        df
        if combined_df is None
        else join_lookup(df, materialise(combined_df), join_key)
    )
