"""Value counts for multiple columns using one scan and one pre-aggregated shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from riskloom.functions.columns import quoted


def unpivot_categories(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `features` to (`id_cols`..., `feature`, `category`), with nullable string categories."""
    quoted_ids = [quoted(name) for name in id_cols]
    cast_exprs = (
        f"CAST({quoted(name)} AS STRING) AS {quoted(name)}" for name in features
    )
    return df.selectExpr(*quoted_ids, *cast_exprs).unpivot(
        quoted_ids, [quoted(name) for name in features], "feature", "category"
    )


def text_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (`column_name`, `value_text`, `row_count`) per value of `columns`, including null."""
    return (
        unpivot_categories(df, columns)
        .toDF("column_name", "value_text")
        .groupBy("column_name", "value_text")
        .agg(count("*").alias("row_count"))
    )


def typed_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (`column_no`, `value`, `row_count`) per non-null value of mixed-type columns.

    `value` is a struct with one field per data type; only the field for the source column's type is
    populated. Unlike casting to string, this preserves the sort order of the original values.
    """
    data_types = [df.schema[name].dataType.simpleString() for name in columns]
    slots = {
        data_type: f"slot_{i}" for i, data_type in enumerate(dict.fromkeys(data_types))
    }
    stack_args = (
        ", ".join(
            [
                str(i),
                *(
                    quoted(name) if slot_type == col_type else "NULL"
                    for slot_type in slots
                ),
            ]
        )
        for i, (name, col_type) in enumerate(zip(columns, data_types))
    )
    return (
        df.selectExpr(f"stack({len(columns)}, {', '.join(stack_args)})")
        .toDF("column_no", *slots.values())
        .filter(" OR ".join(f"{slot} IS NOT NULL" for slot in slots.values()))
        .groupBy("column_no", *slots.values())
        .agg(count("*").alias("row_count"))
        .select("column_no", struct(*slots.values()).alias("value"), "row_count")
    )
