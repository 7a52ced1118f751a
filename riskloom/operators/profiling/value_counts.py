"""Value counts for every column, computed once and shared by reports to avoid rescanning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count, get, lit

from riskloom.operators.cleaning import nullify_non_finite
from riskloom.operators.counting import typed_value_counts
from riskloom.session import computed_once
from riskloom.sources.scratch import staged
from riskloom.sources.tables import create_local_df


class ValueCounts:
    """Lazily computed frequencies of each column's non-null, finite values.

    The counts are partitioned by column, so reports on a few columns skip the large ID columns.
    """

    def __init__(self, table: DataFrame):
        self._table = table
        self._schema = table.schema

    @computed_once
    def _counts(self) -> DataFrame:
        counts_df = typed_value_counts(
            nullify_non_finite(self._table), self._schema.names
        )
        return staged(counts_df, "column_no")

    def of(self, columns: Sequence[str], data_type: str) -> DataFrame:
        """Return (`column_no`, `column_name`, `value`, `row_count`), indexed in `columns` order."""
        field_by_type = {
            field.dataType: field.name
            for field in self._counts.schema["value"].dataType
        }
        value_fields = dict.fromkeys(
            field_by_type[self._schema[name].dataType] for name in columns
        )
        source_indices = [self._schema.names.index(name) for name in columns]
        output_index = (
            array_position(lit(source_indices), col("column_no")).cast("int") - 1
        )
        return self._counts.filter(col("column_no").isin(source_indices)).select(
            output_index.alias("column_no"),
            get(lit(list(columns)), output_index).alias("column_name"),
            coalesce(
                *(col("value")[field].try_cast(data_type) for field in value_fields)
            ).alias("value"),
            "row_count",
        )

    @computed_once
    def table_rows(self) -> int:
        """Total row count, which Parquet metadata provides without a scan."""
        return self._table.count()

    @computed_once
    def statistics(self) -> DataFrame:
        """Row, missing, distinct and top-value counts for each column."""
        table_rows = self.table_rows
        stats_df = self._counts.groupBy("column_no").agg(
            table_rows - F.sum("row_count"), count("*"), F.max("row_count")
        )
        counts_by_column = {idx: counts for idx, *counts in stats_df.collect()}
        return create_local_df(
            self._counts.sparkSession,
            [
                (name, table_rows, *counts_by_column.get(idx, (table_rows, 0, 0)))
                for idx, name in enumerate(self._schema.names)
            ],
            "column_name string, row_count bigint, missing_count bigint, "
            "distinct_count bigint, top_count bigint",
        )
