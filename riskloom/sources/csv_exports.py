"""Read and parse CSV exports as a table of lines: (`file_name`, 1-based `line_no`, `line_text`).

Exports vary in column order and contain malformed lines, so each line is parsed against its own
file's header and keeps its line number. No step shuffles a whole file into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from riskloom.functions import csv_text
from riskloom.functions.columns import with_pushdown_barrier, quoted
from riskloom.operators.joins import EXPECTED_ROWS, join_lookup
from riskloom.schemas import LINE_SCHEMA, TRANSACTION_SCHEMA
from riskloom.sources.filesystem import find_data_file
from riskloom.sources.scratch import materialise
from riskloom.sources.tables import create_local_df, read_input


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from the CSV files at `path`, or from a Parquet table of such lines."""
    file_name = find_data_file(spark, path)
    if file_name is None or file_name.endswith(".parquet"):
        return read_input(spark, path, LINE_SCHEMA)
    text_df = spark.read.text(path, recursiveFileLookup=True)
    # Large files are read in multiple splits. Row IDs are consecutive within a split, so a line
    # number is the offset within its split plus the line count of the file's preceding splits.
    lines = materialise(
        text_df.select(
            _normalize_file_name(col("_metadata.file_path")).alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("row_no"),
            col("value").alias("line_text"),
        )
    ).withColumn("split", concat_ws("@", "file_name", "split_start"))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets = materialise(
        lines.groupBy("split", "file_name", "split_start")
        .agg(count("*").alias("lines"), F.max("row_no").alias("last_row"))
        .select(
            "split", "file_name", (cumulative_lines - col("last_row")).alias("shift")
        )
    )
    numbered_lines = join_lookup(
        lines, split_offsets.drop("file_name"), "split"
    ).select("file_name", expr("row_no + shift").alias("line_no"), "line_text")
    files = create_local_df(
        spark, [(uri,) for uri in text_df.inputFiles()], "uri string"
    )
    empty_files = (
        files.select(_normalize_file_name(col("uri")).alias("file_name"))
        .join(split_offsets, "file_name", "left_anti")
        .withColumn("line_no", lit(1))
    )
    return numbered_lines.unionByName(empty_files, allowMissingColumns=True)


def _normalize_file_name(uri: Column) -> Column:
    """Normalize local file URIs, which Spark reports as either file:/a or file:///a."""
    return regexp_replace(uri, "^file:/+", "file:/")


def _is_data_line() -> Column:
    return expr("line_no > 1 AND line_text != ''")


def _parse_headers(lines: DataFrame) -> DataFrame:
    header_lines = lines.filter("line_no = 1 AND line_text != ''")
    return header_lines.select(
        "file_name", csv_text.split_fields(col("line_text")).alias("names")
    )


def _with_fields(data_lines: DataFrame) -> DataFrame:
    """Add `fields`, null for broken quoting, so that later filters do not split the line again."""
    line = col("line_text")
    fields = when(csv_text.has_valid_quoting(line), csv_text.split_fields(line))
    return data_lines.withColumn("fields", with_pushdown_barrier(fields))


def describe_files(lines: DataFrame) -> DataFrame:
    """Return each file's header `names`, data line count and last line number in one scan."""
    header = F.max(expr("if(line_no = 1, nullif(line_text, ''), NULL)"))
    files = lines.groupBy("file_name").agg(
        count_if(_is_data_line()).alias("data_lines"),
        F.max("line_no").alias("last_line_no"),
        header.alias("header"),
    )
    return files.withColumn("names", csv_text.split_fields(col("header"))).drop(
        "header"
    )


def check_files(files: DataFrame, schema: StructType = TRANSACTION_SCHEMA) -> DataFrame:
    """Validate `describe_files` output, returning each file's missing columns and `verdict`."""
    required = lit(schema.names)
    missing = coalesce(array_except(required, "names"), required)
    verdict = (
        when(col("data_lines") == 0, "empty")
        .when(size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    return files.select(
        "file_name",
        "data_lines",
        missing.alias("missing_columns"),
        verdict.alias("verdict"),
        "last_line_no",
    )


def _layouts(files: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each file's column count and the positions of the required columns.

    Only files whose header contains every required column exactly once are included.
    """
    required = lit(list(required_columns))
    names = col("names")
    width = size(names)
    is_valid_header = forall(
        required, lambda name: size(array_remove(names, name)) == width - 1
    )
    positions = transform(
        required, lambda name: array_position(names, name).cast("int") - 1
    )
    return files.filter(is_valid_header).select(
        "file_name",
        width.alias("width"),
        positions.alias("positions"),
        col("data_lines").alias(EXPECTED_ROWS),
    )


def parse_lines(
    lines: DataFrame,
    schema: StructType = TRANSACTION_SCHEMA,
    files: DataFrame | None = None,
) -> DataFrame:
    """Parse each non-empty data line into the schema's typed columns plus a rejection `reason`.

    `reason` is null for valid lines; rejected lines also keep their `line_text`. Columns may
    appear in any order, extra columns are ignored, values are not trimmed and empty fields become
    null. Pass `files` to reuse an existing `describe_files` result.
    """
    layouts = materialise(
        _layouts(describe_files(lines) if files is None else files, schema.names)
    )
    data_lines = join_lookup(lines.filter(_is_data_line()), layouts, "file_name")
    raw_columns = {
        f"_text_{index}": expr(f"nullif(get(fields, get(positions, {index})), '')")
        for index in range(len(schema))
    }
    typed_columns = {
        field.name: csv_text.parse_field(col(raw_col), field.dataType)
        for field, raw_col in zip(schema, raw_columns)
    }
    unparseable_columns = concat_ws(
        ", ",
        *(
            when(
                expr(f"{quoted(field.name)} IS NULL AND {raw_col} IS NOT NULL"),
                field.name,
            )
            for field, raw_col in zip(schema, raw_columns)
            if not isinstance(field.dataType, StringType)
        ),
    )
    reason = (
        when(isnull("positions"), "the header does not name each required column once")
        .when(isnull("fields"), "broken quoting")
        .when(
            size("fields") != col("width"), "the field count differs from the header's"
        )
        .when(
            unparseable_columns != "", concat(lit("unreadable "), unparseable_columns)
        )
    )
    return (
        _with_fields(data_lines)
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("reason", with_pushdown_barrier(reason))
        .withColumn("line_text", when(isnotnull("reason"), col("line_text")))
        .select("file_name", "line_no", *schema.names, "reason", "line_text")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the empty values for each column of each file.

    An integer column with missing values is widened to 'double', as in a load without a schema.
    Lines with malformed quoting or the wrong field count are skipped.
    """
    headers = materialise(_parse_headers(lines))
    widths = headers.select("file_name", size("names").alias("width"))
    data_lines = join_lookup(
        lines.filter(_is_data_line()), widths, "file_name", "inner"
    )
    field = col("field")
    widening_order = ["bigint", "double", "string"]
    type_index = (
        when(field == "", 1)
        .when(~csv_text.is_decimal(field), 2)
        .when(csv_text.parse_field(field, LongType()).isNull(), 1)
        .otherwise(0)
    )
    column_stats = (
        _with_fields(data_lines)
        .filter("size(fields) = width")
        .select("file_name", posexplode("fields").alias("position", "field"))
        .groupBy("file_name", "position")
        .agg(
            count_if(field != "").alias("filled_count"),
            count_if(field == "").alias("empty_count"),
            get(lit(widening_order), F.max(type_index)).alias("inferred_type"),
        )
    )
    return column_stats.join(headers, "file_name").select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        get("names", "position").alias("column_name"),
        "filled_count",
        "empty_count",
        "inferred_type",
    )
