"""Batch readers and writers for Parquet and for CSV with a header row."""

import logging
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType, TimestampNTZType

from riskloom.functions.calendar import parse_timestamp_ntz
from riskloom.functions.columns import (
    column,
    is_floating,
    get_type_category,
    text_columns,
)
from riskloom.operators.checks import require_columns
from riskloom.schemas import TRANSACTION_SCHEMA
from riskloom.sources.filesystem import find_data_file, contains_only_table_files
from riskloom.sources.scratch import staged

log = logging.getLogger(__name__)

# Quotes are escaped by doubling. Unless both escape options are set, Spark treats a NUL next to a
# quote as an escape character.
_CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
# By default Spark's writer trims whitespace and drops microseconds.
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Fail the read if a file's header differs from the first file's, instead of misaligning columns.
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "enforceSchema": False, "mode": "FAILFAST"}

# Strings that other tools write for a missing numeric value, in lowercase.
_NULL_TOKENS = ("", "n/a", "na", "nan", "none", "null")

# Export headers whose column name is not simply their snake_case form.
_HEADER_ALIASES = {"Value": "transaction_value", "Cluster": "cluster_id"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table from a data directory, using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of statistics or settings, that needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _normalize_column_name(header: str, schema_names: Sequence[str]) -> str:
    snake_case = re.sub(r"(?<=[a-z])(?=[A-Z])", "_", header).lower()
    name = _HEADER_ALIASES.get(header, snake_case)
    return name if name in schema_names and header not in schema_names else header


def _parse_number(name: str, data_type: DataType) -> Column:
    """Parse a string column as numeric, accepting '2.0' as an integer and 'NA' as null."""
    text = column(name)
    normalized = text if is_floating(data_type) else regexp_replace(text, r"\.0+$", "")
    error_message = concat(lit(f"Unreadable number in {name}: "), text)
    is_missing = lower(trim(text)).isin(*_NULL_TOKENS)
    return coalesce(
        normalized.try_cast(data_type), when(~is_missing, raise_error(error_message))
    )


def _cast_column(table: DataFrame, field: StructField, lenient_times: bool) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return parse_timestamp_ntz(table, field.name, lenient=lenient_times)
    if get_type_category(field.dataType) == "number" and field.name in text_columns(
        table
    ):
        return _parse_number(field.name, field.dataType)
    return column(field.name).cast(field.dataType)


def conform_to_schema(
    table: DataFrame, schema: StructType, *, lenient_times: bool = False
) -> DataFrame:
    """Select exactly the columns of `schema`, in schema order and cast to the schema's types.

    CamelCase names such as `CustomerId` are recognised. An unparseable number or timestamp fails
    the job, except that such timestamps become null if `lenient_times` is set.
    """
    table = table.toDF(
        *(_normalize_column_name(name, schema.names) for name in table.columns)
    )
    require_columns(table, schema.names)
    casts = {
        field.name: _cast_column(table, field, lenient_times)
        for field in schema
        if table.schema[field.name].dataType != field.dataType
    }
    if casts:
        table = table.withColumns(casts)
    return (
        table
        if table.columns == schema.names
        else table.select(*map(column, schema.names))
    )


def read_csv(spark: SparkSession, path: str, *, infer_types: bool = False) -> DataFrame:
    """Read CSV with a header row, as strings unless `infer_types` is set. Every scan reparses it.

    A cheap first pass looks for lines with unbalanced quotes. If there are none, no field is
    multiline and large files can be split across tasks; otherwise each file is read by one task.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    is_multiline = not spark.read.text(path).where(quote_count % 2 == 1).isEmpty()
    return spark.read.options(**_CSV_READ_OPTIONS).csv(
        path, multiLine=is_multiline, inferSchema=infer_types
    )


def read_input(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    lenient_times: bool = False,
) -> DataFrame:
    """Read a Parquet or CSV file, directory or glob, detecting the format from the file names.

    If `schema` is given, its columns are matched by name, in any order, and others are dropped.
    Otherwise CSV column types are inferred in an extra pass over all values. CSV needs a header row
    and is parsed once into a shared scratch directory, so later scans benefit from column pruning.

    Raises `FileNotFoundError` if the input is missing, `ValueError` if it is empty and
    `KeyError` if it lacks a column of `schema`.
    """
    file_name = find_data_file(spark, path)
    if file_name is None:
        raise ValueError(f"Input holds no files: {path}")
    is_csv = ".csv" in file_name.lower()
    table = (
        read_csv(spark, path, infer_types=not schema)
        if is_csv
        else spark.read.parquet(path)
    )
    if not table.columns:
        raise ValueError(f"Input is empty: {path}")
    if schema is not None:
        table = conform_to_schema(table, schema, lenient_times=lenient_times)
    return staged(table) if is_csv else table


def read_transactions(
    spark: SparkSession, path: str, *, lenient_times: bool = False
) -> DataFrame:
    """Read the 16 transaction columns from Parquet or CSV; see `read_input`."""
    return read_input(spark, path, TRANSACTION_SCHEMA, lenient_times=lenient_times)


def _overwrite(table: DataFrame, path: str, file_format: str, **options) -> int:
    if not contains_only_table_files(table.sparkSession, path):
        raise FileExistsError(
            f"Refusing to overwrite {path}, which is not a table that Spark wrote"
        )
    observation = Observation()
    observed = table.observe(observation, count(lit(1)).alias("rows"))
    observed.write.format(file_format).mode("overwrite").options(**options).save(path)
    row_count = observation.get["rows"]
    log.info("Wrote %d rows and %d columns to %s", row_count, len(table.columns), path)
    return row_count


def write_csv(table: DataFrame, path: str) -> int:
    """Overwrite a directory of CSV files with header rows, and return the number of rows written.

    Numeric precision, whitespace, line breaks and microseconds are preserved. Empty strings are
    written the same way as nulls.
    """
    return _overwrite(table, path, "csv", **_CSV_WRITE_OPTIONS)


def write_gzipped_csv(table: DataFrame, path: str) -> int:
    """Like `write_csv`, but gzipped. Uncompressed, a wide table is many times its input's size."""
    codec_options = {"zlib.compress.level": "BEST_SPEED"}
    return _overwrite(
        table, path, "csv", **_CSV_WRITE_OPTIONS, compression="gzip", **codec_options
    )


def write_parquet(table: DataFrame, path: str) -> int:
    """Overwrite a Parquet table, and return the number of rows written."""
    return _overwrite(table, path, "parquet")
