"""Timestamp column profiling. Unparseable timestamps are treated as null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, hour, month, weekday, year

from riskloom.functions.calendar import parse_timestamp_ntz, elapsed_days
from riskloom.schemas import TIME_COL


def time_span(table: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    """Return one row with the min and max timestamps and the whole 24-hour periods between them."""
    timestamp = parse_timestamp_ntz(table, time_col, lenient=True)
    first_time = F.min(timestamp)
    last_time = F.max(timestamp)
    return table.agg(
        first_time.alias("first_time"),
        last_time.alias("last_time"),
        elapsed_days(first_time, last_time).alias("span_days"),
    )


def calendar_counts(table: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    """Count rows by hour, by weekday (Monday is 0), by month and by year in a single scan."""
    timestamp = parse_timestamp_ntz(table, time_col, lenient=True)
    return (
        table.filter(timestamp.isNotNull())
        .select(
            hour(timestamp).alias("hour"),
            weekday(timestamp).alias("weekday"),
            month(timestamp).alias("month"),
            year(timestamp).alias("year"),
        )
        .unpivot([], None, "calendar_unit", "unit_value")
        .groupBy("calendar_unit", "unit_value")
        .agg(count("*").alias("row_count"))
    )
